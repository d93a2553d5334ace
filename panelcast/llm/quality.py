"""Sorts documents into fit, noisy and abusive ones without labels for every text.

Several heuristic labellers vote on each document or abstain. Expectation
maximisation over all documents' votes estimates how often each labeller is right
about each class, and from that how likely each class is for each combination
of votes. These likely classes label a sample, on which a linear scorer over
hashed words and votes is trained; it scores every document.

The words that the abuse labellers look for are learned from documents that
people have reported as toxic, since every language has its own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLASSES = ("fit", "noisy", "abusive")

#: What each labeller says, and when it says so; otherwise it abstains.
LABELLERS = {
    "signs": ("noisy", "signs >= 0.08"),
    "marked words": ("noisy", "marked >= 0.15"),
    "capitals": ("noisy", "capitals >= 0.3"),
    "repeated words": ("noisy", "repeated >= 0.15"),
    "compressible": ("noisy", "redundancy >= 0.7"),
    "reported word": ("abusive", "reported >= 1"),
    "reported words": ("abusive", "reported >= 2"),
    "ordinary": ("fit", "signs < 0.07 and coalesce(marked, 0) < 0.1 and capitals < 0.2 and coalesce(repeated, 0) < 0.1 and redundancy < 0.65"
                 " and reported = 0"),
    "short": ("fit", "signs is null and reported = 0"),
}
#: Texts of fewer words and characters are too short for shares to say much; only reported words count in them.
SHORT_WORDS, SHORT_CHARS = 12, 100
#: Some scripts have no spaces between words: there, pieces of so many characters stand for words.
UNSPACED = r"(?=([\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]{2}|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{4}))"

#: Documents that the scorer and the list of reported words are fitted on, at most about so many; and the length of that list.
TRAINING_DOCUMENTS = 20_000
REPORTED_WORDS = 5_000
#: Rows of the weight table that words are hashed to.
BUCKETS = 1 << 16
#: Documents whose features are multiplied at once while the scorer is fitted.
FIT_BLOCK = 1_000

#: Lower-cases A-Z, keeps letters and non-ASCII bytes, and makes the rest a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_KIND = np.array([0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 or b > 127 else 2 if 33 <= b <= 126 and not 48 <= b <= 57 else 3
                  for b in range(256)])  # capital, other letter, sign, rest
_UNSPACED = re.compile(UNSPACED)
_MARKS = frozenset(b"#$%&*+/<=>@\\^_`|~")
MEASURES = ["signs", "marked", "capitals", "repeated", "redundancy", "reported"]


def distinct_words(text: str | None) -> set[bytes]:
    """The different words of a text in lower case, with the pieces of unspaced ones."""
    text = text or ""
    words = set(text.encode().translate(_LETTERS).split())
    return words if text.isascii() else words.union(piece.encode() for piece in _UNSPACED.findall(text))


def measures(text: str | None, reported: frozenset[bytes]) -> tuple[float | None, ...]:
    """Shares of signs, words that end in a mark, capitals and words that repeat
    the one before; how far the text can be packed; the number of different
    reported words in it. Long texts of few words have no shares of words."""
    raw = (text or "").encode()
    known = float(len(reported & distinct_words(text)))
    words = raw.split()
    few = len(words) < SHORT_WORDS
    if few and len(text or "") < SHORT_CHARS:
        return None, None, None, None, None, known
    capitals, small, signs, _ = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=4)
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    marked = sum(w[-1] in _MARKS for w in words)
    return (float(signs / len(raw)), None if few else marked / len(words), float(capitals / max(1, capitals + small)),
            None if few else repeated / len(words),
            1 - len(zlib.compress(raw, 1)) / len(raw), known)


def with_votes(documents: DataFrame, reported: list[str], **more: Column) -> DataFrame:
    """Adds ``votes``, the names of the labellers that do not abstain, and the
    columns in ``more``. Python functions among those read the texts together with the labellers."""
    known = frozenset(w.encode() for w in reported)

    @F.pandas_udf(", ".join(f"{name} double" for name in MEASURES))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measures(t, known) for t in texts], columns=MEASURES)

    measured = documents.drop("votes", *more).select(
        F.struct("*").alias("row"), measure("text").alias("m"), *[column.alias(name) for name, column in more.items()])
    votes = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, (_, rule) in LABELLERS.items()]))
    return measured.select("row", "m.*", *more).select("row.*", votes.alias("votes"), *more)


def fit_label_model(patterns: dict[tuple[str, ...], int], rounds: int = 100) -> dict[tuple[str, ...], np.ndarray]:
    """How likely each class is for each combination of votes, by expectation
    maximisation over the number of documents with each. A labeller that votes
    is right with its own accuracy, never taken as less than four in five, and
    else names either other class; labellers err independently."""
    k = len(CLASSES)
    voted = np.array([[name in votes for name in LABELLERS] for votes in patterns], float).reshape(-1, len(LABELLERS))
    says = np.array([[kind == c for c in CLASSES] for kind, _ in LABELLERS.values()], float)
    counts = np.array(list(patterns.values()), float)
    accuracy, prior = np.full(len(LABELLERS), 0.8), np.full(k, 1 / k)
    for _ in range(rounds):
        score = np.log(prior) + voted @ (says * np.log(accuracy)[:, None] + (1 - says) * np.log((1 - accuracy) / (k - 1))[:, None])
        likely = np.exp(score - score.max(1, keepdims=True))
        likely /= likely.sum(1, keepdims=True)
        weight = likely * counts[:, None]
        prior = (weight.sum(0) + 1) / (weight.sum() + k)
        accuracy = np.maximum(0.8, (((voted.T @ weight) * says).sum(1) + 8) / (voted.T @ counts + 10))
    return dict(zip(patterns, likely))


def _sample(rows: DataFrame, column: str, size: int) -> DataFrame:
    """The rows with about ``size`` of the different values of a column, the same ones each time."""
    key = F.xxhash64(column)
    different = rows.agg(F.approx_count_distinct(key)).first()[0]
    return rows if different <= size else rows.where(key < F.lit(-(1 << 63) + (size << 64) // different))


def sample_texts(documents: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the different texts, each once with the number of its ``copies``."""
    return _sample(documents.select("text"), "text", size).groupBy("text").agg(F.count("*").alias("copies"))


def learn_reported_words(documents: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS, most: int = REPORTED_WORDS) -> list[str]:
    """Words found in five or more different toxic documents and hardly ever in others,
    from documents with labels (doc_id, toxic)."""
    marked = _sample(labels.where("toxic is not null").dropDuplicates(["doc_id"]), "doc_id", sample)
    texts = documents.select("doc_id", "text").join(marked.select("doc_id", "toxic"), "doc_id").where("text is not null")
    words = (texts.groupBy(F.xxhash64("text")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
             .select("toxic", F.explode(F.array_union(F.split(F.lower("text"), r"[^\p{L}]+"), F.regexp_extract_all("text", F.lit(UNSPACED), F.lit(1)))).alias("word")))
    counted = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    pure = counted.where("word != '' and toxic >= 5 and toxic >= 0.9 * all").orderBy(F.desc("toxic"), "word").limit(most)
    return [r.word for r in pure.collect()]


class LinearScorer:
    """A linear model of the classes over hashed words and votes.

    A document's words weigh one together, by the root of their number; each vote weighs one.
    """

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((BUCKETS + len(LABELLERS) + 1, len(CLASSES))) if weights is None else weights

    @staticmethod
    def word_rows(text: str | None) -> np.ndarray:
        """Rows of the weight table for the words of a text."""
        return np.array([*{zlib.crc32(w) % BUCKETS for w in distinct_words(text)}], np.int32)

    @staticmethod
    def features(words: np.ndarray, votes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the weight table and their values; the last row is the same for all documents."""
        flags = [BUCKETS + i for i, name in enumerate(LABELLERS) if name in votes] + [BUCKETS + len(LABELLERS)]
        values = np.ones(len(words) + len(flags), np.float32)
        values[:len(words)] /= max(1, len(words)) ** 0.5
        return np.concatenate((words, np.array(flags, np.int32))), values

    def word_score(self, text: str | None) -> np.ndarray:
        """What the words of a text add to the score of each class."""
        words = self.word_rows(text)
        return self.weights[words].sum(0) / max(1, len(words)) ** 0.5

    def vote_score(self, kind: int, votes: str = "votes") -> Column:
        """What the votes add to the score of a class, with what all documents have."""
        total = F.lit(float(self.weights[-1, kind]))
        for i, name in enumerate(LABELLERS):
            total += F.when(F.array_contains(votes, name), float(self.weights[BUCKETS + i, kind])).otherwise(0.0)
        return total

    def fit(self, rows: Sequence[np.ndarray], values: Sequence[np.ndarray], target: np.ndarray, steps: int = 60, rate: float = 2.0,
            shrink: float = 1e-4, weight: np.ndarray | None = None) -> "LinearScorer":
        """Gradient steps with momentum towards the likely classes of the documents, which weigh the same if no weights are given."""
        share = np.full(len(rows), 1 / len(rows)) if weight is None else weight / weight.sum()
        parts = []
        for i in range(0, len(rows), FIT_BLOCK):  # the products of one block at a time are held in memory
            own = rows[i:i + FIT_BLOCK]
            sizes = [*map(len, own)]
            parts.append((np.concatenate(own), np.concatenate(values[i:i + FIT_BLOCK]), np.cumsum([0, *sizes])[:-1],
                          np.repeat(np.arange(len(own), dtype=np.int32), sizes), target[i:i + FIT_BLOCK], share[i:i + FIT_BLOCK, None]))
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            slope = shrink * self.weights
            for flat, value, starts, owner, wanted, part in parts:
                score = np.add.reduceat(self.weights[flat] * value[:, None], starts)
                score = np.exp(score - score.max(1, keepdims=True))
                error = (score / score.sum(1, keepdims=True) - wanted) * part
                for c in range(len(CLASSES)):
                    slope[:, c] += np.bincount(flat, value * error[owner, c], len(self.weights))
            speed = 0.9 * speed - rate * slope
            self.weights += speed
        return self


class QualityModel:
    """A fitted scorer with the list of reported words it needs."""

    def __init__(self, scorer: LinearScorer, reported: list[str]):
        self.scorer, self.reported = scorer, reported

    def score(self, documents: DataFrame) -> DataFrame:
        """Adds ``fit``, ``noisy`` and ``abusive`` (how likely each is) and ``keep``,
        true for documents that are more likely fit than not. Null and empty
        texts give no reason to reject them."""
        scorer = self.scorer

        @F.pandas_udf("array<double>")
        def word_scores(texts: pd.Series) -> pd.Series:
            return pd.Series([scorer.word_score(t) for t in texts], dtype=object)

        own = [c for c in documents.columns if c not in (*CLASSES, "keep")]
        rows = documents.select(F.struct(*own).alias("row"), "text")
        scored = with_votes(rows, self.reported, words=word_scores("text")).select(
            "row", *[F.exp(F.col("words")[i] + scorer.vote_score(i)).alias(name) for i, name in enumerate(CLASSES)])
        total = sum(F.col(name) for name in CLASSES)
        return (scored.select("row.*", *[(F.col(name) / total).alias(name) for name in CLASSES])
                .withColumn("keep", F.col("fit") >= 0.5))


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learns from the votes on all documents, and from about ``sample`` different texts with their likely classes.
    Copies of a text add to its weight by the logarithm of their number, so that one found everywhere does not outweigh the others."""
    reported = learn_reported_words(documents, labels, sample)
    patterns = {tuple(r.votes): r["count"] for r in with_votes(documents.select("text"), reported).groupBy("votes").count().collect()}
    likely = fit_label_model(patterns)

    @F.pandas_udf("binary")  # as bytes they take a tenth of the memory of lists on the driver
    def word_rows(texts: pd.Series) -> pd.Series:
        return pd.Series([LinearScorer.word_rows(t).tobytes() for t in texts], dtype=object)

    chosen = with_votes(sample_texts(documents, sample), reported, words=word_rows("text"))
    table = chosen.select("votes", "words", "copies").collect()
    scorer = LinearScorer()
    if table:
        rows, values = zip(*(scorer.features(np.frombuffer(r["words"], np.int32), r["votes"]) for r in table))
        scorer.fit(rows, values, np.array([likely[tuple(r["votes"])] for r in table]),
                   weight=1 + np.log([r["copies"] for r in table]))
    return QualityModel(scorer, reported)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fit for training every document is, and whether to keep it."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_quality_model(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return model.score(documents.select("doc_id", "text")).drop("text")
