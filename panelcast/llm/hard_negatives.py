"""Mines hard negatives: rows of another label that score close to an anchor's positives.

All scores are exact inner products of small integers, computed by table lookups
instead of multiplications. For each anchor and each group of eight dimensions, a
table holds the sums of all 256 subsets of its components. A candidate's components
are split into bit planes, and the eight bits of a group in one plane are a byte that
picks a table entry. The entries of a plane, shifted by its place value, add up to the
score. Anchors and candidates meet in blocks, so that memory does not grow with either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

#: Components are whole multiples of 1 / SCALE.
SCALE = 256
CANDIDATES, ANCHORS = 4096, 256
#: Greatest magnitude of a component whose scores surely fit in 64 bits, for up to 2,048 dimensions.
LARGEST = 1 << 25
LOWEST = np.iinfo(np.int64).min


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The planes of integer vectors (rows), lowest bit first, each row's bits packed into bytes; the last plane is the sign."""
    planes = max(int(np.abs(vectors).max(initial=0)).bit_length() + 1, 1)
    return np.stack([np.packbits((vectors >> p) & 1, axis=1, bitorder="little") for p in range(planes)])


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sum of the components at its set bits, for all vectors at once."""
    groups = -(-vectors.shape[1] // 8)
    padded = np.zeros((8 * groups, len(vectors)), np.int64)
    padded[:vectors.shape[1]] = vectors.T
    sums = np.zeros((groups, 256, len(vectors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + padded[bit::8, None]
    return sums


def exact_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) and anchors (columns), the highest plane first."""
    scores = np.zeros((planes.shape[1], sums.shape[2]), np.int64)
    for p in range(len(planes) - 1, -1, -1):
        scores <<= 1
        for group in range(min(len(sums), planes.shape[2])):
            if p == len(planes) - 1:  # the sign counts negative
                scores -= sums[group][planes[p, :, group]]
            else:
                scores += sums[group][planes[p, :, group]]
    return scores


def greatest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k greatest values of each column above LOWEST; of equal ones, the first rows."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k, axis=0)[len(scores) - k]
        above, ties = scores > least, scores == least
        chosen = above | (ties & (np.cumsum(ties, axis=0) <= k - above.sum(axis=0)))
    else:
        chosen = np.ones(scores.shape, bool)
    return np.nonzero(chosen & (scores > LOWEST))


def _usable(embeddings: DataFrame) -> DataFrame:
    """One row for each id that has a label and a vector of finite components, as integers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < LARGEST))
    rows = embeddings.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    return (rows.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _candidate_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), CANDIDATES):
            part = batch.iloc[at:at + CANDIDATES].sort_values("id")
            planes = bit_planes(_matrix(part["vector"]))
            yield pd.DataFrame({"ids": [part["id"].to_numpy()], "labels": [part["label"].to_numpy()],
                                "n_planes": [len(planes)], "planes": [planes.tobytes()]})


def _anchor_blocks(anchors: DataFrame, *more: str) -> DataFrame:
    """Anchors in rows of ANCHORS or fewer, with the columns ``more``."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ANCHORS):
                yield pd.DataFrame({f"a_{c}": [batch[c].iloc[at:at + ANCHORS].tolist()] for c in batch})

    columns = anchors.select("id", "label", "vector", *more)
    return cut_lineage(columns.mapInPandas(gather, ", ".join(f"a_{f.name} array<{f.dataType.simpleString()}>" for f in columns.schema)))


def _cells(blocks: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Each meeting of a candidate block and an anchor block, with its scores."""
    for batch in blocks:
        for cell in batch.itertuples():
            planes = np.frombuffer(cell.planes, np.uint8).reshape(cell.n_planes, len(cell.ids), -1)
            yield cell, exact_scores(planes, subset_sums(_matrix(cell.a_vector))), np.asarray(cell.labels)[:, None] == np.asarray(cell.a_label)


def _first(rows: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The k rows of each key with the highest scores, ranked from 1; ties by the smaller id. Tasks keep k rows of a key before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a band.

    ``embeddings`` has vec_id, label and embedding; ``anchors`` is a condition on
    vec_id. An anchor's positives are its best other rows of the same label. A negative
    scores ``low`` to ``high`` per cent of the positive. Higher scores come first, ties
    by the smaller vec_id. Anchors with no positive or no negative in the band give no
    rows. Rows without an id, a label or a vector, and those with null or non-finite
    components or ones beyond 131,072, take no part. Of rows with one id, the one with
    the smallest label and vector counts. Shorter vectors are filled up with zeros.
    """
    rows = cut_lineage(_usable(embeddings))
    blocks = cut_lineage(rows.mapInPandas(_candidate_blocks, "ids array<long>, labels array<long>, n_planes int, planes binary"))
    chosen = rows.withColumnRenamed("id", "vec_id").where(anchors).withColumnRenamed("vec_id", "id")

    def find_positives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell, scores, same in _cells(batches):
            ids, own = np.asarray(cell.ids), np.asarray(cell.a_id)
            scores[~same | (ids[:, None] == own)] = LOWEST
            at, anchor = greatest(scores, positives)
            yield pd.DataFrame({"anchor_id": own[anchor], "positive_id": ids[at], "positive_score": scores[at, anchor]})

    found = _first(blocks.crossJoin(_anchor_blocks(chosen)).mapInPandas(
        find_positives, "anchor_id long, positive_id long, positive_score long"),
        ["anchor_id"], "positive_score", "positive_id", positives)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("scores"))

    def find_negatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell, scores, same in _cells(batches):
            ids, own = np.asarray(cell.ids), np.asarray(cell.a_id)
            scores[same] = LOWEST
            for i in range(positives):
                have = np.array([len(p) > i for p in cell.a_positives])
                positive = np.array([p[i] if len(p) > i else 0 for p in cell.a_positives], np.int64)
                score = np.array([s[i] if len(s) > i else 0 for s in cell.a_scores], np.int64)
                least, most = -(-low * score // 100), high * score // 100
                at, anchor = greatest(np.where(have & (scores >= least) & (scores <= most), scores, LOWEST), negatives)
                yield pd.DataFrame({"anchor_id": own[anchor], "positive_id": positive[anchor], "negative_id": ids[at],
                                    "positive_score": score[anchor], "negative_score": scores[at, anchor]})

    with_positives = _anchor_blocks(chosen.join(found, "id"), "positives", "scores")
    mined = blocks.crossJoin(with_positives).mapInPandas(
        find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
