"""Ranked search for the documents that share the most telling words with a text.

The index holds documents in blocks, each with a posting list for every term. A sparse
table over the impacts of a list gives the greatest impact between any two documents
in constant time. The sum of these over a query's terms bounds the score of every
document in an interval. The interval with the highest bound is split at the document
where one of its terms has the greatest impact; that document is scored, and both sides
get bounds of their own. Once no bound reaches the last place of the results, they are
exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.decontamination import words_of
from panelcast.session import cut_lineage

#: Documents and bytes of text in a block of the index at most (a longer text is a block of its own); queries searched together.
BLOCK_DOCUMENTS, BLOCK_BYTES, QUERIES = 4096, 8_000_000, 64
#: Intervals that are split at once.
SPLIT = 64

#: A posting list: places in the block's documents, and how often the term occurs there. The empty term lists all
#: documents of a block, with their ids and numbers of terms.
INDEX = "block long, term string, documents array<int>, counts array<int>, doc_ids array<long>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, blocks = TaskContext.get().partitionId() << 33, 0
    ids, found, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            text = text.as_py() or ""
            if ids and (len(ids) == BLOCK_DOCUMENTS or size + len(text) > BLOCK_BYTES):
                yield _block(first + blocks, ids, numbers, found)
                ids, found, size, blocks = [], [], 0, blocks + 1
            if not ids:
                numbers: defaultdict[bytes, int] = defaultdict()
                numbers.default_factory = numbers.__len__
                numbers[b""]
            words = words_of(text)
            ids.append(doc_id.as_py())
            found.append(np.unique(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)), return_counts=True))
            size += len(text)
    if ids:
        yield _block(first + blocks, ids, numbers, found)


def _block(block: int, ids: list[int], numbers: dict[bytes, int], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Posting lists of documents in the order of ascending ids."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    lengths = np.array([found[i][1].sum() for i in order], np.int32)
    terms = np.concatenate([np.zeros(len(ids), np.int32), *(found[i][0] for i in order)])
    counts = np.concatenate([lengths, *(found[i][1] for i in order)]).astype(np.int32)
    places = np.arange(len(ids), dtype=np.int32)
    documents = np.concatenate([places, np.repeat(places, [len(found[i][0]) for i in order])])
    by_term = np.argsort(terms, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(terms, minlength=len(numbers)))).astype(np.int32)
    return pa.record_batch({
        "block": np.full(len(numbers), block), "term": pa.array(list(numbers), pa.binary()).cast(pa.string()),
        "documents": pa.ListArray.from_arrays(ends, documents[by_term]), "counts": pa.ListArray.from_arrays(ends, counts[by_term]),
        "doc_ids": pa.array([np.array(ids, np.int64)[order], *[None] * (len(numbers) - 1)], pa.list_(pa.int64()))})


def build_index(documents: DataFrame) -> DataFrame:
    """An index of the columns doc_id and text: stored posting lists, block by block.

    Terms are runs of ASCII letters and digits and of all other characters, with A-Z in
    lower case. Null texts have none. Rows without an id are left out; rows that share
    an id count as documents of their own.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return cut_lineage(rows.mapInArrow(_blocks, INDEX))


class BlockSearch:
    """Posting lists of a block (columns term, documents, counts and doc_ids), with their range maxima."""

    def __init__(self, lists: pa.StructArray, n_documents: int, n_terms: int):
        terms, documents, counts, doc_ids = (lists.field(c) for c in ("term", "documents", "counts", "doc_ids"))
        whole = terms.index("").as_py()
        self.doc_ids, lengths = doc_ids[whole].values.to_numpy(), counts[whole].values.to_numpy()
        self.size, self.terms = len(self.doc_ids), terms
        sizes = documents.value_lengths().to_numpy()
        at, counts = documents.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        norm = 75 + 25 * lengths[at].astype(np.int64) * n_documents // max(n_terms, 1)
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 12 * norm)
        #: Term and document of each posting in one ascending number.
        self.keys = np.repeat(np.arange(len(sizes)), sizes) * self.size + at
        self.best = [np.arange(len(at), dtype=np.int32)]  # best[j][i]: place of the greatest of 2 ** j impacts from i on
        while 2 ** len(self.best) <= sizes.max():
            half = 2 ** (len(self.best) - 1)
            left, right = self.best[-1][:-half], self.best[-1][half:]
            self.best.append(np.where(self.impacts[left] >= self.impacts[right], left, right))

    def _bounds(self, terms: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval of documents, the sum of the terms' greatest scores and the document that has the greatest of them."""
        first = np.searchsorted(self.keys, terms[:, None] * self.size + low)
        last = np.searchsorted(self.keys, terms[:, None] * self.size + high)
        scores, places = np.zeros(first.shape, np.int64), np.zeros(first.shape, np.int64)
        levels = np.frexp(last - first)[1] - 1
        for level in range(levels.max(initial=-1) + 1):
            here = levels == level
            a, b = self.best[level][first[here]], self.best[level][last[here] - 2 ** level]
            places[here] = np.where(self.impacts[a] >= self.impacts[b], a, b)
        found = levels >= 0
        scores[found] = self.impacts[places[found]] * np.broadcast_to(weights[:, None], scores.shape)[found]
        greatest = scores.argmax(axis=0), np.arange(len(low))
        return scores.sum(axis=0), self.keys[places[greatest]] % self.size

    def _scores(self, terms: np.ndarray, weights: np.ndarray, documents: np.ndarray) -> np.ndarray:
        keys = terms[:, None] * self.size + documents
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return (weights[:, None] * self.impacts[at] * (self.keys[at] == keys)).sum(axis=0)

    def top(self, terms: pa.Array, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents with a score above 0; ties by the smaller id."""
        terms = pc.fill_null(pc.index_in(terms, value_set=self.terms), -1).to_numpy()
        terms, weights = terms[terms >= 0].astype(np.int64), weights[terms >= 0]
        if not len(terms):
            return self.doc_ids[:0], weights
        low, high = np.array([0]), np.array([self.size])
        bounds, split = self._bounds(terms, weights, low, high)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while bounds.any():
            order = np.argsort(-bounds, kind="stable")
            now, later = order[:SPLIT], order[SPLIT:]
            found = np.append(found, split[now])
            scores = np.append(scores, self._scores(terms, weights, split[now]))
            kept = np.lexsort((found, -scores))[:k]
            found, scores = found[kept], scores[kept]
            least, last = (scores[-1], found[-1]) if len(found) == k else (0, -1)
            lows, highs = np.append(low[now], split[now] + 1), np.append(split[now], high[now])
            new = lows < highs
            more, places = self._bounds(terms, weights, lows[new], highs[new])
            low, high = np.append(low[later], lows[new]), np.append(high[later], highs[new])
            bounds, split = np.append(bounds[later], more), np.append(split[later], places)
            open_ = (bounds > least) | ((bounds == least) & (low < last))
            low, high, bounds, split = low[open_], high[open_], bounds[open_], split[open_]
        above = scores > 0
        return self.doc_ids[found[above]], scores[above]


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-scoring documents of each query: item_id, rank (from 1), doc_id and score.

    ``queries`` has item_id and text. Different texts of one id are one query. A term
    weighs more the fewer documents hold it, and counts as often as the query repeats
    it; its part in a document's score grows with its share there and levels off.
    Scores are whole numbers; only those above 0 are returned, equal ones by
    ascending doc_id.
    """
    lengths = index.where("term = ''").select(F.explode("counts").alias("n"))
    n_documents, n_terms = lengths.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([[word.decode() for word in words_of(text)] for text in texts], dtype=object)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERIES):
                yield pd.DataFrame({c: [batch[c].iloc[at:at + QUERIES].tolist()] for c in batch})

    wanted = cut_lineage(queries.select("item_id", "text").distinct().select("item_id", F.explode(words("text")).alias("term"))
                         .groupBy("item_id", "term").count())
    terms = wanted.select("term").union(index.sparkSession.range(1).select(F.lit("").alias("term"))).distinct()
    lists = F.collect_list(F.struct("term", "documents", "counts", "doc_ids")).alias("lists")
    found = cut_lineage(index.join(terms, "term").groupBy("block").agg(lists))
    held = (found.select(F.explode("lists").alias("p")).groupBy("p.term").agg(F.sum(F.size("p.documents")).alias("held")))
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_documents + 2) / (2 * F.col("held") + 1))).cast("long") * F.col("count")
    item = F.struct(F.col("item_id").cast("string").alias("item"))
    grouped = (wanted.join(held, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("t"))
               .select(item["item"].alias("items"), F.col("t.term").alias("item_terms"), F.col("t.weight").alias("weights")))
    blocks = cut_lineage(grouped.coalesce(1).mapInPandas(gather, "items array<string>, item_terms array<array<string>>, weights array<array<long>>"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lists, items, terms, weights in zip(*(batch[c] for c in ("lists", "items", "item_terms", "weights"))):
                block = BlockSearch(lists.values, n_documents, n_terms)
                for item, own, weight in zip(items, terms, weights):
                    ids, scores = block.top(own.values, weight.values.to_numpy(), k)
                    yield pa.record_batch([pa.array([item.as_py()] * len(ids), pa.string()), ids, scores], ["item", "doc_id", "score"])

    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.crossJoin(blocks).mapInArrow(find, "item string, doc_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("item").cast(queries.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    index = build_index(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    return search(index, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
