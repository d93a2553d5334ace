"""Corpus operators: stop-word and lemma filtering, term counts, vocabulary
fitting, sublinear TF-IDF, truncated SVD and topic projection.

Documents are rows keyed by ``keys``. Tokens are exploded to one row per
(document, position) and joined to the caller's word tables, so a lexicon of
any size works and no word list is shipped inside a function. The SVD adds
up the Gram matrix in one pass over the documents (as large as the fewer of
documents and terms) and solves it locally for the leading components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.text import normalize_words, with_bigrams, word_runs
from panelcast.session import cut_lineage
from panelcast.sources.tables import small_side


def stop_words(word_lists: DataFrame, lists: tuple[str, ...] = ("stop_en", "stop_uk")) -> DataFrame:
    """Stop words normalised like document text; entries that still hold a
    space can never equal a token and are dropped."""
    words = word_lists.filter(F.col("list_name").isin(*lists)).select(normalize_words(F.col("word")).alias("token"))
    return words.filter(~F.col("token").contains(" ") & (F.col("token") != "")).distinct()


def lemmas(word_lists: DataFrame, list_name: str = "lemma") -> DataFrame:
    """Word -> lemma, one lemma per word (the smallest when several are given)."""
    return (word_lists.filter((F.col("list_name") == list_name) & F.col("lemma").isNotNull())
            .groupBy(F.col("word").alias("token")).agg(F.min("lemma").alias("lemma")))


def filter_tokens(docs: DataFrame, keys: list[str], text: str, stops: DataFrame, lexicon: DataFrame,
                  min_length: int = 3) -> DataFrame:
    """Space-separated tokens of ``text`` minus stop words, tokens shorter than
    ``min_length`` and tokens with an edge hyphen, each replaced by its lemma
    when the lexicon has one; rejoined in order. Every document is kept."""
    tok = docs.select(*keys, F.posexplode(F.split(F.col(text), " ")).alias("pos", "token"))
    tok = tok.filter((F.char_length("token") >= min_length)
                     & ~F.col("token").startswith("-") & ~F.col("token").endswith("-"))
    tok = tok.join(small_side(stops), on="token", how="left_anti")
    tok = tok.join(small_side(lexicon), on="token", how="left").select(
        *keys, "pos", F.coalesce("lemma", "token").alias("token"))
    # sort_array compares by the elements' own order; array_sort would call a comparison function for each pair.
    joined = tok.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("_t"))
    out = docs.select(*keys).join(joined, on=keys, how="left")
    words = F.coalesce(F.transform("_t", lambda x: x["token"]), F.array().cast("array<string>"))
    return out.select(*keys, F.array_join(words, " ").alias("tokens"), F.size(words).cast("long").alias("n_tokens"))


def term_counts(docs: DataFrame, keys: list[str], tokens: str) -> DataFrame:
    """Per document and term (word runs of two or more characters and their
    adjacent pairs): occurrences ``tf``."""
    # The runs are computed once per document, then paired by position.
    runs = docs.select(*keys, word_runs(F.col(tokens)).alias("_runs"))
    terms = runs.select(*keys, F.explode(with_bigrams(F.col("_runs"))).alias("term"))
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_vocabulary(counts: DataFrame, n_docs, min_df: int = 5, max_df: float = 0.8,
                   max_features: int = 3000) -> DataFrame:
    """Terms in at least ``min_df`` and at most ``max_df`` x N documents, the
    ``max_features`` with the greatest total count (ties by term), with rank
    and smoothed idf = ln((1 + N) / (1 + df)) + 1. ``n_docs`` may be a column
    expression (a scalar subquery)."""
    n = n_docs if isinstance(n_docs, F.Column) else F.lit(n_docs)
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    kept = stats.filter((F.col("df") >= min_df) & (F.col("df") <= n * max_df))
    top = kept.orderBy(F.col("total").desc(), F.col("term")).limit(max_features)
    w = Window.orderBy(F.col("total").desc(), F.col("term"))
    return top.select("term", "df", "total", F.row_number().over(w).cast("int").alias("rank"),
                      (F.log((1 + n) / (1 + F.col("df"))) + 1).alias("idf"))


def tfidf(counts: DataFrame, docs: DataFrame, keys: list[str], vocabulary: DataFrame) -> DataFrame:
    """Sublinear TF-IDF, L2-normalised per document, one row per document and
    vocabulary term present. A document without any vocabulary term gives one
    row with a null term and weight 0."""
    raw = counts.join(small_side(vocabulary.select("term", "idf")), on="term").withColumn(
        "_raw", (1 + F.log("tf")) * F.col("idf"))
    norm = raw.groupBy(*keys).agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    weighted = raw.join(norm, on=keys).select(*keys, "term", "tf", (F.col("_raw") / F.col("_norm")).alias("weight"))
    empty = docs.select(*keys).join(norm.select(*keys), on=keys, how="left_anti").select(
        *keys, F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("tf"),
        F.lit(0.0).alias("weight"))
    return weighted.unionByName(empty)


# Singular values below this share of the largest count as zero (the Gram
# matrix holds squared values, so about half the float digits remain).
RANK_TOLERANCE = 1e-7
# Eigenpairs are exact when what they miss is below this share of the greatest eigenvalue.
EIGEN_TOLERANCE = 1e-14


#: Rows whose products one task adds up. Its sums are as large as some thousand rows, so fewer are not worth a task.
GRAM_TASK_ROWS = 4000


def _gram_matrix(entries: DataFrame, row: str, column: str, n_columns: int, n_rows: int) -> np.ndarray:
    """X'X of the sparse matrix X with ``weight`` at (``row``, ``column``); columns count from 0.

    Tasks add up the products of their rows, and others the sums of these tasks.
    The driver reads the upper half of the result, a few lines at a time."""
    def products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_columns, n_columns))
        for part in parts:
            for first in range(0, len(part), 500):
                some = part["e"].iloc[first:first + 500]
                dense = np.zeros((len(some), n_columns))
                for line, cells in zip(dense, some):
                    line[[c[column] for c in cells]] = [c["weight"] for c in cells]
                total += dense.T @ dense
        for first in range(0, n_columns, 100):
            lines = range(first, min(first + 100, n_columns))
            yield pd.DataFrame({"line": lines, "sums": [total[i, i:].tobytes() for i in lines]})

    @F.pandas_udf("binary")
    def added(sums: pd.Series) -> bytes:
        return sum(map(np.frombuffer, sums)).tobytes()

    rows = entries.groupBy(row).agg(F.collect_list(F.struct(column, "weight")).alias("e"))
    shares = rows.select("e").repartition(-(-n_rows // GRAM_TASK_ROWS)).mapInPandas(products, "line int, sums binary")
    gram = np.zeros((n_columns, n_columns))
    for r in cut_lineage(shares.groupBy("line").agg(added("sums").alias("sums"))).toLocalIterator():
        gram[r["line"], r["line"]:] = gram[r["line"]:, r["line"]] = np.frombuffer(r["sums"])
    return gram


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a symmetric matrix without negative ones, in
    falling order, and their vectors as columns.

    A full decomposition takes several times the memory of the matrix. A large one is
    therefore solved on the span of a few directions and their repeated images (block
    Lanczos), which grows until the pairs are exact to rounding."""
    n = len(matrix)
    basis, block = np.zeros((n, 0)), np.random.default_rng(0).standard_normal((n, k))
    images, check_at = np.zeros((0, 0)), 8 * k
    while n > check_at:
        while basis.shape[1] < check_at:
            for _ in range(2):  # once leaves rounding errors along the basis
                block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
            basis, block = np.hstack([basis, block]), matrix @ block
            size = basis.shape[1]
            wider = np.zeros((size, size))
            wider[:size - k, :size - k] = images
            wider[:, size - k:] = basis.T @ block
            wider[size - k:] = wider[:, size - k:].T
            images = wider
        values, vectors = np.linalg.eigh(images)
        values, vectors = values[:-k - 1:-1], basis @ vectors[:, :-k - 1:-1]
        if np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= EIGEN_TOLERANCE * values[0]:
            return values, vectors
        check_at += check_at // 2
    values, vectors = np.linalg.eigh(matrix)
    return values[:-k - 1:-1], vectors[:, :-k - 1:-1]


def fit_svd(weights: DataFrame, vocabulary: DataFrame, keys: list[str], k: int = 30) -> DataFrame:
    """Uncentred truncated SVD of the document x term matrix: one row per
    component (1..k, fewer when the rank is lower) and vocabulary term with
    the loading and the component's singular value. Each component's largest
    absolute loading is made positive (ties to the smallest term)."""
    spark = weights.sparkSession
    schema = "component int, term string, loading double, singular_value double"
    terms = [r["term"] for r in vocabulary.select("term").orderBy("term").collect()]
    index = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, idx int")
    n_terms = len(terms)
    # Documents are known by a struct of their keys: structs with equal nulls are equal in joins.
    entries = cut_lineage(weights.filter(F.col("term").isNotNull()).join(small_side(index), on="term").select(
        F.struct(*keys).alias("doc"), "idx", "weight"))
    docs = entries.select("doc").distinct()
    n_docs = docs.count()
    if not n_docs:
        return spark.createDataFrame([], schema)
    # The Gram matrix is made for the shorter side, documents or terms, so the
    # vocabulary bounds its size, whatever the number of documents: one
    # aggregation pass, then a local symmetric eigendecomposition.
    by_document = n_docs < n_terms
    if by_document:
        docs = docs.select("doc", (F.row_number().over(Window.orderBy("doc")) - 1).alias("doc_idx"))
        entries = cut_lineage(entries.join(small_side(docs), on="doc").select("doc_idx", "idx", "weight"))
        gram = _gram_matrix(entries, "idx", "doc_idx", n_docs, n_terms)
    else:
        gram = _gram_matrix(entries, "doc", "idx", n_terms, n_docs)
    eigvals, eigvecs = leading_eigenpairs(gram, k)
    sing = np.sqrt(np.clip(eigvals, 0.0, None))
    rank = int(np.sum(sing > RANK_TOLERANCE * (sing[0] if len(sing) else 0.0)))
    k_eff = min(k, rank)
    s = sing[:k_eff]
    v = eigvecs[:, :k_eff]
    if by_document:
        # These are left singular vectors U; the terms' loadings are X'U / s.
        left = spark.createDataFrame([(i, u) for i, u in enumerate((v / s).tolist())], "doc_idx int, u array<double>")
        sums = [F.sum(F.col("weight") * F.get("u", F.lit(c))).alias(f"v{c}") for c in range(k_eff)]
        v = np.zeros((n_terms, k_eff))
        for r in entries.join(small_side(left), on="doc_idx").groupBy("idx").agg(F.array(*sums).alias("v")).collect():
            v[r["idx"]] = r["v"]
    out = []
    for c in range(len(s)):
        col = v[:, c]
        top = int(np.argmax(np.abs(col)))  # first index of the greatest magnitude = smallest term
        if col[top] < 0:
            col = -col
        out.extend((c + 1, terms[i], float(col[i]), float(s[c])) for i in range(n_terms))
    return spark.createDataFrame(out, schema)


def project(weights: DataFrame, docs: DataFrame, keys: list[str], loadings: DataFrame) -> DataFrame:
    """Topic vector of each document: sum over its terms of weight x loading,
    as an array ordered by component; documents without terms get zeros."""
    k = F.lit(loadings.agg(F.max("component")).first()[0] or 0)
    contrib = (weights.filter(F.col("term").isNotNull())
               .join(small_side(loadings.select("component", "term", "loading")), on="term")
               .groupBy(*keys, "component").agg(F.sum(F.col("weight") * F.col("loading")).alias("v")))
    per_doc = contrib.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("component", "v"))).alias("_m"))
    comps = F.sequence(F.lit(1), k)
    vec = F.transform(comps, lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    return docs.select(*keys).join(per_doc, on=keys, how="left").select(
        *keys, F.when(F.col("_m").isNull(), F.transform(comps, lambda i: F.lit(0.0))).otherwise(vec).alias("svd"))

