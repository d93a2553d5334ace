"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. Each component of its
fingerprint picks one word with a chance in proportion to its weight, from random
values that depend only on the word and the component. Two texts pick alike in a
component with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger ones.

For weight w a word draws r and c from a Gamma(2, 1) distribution and b evenly
from 0 to 1. With t = floor(ln w / r + b), the word of least ln c - r (t - b + 1)
is picked. That value is the same for equal word and t only, so it stands for the pick.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

COMPONENTS = 32
#: Levels of the tables from which gamma values are drawn; b is drawn from 2^32 levels and tells picks apart.
LEVELS = 1024


def gamma_levels(levels: int = LEVELS) -> list[float]:
    """Evenly spaced quantiles of Gamma(2, 1), whose distribution function is 1 - (1 + x) e^-x."""
    found, x = [], 0.0
    for i in range(levels):
        share = (i + 0.5) / levels
        x = max(x, 1e-3)
        for _ in range(60):
            step = (1 - (1 + x) * math.exp(-x) - share) / (x * math.exp(-x))
            x = max(x / 2, x - step)
            if abs(step) < 1e-12:
                break
        found.append(x)
    return found


def fingerprint_texts(rows: DataFrame, keys: list[str], texts: list[str], components: int = COMPONENTS) -> DataFrame:
    """``keys`` and, for each text column, its fingerprint: an array of
    ``components`` picks, in a column named after it with ``_print`` added.

    Rows keep apart when ``keys`` tell them apart; rows already partitioned by
    one of the keys don't move. Words end at white space. Texts without words,
    null ones too, have a fingerprint of nulls.
    """
    each = F.array(*[F.struct(F.lit(i).alias("side"), F.col(t).alias("text")) for i, t in enumerate(texts)])
    words = (rows.select(*keys, F.explode(each).alias("t"))
             .select(*keys, "t.side", F.explode_outer(F.split("t.text", r"\s+")).alias("word")))
    counts = words.groupBy(*keys, F.xxhash64("word").alias("word")).agg(
        *[F.sum(F.when((F.col("side") == i) & (F.col("word") != ""), 1)).alias(f"n{i}") for i in range(len(texts))])
    drawn = counts.select(*keys, *[F.ln(f"n{i}").alias(f"w{i}") for i in range(len(texts))],
                          *[F.xxhash64("word", F.lit(j)).alias(f"h{j}") for j in range(components)])
    gamma = gamma_levels()
    # Read through subqueries, the tables stand in the plan once and not in each of its many expressions.
    tables = rows.sparkSession.createDataFrame([(gamma, [math.log(x) for x in gamma])], "r array<double>, c array<double>")
    spread, logs = tables.select("r").scalar(), tables.select("c").scalar()
    picks = []
    for i in range(len(texts)):
        for j in range(components):
            level = lambda table, shift: F.get(table, F.shiftrightunsigned(f"h{j}", shift).bitwiseAND(LEVELS - 1).cast("int"))
            r, b = level(spread, 0), F.shiftrightunsigned(f"h{j}", 32) / float(1 << 32)
            t = F.floor(F.col(f"w{i}") / r + b)
            picks.append(F.min(level(logs, 12) - r * (t - b + 1)).alias(f"p{i}_{j}"))
    picked = drawn.groupBy(*keys).agg(*picks)
    return picked.select(*keys, *[F.array(*[f"p{i}_{j}" for j in range(components)]).alias(f"{t}_print") for i, t in enumerate(texts)])


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of components in which two fingerprints pick alike; 1 for two texts without words."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda x: x)
    return F.size(same) / F.size(a)


def following_documents(documents: DataFrame) -> DataFrame:
    """(key, next_key, half, next_hash) for each key of a table with ``key`` and
    ``text``: the next lower key, or the highest after the lowest; half the length
    of the key's longest text; and the lowest hash of the next key's texts.

    Keys are ordered in ranges, one a task; only the ends of the ranges meet in one place.
    """
    keys = documents.groupBy("key").agg(F.max(F.floor(F.length("text") / 2)).alias("half"), F.min(F.xxhash64("text")).alias("hash"))
    placed = cut_lineage(keys.repartitionByRange("key").withColumn("range", F.spark_partition_id()))
    ends = placed.groupBy("range").agg(F.max(F.struct("key", "hash")).alias("last"))
    before = ends.select("range", F.lag("last").over(Window.orderBy("range")).alias("before"))
    highest = placed.agg(F.max(F.struct("key", "hash")).alias("top"))
    lower = F.coalesce(F.lag(F.struct("key", "hash")).over(Window.partitionBy("range").orderBy("key")), "before", highest.scalar())
    return (placed.join(before, "range").withColumn("next", lower)
            .select("key", F.col("next.key").alias("next_key"), "half", F.col("next.hash").alias("next_hash")))


def edited_documents(documents: DataFrame) -> DataFrame:
    """``key``, ``text``, ``next_key`` and ``edited``: the text with its last half
    replaced by as many characters from the start of the next document, or all it has.
    Rows that share a key follow the same document; one text stands for a repeated next key."""
    order = following_documents(documents).select(F.col("key").alias("target"), F.col("next_key").alias("key"), "half", "next_hash")
    # The hash is compared after the join, not as a part of its key, so that both joins share one shuffle of the texts.
    head = F.when(F.xxhash64("text") == F.col("next_hash"), F.left("text", F.col("half").cast("int")))
    heads = (documents.join(order, "key").select("target", F.col("key").alias("next_key"), head.alias("head"))
             .groupBy(F.col("target").alias("key"))
             .agg(F.first("next_key").alias("next_key"), F.first("head", ignorenulls=True).alias("head")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("head", half))
    return documents.join(heads, "key").select("key", "text", "next_key", edited.alias("edited"))


def fingerprinted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and how alike it is to that of an edited copy
    and that of the next document, by descending doc_id. Documents without an id come last."""
    lowest = -(1 << 63)  # stands for a missing id
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        F.coalesce("doc_id", F.lit(lowest)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = edited_documents(documents).withColumns({
        "row": F.monotonically_increasing_id(), "n_chars": F.length("text").cast("long"), "sha": F.unhex(F.sha2("edited", 256))})
    prints = cut_lineage(fingerprint_texts(rows, ["key", "row", "next_key", "n_chars", "sha"], ["text", "edited"]))
    following = prints.groupBy(F.col("key").alias("next_key")).agg(F.min("text_print").alias("next_print"))
    return prints.join(following, "next_key").select(
        F.nullif("key", F.lit(lowest)).alias("doc_id"), "n_chars", F.lower(F.hex("sha")).alias("edited_sha256"),
        print_digits("text_print").alias("fingerprint"), print_digits("edited_print").alias("edited_fingerprint"),
        likeness("text_print", "edited_print").alias("near_edited"), likeness("text_print", "next_print").alias("near_next"))


def print_digits(picks: Column | str) -> Column:
    """A fingerprint as text, eight hexadecimal digits for each component."""
    return F.array_join(F.transform(picks, lambda p: F.lpad(F.hex(F.hash(p).cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")
