"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits; a bit is set when more than half of the
document's word shingles have it set in their hash. Two documents are linked
when their fingerprints differ in at most ``radius`` bits.

Links are found without comparing all pairs. For radius r there are 2^(r+1)-1
bit masks, built so that for any r differing bits at least one mask keeps none
of them: every bit position gets a non-zero vector of r+1 binary digits, and
mask v keeps the positions whose vector has odd overlap with v. Any r vectors
leave some v orthogonal to all of them, so every linked pair shares a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.graphs import connected_components
from panelcast.session import cut_lineage
from panelcast.sources.tables import unfolded_side

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
BITS = 64
BLOCK = 1 << 16


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as an unsigned number; 0 for null or no words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    of fewer than ``width`` words is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space matter
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    joined = memoryview(b" ".join(words))
    last = min(width, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist()))
    set_bits = np.zeros(BITS, np.int64)
    for i in range(0, len(spans), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans[i:i + BLOCK]], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(spans), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed long with the same bits."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, width) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of 64 bits, as signed longs, of which one at least misses any ``radius`` given bits."""
    vectors = 2 ** (radius + 1) - 1
    masks = [sum(1 << bit for bit in range(BITS) if (v & (bit % vectors + 1)).bit_count() % 2)
             for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(node, root) for every fingerprint linked to another one, from a table
    with the distinct values in column ``fingerprint``.

    Inside a bucket, members first link to the bucket's lowest and highest
    fingerprint, in an order that differs between tables. That joins almost
    all of a large group in linear work. What is left are pairs of different
    components; one side of each such pair lies outside the bucket's largest
    component, so only those members are compared with the whole bucket.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bucket"))
                      for i, m in enumerate(covering_masks(radius))])
    keys = fingerprints.select("fingerprint", F.explode(masks).alias("k")).select("k.*", "fingerprint")
    turned = F.expr("(fingerprint << (2 * mask)) | (fingerprint >>> (64 - 2 * mask))")
    back = "({0} >>> (2 * mask)) | ({0} << (64 - 2 * mask))"
    shared = (keys.groupBy("mask", "bucket").agg(F.min(turned).alias("low"), F.max(turned).alias("high"))
              .where("low < high")
              .select("mask", "bucket", F.expr(back.format("low")).alias("low"), F.expr(back.format("high")).alias("high")))
    members = cut_lineage(unfolded_side(keys).join(shared, ["mask", "bucket"]))

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    pivots = members.select(F.col("fingerprint").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    first = cut_lineage(connected_components(pivots.where(near)))

    placed = members.join(first.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "mask", "bucket", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))
    parts = placed.groupBy("mask", "bucket", "root").count()
    mixed = (parts.groupBy("mask", "bucket").agg(F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("n"))
             .where("n > 1").select("mask", "bucket", F.col("main.root").alias("main")))
    open_ = cut_lineage(placed.join(mixed, ["mask", "bucket"]))
    strays = open_.where("root != main").select("mask", "bucket", F.col("fingerprint").alias("a"), F.col("root").alias("root_a"))
    others = open_.select("mask", "bucket", F.col("fingerprint").alias("b"), F.col("root").alias("root_b"))
    bridges = (strays.join(others, ["mask", "bucket"]).where(near & (F.col("root_a") != F.col("root_b")))
               .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    merged = connected_components(bridges).select(F.col("node").alias("root"), F.col("root").alias("top"))
    nodes = first.unionByName(
        merged.join(first, "root", "left_anti").select(F.col("root").alias("node"), "root"))
    return nodes.join(merged, "root", "left").select("node", F.coalesce("top", "root").alias("root"))


def near_duplicate_groups(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Adds ``component`` and ``component_id`` to a table with ``doc_id`` and
    ``fingerprint``: a key of the document's group, and the smallest doc_id
    reachable over links, the document's own included.

    Other columns stay. Repeated rows stay and share their group; a null
    doc_id never names a group unless all ids of the group are null.
    """
    distinct = cut_lineage(documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = cut_lineage(
        distinct.join(link_fingerprints(distinct, radius).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("root", "fingerprint")))
    ids = roots.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = roots.join(ids, "component").select("fingerprint", "component", "component_id")
    return documents.drop("component", "component_id").join(named, "fingerprint")


def drop_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest
    doc_id, with the columns it came with. Of rows that share that id, the one
    with the lowest fingerprint stays, once."""
    marked = cut_lineage(documents.select(
        F.struct("*").alias("row"), "doc_id", fingerprint("text", width).alias("fingerprint"), F.monotonically_increasing_id().alias("place")))
    # Only the places of the rows to keep are worked out, so that texts move once at most.
    kept = (near_duplicate_groups(marked.select("doc_id", "fingerprint", "place"), radius)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("component").agg(F.min(F.struct("fingerprint", "place")).alias("first")).select("first.place"))
    return marked.join(cut_lineage(kept), "place", "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint (16 hexadecimal digits) and the
    smallest doc_id of its group of near duplicates."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    prints = cut_lineage(documents.select("doc_id", fingerprint("text").alias("fingerprint")))
    return near_duplicate_groups(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
