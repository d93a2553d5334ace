"""Keyed Parquet tables: insert-ignore (first row wins) and upsert (latest wins).

Both operations are idempotent: writing the same rows again changes nothing.
Upsert rewrites only the partitions that incoming rows touch; the merged
partitions are staged in a sibling folder first, because Spark cannot
overwrite files it is reading in the same job. This assumes one writer per
table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolves the file listing now
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (give a total order for determinism)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def insert_ignore(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str],
                  order: list[Column] | None = None, partition_by: list[str] | None = None) -> int:
    """Append rows whose key is not stored yet; the first row per key wins.

    ``order`` picks the winner among incoming rows that share a key. Returns
    the number of rows appended.
    """
    if order:
        incoming = first_per_key(incoming, keys, order)
    else:
        incoming = incoming.dropDuplicates(keys)
    existing = read_stored(spark, path, incoming.schema)
    if existing is not None:
        incoming = incoming.join(existing.select(*keys), on=keys, how="left_anti")
    new_rows = incoming.persist()
    try:
        added = new_rows.count()
        if added or existing is None:
            writer = new_rows.write.mode("append")
            if partition_by and added:  # without rows, partitions would leave no file that tells the columns
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
    finally:
        new_rows.unpersist()
    return added


def upsert(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str],
           order: list[Column], partition_by: list[str]) -> None:
    """Merge ``incoming`` into the table at ``path``: per key the greatest row by
    ``order`` wins, whether stored or incoming, so older or repeated input
    changes nothing. Only partitions holding incoming keys are rewritten."""
    existing = read_stored(spark, path, incoming.schema)
    if existing is None:
        merged = first_per_key(incoming, keys, [c.desc() for c in order])
        merged.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return
    touched = incoming.select(*partition_by).distinct()
    stored_part = existing.join(touched, on=partition_by, how="left_semi")
    merged = first_per_key(stored_part.unionByName(incoming), keys, [c.desc() for c in order])
    staging = f"{path.rstrip('/')}.staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    (spark.read.schema(incoming.schema).parquet(staging).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    _delete_own_folder(spark, staging)


def _delete_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder this module created in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def replace_keys(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str],
                 partition_by: list[str]) -> None:
    """Write ``incoming`` over the table at ``path``: its keys replace stored
    rows with the same key, other stored rows stay. Only partitions holding
    incoming keys are rewritten (staged first, as in ``upsert``)."""
    existing = read_stored(spark, path, incoming.schema)
    if existing is None:
        incoming.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return
    touched = incoming.select(*partition_by).distinct()
    kept = (existing.join(touched, on=partition_by, how="left_semi")
            .join(incoming.select(*keys), on=keys, how="left_anti"))
    merged = kept.unionByName(incoming)
    staging = f"{path.rstrip('/')}.staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    (spark.read.schema(incoming.schema).parquet(staging).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    _delete_own_folder(spark, staging)
