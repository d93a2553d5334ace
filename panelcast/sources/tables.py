"""Readers of the raw feed tables and of landed feed files, and a
size-checked broadcast for dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from panelcast.sources.schemas import SCHEMAS

def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_landed(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                multi_line: bool = False) -> DataFrame:
    """Landed files of feed ``name`` with its declared schema.

    ``fmt`` is ``parquet`` or ``json``. JSON is one record per line, or, with
    ``multi_line``, whole files holding one record or an array of records
    (API responses saved as they came). Attributes absent from a record read
    as null; records that do not parse keep only ``_corrupt_record`` so they
    can be counted rather than silently dropped."""
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "json":
        raise ValueError(f"unsupported landed format: {fmt}")
    with_corrupt = StructType([*schema.fields, StructField("_corrupt_record", StringType())])
    return (spark.read.schema(with_corrupt)
            .option("multiLine", multi_line)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .json(path))


def small_side(df: DataFrame) -> DataFrame:
    """A dimension side of a join, left to the planner's size check.

    Catalyst broadcasts a side only when its estimated size (file bytes for
    a scan) is under ``spark.sql.autoBroadcastJoinThreshold``, and AQE can
    still switch to a broadcast at runtime from measured sizes. No hint is
    forced, so a dimension that grows past the threshold falls back to a
    shuffled join instead of overloading the driver and executors."""
    return df


def unfolded_side(df: DataFrame) -> DataFrame:
    """A join side with many rows unfolded from few, such as the hours of weather responses.

    Catalyst sizes it by the small files it comes from and would gather all its
    rows in the driver for a broadcast, so the join is told to sort and merge."""
    return df.hint("merge")
