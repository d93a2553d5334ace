"""Relational helpers: null-safe key joins, filters, slices and set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (grouping keys such as an
    "all groups" row carry nulls). Spark plans ``<=>`` as an ordinary hash or
    sort-merge key, so this costs no more than a plain join."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def not_equal_keep_null(col: Column, value) -> Column:
    """``col != value`` that keeps rows where ``col`` is null."""
    return ~col.eqNullSafe(F.lit(value))


def replicate_entity(df: DataFrame, key: str, pairs: DataFrame) -> DataFrame:
    """``df`` plus a copy of every row whose ``key`` is a pair's ``source``,
    carrying the pair's ``alias`` as its key, so both keys hold the same rows.
    ``pairs`` is a small dimension (one row per alias); the copies are made
    where the rows lie, without gathering an entity's rows in one task."""
    p = pairs.select(F.col("source").alias("_source"), F.col("alias").alias("_alias"))
    kind = df.schema[key].dataType
    copies = df.join(p, df[key] == F.col("_source")).withColumn(key, F.col("_alias").cast(kind))
    return df.unionByName(copies.select(*df.columns))
