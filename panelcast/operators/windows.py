"""Window operators over ordered partitions: forward and backward fill and
linear interpolation by row position. Partitions are one entity's calendar (a
day of hours, or an entity's hours), so their length is bounded by the period;
every frame is a running one, so the work per row stays constant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, columns: list[str], by: list, order: str) -> DataFrame:
    """Replace nulls by the latest earlier non-null value in the same group;
    leading nulls stay null."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def backward_fill(df: DataFrame, columns: list[str], by: list, order: str) -> DataFrame:
    """Replace nulls by the earliest later non-null value in the same group;
    trailing nulls stay null. A running frame over the reversed order, so
    each row costs constant work (a frame reaching to the partition's end
    would be recomputed for every row)."""
    w = Window.partitionBy(*by).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def interpolate_by_position(df: DataFrame, columns: list[str], by: list, order: str) -> DataFrame:
    """Fill nulls linearly by row position (0, 1, 2, ... in ``order``) between
    the nearest non-null rows before and after; edge nulls take the nearest
    value; a group without values stays null. Non-null values are unchanged."""
    numbered = df.withColumn("_pos", F.row_number().over(Window.partitionBy(*by).orderBy(order)))
    # Both directions are running frames ordered by the assigned position:
    # constant work per row, and ties in ``order`` resolved the same way.
    back = Window.partitionBy(*by).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(*by).orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(c))
            continue
        v = F.col(c)
        prev_v = F.last(v, ignorenulls=True).over(back)
        prev_p = F.last(F.when(v.isNotNull(), F.col("_pos")), ignorenulls=True).over(back)
        next_v = F.last(v, ignorenulls=True).over(ahead)
        next_p = F.last(F.when(v.isNotNull(), F.col("_pos")), ignorenulls=True).over(ahead)
        between = prev_v + (next_v - prev_v) * (F.col("_pos") - prev_p) / (next_p - prev_p)
        filled: Column = (F.when(v.isNotNull(), v)
                          .when(prev_v.isNotNull() & next_v.isNotNull(), between)
                          .otherwise(F.coalesce(prev_v, next_v)))
        out.append(filled.alias(c))
    return numbered.select(*out)
