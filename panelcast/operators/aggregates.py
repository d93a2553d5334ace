"""Grouped statistics that stay exact without pulling a whole group into one task.

``exact_percentiles`` first brackets every wanted rank with
``percentile_approx`` (rank error at most n / accuracy, bracket ten times
wider), then counts the values below each bracket and ranks only the distinct
values inside it. A group holding a third of all rows is therefore handled by
partial aggregates plus a few thousand bracket values, never by sorting the
group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.relational import join_keys
from panelcast.session import cut_lineage
from panelcast.sources.tables import small_side

APPROX_ACCURACY = 10_000
BRACKET_MARGIN = 10
BRACKET_RANKS = 4
BRACKET_LADDER = [0.001, 0.003, 0.01, 0.03, 0.1, 0.3]


def _with_group_key(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, by
    return df.withColumn("_all", F.lit(0)), ["_all"]


def exact_percentiles(df: DataFrame, value: str, by: list[str], probs: list[float],
                      names: list[str] | None = None, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per group of ``by`` (all rows when empty): the count of non-null values
    ``n`` and each percentile ``p`` interpolated linearly between the order
    statistics at position ``p x (n - 1)`` counting from 0."""
    names = names or [f"p{int(p * 100)}" for p in probs]
    base, keys = _with_group_key(df, list(by))
    v = F.col(value).cast("double")
    every = base.select(*keys, F.when(~F.isnan(v), v).alias("_v"))
    base = every.filter(F.col("_v").isNotNull())
    # Bracket half-widths in rank fraction; each group takes the narrowest that
    # spans at least BRACKET_RANKS ranks and ten times the sketch's rank error.
    ladder = [w for w in BRACKET_LADDER if w >= BRACKET_MARGIN / accuracy]
    inf = float("inf")
    pcts = []
    for p in probs:
        for w in ladder:
            pcts += [min(1.0, max(0.0, p - w)), min(1.0, max(0.0, p + w))]
    # Groups without values keep a row with n = 0 and null percentiles.
    approx = every.groupBy(*keys).agg(
        F.count("_v").alias("_n"), F.percentile_approx("_v", pcts, accuracy).alias("_a"))
    lo_items, hi_items = [], []
    for i, p in enumerate(probs):
        lo_case, hi_case = None, None
        for j, w in enumerate(ladder):
            wide_enough = F.col("_n") * w >= BRACKET_RANKS
            k = 2 * (i * len(ladder) + j)
            lo_v = F.lit(-inf) if p - w <= 0 else F.col("_a")[k]
            hi_v = F.lit(inf) if p + w >= 1 else F.col("_a")[k + 1]
            lo_case = F.when(wide_enough, lo_v) if lo_case is None else lo_case.when(wide_enough, lo_v)
            hi_case = F.when(wide_enough, hi_v) if hi_case is None else hi_case.when(wide_enough, hi_v)
        lo_items.append(lo_case.otherwise(F.lit(-inf)))
        hi_items.append(hi_case.otherwise(F.lit(inf)))
    lo, hi = F.array(*lo_items), F.array(*hi_items)
    # Stored, the few bounds are sized by their own file. As an aggregate they are sized by the
    # rows they come from, and the planner may broadcast those rows to join them.
    bounds = cut_lineage(approx.select(*keys, "_n", lo.alias("_lo"), hi.alias("_hi")))
    joined = join_keys(base, small_side(bounds), keys)
    below = joined.groupBy(*keys).agg(
        *[F.count_if(F.col("_v") < F.col("_lo")[i]).alias(f"_below{i}") for i in range(len(probs))])
    idx = F.filter(F.sequence(F.lit(0), F.lit(len(probs) - 1)),
                   lambda i: (F.col("_v") >= F.col("_lo")[i]) & (F.col("_v") <= F.col("_hi")[i]))
    bracket = (joined.select(*keys, F.explode(idx).alias("_i"), "_v")
               .groupBy(*keys, "_i", "_v").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    bracket = bracket.withColumn("_cum", F.sum("_c").over(w))
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    ranked = (join_keys(join_keys(bracket, bounds.select(*keys, "_n"), keys), below, keys)
              .withColumn("_below", F.element_at(F.array(*[F.col(f"_below{i}") for i in range(len(probs))]),
                                                 F.col("_i") + 1))
              .withColumn("_pos", F.element_at(prob_arr, F.col("_i") + 1) * (F.col("_n") - 1)))
    r_lo = F.floor("_pos")
    r_hi = F.ceil("_pos")
    at = ranked.groupBy(*keys, "_i", "_pos").agg(
        F.min(F.when(F.col("_below") + F.col("_cum") > r_lo, F.col("_v"))).alias("_qlo"),
        F.min(F.when(F.col("_below") + F.col("_cum") > r_hi, F.col("_v"))).alias("_qhi"))
    frac = F.col("_pos") - F.floor("_pos")
    value_at = (F.col("_qlo") + frac * (F.col("_qhi") - F.col("_qlo")))
    at = at.select(*keys, "_i", F.when(frac == 0, F.col("_qlo")).otherwise(value_at).alias("_q"))
    wide = at.groupBy(*keys).pivot("_i", list(range(len(probs)))).agg(F.first("_q"))
    out = join_keys(bounds.select(*keys, F.col("_n").alias("n")), wide, keys, "left")
    out = out.select(*keys, "n", *[F.col(str(i)).alias(names[i]) for i in range(len(probs))])
    return out if by else out.drop("_all")


def describe_numeric(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Count, mean, sample deviation (null for one value), min, exact
    quartiles and max of ``value`` per group of ``by``."""
    base, keys = _with_group_key(df, list(by))
    v = F.col(value).cast("double")
    moments = base.groupBy(*keys).agg(
        F.mean(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    quart = exact_percentiles(base, value, keys, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    out = join_keys(quart, moments, keys).select(
        *keys, "n", "mean",
        F.when(F.col("n") > 1, F.col("std")).alias("std"), "min", "q1", "median", "q3", "max")
    return out if by else out.drop("_all")


def equal_width_histogram(df: DataFrame, x: Column, bins: int) -> DataFrame:
    """``bins`` equal-width bins between the least and greatest ``x``; the
    greatest value falls into the last bin; all bins are returned, empty ones
    with count 0. When every value is equal, all go into bin 0."""
    vals = df.select(x.cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    lo = vals.select(F.min("_x")).scalar()
    hi = vals.select(F.max("_x")).scalar()
    width = (hi - lo) / bins
    idx = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_x") - lo) / width), F.lit(bins - 1))).cast("int")
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = vals.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    lower = F.when(width == 0, lo).otherwise(lo + F.col("bin") * width)
    upper = F.when(width == 0, lo).otherwise(lo + (F.col("bin") + 1) * width)
    return frame.join(counts, on="bin", how="left").select(
        "bin", lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"))


def pearson_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``columns`` (diagonal
    included) over pairwise-complete rows, from one pass of pairwise moments.
    ``r`` is null when fewer than two rows remain or a side is constant."""
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            aggs += [F.count(xa).alias(f"n_{i}_{j}"), F.covar_pop(xa, xb).alias(f"c_{i}_{j}"),
                     F.var_pop(xa).alias(f"va_{i}_{j}"), F.var_pop(xb).alias(f"vb_{i}_{j}")]
    moments = df.agg(*aggs)
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = (i, j) if i <= j else (j, i)
            n = F.col(f"n_{lo}_{hi}")
            ok = (n >= 2) & (F.col(f"va_{lo}_{hi}") > 0) & (F.col(f"vb_{lo}_{hi}") > 0)
            r = F.lit(1.0) if i == j else F.try_divide(
                F.col(f"c_{lo}_{hi}"), F.sqrt(F.col(f"va_{lo}_{hi}") * F.col(f"vb_{lo}_{hi}")))
            rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), n.alias("n"),
                                 F.when(ok, r).alias("r")))
    return moments.select(F.inline(F.array(*rows)))


def cumulative_below(df: DataFrame, by: list[str], order: str, values: list[str],
                     buckets: int = 256, accuracy: int = 1000) -> DataFrame:
    """For rows holding one distinct ``order`` value per group, add
    ``<value>_below``: the sum of ``value`` over the group's rows with a
    smaller ``order``.

    The group is cut into ``buckets`` ranges of ``order`` from approximate
    quantiles. Running sums are taken within each range, and the totals of
    earlier ranges (a table of groups x buckets) are added, so no window ever
    spans a whole group."""
    base, keys = _with_group_key(df, list(by))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = base.groupBy(*keys).agg(F.percentile_approx(order, probs, accuracy).alias("_bounds"))
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b <= F.col(order)))
    marked = join_keys(base, small_side(bounds), keys).withColumn("_bucket", bucket).drop("_bounds")
    totals = marked.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = join_keys(marked, offsets, keys + ["_bucket"]).select(
        *base.columns, *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(f"{v}_below")
                         for v in values])
    return out if by else out.drop("_all")
