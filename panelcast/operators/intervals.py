"""Interval operators over any entity key: grids, activity labels, overlap
minutes, starts per bucket, point-in-interval probes and as-of "time since the
last end".

Intervals are half-open ``[start_ts, end_ts)`` in local wall-clock time
(``timestamp_ntz``). Range conditions are never evaluated as a join of every
interval with every bucket: each interval is exploded to the few day or hour
buckets it touches, the exact predicate is applied per bucket, and the result
is aggregated on ``(entity, bucket)``. That aggregation is partial per task,
so an entity holding a large share of the intervals is spread over many
buckets rather than landing in one task. Windows run only over the dense
per-entity calendar (one row per day or hour), whose length is fixed by the
period, not by the number of intervals.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.time import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, add_micros, hour_ceil, hour_floor, micros_between, ntz_literal, ntz_micros,
)
from panelcast.sources.tables import unfolded_side

START, END = "start_ts", "end_ts"


def _date_lit(value: str) -> Column:
    return F.lit(value).cast("date")


def day_grid(entities: DataFrame, key: str, first_day: str, last_day: str) -> DataFrame:
    """Every entity x every date in ``[first_day, last_day]`` as ``(key, day)``."""
    return entities.select(
        key, F.explode(F.sequence(_date_lit(first_day), _date_lit(last_day))).alias("day"))


def hour_grid(entities: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Every entity x every wall-clock hour in ``[start, end)``, 24 per calendar
    day (the clock change does not remove or repeat an hour)."""
    hours = F.sequence(ntz_literal(start), F.timestamp_add("HOUR", F.lit(-1), ntz_literal(end)),
                       F.expr("INTERVAL 1 HOUR"))
    return entities.select(key, F.explode(hours).alias("hour_start"))


def _explode_hours(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(key, interval, hour) for every hour bucket in ``[start, end)`` whose
    span an interval may touch: floor(start_ts) to floor(end_ts)."""
    lo, hi = ntz_literal(start), F.timestamp_add("HOUR", F.lit(-1), ntz_literal(end))
    first = F.greatest(hour_floor(F.col(START)), lo)
    last = F.least(hour_floor(F.col(END)), hi)
    return (intervals
            .filter((F.col(END) >= lo) & (F.col(START) < ntz_literal(end)))
            .select(key, START, END,
                    F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")))


def active_hours(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Distinct ``(key, hour_start)`` with some interval ``s < h + 1 hour`` and
    ``e > h``; a zero-length interval inside an hour counts as active."""
    hours = _explode_hours(intervals, key, start, end)
    h = F.col("hour_start")
    hit = (F.col(START) < F.timestamp_add("HOUR", F.lit(1), h)) & (F.col(END) > h)
    return hours.filter(hit).select(key, "hour_start").distinct()


def hourly_overlap(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``(key, hour_start)`` touched: summed overlap microseconds of all
    intervals with the hour (overlaps count twice) and the starts in the hour."""
    hours = _explode_hours(intervals, key, start, end)
    h = F.col("hour_start")
    nxt = F.timestamp_add("HOUR", F.lit(1), h)
    overlap = F.greatest(F.lit(0), micros_between(F.greatest(F.col(START), h), F.least(F.col(END), nxt)))
    started = (F.col(START) >= h) & (F.col(START) < nxt)
    return hours.groupBy(key, "hour_start").agg(
        F.sum(overlap).alias("overlap_us"), F.count_if(started).alias("starts"))


def daily_interval_stats(intervals: DataFrame, key: str, first_day: str, last_day: str) -> DataFrame:
    """Per ``(key, day)`` touched within ``[first_day, last_day]``:

    - ``overlap_us``: summed overlap with ``[d, d + 1 day)``, overlaps counting twice
    - ``starts``: intervals with ``d <= s < d + 1 day``
    - ``active_at_end``: some ``s <= d + 1 day - 1 microsecond < e``
    - ``active_at_midnight``: some ``s <= d < e``
    - ``last_end``: the greatest ``e`` within ``[d, d + 1 day)``
    """
    lo, hi = _date_lit(first_day), _date_lit(last_day)
    s, e = F.col(START), F.col(END)
    first = F.greatest(F.to_date(s), lo)
    last = F.least(F.to_date(e), hi)
    days = (intervals
            .filter((F.to_date(e) >= lo) & (F.to_date(s) <= hi))
            .select(key, START, END, F.explode(F.sequence(first, last)).alias("day")))
    d0 = F.col("day").cast("timestamp_ntz")
    d1 = F.timestamp_add("DAY", F.lit(1), d0)
    just_before = add_micros(d1, -1)
    overlap = F.greatest(F.lit(0), micros_between(F.greatest(s, d0), F.least(e, d1)))
    return days.groupBy(key, "day").agg(
        F.sum(overlap).alias("overlap_us"),
        F.count_if((s >= d0) & (s < d1)).alias("starts"),
        F.bool_or((s <= just_before) & (e > just_before)).alias("active_at_end"),
        F.bool_or((s <= d0) & (e > d0)).alias("active_at_midnight"),
        F.max(F.when((e >= d0) & (e < d1), e)).alias("last_end"),
    )


HISTORY_COLUMNS = [
    "time_since_last_alarm_end_minutes_at_start_of_day",
    "total_alarm_minutes_yesterday",
    "alarms_started_yesterday",
    "alarms_started_trend",
    "was_alarm_active_end_of_yesterday",
    "is_alarm_active_lag_7d",
    "avg_daily_alarm_minutes_last_7_days",
    "is_alarm_active",
]


def daily_history(intervals: DataFrame, entities: DataFrame, key: str,
                  start: str, end: str) -> DataFrame:
    """The seven history features of each day D in ``[start, end)`` per entity
    (D is the day's midnight):

    minutes since the latest end before D (null if none), minutes and starts of
    D - 1, starts(D - 1) - starts(D - 2), active just before D, active at the
    midnight D - 7 days, and the mean daily minutes over D - 7 ... D - 1.
    """
    pad_str = (date.fromisoformat(start[:10]) - timedelta(days=7)).isoformat()
    last_str = (date.fromisoformat(end[:10]) - timedelta(days=1)).isoformat()

    stats = daily_interval_stats(intervals, key, pad_str, last_str)
    # Ends before the padded calendar still count for "time since the last end".
    earlier_end = (intervals.filter(F.to_date(F.col(END)) < F.lit(pad_str).cast("date"))
                   .groupBy(key).agg(F.max(END).alias("earlier_end")))
    days = (day_grid(entities, key, pad_str, last_str)
            .join(unfolded_side(stats), on=[key, "day"], how="left")
            .join(earlier_end, on=key, how="left"))
    w = Window.partitionBy(key).orderBy("day")
    # Minutes are summed as integer microseconds and divided last.
    micros = F.coalesce(F.col("overlap_us"), F.lit(0))
    starts = F.coalesce(F.col("starts"), F.lit(0))
    days = days.select(
        key, "day", "earlier_end", "last_end",
        micros.alias("m_us"), starts.alias("st"),
        F.coalesce(F.col("active_at_end"), F.lit(False)).alias("act_end"),
        F.coalesce(F.col("active_at_midnight"), F.lit(False)).alias("act_mid"),
    )
    latest_end = F.greatest(
        F.max("last_end").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.col("earlier_end"))
    d0 = F.col("day").cast("timestamp_ntz")
    out = days.select(
        key, "day",
        (micros_between(latest_end, d0).cast("double") / MICROS_PER_MINUTE)
        .alias("time_since_last_alarm_end_minutes_at_start_of_day"),
        (F.lag("m_us", 1).over(w).cast("double") / MICROS_PER_MINUTE).alias("total_alarm_minutes_yesterday"),
        F.lag("st", 1).over(w).cast("long").alias("alarms_started_yesterday"),
        (F.lag("st", 1).over(w) - F.lag("st", 2).over(w)).cast("long").alias("alarms_started_trend"),
        F.lag("act_end", 1).over(w).alias("was_alarm_active_end_of_yesterday"),
        F.lag("act_mid", 7).over(w).alias("is_alarm_active_lag_7d"),
        (F.sum("m_us").over(w.rowsBetween(-7, -1)).cast("double") / (7 * MICROS_PER_MINUTE))
        .alias("avg_daily_alarm_minutes_last_7_days"),
    )
    return out.filter(F.col("day") >= _date_lit(start))


def history_as_known(versions: DataFrame, entities: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The seven history features of each day D in ``[start, end)`` from the intervals
    known at its midnight.

    ``versions`` are intervals with the days ``known_from`` to ``known_to`` on which they
    were the latest word; corrected or withdrawn ones end before their successors begin.
    One pass serves all days: a version counts towards the week after each day that it
    touches, as far as it was known then. For the latest end, versions that still hold
    on the last day enter a running maximum, and only replaced ones are repeated for
    each of their days.
    """
    first, last = _date_lit(start), F.date_sub(_date_lit(end), 1)
    s, e, touched, day = F.col(START), F.col(END), F.col("touched"), F.col("day")
    known = versions.where((F.col("known_from") <= last) & (F.col("known_to") >= first))
    touching = known.where((F.to_date(e) >= F.date_sub(first, 7)) & (F.to_date(s) < last)).withColumn(
        "touched", F.explode(F.sequence(F.greatest(F.to_date(s), F.date_sub(first, 7)),
                                        F.least(F.greatest(F.to_date(s), F.to_date(e)), F.date_sub(last, 1)))))
    since, until = F.greatest("known_from", F.date_add(touched, 1), first), F.least("known_to", F.date_add(touched, 7), last)
    weeks = touching.where(since <= until).withColumn("day", F.explode(F.sequence(since, until)))
    d0 = touched.cast("timestamp_ntz")
    d1 = F.timestamp_add("DAY", F.lit(1), d0)
    ago, began = F.date_diff(day, touched), (s >= d0) & (s < d1)
    overlap = F.greatest(F.lit(0), micros_between(F.greatest(s, d0), F.least(e, d1)))
    just_before = add_micros(d1, -1)
    recent = weeks.groupBy(key, "day").agg(
        F.sum(F.when(ago == 1, overlap)).alias("yesterday"), F.sum(overlap).alias("week"),
        F.count_if((ago == 1) & began).alias("st1"), F.count_if((ago == 2) & began).alias("st2"),
        F.bool_or((ago == 1) & (s <= just_before) & (e > just_before)).alias("at_end"),
        F.bool_or((ago == 7) & (s <= d0) & (e > d0)).alias("week_ago"))

    ended = known.withColumn("day", F.greatest("known_from", F.date_add(F.to_date(e), 1), first)).where(day <= F.least("known_to", last))
    lasting = ended.where(F.col("known_to") >= last).groupBy(key, "day").agg(F.max(e).alias("lasting_end"))
    replaced = (ended.where(F.col("known_to") < last).withColumn("day", F.explode(F.sequence(day, F.col("known_to"))))
                .groupBy(key, "day").agg(F.max(e).alias("replaced_end")))
    days = day_grid(entities, key, start[:10], (date.fromisoformat(end[:10]) - timedelta(days=1)).isoformat())
    for part in (recent, lasting, replaced):
        days = days.join(part, [key, "day"], "left")
    running = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    latest_end = F.greatest(F.max("lasting_end").over(running), F.col("replaced_end"))
    minutes = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double")
    values = [
        micros_between(latest_end, day.cast("timestamp_ntz")).cast("double") / MICROS_PER_MINUTE,
        minutes("yesterday") / MICROS_PER_MINUTE, F.coalesce("st1", F.lit(0)), F.coalesce("st1", F.lit(0)) - F.coalesce("st2", F.lit(0)),
        F.coalesce("at_end", F.lit(False)), F.coalesce("week_ago", F.lit(False)), minutes("week") / (7 * MICROS_PER_MINUTE)]
    return days.select(key, "day", *[v.alias(c) for c, v in zip(HISTORY_COLUMNS, values)])


def interval_history(intervals: DataFrame, entities: DataFrame, key: str,
                     start: str, end: str) -> DataFrame:
    """Hourly panel: every entity x local hour in ``[start, end)`` with the day's
    seven history features and the hour's 0/1 activity label."""
    daily = daily_history(intervals, entities, key, start, end)
    hourly = daily.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")
    ).withColumn("hour_start", F.timestamp_add("HOUR", F.col("_h"), F.col("day").cast("timestamp_ntz")))
    active = active_hours(intervals, key, start, end).withColumn("_active", F.lit(1))
    panel = hourly.join(unfolded_side(active), on=[key, "hour_start"], how="left")
    return panel.select(
        key, "hour_start",
        *HISTORY_COLUMNS[:-1],
        F.coalesce(F.col("_active"), F.lit(0)).cast("int").alias("is_alarm_active"),
    )


def hourly_activity(intervals: DataFrame, entities: DataFrame, key: str,
                    start: str, end: str) -> DataFrame:
    """Per entity and hour in ``[start, end)``: minutes of alarm in the hour
    (summed, capped at 60), the active flag (minutes > 0, so a zero-length
    interval never activates), starts in the hour, and the raw minutes since
    the latest end at or before the hour start (an end exactly at h gives 0)."""
    grid = hour_grid(entities, key, start, end)
    usage = hourly_overlap(intervals, key, start, end)
    lo = ntz_literal(start)
    # Ends up to the first hour start apply to every hour; later ones are
    # bucketed at the first hour start at or after them.
    earlier_end = (intervals.filter(F.col(END) <= lo).groupBy(key)
                   .agg(F.max(END).alias("earlier_end")))
    ends = (intervals.filter((F.col(END) > lo) & (F.col(END) < ntz_literal(end)))
            .groupBy(key, hour_ceil(F.col(END)).alias("hour_start"))
            .agg(F.max(END).alias("bucket_end")))
    panel = (grid.join(unfolded_side(usage), on=[key, "hour_start"], how="left")
             .join(unfolded_side(ends), on=[key, "hour_start"], how="left")
             .join(earlier_end, on=key, how="left"))
    w = Window.partitionBy(key).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    latest_end = F.greatest(F.max("bucket_end").over(w), F.col("earlier_end"))
    minutes = F.least(F.lit(60.0), F.coalesce(F.col("overlap_us"), F.lit(0)).cast("double") / MICROS_PER_MINUTE)
    return panel.select(
        key, "hour_start",
        minutes.alias("alarm_minutes_in_hour"),
        F.when(minutes > 0, 1).otherwise(0).cast("int").alias("is_alarm_active"),
        F.coalesce(F.col("starts"), F.lit(0)).cast("long").alias("alarms_started_in_hour"),
        (micros_between(latest_end, F.col("hour_start")).cast("double") / MICROS_PER_MINUTE)
        .alias("raw_minutes_since_end"),
    )


def fill_sentinel(df: DataFrame, column: str, factor: float = 3.0, out: str | None = None) -> DataFrame:
    """Replace nulls of ``column`` by ``factor`` x its greatest non-null value
    over the whole frame (null everywhere when no value exists). The maximum
    is a scalar subquery, so no row is paired with any other."""
    top = df.select(F.max(column)).scalar()
    return df.withColumn(out or column, F.coalesce(F.col(column), top * F.lit(factor)))


# Bucket sizes for probes, from one hour to some 120 years.
BUCKET_MICROS = [16 ** level * MICROS_PER_HOUR for level in range(6)]


def _bucket_starts(first: Column, last: Column, size: Column) -> Column:
    """Starts of the buckets of ``size`` microseconds from the one holding ``first`` to that of ``last``."""
    return F.sequence(first - F.pmod(first, size), last - F.pmod(last, size), size)


def length_buckets(intervals: DataFrame, key: str) -> DataFrame:
    """Each interval in the one or two buckets it touches of the smallest size
    that is no shorter than itself, so that a long interval has few rows."""
    length = micros_between(F.col(START), F.col(END))
    size = F.lit(BUCKET_MICROS[-1])
    for micros in reversed(BUCKET_MICROS[:-1]):
        size = F.when(length <= micros, F.lit(micros)).otherwise(size)
    first = ntz_micros(F.col(START))
    last = F.greatest(first, ntz_micros(F.col(END)) - 1)
    return intervals.select(F.col(key).alias("_k"), F.col(START).alias("_s"), F.col(END).alias("_e"), size.alias("_size"),
                            F.explode(_bucket_starts(first, last, size)).alias("_bucket"))


def probe_overlaps(probes: DataFrame, intervals: DataFrame, key: str, probe_id: list[str],
                   lo: str, hi: str, closed_point: bool = False) -> DataFrame:
    """For each probe row: whether some interval of its entity overlaps the
    probe window ``[lo, hi)`` (``s < hi`` and ``e > lo``), or, with
    ``closed_point``, contains the instant ``lo`` (``s <= lo < e``).

    Intervals lie in buckets of about their own length, and a probe looks into
    its buckets of every size, so the range condition is only evaluated between
    rows sharing a bucket. Probe windows are meant to be short, such as an hour."""
    first = ntz_micros(F.col(lo))
    last = first if closed_point else F.greatest(first, ntz_micros(F.col(hi)) - 1)
    sizes = F.explode(F.array(*[F.lit(size) for size in BUCKET_MICROS]))
    looked = probes.withColumn("_size", sizes).select(
        *probe_id, F.col(key).alias("_k"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), "_size",
        F.explode(_bucket_starts(first, last, F.col("_size"))).alias("_bucket"))
    if closed_point:
        hit = (F.col("_s") <= F.col("_lo")) & (F.col("_e") > F.col("_lo"))
    else:
        hit = (F.col("_s") < F.col("_hi")) & (F.col("_e") > F.col("_lo"))
    joined = looked.join(length_buckets(intervals, key), on=["_k", "_size", "_bucket"])
    hits = joined.filter(hit).select(*probe_id).distinct().withColumn("_hit", F.lit(True))
    return probes.join(hits, on=probe_id, how="left").withColumn(
        "overlaps", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def latest_end_at_or_before(probes: DataFrame, intervals: DataFrame, key: str,
                            probe_id: list[str], at: str) -> DataFrame:
    """Backward as-of join: for each probe, the greatest interval end of its
    entity with ``end <= at`` (null if none), as ``last_end``.

    Ends on the probe's own day are joined on ``(key, day)``; ends of earlier
    days come from a running maximum over one row per entity and day, whose
    length is bounded by the calendar rather than by the number of intervals."""
    ends = intervals.select(F.col(key).alias(key), F.col(END).alias("_e"), F.to_date(END).alias("_d"))
    probe_days = probes.select(key, F.to_date(at).alias("_d")).distinct()
    day_max = ends.groupBy(key, "_d").agg(F.max("_e").alias("_day_max"))
    calendar = (day_max.select(key, "_d", "_day_max")
                .unionByName(probe_days.withColumn("_day_max", F.lit(None).cast("timestamp_ntz")))
                .groupBy(key, "_d").agg(F.max("_day_max").alias("_day_max")))
    w = Window.partitionBy(key).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    before = calendar.select(key, "_d", F.max("_day_max").over(w).alias("_before"))
    same_day = (probes.select(*probe_id, key, F.col(at).alias("_at"), F.to_date(at).alias("_d"))
                .join(ends, on=[key, "_d"])
                .filter(F.col("_e") <= F.col("_at"))
                .groupBy(*probe_id).agg(F.max("_e").alias("_same")))
    out = (probes.withColumn("_d", F.to_date(at))
           .join(before, on=[key, "_d"], how="left")
           .join(same_day, on=probe_id, how="left"))
    return out.withColumn("last_end", F.greatest("_same", "_before")).drop("_d", "_same", "_before")
