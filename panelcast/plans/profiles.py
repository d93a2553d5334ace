"""Exploratory profiles of the alarm intervals and panels: summaries,
frequencies, duration statistics, activity rates, calendars and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import MICROS_PER_MINUTE, micros_between
from panelcast.operators.aggregates import describe_numeric, equal_width_histogram
from panelcast.plans.alarms import ALARM_STATES_CTE, INTERVAL_COLUMNS, alarm_intervals
from panelcast.plans.panels import (
    HOURLY_ACTIVITY_PANEL_SQL, INTERVAL_HISTORY_PANEL_SQL, hourly_activity_panel, interval_history_panel,
)
from panelcast.sources.tables import read_table


def _duration_minutes() -> F.Column:
    return micros_between(F.col("start_ts"), F.col("end_ts")).cast("double") / MICROS_PER_MINUTE


def alarm_table_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: intervals, distinct locations and oblasts, time span, total
    alarm hours (overlaps counted twice) and zero-length intervals."""
    iv = alarm_intervals(spark, source_dir)
    return iv.agg(
        F.count(F.lit(1)).alias("intervals"),
        F.countDistinct("location_uid").alias("locations"),
        F.countDistinct("oblast_id").alias("oblasts"),
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
        (F.sum(micros_between(F.col("start_ts"), F.col("end_ts"))).cast("double") / 3_600_000_000)
        .alias("total_hours"),
        F.count_if(F.col("start_ts") == F.col("end_ts")).alias("zero_length"),
    )


def alarm_counts_by_oblast_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interval counts by (oblast, alert type) and by (local start hour,
    weekday with Monday 0), each with its share of all intervals."""
    iv = alarm_intervals(spark, source_dir).select(
        "oblast_id", "alert_type", F.hour("start_ts").alias("start_hour"),
        F.weekday("start_ts").alias("weekday"))
    counted = iv.groupingSets(
        [["oblast_id", "alert_type"], ["start_hour", "weekday"]],
        "oblast_id", "alert_type", "start_hour", "weekday",
    ).agg(F.count(F.lit(1)).alias("alarms"), F.grouping_id().alias("_gid"))
    total = iv.select(F.count(F.lit(1))).scalar()
    return counted.select(
        F.when(F.col("_gid") == 3, "oblast_type").otherwise("hour_weekday").alias("grouping"),
        "oblast_id", "alert_type", F.col("start_hour").cast("int"), F.col("weekday").cast("int"),
        "alarms", (F.col("alarms") / total).alias("share"))


def alarm_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration in minutes per oblast and overall (oblast_id null): count,
    mean, sample deviation, min, exact quartiles, max."""
    iv = alarm_intervals(spark, source_dir)
    # Each interval counts once for its oblast and once for the overall row.
    groups = F.array(F.struct(F.col("oblast_id").alias("oblast_id"), F.lit(False).alias("overall")),
                     F.struct(F.lit(None).cast("int").alias("oblast_id"), F.lit(True).alias("overall")))
    both = iv.select(F.inline(groups), _duration_minutes().alias("duration"))
    return describe_numeric(both, "duration", ["oblast_id", "overall"]).drop("overall")


def duration_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per location: exact count and approximate quartiles and 95th percentile
    of alarm duration (rank error at most n / accuracy). Sketches merge
    partially per task, so a hot location is never sorted in one task."""
    iv = alarm_intervals(spark, source_dir).select("location_uid", _duration_minutes().alias("d"))
    q = F.percentile_approx("d", [0.25, 0.5, 0.75, 0.95], accuracy)
    return iv.groupBy("location_uid").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "location_uid", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q95"])])


def active_rate_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of active hours per location and mean alarm minutes in active hours."""
    panel = hourly_activity_panel(spark, source_dir)
    active = F.col("is_alarm_active") == 1
    return panel.groupBy("location_uid").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(active).alias("active_hours"),
        (F.count_if(active) / F.count(F.lit(1))).alias("active_rate"),
        F.avg(F.when(active, F.col("alarm_minutes_in_hour"))).alias("mean_minutes_when_active"))


def weekly_alarm_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starts and mean duration per local day and per Monday-Sunday week
    (labelled by its Sunday), over every period from the first to the last
    start date, empty periods with 0 starts."""
    iv = alarm_intervals(spark, source_dir).select(
        F.to_date("start_ts").alias("date"), _duration_minutes().alias("minutes"))
    first, last = iv.select(F.min("date")).scalar(), iv.select(F.max("date")).scalar()
    week_end = F.next_day(F.date_sub(F.col("date"), 1), "SUN")
    calendar = spark.range(1).select(F.explode(F.sequence(first, last)).alias("date"))
    days = calendar.join(iv.groupBy("date").agg(F.count(F.lit(1)).alias("starts"),
                                                F.avg("minutes").alias("mean_minutes")),
                         on="date", how="left")
    weeks_cal = calendar.select(week_end.alias("period")).distinct()
    weeks = weeks_cal.join(iv.groupBy(week_end.alias("period")).agg(
        F.count(F.lit(1)).alias("starts"), F.avg("minutes").alias("mean_minutes")), on="period", how="left")
    out_days = days.select(F.lit("day").alias("freq"), F.col("date").alias("period"),
                           F.coalesce("starts", F.lit(0)).alias("starts"), "mean_minutes")
    out_weeks = weeks.select(F.lit("week").alias("freq"), "period",
                             F.coalesce("starts", F.lit(0)).alias("starts"), "mean_minutes")
    return out_days.unionByName(out_weeks)


def weekday_hour_alarm_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """7 x 24 rows: interval starts by local weekday and hour (0 when none) and
    the mean panel activity at that weekday and hour."""
    iv = alarm_intervals(spark, source_dir)
    starts = iv.groupBy(F.weekday("start_ts").alias("weekday"), F.hour("start_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("starts"))
    panel = interval_history_panel(spark, source_dir)
    rate = panel.groupBy(F.weekday("hour_start").alias("weekday"), F.hour("hour_start").alias("hour")).agg(
        F.avg("is_alarm_active").alias("active_rate"))
    frame = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"),
                                       (F.col("id") % 24).cast("int").alias("hour"))
    return (frame.join(starts, on=["weekday", "hour"], how="left")
            .join(rate, on=["weekday", "hour"], how="left")
            .select("weekday", "hour", F.coalesce("starts", F.lit(0)).alias("starts"), "active_rate"))


# Quiet-time bins: left-closed on minutes since the last alarm ended.
QUIET_BIN_EDGES = [-1.0, 60.0, 360.0, 1440.0, 4320.0, float("inf")]
QUIET_BIN_LABELS = ["<1h", "1-6h", "6-24h", "1-3d", ">3d"]


def active_rate_by_quiet_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean hourly activity per bin of minutes since the last alarm ended;
    exactly five rows, empty bins with null rate."""
    panel = hourly_activity_panel(spark, source_dir).filter(
        F.col("time_since_last_alarm_end_minutes").isNotNull())
    t = F.col("time_since_last_alarm_end_minutes")
    idx = None
    for i in range(len(QUIET_BIN_LABELS)):
        cond = (t >= QUIET_BIN_EDGES[i]) & (t < QUIET_BIN_EDGES[i + 1])
        idx = F.when(cond, i) if idx is None else idx.when(cond, i)
    stats = panel.groupBy(idx.alias("bin_index")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("is_alarm_active").alias("active_rate"))
    bins = spark.createDataFrame(list(enumerate(QUIET_BIN_LABELS)), "bin_index int, label string")
    return bins.join(stats, on="bin_index", how="left").select(
        "bin_index", "label", F.coalesce("rows", F.lit(0)).alias("rows"), "active_rate")


def alarm_duration_histogram(spark: SparkSession, source_dir: str, bins: int = 50) -> DataFrame:
    """Histogram of ln(1 + duration minutes) in equal-width bins."""
    iv = alarm_intervals(spark, source_dir)
    return equal_width_histogram(iv, F.log1p(_duration_minutes()), bins)


def oblast_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every oblast of the region list with its alarm count, mean duration,
    panel activity rate and number of locations; oblasts without data keep
    null statistics."""
    oblasts = read_table(spark, source_dir, "oblasts").select("oblast_id", "oblast_name")
    locations = read_table(spark, source_dir, "locations").select("location_uid", "oblast_id")
    iv = alarm_intervals(spark, source_dir)
    alarms = iv.groupBy("oblast_id").agg(F.count(F.lit(1)).alias("alarms"),
                                         F.avg(_duration_minutes()).alias("mean_minutes"))
    panel = interval_history_panel(spark, source_dir).select("location_uid", "is_alarm_active")
    rate = panel.join(locations, on="location_uid").groupBy("oblast_id").agg(
        F.avg("is_alarm_active").alias("active_rate"))
    n_loc = locations.groupBy("oblast_id").agg(F.count(F.lit(1)).alias("locations"))
    return (oblasts.join(alarms, on="oblast_id", how="left")
            .join(rate, on="oblast_id", how="left")
            .join(n_loc, on="oblast_id", how="left")
            .select("oblast_id", "oblast_name", "alarms", "mean_minutes", "active_rate",
                    F.coalesce("locations", F.lit(0)).alias("locations")))


def recent_alarm_window(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Intervals starting at most ``days`` days before the newest start."""
    iv = alarm_intervals(spark, source_dir)
    newest = iv.select(F.max("start_ts")).scalar()
    return iv.filter(F.col("start_ts") >= F.timestamp_add("DAY", F.lit(-days), newest)).select(
        *INTERVAL_COLUMNS)


# Reference SQL (DuckDB) for the profiles above.
_DURATION = "(epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0"

ALARM_TABLE_SUMMARY_SQL = "WITH " + ALARM_STATES_CTE + f"""
SELECT count(*) AS intervals, count(DISTINCT location_uid) AS locations, count(DISTINCT oblast_id) AS oblasts,
       min(start_ts) AS first_start, max(end_ts) AS last_end,
       sum(epoch_us(end_ts) - epoch_us(start_ts)) / 3600000000.0 AS total_hours,
       count(*) FILTER (WHERE start_ts = end_ts) AS zero_length
FROM intervals"""

ALARM_COUNTS_BY_OBLAST_TYPE_SQL = "WITH " + ALARM_STATES_CTE + """
SELECT 'oblast_type' AS grouping, oblast_id, alert_type, NULL::INT AS start_hour, NULL::INT AS weekday,
       count(*) AS alarms, count(*) / (SELECT count(*) FROM intervals) AS share
FROM intervals GROUP BY oblast_id, alert_type
UNION ALL
SELECT 'hour_weekday', NULL, NULL, hour(start_ts), isodow(start_ts) - 1,
       count(*), count(*) / (SELECT count(*) FROM intervals)
FROM intervals GROUP BY hour(start_ts), isodow(start_ts) - 1"""

ALARM_DURATION_STATS_SQL = "WITH " + ALARM_STATES_CTE + f""",
d AS (SELECT oblast_id, {_DURATION} AS x FROM intervals)
SELECT oblast_id, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM d GROUP BY oblast_id
UNION ALL
SELECT NULL, count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5),
       quantile_cont(x, 0.75), max(x)
FROM d"""

ACTIVE_RATE_BY_LOCATION_SQL = "WITH p AS (" + HOURLY_ACTIVITY_PANEL_SQL + """)
SELECT location_uid, count(*) AS hours, count(*) FILTER (WHERE is_alarm_active = 1) AS active_hours,
       count(*) FILTER (WHERE is_alarm_active = 1) / count(*) AS active_rate,
       avg(alarm_minutes_in_hour) FILTER (WHERE is_alarm_active = 1) AS mean_minutes_when_active
FROM p GROUP BY location_uid"""

WEEKLY_ALARM_COUNTS_SQL = "WITH " + ALARM_STATES_CTE + f""",
d AS (SELECT start_ts::DATE AS date, {_DURATION} AS x FROM intervals),
cal AS (SELECT unnest(generate_series((SELECT min(date) FROM d), (SELECT max(date) FROM d), INTERVAL 1 DAY))::DATE AS date),
wk AS (SELECT DISTINCT (date + ((7 - isodow(date)) % 7) * INTERVAL 1 DAY)::DATE AS period FROM cal)
SELECT 'day' AS freq, cal.date AS period, count(d.x) AS starts, avg(d.x) AS mean_minutes
FROM cal LEFT JOIN d ON d.date = cal.date GROUP BY cal.date
UNION ALL
SELECT 'week', wk.period, count(d.x), avg(d.x)
FROM wk LEFT JOIN d ON (d.date + ((7 - isodow(d.date)) % 7) * INTERVAL 1 DAY)::DATE = wk.period
GROUP BY wk.period"""

WEEKDAY_HOUR_ALARM_MATRIX_SQL = "WITH p AS (" + INTERVAL_HISTORY_PANEL_SQL + "), " + ALARM_STATES_CTE + """,
frame AS (SELECT w AS weekday, h AS hour FROM range(7) t(w), range(24) u(h))
SELECT f.weekday::INT AS weekday, f.hour::INT AS hour,
       (SELECT count(*) FROM intervals i WHERE isodow(i.start_ts) - 1 = f.weekday AND hour(i.start_ts) = f.hour) AS starts,
       (SELECT avg(is_alarm_active) FROM p WHERE isodow(p.hour_start) - 1 = f.weekday AND hour(p.hour_start) = f.hour) AS active_rate
FROM frame f"""

ACTIVE_RATE_BY_QUIET_TIME_SQL = "WITH p AS (" + HOURLY_ACTIVITY_PANEL_SQL + """),
bins AS (SELECT * FROM (VALUES (0, '<1h', -1.0, 60.0), (1, '1-6h', 60.0, 360.0), (2, '6-24h', 360.0, 1440.0),
                               (3, '1-3d', 1440.0, 4320.0), (4, '>3d', 4320.0, 'inf'::DOUBLE)) b(bin_index, label, lo, hi))
SELECT b.bin_index::INT AS bin_index, b.label, count(p.is_alarm_active) AS rows, avg(p.is_alarm_active) AS active_rate
FROM bins b LEFT JOIN p ON p.time_since_last_alarm_end_minutes >= b.lo AND p.time_since_last_alarm_end_minutes < b.hi
GROUP BY b.bin_index, b.label"""

ALARM_DURATION_HISTOGRAM_SQL = "WITH " + ALARM_STATES_CTE + f""",
x AS (SELECT ln(1 + {_DURATION}) AS x FROM intervals),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM x),
b AS (SELECT CASE WHEN s.w = 0 THEN 0 ELSE least(floor((x.x - s.lo) / s.w), 49) END::INT AS bin FROM x, s)
SELECT r.i::INT AS bin, CASE WHEN s.w = 0 THEN s.lo ELSE s.lo + r.i * s.w END AS lower,
       CASE WHEN s.w = 0 THEN s.lo ELSE s.lo + (r.i + 1) * s.w END AS upper,
       (SELECT count(*) FROM b WHERE b.bin = r.i) AS count
FROM range(50) r(i), s"""

OBLAST_COVERAGE_SQL = "WITH p AS (" + INTERVAL_HISTORY_PANEL_SQL + "), " + ALARM_STATES_CTE + f"""
SELECT o.oblast_id, o.oblast_name,
       (SELECT CASE WHEN count(*) > 0 THEN count(*) END FROM intervals i WHERE i.oblast_id = o.oblast_id) AS alarms,
       (SELECT avg({_DURATION}) FROM intervals i WHERE i.oblast_id = o.oblast_id) AS mean_minutes,
       (SELECT avg(p.is_alarm_active) FROM p JOIN locations l ON l.location_uid = p.location_uid
         WHERE l.oblast_id = o.oblast_id) AS active_rate,
       (SELECT count(*) FROM locations l WHERE l.oblast_id = o.oblast_id) AS locations
FROM oblasts o"""

RECENT_ALARM_WINDOW_SQL = "WITH " + ALARM_STATES_CTE + """
SELECT * FROM intervals WHERE start_ts >= (SELECT max(start_ts) FROM intervals) - INTERVAL 7 DAY"""
