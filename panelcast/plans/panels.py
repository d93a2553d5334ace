"""Hourly panels over the alarm intervals: the flagship interval-history panel
(per location or per oblast), the hourly activity panel, calendar fields, the
panel's validation report and its CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import day_start
from panelcast.operators import intervals as iv
from panelcast.plans.alarms import ALARM_STATES_CTE, alarm_intervals, alarm_intervals_from, interval_versions
from panelcast.session import LOCAL_ZONE, run_folder
from panelcast.sources.tables import read_table

# The forecast period: local hours from PERIOD_START up to, not including, PERIOD_END.
PERIOD_START = "2024-02-01"
PERIOD_END = "2024-05-01"

PANEL_SCHEMA = (
    "location_uid bigint, hour_start timestamp_ntz, "
    "time_since_last_alarm_end_minutes_at_start_of_day double, total_alarm_minutes_yesterday double, "
    "alarms_started_yesterday bigint, alarms_started_trend bigint, "
    "was_alarm_active_end_of_yesterday boolean, is_alarm_active_lag_7d boolean, "
    "avg_daily_alarm_minutes_last_7_days double, is_alarm_active int"
)


def location_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "locations").select("location_uid").distinct()


def interval_history_panel(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                           end: str = PERIOD_END, zone: str = LOCAL_ZONE) -> DataFrame:
    """Flagship panel: every location (quiet ones too) x local hour, with the
    hour's alarm label and the day's seven alarm-history features."""
    return iv.interval_history(alarm_intervals(spark, source_dir, zone),
                               location_entities(spark, source_dir), "location_uid", start, end)


def history_feature_skew(spark: SparkSession, source_dir: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Each history feature of each location and day twice: ``known``, from the records
    issued before the day's midnight, as a forecast made then would see it, and
    ``final``, from all records, as training sees it. Where they differ, a model is
    served other values than it was trained on."""
    records, aliases = read_table(spark, source_dir, "alarm_records"), read_table(spark, source_dir, "oblast_aliases")
    entities = location_entities(spark, source_dir)
    known = iv.history_as_known(interval_versions(records, aliases), entities, "location_uid", start, end)
    final = iv.daily_history(alarm_intervals_from(records, aliases), entities, "location_uid", start, end)

    def values(df: DataFrame, name: str) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias(name)) for c in iv.HISTORY_COLUMNS[:-1]]
        return df.select("location_uid", F.col("day").alias("date"), F.inline(F.array(*pairs)))

    return values(known, "known").join(values(final, "final"), ["location_uid", "date", "feature"])


def oblast_interval_history_panel(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                                  end: str = PERIOD_END, zone: str = LOCAL_ZONE) -> DataFrame:
    """The same panel per oblast: an oblast's intervals are those of all its
    locations, overlaps counting twice."""
    oblasts = read_table(spark, source_dir, "oblasts").select("oblast_id").distinct()
    return iv.interval_history(alarm_intervals(spark, source_dir, zone), oblasts, "oblast_id", start, end)


def hourly_activity_panel(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                          end: str = PERIOD_END, zone: str = LOCAL_ZONE,
                          sentinel_factor: float = 3.0) -> DataFrame:
    """Per location and hour: alarm minutes (capped at 60), active flag, starts
    and minutes since the latest end at or before the hour; "no earlier end"
    becomes ``sentinel_factor`` x the largest observed value."""
    raw = iv.hourly_activity(alarm_intervals(spark, source_dir, zone),
                             location_entities(spark, source_dir), "location_uid", start, end)
    filled = iv.fill_sentinel(raw, "raw_minutes_since_end", sentinel_factor,
                              out="time_since_last_alarm_end_minutes")
    return filled.drop("raw_minutes_since_end")


def calendar_columns(df: DataFrame, ts: str = "hour_start") -> DataFrame:
    """Hour, weekday (Monday 0), month, English day name, day start and hour end
    of a wall-clock timestamp column."""
    t = F.col(ts)
    return df.select(
        "*",
        F.hour(t).alias("hour"),
        F.weekday(t).alias("weekday"),
        F.month(t).alias("month"),
        F.date_format(t, "EEEE").alias("day_name"),
        day_start(t).alias("day_start"),
        F.timestamp_add("HOUR", F.lit(1), t).alias("hour_end"),
    )


def calendar_features(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                      end: str = PERIOD_END) -> DataFrame:
    """Calendar fields for every location x hour of the panel grid."""
    grid = iv.hour_grid(location_entities(spark, source_dir), "location_uid", start, end)
    return calendar_columns(grid)


def validate_interval_panel(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                            end: str = PERIOD_END) -> DataFrame:
    """Count the panel rows breaking each rule; a correct panel has none."""
    panel = interval_history_panel(spark, source_dir, start, end)
    return panel_violations(panel, location_entities(spark, source_dir), start, end)


def panel_violations(panel: DataFrame, entities: DataFrame, start: str, end: str,
                     key: str = "location_uid") -> DataFrame:
    from datetime import date
    hours = (date.fromisoformat(end[:10]) - date.fromisoformat(start[:10])).days * 24
    c = F.col
    dup_keys = (panel.groupBy(key, "hour_start").agg(F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select(F.coalesce(F.sum("n"), F.lit(0))).scalar())
    expected = entities.select(F.count(F.lit(1)) * hours).scalar()
    checks = panel.agg(
        F.count(F.lit(1)).alias("observed"),
        F.count_if(~c("is_alarm_active").isin(0, 1) | c("is_alarm_active").isNull()).alias("label_domain"),
        F.count_if((c("total_alarm_minutes_yesterday") < 0) | (c("avg_daily_alarm_minutes_last_7_days") < 0)
                   | (c("alarms_started_yesterday") < 0)
                   | (c("time_since_last_alarm_end_minutes_at_start_of_day") < 0)).alias("negative_values"),
        F.count_if(c("was_alarm_active_end_of_yesterday") & (c("total_alarm_minutes_yesterday") == 0))
        .alias("active_without_minutes"),
        F.count_if(c("avg_daily_alarm_minutes_last_7_days") * 7 < c("total_alarm_minutes_yesterday"))
        .alias("average_too_small"),
        F.count_if(c("alarms_started_trend") > c("alarms_started_yesterday")).alias("trend_mismatch"),
    )
    checks = checks.select(
        "*", expected.cast("long").alias("expected"), dup_keys.cast("long").alias("duplicate_key"))
    rules = ["duplicate_key", "label_domain", "negative_values", "active_without_minutes",
             "average_too_small", "trend_mismatch"]
    rows = F.array(
        F.struct(F.lit("row_count").alias("rule"),
                 F.abs(c("expected") - c("observed")).cast("long").alias("violations"),
                 c("expected").alias("expected"), c("observed").cast("long").alias("observed")),
        *[F.struct(F.lit(r).alias("rule"), c(r).cast("long").alias("violations"),
                   F.lit(None).cast("long").alias("expected"), F.lit(None).cast("long").alias("observed"))
          for r in rules])
    return checks.select(F.inline(rows))


def export_interval_panel_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Write the panel as headed UTF-8 CSV partitioned by date and return the
    files read back with the panel's explicit schema."""
    out_dir = out_dir or run_folder(spark, "interval-panel-csv")
    panel = interval_history_panel(spark, source_dir, start, end)
    write_panel_csv(panel.withColumn("date", F.to_date("hour_start")), out_dir)
    return read_panel_csv(spark, out_dir)


CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "nullValue": "", "emptyValue": '""',
}


def write_panel_csv(panel: DataFrame, out_dir: str) -> None:
    panel.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("date").csv(out_dir)


def read_panel_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = PANEL_SCHEMA + ", date date"
    return (spark.read.schema(schema).options(**CSV_OPTIONS).csv(out_dir)
            .select(*[f.split()[0] for f in schema.split(", ")]))


# Reference SQL (DuckDB): the panel by direct range predicates per grid row.
PANEL_GRID_CTE = """
grid AS (
    SELECT l.location_uid, h.hour_start
    FROM (SELECT DISTINCT location_uid FROM locations) l,
         (SELECT unnest(generate_series(TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-04-30 23:00:00',
                                        INTERVAL 1 HOUR)) AS hour_start) h
)"""

INTERVAL_HISTORY_PANEL_SQL = "WITH " + ALARM_STATES_CTE + "," + PANEL_GRID_CTE + """,
days AS (SELECT DISTINCT location_uid, date_trunc('day', hour_start)::TIMESTAMP AS d FROM grid),
daily AS (
    SELECT d.location_uid, d.d,
        (SELECT (epoch_us(d.d) - epoch_us(max(i.end_ts))) / 60000000.0 FROM intervals i
          WHERE i.location_uid = d.location_uid AND i.end_ts < d.d) AS tsl,
        (SELECT coalesce(sum(greatest(0, epoch_us(least(i.end_ts, d.d))
                 - epoch_us(greatest(i.start_ts, d.d - INTERVAL 1 DAY)))), 0) FROM intervals i
          WHERE i.location_uid = d.location_uid) / 60000000.0 AS m1,
        (SELECT count(*) FROM intervals i WHERE i.location_uid = d.location_uid
          AND i.start_ts >= d.d - INTERVAL 1 DAY AND i.start_ts < d.d) AS st1,
        (SELECT count(*) FROM intervals i WHERE i.location_uid = d.location_uid
          AND i.start_ts >= d.d - INTERVAL 2 DAY AND i.start_ts < d.d - INTERVAL 1 DAY) AS st2,
        EXISTS (SELECT 1 FROM intervals i WHERE i.location_uid = d.location_uid
          AND i.start_ts <= d.d - INTERVAL 1 MICROSECOND AND i.end_ts > d.d - INTERVAL 1 MICROSECOND) AS act_end,
        EXISTS (SELECT 1 FROM intervals i WHERE i.location_uid = d.location_uid
          AND i.start_ts <= d.d - INTERVAL 7 DAY AND i.end_ts > d.d - INTERVAL 7 DAY) AS lag7,
        (SELECT coalesce(sum(greatest(0, epoch_us(least(i.end_ts, d.d))
                 - epoch_us(greatest(i.start_ts, d.d - INTERVAL 7 DAY)))), 0) FROM intervals i
          WHERE i.location_uid = d.location_uid) / (7 * 60000000.0) AS avg7
    FROM days d
)
SELECT g.location_uid, g.hour_start,
       y.tsl AS time_since_last_alarm_end_minutes_at_start_of_day,
       y.m1 AS total_alarm_minutes_yesterday,
       y.st1 AS alarms_started_yesterday,
       y.st1 - y.st2 AS alarms_started_trend,
       y.act_end AS was_alarm_active_end_of_yesterday,
       y.lag7 AS is_alarm_active_lag_7d,
       y.avg7 AS avg_daily_alarm_minutes_last_7_days,
       CASE WHEN EXISTS (SELECT 1 FROM intervals i WHERE i.location_uid = g.location_uid
            AND i.start_ts < g.hour_start + INTERVAL 1 HOUR AND i.end_ts > g.hour_start) THEN 1 ELSE 0 END
         AS is_alarm_active
FROM grid g JOIN daily y ON y.location_uid = g.location_uid AND y.d = date_trunc('day', g.hour_start)"""

HOURLY_ACTIVITY_PANEL_SQL = "WITH " + ALARM_STATES_CTE + "," + PANEL_GRID_CTE + """,
raw AS (
    SELECT g.location_uid, g.hour_start,
        least(60.0, (SELECT coalesce(sum(greatest(0, epoch_us(least(i.end_ts, g.hour_start + INTERVAL 1 HOUR))
                 - epoch_us(greatest(i.start_ts, g.hour_start)))), 0) FROM intervals i
          WHERE i.location_uid = g.location_uid AND i.start_ts < g.hour_start + INTERVAL 1 HOUR
            AND i.end_ts > g.hour_start) / 60000000.0) AS m,
        (SELECT count(*) FROM intervals i WHERE i.location_uid = g.location_uid
          AND i.start_ts >= g.hour_start AND i.start_ts < g.hour_start + INTERVAL 1 HOUR) AS st,
        (SELECT (epoch_us(g.hour_start) - epoch_us(max(i.end_ts))) / 60000000.0 FROM intervals i
          WHERE i.location_uid = g.location_uid AND i.end_ts <= g.hour_start) AS raw
    FROM grid g
)
SELECT location_uid, hour_start, m AS alarm_minutes_in_hour,
       CASE WHEN m > 0 THEN 1 ELSE 0 END AS is_alarm_active, st AS alarms_started_in_hour,
       coalesce(raw, 3 * (SELECT max(raw) FROM raw)) AS time_since_last_alarm_end_minutes
FROM raw"""

CALENDAR_FEATURES_SQL = "WITH " + PANEL_GRID_CTE + """
SELECT location_uid, hour_start, hour(hour_start) AS hour, isodow(hour_start) - 1 AS weekday,
       month(hour_start) AS month, dayname(hour_start) AS day_name,
       date_trunc('day', hour_start)::TIMESTAMP AS day_start, hour_start + INTERVAL 1 HOUR AS hour_end
FROM grid"""
