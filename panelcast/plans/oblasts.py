"""Alarms seen by oblast: continuous episodes over all its locations, and which
oblast's alarms tend to come before another's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.time import MICROS_PER_MINUTE, micros_between
from panelcast.operators.intervals import active_hours, hour_grid
from panelcast.plans.alarms import ALARM_STATES_CTE, alarm_intervals
from panelcast.plans.panels import PERIOD_END, PERIOD_START
from panelcast.sources.tables import read_table


def _minutes(start: str, end: str) -> F.Column:
    return micros_between(F.col(start), F.col(end)).cast("double") / MICROS_PER_MINUTE


def with_span_start(intervals: DataFrame, by: list[str], start: str, end: str, out: str) -> DataFrame:
    """Adds ``out``: the start of the span of overlapping or touching intervals
    (of equal ``by``) that the row belongs to."""
    order = Window.partitionBy(*by).orderBy(start, end)
    ended = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(ended.isNull() | (F.col(start) > ended), F.col(start))
    return (intervals.withColumn("_opens", opens)
            .withColumn(out, F.max("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .drop("_opens"))


def oblast_alarm_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous alarm episodes per oblast: overlapping or touching intervals of
    all its locations merged, with length, alerts, locations and the quiet
    minutes since the episode before.

    Intervals are merged within their starting day first, so a busy oblast is
    spread over its days; only the merged spans of an oblast, which do not
    overlap within a day, meet in one window."""
    intervals = alarm_intervals(spark, source_dir).withColumn("day", F.to_date("start_ts"))
    daily = with_span_start(intervals, ["oblast_id", "day"], "start_ts", "end_ts", "span_start")
    key = ["oblast_id", "span_start"]
    spans = daily.groupBy(*key).agg(F.max("end_ts").alias("span_end"))
    episodes = with_span_start(spans, ["oblast_id"], "span_start", "span_end", "episode_start").drop("span_end")
    merged = daily.join(episodes, key).groupBy("oblast_id", "episode_start").agg(
        F.max("end_ts").alias("episode_end"), F.count("*").alias("alerts"), F.countDistinct("location_uid").alias("locations"))
    before = F.lag("episode_end").over(Window.partitionBy("oblast_id").orderBy("episode_start"))
    return merged.withColumn("_before", before).select(
        "oblast_id", "episode_start", "episode_end", _minutes("episode_start", "episode_end").alias("duration_minutes"),
        "alerts", "locations", _minutes("_before", "episode_start").alias("quiet_minutes_before"))


def oblast_alarm_lead(spark: SparkSession, source_dir: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """For every ordered pair of oblasts, how often an alarm begins in the target
    in the hour after the source was under alarm, and after it was quiet.

    Only hours with the source under alarm are paired; what happens in its quiet
    hours is the target's total less those."""
    oblasts = read_table(spark, source_dir, "oblasts").select("oblast_id").where("oblast_id is not null").distinct()
    active = active_hours(alarm_intervals(spark, source_dir), "oblast_id", start, end).withColumn("active", F.lit(True))
    hours = hour_grid(oblasts, "oblast_id", start, end).join(active, ["oblast_id", "hour_start"], "left").withColumn(
        "active", F.coalesce("active", F.lit(False)))
    following = F.lead("active").over(Window.partitionBy("oblast_id").orderBy("hour_start"))
    waiting = hours.withColumn("onset", following.cast("long")).where("not active and onset is not null").select(
        F.col("oblast_id").alias("target_oblast_id"), "hour_start", "onset")
    totals = waiting.groupBy("target_oblast_id").agg(F.count("*").alias("hours"), F.sum("onset").alias("onsets"))
    led = (waiting.join(active.select(F.col("oblast_id").alias("source_oblast_id"), "hour_start"), "hour_start")
           .groupBy("source_oblast_id", "target_oblast_id")
           .agg(F.count("*").alias("active_hours"), F.sum("onset").alias("active_onsets")))
    sources, targets = (oblasts.withColumnRenamed("oblast_id", f"{side}_oblast_id") for side in ("source", "target"))
    pairs = sources.join(targets, F.col("source_oblast_id") != F.col("target_oblast_id"))
    counted = (pairs.join(totals, "target_oblast_id", "left").join(led, ["source_oblast_id", "target_oblast_id"], "left")
               .na.fill(0, ["hours", "onsets", "active_hours", "active_onsets"])
               .withColumns({"quiet_hours": F.col("hours") - F.col("active_hours"),
                             "quiet_onsets": F.col("onsets") - F.col("active_onsets")}))
    rates = counted.withColumns({"active_rate": F.try_divide("active_onsets", "active_hours"),
                                 "quiet_rate": F.try_divide("quiet_onsets", "quiet_hours")})
    return rates.select("source_oblast_id", "target_oblast_id", "active_hours", "active_onsets", "quiet_hours", "quiet_onsets",
                        "active_rate", "quiet_rate", F.try_divide("active_rate", "quiet_rate").alias("lift"))


# Reference SQL (DuckDB).
OBLAST_ALARM_EPISODES_SQL = "WITH " + ALARM_STATES_CTE + """,
o AS (SELECT *, max(end_ts) OVER (PARTITION BY oblast_id ORDER BY start_ts, end_ts, alert_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended FROM intervals),
n AS (SELECT *, count(*) FILTER (WHERE ended IS NULL OR start_ts > ended)
                OVER (PARTITION BY oblast_id ORDER BY start_ts, end_ts, alert_id ROWS UNBOUNDED PRECEDING) AS episode FROM o),
e AS (SELECT oblast_id, min(start_ts) AS s, max(end_ts) AS e, count(*) AS alerts, count(DISTINCT location_uid) AS locations
      FROM n GROUP BY oblast_id, episode)
SELECT oblast_id, s AS episode_start, e AS episode_end, (epoch_us(e) - epoch_us(s)) / 60000000.0 AS duration_minutes,
       alerts, locations,
       (epoch_us(s) - epoch_us(lag(e) OVER (PARTITION BY oblast_id ORDER BY s))) / 60000000.0 AS quiet_minutes_before
FROM e"""

OBLAST_ALARM_LEAD_SQL = "WITH " + ALARM_STATES_CTE + """,
ids AS (SELECT DISTINCT oblast_id FROM oblasts WHERE oblast_id IS NOT NULL),
h AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-04-30 23:00:00', INTERVAL 1 HOUR)) AS h),
p AS (SELECT ids.oblast_id, h.h, EXISTS (SELECT 1 FROM intervals i WHERE i.oblast_id = ids.oblast_id
                                         AND i.start_ts < h.h + INTERVAL 1 HOUR AND i.end_ts > h.h) AS active FROM ids, h),
c AS (SELECT s.oblast_id AS source_oblast_id, t.oblast_id AS target_oblast_id,
             count(*) FILTER (WHERE s.active AND NOT t.active) AS active_hours,
             count(*) FILTER (WHERE s.active AND NOT t.active AND n.active) AS active_onsets,
             count(*) FILTER (WHERE NOT s.active AND NOT t.active) AS quiet_hours,
             count(*) FILTER (WHERE NOT s.active AND NOT t.active AND n.active) AS quiet_onsets
      FROM p s JOIN p t ON s.h = t.h AND s.oblast_id <> t.oblast_id
      JOIN p n ON n.oblast_id = t.oblast_id AND n.h = t.h + INTERVAL 1 HOUR GROUP BY ALL),
r AS (SELECT *, active_onsets / nullif(active_hours, 0) AS active_rate, quiet_onsets / nullif(quiet_hours, 0) AS quiet_rate FROM c)
SELECT *, active_rate / nullif(quiet_rate, 0) AS lift FROM r"""
