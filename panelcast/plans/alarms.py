"""Alarm feed: from delivered alert change records to validated intervals.

An alert is delivered as several records (opened, updated, closed). Its state
is the record with the latest ``updated_at``. A state becomes an interval
``[start_ts, end_ts)`` in local wall-clock time, or is quarantined with the
first failing reason: ``bad_time``, ``open``, ``reversed``, ``unknown_oblast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.time import instant_to_local, iso_to_local, minutes_between
from panelcast.session import LOCAL_ZONE, cut_lineage, run_folder
from panelcast.sources.store import insert_ignore, read_stored
from panelcast.sources.tables import read_table, small_side

INTERVAL_COLUMNS = ["alert_id", "location_uid", "oblast_id", "alert_type", "start_ts", "end_ts"]
REJECT_REASONS = ["bad_time", "open", "reversed", "unknown_oblast"]
RESOLVED = "resolved"


def alert_states(records: DataFrame) -> DataFrame:
    """One row per alert: its record with the latest ``updated_at``.

    Records of one alert share nothing else, so this is a partial (map-side)
    aggregation on ``alert_id``; repeated identical records collapse."""
    cols = [c for c in records.columns]
    latest = F.max_by(F.struct(*cols), F.col("updated_at")).alias("state")
    return records.groupBy("alert_id").agg(latest).select("state.*")


def alarm_aliases(aliases: DataFrame, feed: str = "alarms") -> DataFrame:
    return aliases.filter(F.col("feed") == feed).select("alias", "oblast_id")


def classify_states(states: DataFrame, aliases: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """States with parsed local times, resolved ``oblast_id`` and a ``reason``
    (null for a valid interval)."""
    resolved = states.join(small_side(alarm_aliases(aliases)),
                           states["location_oblast"] == F.col("alias"), "left")
    start = iso_to_local(F.col("started_at"), zone)
    end = iso_to_local(F.col("finished_at"), zone)
    df = resolved.withColumn("start_ts", start).withColumn("end_ts", end)
    reason = (F.when(F.col("start_ts").isNull(), "bad_time")
              .when(F.col("finished_at").isNotNull() & F.col("end_ts").isNull(), "bad_time")
              .when(F.col("finished_at").isNull(), "open")
              .when(F.col("end_ts") < F.col("start_ts"), "reversed")
              .when(F.col("oblast_id").isNull(), "unknown_oblast"))
    return df.withColumn("reason", reason)


def resolve_intervals(classified: DataFrame) -> DataFrame:
    """Valid states as intervals; of alerts sharing ``(location_uid, start_ts)``
    only the smallest ``alert_id`` is kept."""
    valid = classified.filter(F.col("reason").isNull()).select(*INTERVAL_COLUMNS)
    first = F.min_by(F.struct(*INTERVAL_COLUMNS), F.col("alert_id")).alias("kept")
    return valid.groupBy("location_uid", "start_ts").agg(first).select(
        *[F.col(f"kept.{c}").alias(c) for c in INTERVAL_COLUMNS])


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected states with their reason, raw text and signed duration."""
    both = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    return classified.filter(F.col("reason").isNotNull()).select(
        "alert_id", "location_uid", "reason", "started_at", "finished_at", "location_oblast",
        F.when(both, minutes_between(F.col("start_ts"), F.col("end_ts"))).alias("minutes"))


def interval_versions(records: DataFrame, aliases: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """The intervals as they stood at each midnight, with the first and last day
    (``known_from``, ``known_to``) whose midnight each of them was known at.

    A record is an alert's state from the first midnight after it was issued until
    the next record replaces it. Where alerts share a location and a start, the
    smallest ``alert_id`` known on a day counts; only such groups are laid out day by day.
    """
    cols = records.columns
    once = records.groupBy("alert_id", "updated_at").agg(F.min_by(F.struct(*cols), F.struct("started_at", "finished_at")).alias("r")).select("r.*")
    issued = F.to_date(instant_to_local(F.col("updated_at"), zone))
    replaced = F.lead("updated_at").over(Window.partitionBy("alert_id").orderBy("updated_at"))
    horizon = records.select(F.date_add(F.to_date(instant_to_local(F.max("updated_at"), zone)), 1)).scalar()
    states = once.withColumn("known_from", F.date_add(issued, 1)).withColumn("replaced", F.to_date(instant_to_local(replaced, zone)))
    valid = classify_states(states, aliases, zone).where(F.col("reason").isNull())
    versions = valid.select(*INTERVAL_COLUMNS, "known_from", F.coalesce("replaced", F.lit("9999-12-31").cast("date")).alias("known_to")).where(
        F.col("known_from") <= F.col("known_to"))
    same_start = Window.partitionBy("location_uid", "start_ts")
    versions = versions.withColumn("shared", F.min("alert_id").over(same_start) != F.max("alert_id").over(same_start))
    # From the horizon on nothing changes, so one row stands for all later days.
    day = F.explode(F.sequence("known_from", F.least("known_to", F.greatest("known_from", horizon))))
    columns = [*INTERVAL_COLUMNS, "known_from", "known_to"]
    first = (versions.where("shared").withColumn("day", day).groupBy("location_uid", "start_ts", "day")
             .agg(F.min_by(F.struct(*columns), "alert_id").alias("v")))
    last_day = F.when(F.col("day") >= horizon, F.col("v.known_to")).otherwise(F.col("day"))
    resolved = first.select(*[F.col(f"v.{c}").alias(c) for c in INTERVAL_COLUMNS], F.col("day").alias("known_from"), last_day.alias("known_to"))
    return versions.where(~F.col("shared")).select(*columns).unionByName(resolved)


def alarm_intervals_from(records: DataFrame, aliases: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return resolve_intervals(classify_states(alert_states(records), aliases, zone))


def alarm_intervals(spark: SparkSession, source_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """The validated alarm intervals of a source folder (computed, not stored)."""
    return alarm_intervals_from(read_table(spark, source_dir, "alarm_records"),
                                read_table(spark, source_dir, "oblast_aliases"), zone)


def store_intervals(spark: SparkSession, intervals: DataFrame, table_dir: str) -> int:
    """Insert-ignore into the interval table keyed by ``(location_uid, start_ts)``,
    partitioned by start date; the first row (smallest alert_id) wins."""
    rows = intervals.withColumn("start_date", F.to_date("start_ts"))
    return insert_ignore(spark, rows, table_dir, keys=["location_uid", "start_ts"],
                         order=[F.col("alert_id")], partition_by=["start_date"])


def store_quarantine(spark: SparkSession, classified: DataFrame, table_dir: str) -> None:
    """Add rejected alerts to the quarantine's log, and a row with the reason
    ``resolved`` for alerts rejected earlier that are valid now."""
    columns = ["alert_id", "updated_at", "reason"]
    rejected = quarantine_rows(classified).join(classified.select("alert_id", "updated_at"), on="alert_id")
    earlier = quarantined(spark, table_dir)
    if earlier is not None:
        valid = classified.where(F.col("reason").isNull()).select("alert_id", "updated_at", F.lit(RESOLVED).alias("reason"))
        rejected = rejected.unionByName(valid.join(earlier.select("alert_id"), on="alert_id", how="left_semi"),
                                        allowMissingColumns=True)
    insert_ignore(spark, rejected, table_dir, keys=columns)


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The alerts in quarantine now, each with the reason of its latest record
    (None before the first ingest)."""
    log = read_stored(spark, table_dir)
    if log is None:
        return None
    latest = F.max_by(F.struct(*log.columns), F.struct("updated_at", F.col("reason") == RESOLVED)).alias("r")
    return log.groupBy("alert_id").agg(latest).select("r.*").where(F.col("reason") != RESOLVED)


def ingest_alarm_records(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                         zone: str = LOCAL_ZONE) -> DataFrame:
    """Validate the alert records of ``source_dir`` into intervals, store them
    once (insert-ignore) with a quarantine of rejected alerts, and return the
    stored interval table. Rerunning on the same input adds no rows."""
    store_dir = store_dir or run_folder(spark, "alarm-store")
    classified = classify_states(
        alert_states(read_table(spark, source_dir, "alarm_records")),
        read_table(spark, source_dir, "oblast_aliases"), zone)
    store_intervals(spark, resolve_intervals(classified), f"{store_dir}/intervals")
    store_quarantine(spark, classified, f"{store_dir}/quarantine")
    stored = read_stored(spark, f"{store_dir}/intervals")
    return stored.select(*INTERVAL_COLUMNS)


def leakage_cutoff(rows: DataFrame, col: str = "start_ts", cutoff: str | None = None) -> DataFrame:
    """Rows whose ``col`` is at or before ``cutoff``; by default midnight of
    the newest ``col``, so a partly observed last day never enters training.
    The default bound is a scalar subquery: one aggregate, run once before the
    filter."""
    kind = rows.schema[col].dataType
    if cutoff is None:
        bound = rows.select(F.date_trunc("day", F.max(col)).cast(kind)).scalar()
    else:
        bound = F.lit(cutoff).cast(kind)
    return rows.filter(F.col(col) <= bound)


def alarm_history_cutoff(spark: SparkSession, source_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """The validated intervals that start no later than midnight of the newest
    start, the alarm history a panel for training may be built from."""
    # Stored once: the newest start and the filtered rows read the same intervals.
    return leakage_cutoff(cut_lineage(alarm_intervals(spark, source_dir, zone)))


def invalid_interval_report(spark: SparkSession, source_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Alerts that cannot become intervals, with the first failing reason."""
    classified = classify_states(
        alert_states(read_table(spark, source_dir, "alarm_records")),
        read_table(spark, source_dir, "oblast_aliases"), zone)
    return quarantine_rows(classified)


def unresolved_oblast_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region names of the alarm feed that no alias of feed ``alarms`` maps
    exactly, with the records, alerts and locations carrying each."""
    records = read_table(spark, source_dir, "alarm_records")
    aliases = alarm_aliases(read_table(spark, source_dir, "oblast_aliases")).select("alias")
    unresolved = records.join(small_side(aliases), records["location_oblast"] == F.col("alias"), "left_anti")
    return unresolved.groupBy(F.col("location_oblast").alias("name")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("alert_id").alias("alerts"),
        F.countDistinct("location_uid").alias("locations"))


def alarm_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert states delivered more than once: copies per ``(alert_id,
    updated_at)``, whether all copies are identical, and the total surplus."""
    records = read_table(spark, source_dir, "alarm_records")
    cols = records.columns
    groups = records.groupBy("alert_id", "updated_at").agg(
        F.count(F.lit(1)).alias("copies"),
        # Rows equal in every column (nulls equal) form one distinct struct.
        F.count_distinct(F.struct(*cols)).alias("_variants"))
    repeated = groups.filter(F.col("copies") > 1)
    surplus = repeated.select(F.sum(F.col("copies") - 1)).scalar()
    return repeated.select(
        "alert_id", "updated_at", "copies",
        (F.col("_variants") == 1).alias("identical"),
        surplus.cast("long").alias("surplus_total"))


def expand_alarm_extra(spark: SparkSession, source_dir: str) -> DataFrame:
    """The records' JSON ``extra`` payload in long form: one row per record and
    leaf key, nested keys dotted, leaf values as JSON text. Null, unparsable
    or non-object payloads give no row. Distinct ``key`` values are the columns
    of the wide form.

    Objects are opened one nesting level per step; the loop stops when a level
    holds no object, so the plan has as many steps as the data is deep."""
    records = read_table(spark, source_dir, "alarm_records").select(
        "alert_id", "updated_at", F.try_parse_json(F.col("extra")).alias("value"))
    level = (records.filter(_is_object(F.col("value")))
             .withColumn("key", F.lit(None).cast("string")))
    leaves = None
    while not level.isEmpty():
        exploded = level.select(
            "alert_id", "updated_at", F.col("key").alias("parent"),
            F.explode(F.col("value").cast("map<string,variant>")).alias("child_key", "value"))
        exploded = exploded.select(
            "alert_id", "updated_at",
            F.when(F.col("parent").isNull(), F.col("child_key"))
            .otherwise(F.concat_ws(".", "parent", "child_key")).alias("key"),
            "value")
        is_obj = _is_object(F.col("value"))
        leaf = exploded.filter(~is_obj).select(
            "alert_id", "updated_at", "key", F.to_json("value").alias("value"))
        leaves = leaf if leaves is None else leaves.unionByName(leaf)
        level = exploded.filter(is_obj)
    if leaves is None:
        return spark.createDataFrame(
            [], "alert_id bigint, updated_at timestamp, key string, value string")
    return leaves


def _is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


# Reference SQL (DuckDB, tables registered as views under their own names):
# the validated intervals as a CTE named ``intervals``, and the quarantine.
ALARM_STATES_CTE = """
states AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY updated_at DESC) AS rn
        FROM alarm_records) WHERE rn = 1
),
classified AS (
    SELECT s.*, a.oblast_id,
           timezone('Europe/Kyiv', try_cast(s.started_at AS TIMESTAMPTZ)) AS start_ts,
           timezone('Europe/Kyiv', try_cast(s.finished_at AS TIMESTAMPTZ)) AS end_ts
    FROM states s
    LEFT JOIN (SELECT alias, oblast_id FROM oblast_aliases WHERE feed = 'alarms') a
           ON s.location_oblast = a.alias
),
reasoned AS (
    SELECT *, CASE
        WHEN start_ts IS NULL THEN 'bad_time'
        WHEN finished_at IS NOT NULL AND end_ts IS NULL THEN 'bad_time'
        WHEN finished_at IS NULL THEN 'open'
        WHEN end_ts < start_ts THEN 'reversed'
        WHEN oblast_id IS NULL THEN 'unknown_oblast' END AS reason
    FROM classified
),
intervals AS (
    SELECT alert_id, location_uid, oblast_id, alert_type, start_ts, end_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY location_uid, start_ts ORDER BY alert_id) AS k
        FROM reasoned WHERE reason IS NULL) WHERE k = 1
)"""

ALARM_INTERVALS_SQL = "WITH " + ALARM_STATES_CTE + "\nSELECT * FROM intervals"

ALARM_HISTORY_CUTOFF_SQL = "WITH " + ALARM_STATES_CTE + """
SELECT * FROM intervals WHERE start_ts <= (SELECT date_trunc('day', max(start_ts)) FROM intervals)"""

INVALID_INTERVAL_REPORT_SQL = "WITH " + ALARM_STATES_CTE + """
SELECT alert_id, location_uid, reason, started_at, finished_at, location_oblast,
       CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL
            THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0 END AS minutes
FROM reasoned WHERE reason IS NOT NULL"""

UNRESOLVED_OBLAST_NAMES_SQL = """
SELECT location_oblast AS name, count(*) AS records, count(DISTINCT alert_id) AS alerts,
       count(DISTINCT location_uid) AS locations
FROM alarm_records r
WHERE NOT EXISTS (SELECT 1 FROM oblast_aliases a WHERE a.feed = 'alarms' AND a.alias = r.location_oblast)
GROUP BY location_oblast"""

ALARM_DUPLICATE_REPORT_SQL = """
WITH g AS (
    SELECT alert_id, updated_at, count(*) AS copies,
           count(DISTINCT (location_uid, location_title, location_type, location_oblast, location_raion,
                           alert_type, started_at, finished_at, notes, extra)) AS variants
    FROM alarm_records GROUP BY alert_id, updated_at HAVING count(*) > 1
)
SELECT alert_id, updated_at, copies, variants = 1 AS identical,
       (SELECT sum(copies - 1) FROM g)::BIGINT AS surplus_total
FROM g"""

HOURLY_ALARM_STARTS_SQL = "WITH " + ALARM_STATES_CTE + """
SELECT oblast_id, date_trunc('hour', start_ts) AS hour, count(*) AS starts,
       sum(epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0 AS alarm_minutes
FROM intervals GROUP BY oblast_id, date_trunc('hour', start_ts)"""
