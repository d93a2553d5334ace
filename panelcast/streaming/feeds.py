"""Structured Streaming ingest of the feeds.

Each stream reads landed Parquet files with an explicit schema and applies
every micro-batch with ``foreachBatch`` to a keyed store. Progress lives in
the stream's checkpoint folder, so a restart resumes after the last committed
batch; batches written twice after a failure change no result. ``trigger(availableNow=True)`` processes
what has landed and stops, which suits a scheduled run; a continuous
deployment uses a processing-time trigger with the same batch function.

- alarms: a log of changes with snapshots gives each alert's latest record (an
  open alert stays there until its closing record arrives, however late);
  intervals are derived from it, so the result never depends on batch boundaries.
- weather: hours are upserted, the latest fetch winning whatever the arrival
  order; only the dates a batch touches are rewritten.
- messages: messages are stored once per id; the daily documents of the
  dates a batch touches are rebuilt from the stored messages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelcast.plans.alarms import INTERVAL_COLUMNS, alert_states, classify_states, resolve_intervals
from panelcast.plans.messages import clean_messages, daily_documents
from panelcast.plans.weather import latest_hours, weather_candidates
from panelcast.session import run_folder
from panelcast.sources.schemas import ALARM_RECORDS, CHANNEL_MESSAGES, WEATHER_RESPONSES
from panelcast.sources.store import insert_ignore, read_stored, replace_keys, upsert
from panelcast.sources.tables import read_table

SNAPSHOT_EVERY = 100


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """A file stream over ``path``: a folder of landed Parquet files, or one
    Parquet file (streamed from its folder, filtered to its name)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def _landing(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


# --- alarms -----------------------------------------------------------------

def _last_snapshot(spark: SparkSession, store_dir: str) -> tuple[int, str] | None:
    """The newest complete snapshot: the last batch it holds, and its folder."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store_dir}/alert_snapshots/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [found.getPath().getParent() for found in fs.globStatus(pattern) or []]
    return max(((int(f.getName().split("-")[0]), f.toString()) for f in folders), default=None)


def stored_alert_states(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each alert's latest record, from the last snapshot and the changes logged after it."""
    log = read_stored(spark, f"{store_dir}/alert_log", StructType([*ALARM_RECORDS.fields, StructField("batch", LongType())]))
    if log is None:
        return spark.createDataFrame([], ALARM_RECORDS)
    snapshot = _last_snapshot(spark, store_dir)
    if snapshot is None:
        return alert_states(log.drop("batch"))
    last_batch, folder = snapshot
    changes = log.where(F.col("batch") > last_batch).drop("batch")
    return alert_states(changes.unionByName(spark.read.schema(ALARM_RECORDS).parquet(folder)))


def stream_alarm_states(spark: SparkSession, landing: str, store_dir: str, max_files: int | None = None,
                        snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Log landed alarm records: each batch appends its own alerts' latest
    records and rewrites nothing. Every ``snapshot_every`` batches the latest
    record of all alerts is stored as a snapshot, so that readers need only the
    log after it. Older log partitions and snapshots may then be archived."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        states = alert_states(batch).withColumn("batch", F.lit(epoch_id).cast("long"))
        states.write.mode("append").partitionBy("batch").parquet(f"{store_dir}/alert_log")
        if (epoch_id + 1) % snapshot_every == 0:
            folder = f"{store_dir}/alert_snapshots/{epoch_id:012d}-{uuid.uuid4().hex}"
            stored_alert_states(spark, store_dir).write.parquet(folder)

    _run(_source(spark, landing, ALARM_RECORDS, max_files), process, f"{store_dir}/_checkpoint")


def stored_intervals(spark: SparkSession, store_dir: str, aliases: DataFrame) -> DataFrame:
    return resolve_intervals(classify_states(stored_alert_states(spark, store_dir), aliases))


def alarm_intervals_stream(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Stream the landed alarm records into the alert-state store and return
    the intervals derived from it."""
    store_dir = store_dir or run_folder(spark, "alarm-stream")
    stream_alarm_states(spark, _landing(source_dir, "alarm_records"), store_dir, max_files)
    return stored_intervals(spark, store_dir, read_table(spark, source_dir, "oblast_aliases")).select(
        *INTERVAL_COLUMNS)


def hourly_alarm_starts_stream(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Alarm starts and their whole durations per oblast and local start hour,
    from the streamed alert-state store (late closing records included)."""
    store_dir = store_dir or run_folder(spark, "alarm-starts-stream")
    stream_alarm_states(spark, _landing(source_dir, "alarm_records"), store_dir, max_files)
    iv = stored_intervals(spark, store_dir, read_table(spark, source_dir, "oblast_aliases"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")).cast("double") / 60e6
    return iv.groupBy("oblast_id", F.date_trunc("hour", "start_ts").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("starts"), F.sum(minutes).alias("alarm_minutes"))


# --- weather ----------------------------------------------------------------

WEATHER_STREAM_COLUMNS = ["location_uid", "ts", "response_id", "temp", "pressure", "visibility", "precip",
                          "preciptype"]


def weather_upsert_stream(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Stream landed weather responses into the hourly weather store; per
    (location, hour) the latest fetch wins regardless of arrival order, and
    only the dates a batch touches are rewritten."""
    store_dir = store_dir or run_folder(spark, "weather-stream")
    table = f"{store_dir}/weather_hours"

    def process(batch: DataFrame, epoch_id: int) -> None:
        rows = latest_hours(weather_candidates(batch)).withColumn("date", F.to_date("ts"))
        upsert(spark, rows, table, keys=["location_uid", "ts"],
               order=[F.col("fetched_at"), F.col("response_id")], partition_by=["date"])

    _run(_source(spark, _landing(source_dir, "weather_responses"), WEATHER_RESPONSES, max_files),
         process, f"{store_dir}/_checkpoint")
    return read_stored(spark, table).select(*WEATHER_STREAM_COLUMNS)


# --- messages ---------------------------------------------------------------

def message_documents_stream(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Stream landed message dumps: store each message id once, then rebuild
    the daily documents of the dates the batch touched from the stored
    messages (a late message re-opens its day)."""
    store_dir = store_dir or run_folder(spark, "message-stream")
    messages_dir, documents_dir = f"{store_dir}/messages", f"{store_dir}/documents"

    def process(batch: DataFrame, epoch_id: int) -> None:
        msgs = clean_messages(batch).withColumn("date", F.to_date("ts")).persist()
        try:
            insert_ignore(spark, msgs, messages_dir, keys=["message_id"], partition_by=["date"])
            touched = msgs.select("date").distinct()
            stored = read_stored(spark, messages_dir)
            if stored is None:
                return
            day_msgs = stored.join(touched, on="date", how="left_semi")
            docs = daily_documents(day_msgs).withColumn("month", F.trunc("date", "month"))
            replace_keys(spark, docs, documents_dir, keys=["date"], partition_by=["month"])
        finally:
            msgs.unpersist()

    _run(_source(spark, _landing(source_dir, "channel_messages"), CHANNEL_MESSAGES, max_files),
         process, f"{store_dir}/_checkpoint")
    docs = read_stored(spark, documents_dir)
    if docs is None:
        return spark.createDataFrame([], "date date, content string, last_ts timestamp_ntz, n_messages bigint")
    return docs.select("date", "content", "last_ts", "n_messages")
