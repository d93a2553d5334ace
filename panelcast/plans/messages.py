"""Channel messages: clean message table, daily documents and activity views.

Messages are dumped repeatedly and late; a message id is one message. Local
time is Europe/Kyiv wall clock.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.text import WS
from panelcast.functions.time import iso_to_local
from panelcast.operators.intervals import hour_grid
from panelcast.plans.panels import PANEL_GRID_CTE, PERIOD_END, PERIOD_START, location_entities
from panelcast.session import LOCAL_ZONE, run_folder
from panelcast.sources.schemas import CHANNEL_MESSAGES
from panelcast.sources.store import insert_ignore, read_stored, replace_keys
from panelcast.sources.tables import read_table

MESSAGE_COLUMNS = ["message_id", "channel_id", "channel", "sender_id", "ts", "message", "views"]


def clean_messages(dumps: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per message id with local ``ts``; unparsable times and null,
    empty or blank messages are dropped; text is kept exactly."""
    blank = F.coalesce(F.col("message").rlike("^" + WS + "*$"), F.lit(True))
    rows = (dumps.withColumn("ts", iso_to_local(F.col("posted_at"), zone))
            .filter(F.col("ts").isNotNull() & ~blank)
            .select(*MESSAGE_COLUMNS))
    # Rows sharing an id are copies of one dump record; keep one per id.
    first = F.min_by(F.struct(*MESSAGE_COLUMNS[1:]), F.struct("ts", "channel_id")).alias("m")
    return rows.groupBy("message_id").agg(first).select("message_id", "m.*")


def messages(spark: SparkSession, source_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """The clean messages of a source folder (computed, not stored)."""
    return clean_messages(read_table(spark, source_dir, "channel_messages"), zone)


def ingest_channel_messages(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the dumps into the message table keyed by message id (insert-ignore,
    partitioned by local date) and return the stored messages."""
    store_dir = store_dir or run_folder(spark, "message-store")
    return store_messages(spark, messages(spark, source_dir), store_dir)


def store_messages(spark: SparkSession, rows: DataFrame, store_dir: str) -> DataFrame:
    """Adds messages whose id is not stored yet and returns the table."""
    insert_ignore(spark, rows.withColumn("date", F.to_date("ts")), store_dir, keys=["message_id"], partition_by=["date"])
    return read_stored(spark, store_dir).select(*MESSAGE_COLUMNS)


def read_message_csv(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """Message exports as CSV with a header line, UTF-8, text in double quotes and quotes
    inside it doubled. Every text comes back as it was written: line breaks of any kind,
    backslashes, separators, outer white space, words such as null. Empty fields and empty
    texts are null. A quoted text may hold line breaks, so a file can't be split and is
    read by one task; exports should come in files that a task can take."""
    return spark.read.schema(CHANNEL_MESSAGES).csv(
        paths, sep=sep, header=True, multiLine=True, lineSep="\n", encoding="UTF-8", quote='"', escape='"', nullValue="", emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST", maxCharsPerColumn=-1)


def ingest_message_exports(spark: SparkSession, exports: dict[str, str], store_dir: str | None = None) -> DataFrame:
    """Load CSV exports, given as separator and path, into the message table keyed by
    message id, with the same rules as dumps. A rerun adds nothing."""
    store_dir = store_dir or run_folder(spark, "message-store")
    parts = [read_message_csv(spark, path, sep) for sep, path in exports.items()]
    return store_messages(spark, clean_messages(reduce(DataFrame.unionByName, parts)), store_dir)


def daily_documents(msgs: DataFrame) -> DataFrame:
    """One document per local date: the day's messages of all channels joined
    by newlines in (ts, message_id) order, the last ts and the count."""
    items = F.sort_array(F.collect_list(F.struct("ts", "message_id", "message")))
    return msgs.groupBy(F.to_date("ts").alias("date")).agg(
        F.array_join(F.transform(items, lambda m: m["message"]), "\n").alias("content"),
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_messages"))


def daily_message_documents(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the daily documents and upsert them into a table keyed by date
    (a rerun replaces each day's row); return the stored documents."""
    store_dir = store_dir or run_folder(spark, "message-documents")
    docs = daily_documents(messages(spark, source_dir))
    replace_keys(spark, docs.withColumn("month", F.trunc("date", "month")), store_dir,
                 keys=["date"], partition_by=["month"])
    return read_stored(spark, store_dir).select("date", "content", "last_ts", "n_messages")


def message_volume_by_channel_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages, characters (code points) and distinct senders per channel and
    local day, with the channel's share of that day's messages."""
    msgs = messages(spark, source_dir)
    per = msgs.groupBy("channel_id", F.to_date("ts").alias("date")).agg(
        F.max("channel").alias("channel"), F.count(F.lit(1)).alias("messages"),
        F.sum(F.char_length("message")).alias("chars"), F.countDistinct("sender_id").alias("senders"))
    day_total = per.groupBy("date").agg(F.sum("messages").alias("_day"))
    return per.join(day_total, on="date").select(
        "channel_id", "date", "channel", "messages", F.col("chars").cast("long"), "senders",
        (F.col("messages") / F.col("_day")).alias("share"))


def latest_channel_messages(spark: SparkSession, source_dir: str, channel: str = "@zorya_monitor",
                            first_date: str = "2024-04-01", last_date: str = "2024-04-07",
                            limit: int = 100) -> DataFrame:
    """The newest ``limit`` messages of a channel within local dates, returned
    oldest first with positions from 1. The top-k is taken per partition and
    merged, so no full sort of the channel happens."""
    # Copies of a message share its channel, so the channel is chosen in the scan, before copies are dropped.
    dumps = read_table(spark, source_dir, "channel_messages").filter(F.col("channel") == channel)
    msgs = clean_messages(dumps).filter(
        F.to_date("ts").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date")))
    newest = msgs.orderBy(F.col("ts").desc(), F.col("message_id").desc()).limit(limit)
    w = Window.orderBy("ts", "message_id")
    return newest.select(F.row_number().over(w).cast("int").alias("position"), "message_id", "ts", "message")


def message_activity_lagged_join(spark: SparkSession, source_dir: str, lag_days: int = 1,
                                 start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Every location-hour with the message count and last time of the daily
    document dated ``lag_days`` before the hour's date."""
    grid = hour_grid(location_entities(spark, source_dir), "location_uid", start, end)
    docs = daily_documents(messages(spark, source_dir)).select(
        F.date_add("date", lag_days).alias("_day"), F.col("n_messages").alias("n_messages_prev_day"),
        F.col("last_ts").alias("last_ts_prev_day"))
    return grid.join(docs, grid["hour_start"].cast("date") == docs["_day"], "left").select(
        "location_uid", "hour_start", "n_messages_prev_day", "last_ts_prev_day")


# Reference SQL (DuckDB).
MESSAGES_CTE = """
msgs AS (
    SELECT DISTINCT message_id, channel_id, channel, sender_id,
           timezone('Europe/Kyiv', try_cast(posted_at AS TIMESTAMPTZ)) AS ts, message, views
    FROM channel_messages
    WHERE try_cast(posted_at AS TIMESTAMPTZ) IS NOT NULL AND message IS NOT NULL
      AND NOT regexp_matches(message, '^[\\s\\x0B\\x{85}\\p{Z}]*$')
)"""

INGEST_CHANNEL_MESSAGES_SQL = "WITH " + MESSAGES_CTE + "\nSELECT * FROM msgs"

DAILY_MESSAGE_DOCUMENTS_SQL = "WITH " + MESSAGES_CTE + """
SELECT ts::DATE AS date, string_agg(message, chr(10) ORDER BY ts, message_id) AS content,
       max(ts) AS last_ts, count(*) AS n_messages
FROM msgs GROUP BY ts::DATE"""

MESSAGE_VOLUME_BY_CHANNEL_DAY_SQL = "WITH " + MESSAGES_CTE + """,
per AS (SELECT channel_id, ts::DATE AS date, max(channel) AS channel, count(*) AS messages,
               sum(length(message))::BIGINT AS chars, count(DISTINCT sender_id) AS senders
        FROM msgs GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY date) AS share FROM per"""

LATEST_CHANNEL_MESSAGES_SQL = "WITH " + MESSAGES_CTE + """,
top AS (SELECT message_id, ts, message FROM msgs
        WHERE channel = '@zorya_monitor' AND ts::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-04-07'
        ORDER BY ts DESC, message_id DESC LIMIT 100)
SELECT row_number() OVER (ORDER BY ts, message_id)::INT AS position, message_id, ts, message FROM top"""

MESSAGE_ACTIVITY_LAGGED_JOIN_SQL = "WITH " + MESSAGES_CTE + "," + PANEL_GRID_CTE + """,
docs AS (SELECT ts::DATE AS date, count(*) AS n, max(ts) AS last_ts FROM msgs GROUP BY ts::DATE)
SELECT g.location_uid, g.hour_start, d.n AS n_messages_prev_day, d.last_ts AS last_ts_prev_day
FROM grid g LEFT JOIN docs d ON d.date + INTERVAL 1 DAY = g.hour_start::DATE"""
