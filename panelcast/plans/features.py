"""The ordered 94-feature hourly panel, and what its preparation learns from the past.

Filling gaps and turning texts into topics needs values fitted on data: column
medians, the stand-in for "no earlier alarm", vocabularies and topic components.
``Preparation`` holds them. It is fitted on the time before a cutoff, stored with
the classifier that was trained on its features, and applied unchanged later, so
that a feature means the same in training and in each daily forecast, and nothing
after the cutoff reaches the training rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.time import ntz_literal
from panelcast.operators import corpus
from panelcast.operators.intervals import HISTORY_COLUMNS, daily_history, hour_grid, interval_history
from panelcast.operators.windows import forward_fill
from panelcast.plans.alarms import alarm_intervals
from panelcast.plans.messages import messages
from panelcast.plans.panels import PERIOD_START, calendar_columns, location_entities
from panelcast.plans.reports import (
    KEYS, TextModel, fit_text_model, message_document_tokens, report_texts, report_text_tokens, serve_topics, topic_columns,
)
from panelcast.plans.weather import WEATHER_FEATURES, column_medians, corrected_hours, weather_features, weather_hours
from panelcast.session import cut_lineage
from panelcast.sources.tables import read_table, unfolded_side

GAP, *HISTORY_FEATURES = HISTORY_COLUMNS[:-1]
REPORT_TOPICS = [f"svd_comp_{i}" for i in range(1, 31)]
MESSAGE_TOPICS = [f"svd2_comp_{i}" for i in range(1, 31)]
CALENDAR = ["hour", "weekday", "month"]
#: The model input in order: location, 7 alarm-history, 23 weather, 30 report topic, 30 message topic and 3 calendar features.
MODEL_FEATURES = ["location_id", GAP, *HISTORY_FEATURES, *WEATHER_FEATURES, *REPORT_TOPICS, *MESSAGE_TOPICS, *CALENDAR]

#: A text serves the panel of the next day, the first on which all of it was known.
TEXT_LAG_DAYS = 1
#: Weather and topics older than this are not carried forward.
CARRIED_DAYS = 7
SENTINEL_FACTOR = 3


@dataclass
class Feeds:
    """The clean tables that features are made of, from raw feeds or from stores."""

    locations: DataFrame  # location_uid
    intervals: DataFrame
    weather: DataFrame  # hours
    reports: DataFrame  # publisher, report_date, content
    messages: DataFrame
    words: DataFrame

    def stored(self) -> "Feeds":
        """The same tables computed once, for use by several panels."""
        return Feeds(self.locations, *(cut_lineage(t) for t in (self.intervals, self.weather, self.reports, self.messages)), self.words)

    def report_tokens(self, first: str | None = None, end: str | None = None) -> DataFrame:
        return report_text_tokens(_dated(self.reports, "report_date", first, end), self.words)

    def message_tokens(self, first: str | None = None, end: str | None = None) -> DataFrame:
        return message_document_tokens(_dated(self.messages, "ts", first, end), self.words)


def _dated(df: DataFrame, column: str, first: str | None, end: str | None) -> DataFrame:
    """Rows from the day ``first`` to before the day ``end``."""
    kind = df.schema[column].dataType
    df = df if first is None else df.where(F.col(column) >= F.lit(first).cast(kind))
    return df if end is None else df.where(F.col(column) < F.lit(end).cast(kind))


def source_feeds(spark: SparkSession, source_dir: str) -> Feeds:
    return Feeds(location_entities(spark, source_dir), alarm_intervals(spark, source_dir), weather_hours(spark, source_dir),
                 report_texts(spark, source_dir), messages(spark, source_dir), read_table(spark, source_dir, "word_lists"))


def _days_before(day: str, days: int) -> str:
    return (date.fromisoformat(day[:10]) - timedelta(days=days)).isoformat()


class Preparation:
    """Fitted fill values and text models."""

    def __init__(self, values: dict[str, float | None], reports: TextModel, messages: TextModel):
        self.values, self.reports, self.messages = values, reports, messages

    @classmethod
    def fit(cls, feeds: Feeds, before: str, start: str = PERIOD_START) -> "Preparation":
        """Learns from hours before ``before`` alone, and from texts whose topics serve them."""
        weather = feeds.weather.where(F.col("ts") < ntz_literal(before))
        values = {r.column: r.median for r in column_medians(cut_lineage(corrected_hours(weather))).collect()}
        day = before[:10]
        known = feeds.intervals.where(F.col("start_ts") < ntz_literal(day))
        longest = daily_history(known, feeds.locations, "location_uid", start, day).agg(F.max(GAP)).first()[0]
        values[GAP] = SENTINEL_FACTOR * (longest or 0.0)
        last_text = _days_before(day, TEXT_LAG_DAYS)
        return cls(values, fit_text_model(feeds.report_tokens(end=last_text), KEYS)[0],
                   fit_text_model(feeds.message_tokens(end=last_text), ["date"])[0])

    def save(self, path: str) -> None:
        spark = self.reports.vocabulary.sparkSession
        spark.createDataFrame(list(self.values.items()), "name string, value double").write.parquet(f"{path}/values")
        self.reports.save(f"{path}/reports")
        self.messages.save(f"{path}/messages")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        values = {r.name: r.value for r in spark.read.parquet(f"{path}/values").collect()}
        return cls(values, TextModel.load(spark, f"{path}/reports"), TextModel.load(spark, f"{path}/messages"))


def _hourly_weather(feeds: Feeds, preparation: Preparation, start: str, end: str) -> DataFrame:
    """Weather features on every location and hour: the last known hour's for up to CARRIED_DAYS, then fill values."""
    first = _days_before(start, CARRIED_DAYS)
    hours = feeds.weather.where((F.col("ts") >= ntz_literal(first)) & (F.col("ts") < ntz_literal(end)))
    known = weather_features(hours, preparation.values).select(
        "location_uid", F.col("ts").alias("hour_start"), F.struct("ts", *WEATHER_FEATURES).alias("known"))
    grid = hour_grid(feeds.locations, "location_uid", first, end).join(unfolded_side(known), ["location_uid", "hour_start"], "left")
    carried = forward_fill(grid, ["known"], ["location_uid"], "hour_start").where(F.col("hour_start") >= ntz_literal(start))
    fresh = F.timestamp_diff("HOUR", F.col("known.ts"), F.col("hour_start")) < 24 * CARRIED_DAYS
    return carried.select("location_uid", "hour_start", *[
        F.coalesce(F.when(fresh, F.col(f"known.{c}")).cast("double"), F.lit(preparation.values.get(c)).cast("double"), F.lit(0.0)).alias(c)
        for c in WEATHER_FEATURES])


def _daily_topics(tokens: DataFrame, keys: list[str], column: str, model: TextModel, prefix: str, start: str, end: str) -> DataFrame:
    """Mean topics of the texts that serve each day; days without texts keep the last ones for up to CARRIED_DAYS, then get zeros."""
    topics = topic_columns(serve_topics(tokens, keys, model).withColumn(column, F.date_add(column, TEXT_LAG_DAYS)), column, prefix)
    names = [c for c in topics.columns if c != "date"]
    first, last = _days_before(start, CARRIED_DAYS - 1), _days_before(end, 1)
    days = tokens.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date"))
    recent = Window.partitionBy(F.lit(0)).orderBy("date").rowsBetween(1 - CARRIED_DAYS, 0)  # a row for each day of the panel
    known = days.join(topics.select("date", F.struct(*names).alias("known")), "date", "left")
    carried = known.withColumn("known", F.last("known", ignorenulls=True).over(recent)).where(F.col("date") >= F.lit(start[:10]).cast("date"))
    return carried.select("date", *[F.coalesce(F.col(f"known.{c}"), F.lit(0.0)).alias(c) for c in names])


def feature_panel(feeds: Feeds, preparation: Preparation, start: str, end: str) -> DataFrame:
    """Every location and hour from the day ``start`` to before the day ``end`` with the 94 features and the label.

    A day's features come from alarms that started before it, its weather, and texts
    of earlier days. They don't depend on how many days are asked for, and read the
    feeds only as far back as values are carried; alarm history reads the intervals.
    """
    first_text, end_text = _days_before(start, TEXT_LAG_DAYS + CARRIED_DAYS - 1), _days_before(end, TEXT_LAG_DAYS)
    reports = _daily_topics(feeds.report_tokens(first_text, end_text), KEYS, "report_date", preparation.reports, "svd_comp_", start, end)
    channels = _daily_topics(feeds.message_tokens(first_text, end_text), ["date"], "date", preparation.messages, "svd2_comp_", start, end)
    panel = interval_history(feeds.intervals, feeds.locations, "location_uid", start, end)
    panel = panel.withColumn(GAP, F.coalesce(GAP, F.lit(preparation.values[GAP])))
    # The few days of topics and the weather windows are stored, so that joins know their sizes.
    joined = (panel.join(unfolded_side(cut_lineage(_hourly_weather(feeds, preparation, start, end))), ["location_uid", "hour_start"])
              .withColumn("date", F.to_date("hour_start"))
              .join(cut_lineage(reports.join(channels, "date")), "date"))
    return calendar_columns(joined).withColumn("location_id", F.col("location_uid")).select(
        "location_uid", "hour_start", "is_alarm_active", *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])
