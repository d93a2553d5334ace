"""Explicit schemas of the raw feeds, so no scan ever infers types."""

from pyspark.sql import types as T

OBLASTS = T.StructType([
    T.StructField("oblast_id", T.IntegerType()),
    T.StructField("oblast_name", T.StringType()),
    T.StructField("name_local", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

OBLAST_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("oblast_id", T.IntegerType()),
])

LOCATIONS = T.StructType([
    T.StructField("location_uid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("oblast_id", T.IntegerType()),
    T.StructField("raion", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("address", T.StringType()),
])

ALARM_RECORDS = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("location_uid", T.LongType()),
    T.StructField("location_title", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("location_oblast", T.StringType()),
    T.StructField("location_raion", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("finished_at", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
    T.StructField("extra", T.StringType()),
])

WEATHER_HOUR = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("feelslike", T.DoubleType()),
    T.StructField("dew", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("precip", T.DoubleType()),
    T.StructField("precipprob", T.DoubleType()),
    T.StructField("preciptype", T.ArrayType(T.StringType())),
    T.StructField("snow", T.DoubleType()),
    T.StructField("snowdepth", T.DoubleType()),
    T.StructField("windgust", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()),
    T.StructField("winddir", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("visibility", T.DoubleType()),
    T.StructField("cloudcover", T.DoubleType()),
    T.StructField("severerisk", T.DoubleType()),
    T.StructField("conditions", T.StringType()),
])

WEATHER_DAY = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("tempmax", T.DoubleType()),
    T.StructField("tempmin", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("precipcover", T.DoubleType()),
    T.StructField("moonphase", T.DoubleType()),
    T.StructField("sunrise", T.StringType()),
    T.StructField("sunset", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("hours", T.ArrayType(WEATHER_HOUR)),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("location_uid", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("days", T.ArrayType(WEATHER_DAY)),
])

REPORT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CHANNEL_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sender_id", T.LongType()),
    T.StructField("posted_at", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("dumped_at", T.TimestampType()),
])

FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("location_uid", T.LongType()),
    T.StructField("target_hour", T.TimestampNTZType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("made_at", T.TimestampType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("trained_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_features", T.IntegerType()),
])

WORD_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

SCHEMAS = {
    "oblasts": OBLASTS,
    "oblast_aliases": OBLAST_ALIASES,
    "locations": LOCATIONS,
    "alarm_records": ALARM_RECORDS,
    "weather_responses": WEATHER_RESPONSES,
    "report_pages": REPORT_PAGES,
    "channel_messages": CHANNEL_MESSAGES,
    "forecasts": FORECASTS,
    "model_registry": MODEL_REGISTRY,
    "word_lists": WORD_LISTS,
}
