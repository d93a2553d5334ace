"""Weather feed: nested hourly responses to one row per location and local
hour, quality reports, gap filling and the hourly weather model features.

A response covers several local days, each with its hours. A week may be
fetched again later with revised values; per (location, hour) the latest
fetch wins (then the larger response id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import category_flags, seconds_after_midnight
from panelcast.operators.aggregates import exact_percentiles, pearson_pairs
from panelcast.operators.intervals import hour_grid
from panelcast.operators.relational import replicate_entity
from panelcast.operators.windows import forward_fill, interpolate_by_position
from panelcast.plans.panels import (
    INTERVAL_HISTORY_PANEL_SQL, PANEL_GRID_CTE, PERIOD_END, PERIOD_START, interval_history_panel, location_entities,
)
from panelcast.session import cut_lineage, run_folder
from panelcast.sources.store import read_stored, upsert
from panelcast.sources.tables import read_table, small_side, unfolded_side

HOUR_FIELDS = ["temp", "feelslike", "dew", "humidity", "precip", "precipprob", "preciptype", "snow",
               "snowdepth", "windgust", "windspeed", "winddir", "pressure", "visibility", "cloudcover",
               "severerisk", "conditions"]
DAY_FIELDS = ["tempmax", "tempmin", "precipcover", "moonphase", "sunrise", "sunset", "description"]
WEATHER_COLUMNS = ["location_uid", "ts", "response_id", *HOUR_FIELDS, *DAY_FIELDS]


def weather_candidates(responses: DataFrame) -> DataFrame:
    """Every hour of every day of every response, with its local ``ts``; days
    without hours give nothing."""
    days = responses.select("response_id", "location_uid", "fetched_at", F.explode("days").alias("d"))
    hours = days.select("response_id", "location_uid", "fetched_at", "d", F.explode("d.hours").alias("h"))
    ts = F.concat_ws(" ", F.col("d.datetime"), F.col("h.datetime")).try_cast("timestamp_ntz")
    return hours.select(
        "location_uid", ts.alias("ts"), "response_id", "fetched_at",
        *[F.col(f"h.{c}").alias(c) for c in HOUR_FIELDS],
        *[F.col(f"d.{c}").alias(c) for c in DAY_FIELDS])


def latest_hours(candidates: DataFrame) -> DataFrame:
    """Per (location, ts) the candidate of the latest fetch, then larger id.
    A partial aggregation: a location fetched many times is spread over its
    hours, never gathered in one task."""
    cols = [c for c in candidates.columns if c not in ("location_uid", "ts")]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "response_id")).alias("b")
    return candidates.groupBy("location_uid", "ts").agg(best).select(
        "location_uid", "ts", *[F.col(f"b.{c}").alias(c) for c in cols])


def weather_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather hours of a source folder (computed, not stored)."""
    return latest_hours(weather_candidates(read_table(spark, source_dir, "weather_responses"))).select(
        *WEATHER_COLUMNS)


def store_weather_hours(spark: SparkSession, responses: DataFrame, table_dir: str) -> None:
    """Upsert responses into the hourly weather table keyed by (location, ts),
    partitioned by local date. The latest fetch wins whatever the arrival
    order; replaying the same or older responses changes nothing."""
    rows = latest_hours(weather_candidates(responses)).withColumn("date", F.to_date("ts"))
    upsert(spark, rows, table_dir, keys=["location_uid", "ts"],
           order=[F.col("fetched_at"), F.col("response_id")], partition_by=["date"])


def ingest_weather_responses(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Flatten the responses of ``source_dir`` into the stored hourly weather
    table and return its rows."""
    store_dir = store_dir or run_folder(spark, "weather-store")
    store_weather_hours(spark, read_table(spark, source_dir, "weather_responses"), store_dir)
    return read_stored(spark, store_dir).select(*WEATHER_COLUMNS)


def weather_duplicate_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location-hours delivered by more than one response: copies, distinct
    responses, the spread of temperature and the response the upsert keeps."""
    cand = weather_candidates(read_table(spark, source_dir, "weather_responses"))
    groups = cand.groupBy("location_uid", "ts").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("response_id").alias("responses"),
        F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"),
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("kept_response_id"))
    dup = groups.filter(F.col("copies") > 1)
    surplus = dup.select(F.sum(F.col("copies") - 1)).scalar()
    return dup.withColumn("surplus_total", surplus.cast("long"))


def weather_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per weather column over all weather hours (an empty list is not null)."""
    hours = weather_hours(spark, source_dir)
    cols = [c for c in WEATHER_COLUMNS if c not in ("location_uid", "ts")]
    counts = hours.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in cols])))
    return long.select("column", "nulls", F.col("_rows").alias("rows"),
                       (100.0 * F.col("nulls") / F.col("_rows")).alias("null_pct"))


def weather_missing_rate(spark: SparkSession, source_dir: str,
                         columns: tuple[str, ...] = ("visibility", "windgust", "pressure")) -> DataFrame:
    """Percent missing per column by month, oblast, oblast and month, and hour."""
    locations = read_table(spark, source_dir, "locations").select("location_uid", "oblast_id")
    hours = weather_hours(spark, source_dir).join(small_side(locations), on="location_uid").select(
        F.trunc(F.col("ts").cast("date"), "month").alias("month"), "oblast_id",
        F.hour("ts").alias("hour"), *columns)
    sets = {"month": ["month"], "oblast": ["oblast_id"], "oblast_month": ["oblast_id", "month"],
            "hour": ["hour"]}
    counted = hours.groupingSets(list(sets.values()), "month", "oblast_id", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns],
        F.grouping_id().alias("_gid"))
    gid_name = F.when(F.col("_gid") == 0b011, "month").when(F.col("_gid") == 0b101, "oblast") \
        .when(F.col("_gid") == 0b001, "oblast_month").otherwise("hour")
    return counted.select(
        gid_name.alias("grouping"), "month", F.col("oblast_id").cast("int"), F.col("hour").cast("int"),
        "rows", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_null_{c}").alias("_n"))
                                   for c in columns]))
    ).select("column", "grouping", "month", "oblast_id", "hour", "rows",
             (100.0 * F.col("_n") / F.col("rows")).alias("missing_pct"))


def daily_extremes_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location-days whose reported daily max or min temperature differs from
    the extremes of its hourly values (null differs from a number)."""
    hours = weather_hours(spark, source_dir)
    days = hours.groupBy("location_uid", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.max("tempmax").alias("tempmax"), F.max("temp").alias("hourly_max"),
        F.max("tempmin").alias("tempmin"), F.min("temp").alias("hourly_min"))
    differs = (~F.col("hourly_max").eqNullSafe(F.col("tempmax"))) | (~F.col("hourly_min").eqNullSafe(F.col("tempmin")))
    return days.filter(differs).select("location_uid", "date", "hours", "tempmax", "hourly_max",
                                       "tempmin", "hourly_min")


def correct_readings(hours: DataFrame, corrections: DataFrame, columns: tuple[str, ...] = ("temp", "pressure")) -> DataFrame:
    """Weather hours with a table of corrections (location_uid, ts, column, value)
    applied, and the day's temperature extremes worked out anew.

    A correction overwrites only the cell it names, with null too; ``corrected``
    counts the cells overwritten in a row. Of several corrections of one cell
    the greatest value counts; those of missing rows or other columns do nothing."""
    key = ["location_uid", "ts"]
    fixes = corrections.groupBy(*key).agg(
        *[F.max(F.when(F.col("column") == c, F.struct("value"))).alias(f"_{c}") for c in columns])
    given = hours.select(*key, *columns).join(fixes, key, "left")
    fixed = given.select(*key, *[F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c) for c in columns],
                         sum(F.col(f"_{c}").isNotNull().cast("int") for c in columns).alias("corrected"))
    day = Window.partitionBy("location_uid", F.to_date("ts"))
    return fixed.select(*key, *columns, F.max("temp").over(day).alias("tempmax"), F.min("temp").over(day).alias("tempmin"), "corrected")


def weather_outlier_context(spark: SparkSession, source_dir: str, before: int = 3, after: int = 3) -> DataFrame:
    """Each suspect reading (|temp| > 60 or pressure 0) with the rows from
    ``before`` rows before to ``after`` rows after it at the same location."""
    hours = weather_hours(spark, source_dir).select("location_uid", "ts", "temp", "pressure")
    w = Window.partitionBy("location_uid").orderBy("ts")
    numbered = hours.withColumn("_rn", F.row_number().over(w))
    suspect = (F.abs(F.col("temp")) > 60) | (F.col("pressure") == 0)
    probes = numbered.filter(F.coalesce(suspect, F.lit(False))).select(
        "location_uid", F.col("ts").alias("suspect_ts"), "_rn",
        F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("offset"))
    probes = probes.withColumn("_rn", F.col("_rn") + F.col("offset"))
    return probes.join(numbered, on=["location_uid", "_rn"]).select(
        "location_uid", "suspect_ts", F.col("offset").cast("int"), "ts", "temp", "pressure")


def interpolate_weather_gaps(spark: SparkSession, source_dir: str,
                             columns: tuple[str, ...] = ("visibility", "windgust", "pressure")) -> DataFrame:
    """Fill gaps linearly by row position within each location and local day;
    edge gaps take the nearest value, days without values stay null."""
    hours = weather_hours(spark, source_dir).select("location_uid", "ts", *columns)
    filled = interpolate_by_position(hours, list(columns), ["location_uid", F.to_date("ts")], "ts")
    return filled.select("location_uid", "ts", *columns)


def fill_historical_median(spark: SparkSession, source_dir: str, column: str = "visibility",
                           cutoff: str = "2024-04-01 00:00:00") -> DataFrame:
    """From ``cutoff`` on, fill gaps with the location's exact median of the
    values reported before the cutoff; ``filled`` marks the filled rows."""
    hours = weather_hours(spark, source_dir).select("location_uid", "ts", column)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    med = exact_percentiles(hours.filter(F.col("ts") < cut), column, ["location_uid"], [0.5], ["_med"])
    joined = hours.join(med.select("location_uid", "_med"), on="location_uid", how="left")
    take = F.col(column).isNull() & (F.col("ts") >= cut) & F.col("_med").isNotNull()
    return joined.select("location_uid", "ts",
                         F.when(take, F.col("_med")).otherwise(F.col(column)).alias(column),
                         take.alias("filled"))


IMPUTATION_METHODS = ("interpolate", "median", "none")


def derive_imputation_policy(hours: DataFrame, column: str, cutoff: str) -> DataFrame:
    """One imputation method per location for ``column`` from its reporting
    after ``cutoff``: ``median`` when nothing was reported after it (nothing
    to interpolate from), ``interpolate`` when some hours were reported
    (sparser reporting), ``none`` when no hour after it is missing."""
    after = F.col("ts") >= F.lit(cutoff).cast("timestamp_ntz")
    missing = F.sum(F.when(after & F.col(column).isNull(), 1).otherwise(0))
    reported = F.sum(F.when(after & F.col(column).isNotNull(), 1).otherwise(0))
    return hours.groupBy("location_uid").agg(missing.alias("_missing"), reported.alias("_reported")).select(
        "location_uid",
        F.when(F.col("_missing") == 0, "none").when(F.col("_reported") == 0, "median")
         .otherwise("interpolate").alias("method"))


def impute_by_policy(hours: DataFrame, column: str, policy: DataFrame, cutoff: str) -> DataFrame:
    """Fill gaps of ``column`` from ``cutoff`` on as each location's policy
    says: ``interpolate`` linearly by position within the location's day,
    ``median`` with the location's median of values reported before the
    cutoff, ``none`` not at all. Gaps still open afterwards, before the cutoff
    included, take the median of the partly filled column over all rows.
    ``filled_by`` names the step that filled a row (null when reported)."""
    after = F.col("ts") >= F.lit(cutoff).cast("timestamp_ntz")
    base = hours.select("location_uid", "ts", column).join(
        small_side(policy.select("location_uid", "method")), on="location_uid", how="left")
    base = base.withColumn("_after", after).withColumn("_raw", F.col(column))
    interp = interpolate_by_position(base, [column], ["location_uid", F.to_date("ts"), "_after"], "ts")
    medians = exact_percentiles(base.filter(~F.col("_after") & (F.col("method") == "median")), column,
                                ["location_uid"], [0.5], ["_hist"]).select("location_uid", "_hist")
    joined = interp.join(medians, on="location_uid", how="left")
    use_interp = F.col("_after") & (F.col("method") == "interpolate")
    use_median = F.col("_after") & (F.col("method") == "median")
    value = (F.when(F.col("_raw").isNotNull(), F.col("_raw"))
              .when(use_interp, F.col(column))
              .when(use_median, F.col("_hist")))
    step = (F.when(F.col("_raw").isNotNull(), F.lit(None).cast("string"))
             .when(use_interp & F.col(column).isNotNull(), "interpolated")
             .when(use_median & F.col("_hist").isNotNull(), "historical_median"))
    # The global median and the output both read the partly filled column;
    # stored once, the interpolation windows are not run twice.
    partly = cut_lineage(joined.select("location_uid", "ts", "method", value.cast("double").alias(column),
                                       step.alias("filled_by")))
    overall = exact_percentiles(partly, column, [], [0.5], ["_global"]).select("_global").first()
    fill = overall["_global"] if overall is not None else None
    late = F.col(column).isNull() & F.lit(fill).isNotNull()
    return partly.select(
        "location_uid", "ts", "method",
        F.coalesce(F.col(column), F.lit(fill).cast("double")).alias(column),
        F.when(late, "global_median").otherwise(F.col("filled_by")).alias("filled_by"))


def impute_weather_by_policy(spark: SparkSession, source_dir: str, column: str = "visibility",
                             cutoff: str = "2024-04-01 00:00:00") -> DataFrame:
    """Visibility gaps filled per location by the policy derived from its
    reporting after ``cutoff``, then by the global median."""
    hours = weather_hours(spark, source_dir).select("location_uid", "ts", column)
    return impute_by_policy(hours, column, derive_imputation_policy(hours, column, cutoff), cutoff)


def city_region_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, the weather address of its city location with the smallest
    id (source) and the region's name (alias): the city stands for its region."""
    locations = read_table(spark, source_dir, "locations")
    cities = locations.filter(F.col("location_type") == "city").filter(F.col("address").isNotNull())
    first = cities.groupBy("oblast_id").agg(F.min_by("address", "location_uid").alias("source"))
    regions = read_table(spark, source_dir, "oblasts").select("oblast_id", F.col("oblast_name").alias("alias"))
    return first.join(small_side(regions), on="oblast_id").select("source", "alias")


def replicate_location_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather hours keyed by weather address, each region's city hours copied
    under the region's name so that region-level features find weather."""
    locations = read_table(spark, source_dir, "locations").select("location_uid", "address")
    hours = weather_hours(spark, source_dir).join(small_side(locations), on="location_uid").select(
        "address", "ts", *[c for c in HOUR_FIELDS if c not in ("preciptype", "conditions")])
    return replicate_entity(hours, "address", small_side(city_region_pairs(spark, source_dir)))


def precip_type_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rain, snow and mixed flags per weather hour, in membership and exact mode."""
    hours = weather_hours(spark, source_dir)
    member = category_flags(F.col("preciptype"), "membership")
    exact = category_flags(F.col("preciptype"), "exact")
    return hours.select("location_uid", "ts",
                        member[0].alias("rain_bin"), member[1].alias("snow_bin"), member[2].alias("rain_snow_bin"),
                        exact[0].alias("exact_rain"), exact[1].alias("exact_snow"), exact[2].alias("exact_rain_snow"))


def pack_weather_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each weather hour as its keys plus one JSON object of all other fields,
    nulls written out, the stored form of the hourly weather table."""
    hours = weather_hours(spark, source_dir)
    fields = [*HOUR_FIELDS, *DAY_FIELDS]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return hours.select("location_uid", "ts", payload.alias("data"))


# Sensor corrections: readings outside these ranges are treated as missing.
VALID_RANGES = {"temp": (-60.0, 60.0), "pressure": (850.0, 1100.0)}
VISIBILITY_FILL = 16.22
MEDIAN_FILLED = ["dew", "snow", "temp", "precip", "tempmax", "tempmin", "winddir", "humidity", "pressure",
                 "windgust", "moonphase", "snowdepth", "windspeed", "cloudcover", "visibility", "precipcover"]


def corrected_hours(hours: DataFrame) -> DataFrame:
    """Weather hours after range corrections, per location-day interpolation of
    temp and pressure, and a constant for missing visibility."""
    df = hours
    for c, (lo, hi) in VALID_RANGES.items():
        df = df.withColumn(c, F.when(F.col(c).between(lo, hi), F.col(c)))
    df = interpolate_by_position(df, ["temp", "pressure"], ["location_uid", F.to_date("ts")], "ts")
    return df.withColumn("visibility", F.coalesce(F.col("visibility"), F.lit(VISIBILITY_FILL)))


def column_medians(corrected: DataFrame) -> DataFrame:
    """(column, median) of each numeric weather column over its reported values."""
    long = corrected.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                               for c in MEDIAN_FILLED])))
    return exact_percentiles(long, "value", ["column"], [0.5], ["median"]).select("column", "median")


def weather_features(hours: DataFrame, medians: dict[str, float | None] | None = None) -> DataFrame:
    """The 23 hourly weather model features from weather hours: corrections,
    column medians for what is still missing, precipitation flags and daylight
    seconds. ``medians`` are known fill values, such as those a model was trained
    with; without them they are taken from ``hours``."""
    df = corrected_hours(hours)
    if medians is None:
        # The medians and the output both read the corrected hours; stored once,
        # the flattening and interpolation windows are not recomputed per branch.
        df = cut_lineage(df)
        # One scalar subquery holding every column's median.
        med_row = column_medians(df).groupBy().pivot("column", MEDIAN_FILLED).agg(F.first("median"))
        med = med_row.select(F.struct(*MEDIAN_FILLED)).scalar()
        med_cols = {c: med.getField(c) for c in MEDIAN_FILLED}
    else:
        med_cols = {c: F.lit(medians.get(c)).cast("double") for c in MEDIAN_FILLED}
    flags = category_flags(F.col("preciptype"), "membership")
    sunrise = seconds_after_midnight(F.col("sunrise"))
    sunset = seconds_after_midnight(F.col("sunset"))
    return df.select(
        "location_uid", "ts",
        *[F.coalesce(F.col(c), med_cols[c]).alias(c) for c in MEDIAN_FILLED],
        F.when(F.col("precipprob") > 0, 1).otherwise(0).alias("precipprob_binary"),
        flags[0].alias("rain_bin"), flags[1].alias("snow_bin"), flags[2].alias("rain_snow_bin"),
        sunrise.alias("sunrise_seconds"), sunset.alias("sunset_seconds"),
        (sunset - sunrise).alias("daylight_duration_seconds"))


WEATHER_FEATURES = [*MEDIAN_FILLED, "precipprob_binary", "rain_bin", "snow_bin", "rain_snow_bin",
                    "sunrise_seconds", "sunset_seconds", "daylight_duration_seconds"]


def prepare_weather_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the weather hours and derive the 23 hourly weather features."""
    return weather_features(weather_hours(spark, source_dir))


def forward_fill_weather(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                         end: str = PERIOD_END,
                         columns: tuple[str, ...] = ("temp", "pressure", "visibility", "windspeed")) -> DataFrame:
    """Weather on the full location-hour grid, each location's last known
    values carried forward into gaps; leading gaps stay null."""
    grid = hour_grid(location_entities(spark, source_dir), "location_uid", start, end)
    hours = weather_hours(spark, source_dir).select("location_uid", F.col("ts").alias("hour_start"), *columns)
    joined = grid.join(unfolded_side(hours), on=["location_uid", "hour_start"], how="left")
    return forward_fill(joined, list(columns), ["location_uid"], "hour_start").select(
        "location_uid", "hour_start", *columns)


def panel_weather_missing_keys(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                               end: str = PERIOD_END) -> DataFrame:
    """Grid keys (location x local hour) without a weather hour."""
    grid = hour_grid(location_entities(spark, source_dir), "location_uid", start, end)
    hours = weather_hours(spark, source_dir).select("location_uid", F.col("ts").alias("hour_start"))
    return grid.join(unfolded_side(hours), on=["location_uid", "hour_start"], how="left_anti").distinct()


CORRELATED = ["temp", "dew", "humidity", "precip", "windspeed", "pressure", "visibility", "cloudcover",
              "is_alarm_active"]


def weather_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations between hourly weather and the alarm label over
    pairwise-complete rows of the weather hours joined to the panel."""
    panel = interval_history_panel(spark, source_dir).select(
        "location_uid", F.col("hour_start").alias("ts"), "is_alarm_active")
    joined = unfolded_side(weather_hours(spark, source_dir)).join(panel, on=["location_uid", "ts"])
    return pearson_pairs(joined, CORRELATED)



# Reference SQL (DuckDB).
WEATHER_HOURS_CTE = """
w_days AS (SELECT response_id, location_uid, fetched_at, unnest(days) AS d FROM weather_responses),
w_cand AS (
    SELECT location_uid, (d.datetime || ' ' || h.datetime)::TIMESTAMP AS ts, response_id, fetched_at,
           h.temp, h.feelslike, h.dew, h.humidity, h.precip, h.precipprob, h.preciptype, h.snow, h.snowdepth,
           h.windgust, h.windspeed, h.winddir, h.pressure, h.visibility, h.cloudcover, h.severerisk,
           h.conditions, d.tempmax, d.tempmin, d.precipcover, d.moonphase, d.sunrise, d.sunset, d.description
    FROM (SELECT *, unnest(d.hours) AS h FROM w_days)
),
wh AS (
    SELECT * EXCLUDE (fetched_at, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY location_uid, ts ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM w_cand) WHERE rn = 1
)"""

INGEST_WEATHER_RESPONSES_SQL = "WITH " + WEATHER_HOURS_CTE + "\nSELECT * FROM wh"

WEATHER_DUPLICATE_HOURS_SQL = "WITH " + WEATHER_HOURS_CTE + """,
g AS (
    SELECT location_uid, ts, count(*) AS copies, count(DISTINCT response_id) AS responses,
           min(temp) AS temp_min, max(temp) AS temp_max,
           arg_max(response_id, (fetched_at, response_id)) AS kept_response_id
    FROM w_cand GROUP BY location_uid, ts HAVING count(*) > 1
)
SELECT *, (SELECT sum(copies - 1) FROM g)::BIGINT AS surplus_total FROM g"""

_PROFILED = [c for c in WEATHER_COLUMNS if c not in ("location_uid", "ts")]
WEATHER_NULL_PROFILE_SQL = "WITH " + WEATHER_HOURS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM wh" for c in _PROFILED)

WEATHER_MISSING_RATE_SQL = "WITH " + WEATHER_HOURS_CTE + """,
j AS (SELECT date_trunc('month', ts)::DATE AS month, l.oblast_id, hour(ts) AS hour, visibility, windgust, pressure
      FROM wh JOIN locations l USING (location_uid)),
g AS (
    SELECT 'month' AS grouping, month, NULL::INT AS oblast_id, NULL::INT AS hour, count(*) AS rows,
           count(*) FILTER (WHERE visibility IS NULL) AS nv, count(*) FILTER (WHERE windgust IS NULL) AS nw,
           count(*) FILTER (WHERE pressure IS NULL) AS np FROM j GROUP BY month
    UNION ALL SELECT 'oblast', NULL, oblast_id, NULL, count(*), count(*) FILTER (WHERE visibility IS NULL),
           count(*) FILTER (WHERE windgust IS NULL), count(*) FILTER (WHERE pressure IS NULL) FROM j GROUP BY oblast_id
    UNION ALL SELECT 'oblast_month', month, oblast_id, NULL, count(*), count(*) FILTER (WHERE visibility IS NULL),
           count(*) FILTER (WHERE windgust IS NULL), count(*) FILTER (WHERE pressure IS NULL) FROM j
           GROUP BY oblast_id, month
    UNION ALL SELECT 'hour', NULL, NULL, hour, count(*), count(*) FILTER (WHERE visibility IS NULL),
           count(*) FILTER (WHERE windgust IS NULL), count(*) FILTER (WHERE pressure IS NULL) FROM j GROUP BY hour
)
SELECT 'visibility' AS column, grouping, month, oblast_id, hour, rows, 100.0 * nv / rows AS missing_pct FROM g
UNION ALL SELECT 'windgust', grouping, month, oblast_id, hour, rows, 100.0 * nw / rows FROM g
UNION ALL SELECT 'pressure', grouping, month, oblast_id, hour, rows, 100.0 * np / rows FROM g"""

DAILY_EXTREMES_CHECK_SQL = "WITH " + WEATHER_HOURS_CTE + """,
d AS (SELECT location_uid, ts::DATE AS date, count(*) AS hours, max(tempmax) AS tempmax, max(temp) AS hourly_max,
             max(tempmin) AS tempmin, min(temp) AS hourly_min FROM wh GROUP BY ALL)
SELECT * FROM d WHERE hourly_max IS DISTINCT FROM tempmax OR hourly_min IS DISTINCT FROM tempmin"""

WEATHER_OUTLIER_CONTEXT_SQL = "WITH " + WEATHER_HOURS_CTE + """,
n AS (SELECT location_uid, ts, temp, pressure,
             row_number() OVER (PARTITION BY location_uid ORDER BY ts) AS rn FROM wh),
s AS (SELECT location_uid, ts AS suspect_ts, rn FROM n WHERE abs(temp) > 60 OR pressure = 0)
SELECT s.location_uid, s.suspect_ts, (n.rn - s.rn)::INT AS offset, n.ts, n.temp, n.pressure
FROM s JOIN n ON n.location_uid = s.location_uid AND n.rn BETWEEN s.rn - 3 AND s.rn + 3"""

_INTERP = """CASE WHEN {c} IS NOT NULL THEN {c}
     WHEN pv_{c} IS NOT NULL AND nv_{c} IS NOT NULL THEN pv_{c} + (nv_{c} - pv_{c}) * (pos - pp_{c}) / (np_{c} - pp_{c})
     ELSE coalesce(pv_{c}, nv_{c}) END"""


def _interp_windows(c: str) -> str:
    back = "OVER (PARTITION BY location_uid, ts::DATE ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    ahead = "OVER (PARTITION BY location_uid, ts::DATE ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return (f"last({c} IGNORE NULLS) {back} AS pv_{c}, "
            f"last(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {back} AS pp_{c}, "
            f"first({c} IGNORE NULLS) {ahead} AS nv_{c}, "
            f"first(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {ahead} AS np_{c}")


INTERPOLATE_WEATHER_GAPS_SQL = "WITH " + WEATHER_HOURS_CTE + """,
p AS (SELECT *, row_number() OVER (PARTITION BY location_uid, ts::DATE ORDER BY ts) AS pos FROM wh),
q AS (SELECT *, """ + ", ".join(_interp_windows(c) for c in ("visibility", "windgust", "pressure")) + """ FROM p)
SELECT location_uid, ts, """ + ", ".join(_INTERP.format(c=c) + f" AS {c}"
                                         for c in ("visibility", "windgust", "pressure")) + " FROM q"

FILL_HISTORICAL_MEDIAN_SQL = "WITH " + WEATHER_HOURS_CTE + """,
m AS (SELECT location_uid, median(visibility) AS med FROM wh
      WHERE ts < TIMESTAMP '2024-04-01 00:00:00' AND visibility IS NOT NULL GROUP BY location_uid)
SELECT location_uid, ts,
       CASE WHEN visibility IS NULL AND ts >= TIMESTAMP '2024-04-01 00:00:00' AND m.med IS NOT NULL
            THEN m.med ELSE visibility END AS visibility,
       coalesce(visibility IS NULL AND ts >= TIMESTAMP '2024-04-01 00:00:00' AND m.med IS NOT NULL, false) AS filled
FROM wh LEFT JOIN m USING (location_uid)"""

IMPUTE_WEATHER_BY_POLICY_SQL = "WITH " + WEATHER_HOURS_CTE + """,
b AS (SELECT location_uid, ts, visibility AS v, ts >= TIMESTAMP '2024-04-01 00:00:00' AS after FROM wh),
pol AS (SELECT location_uid,
               CASE WHEN count(*) FILTER (WHERE after AND v IS NULL) = 0 THEN 'none'
                    WHEN count(*) FILTER (WHERE after AND v IS NOT NULL) = 0 THEN 'median'
                    ELSE 'interpolate' END AS method
        FROM b GROUP BY location_uid),
p AS (SELECT b.*, pol.method,
             row_number() OVER (PARTITION BY location_uid, ts::DATE, after ORDER BY ts) AS pos
      FROM b JOIN pol USING (location_uid)),
q AS (SELECT *,
        last(v IGNORE NULLS) OVER bk AS pv, last(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER bk AS pp,
        first(v IGNORE NULLS) OVER ah AS nv, first(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER ah AS np
      FROM p
      WINDOW bk AS (PARTITION BY location_uid, ts::DATE, after ORDER BY ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             ah AS (PARTITION BY location_uid, ts::DATE, after ORDER BY ts
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
hist AS (SELECT location_uid, median(v) AS med FROM b WHERE NOT after AND v IS NOT NULL GROUP BY location_uid),
partly AS (
    SELECT q.location_uid, ts, method, v,
           CASE WHEN v IS NOT NULL THEN v
                WHEN after AND method = 'interpolate' THEN
                     CASE WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp)
                          ELSE coalesce(pv, nv) END
                WHEN after AND method = 'median' THEN hist.med END AS v1
    FROM q LEFT JOIN hist USING (location_uid)),
g AS (SELECT median(v1) AS gm FROM partly)
SELECT location_uid, ts, method, coalesce(v1, gm) AS visibility,
       CASE WHEN v IS NOT NULL THEN NULL
            WHEN v1 IS NOT NULL THEN CASE method WHEN 'interpolate' THEN 'interpolated' ELSE 'historical_median' END
            WHEN gm IS NOT NULL THEN 'global_median' END AS filled_by
FROM partly, g"""

_REPLICATED = ", ".join(c for c in HOUR_FIELDS if c not in ("preciptype", "conditions"))
REPLICATE_LOCATION_ROWS_SQL = "WITH " + WEATHER_HOURS_CTE + f""",
h AS (SELECT l.address, wh.ts, {_REPLICATED} FROM wh JOIN locations l USING (location_uid)),
pairs AS (SELECT arg_min(address, location_uid) AS source, o.oblast_name AS alias
          FROM locations JOIN oblasts o USING (oblast_id)
          WHERE location_type = 'city' AND address IS NOT NULL GROUP BY oblast_id, o.oblast_name)
SELECT * FROM h
UNION ALL
SELECT pairs.alias AS address, ts, {_REPLICATED} FROM h JOIN pairs ON h.address = pairs.source"""

PRECIP_TYPE_FLAGS_SQL = "WITH " + WEATHER_HOURS_CTE + """
SELECT location_uid, ts,
       CASE WHEN coalesce(list_contains(preciptype, 'rain'), false) THEN 1 ELSE 0 END AS rain_bin,
       CASE WHEN coalesce(list_contains(preciptype, 'snow'), false) THEN 1 ELSE 0 END AS snow_bin,
       CASE WHEN coalesce(list_contains(preciptype, 'rain') AND list_contains(preciptype, 'snow'), false)
            THEN 1 ELSE 0 END AS rain_snow_bin,
       CASE WHEN coalesce(preciptype = ['rain'], false) THEN 1 ELSE 0 END AS exact_rain,
       CASE WHEN coalesce(preciptype = ['snow'], false) THEN 1 ELSE 0 END AS exact_snow,
       CASE WHEN coalesce(list_sort(preciptype) = ['rain', 'snow'], false) THEN 1 ELSE 0 END AS exact_rain_snow
FROM wh"""

FORWARD_FILL_WEATHER_SQL = "WITH " + WEATHER_HOURS_CTE + "," + PANEL_GRID_CTE + """,
j AS (SELECT g.location_uid, g.hour_start, w.temp, w.pressure, w.visibility, w.windspeed
      FROM grid g LEFT JOIN wh w ON w.location_uid = g.location_uid AND w.ts = g.hour_start)
SELECT location_uid, hour_start,
       last(temp IGNORE NULLS) OVER w AS temp, last(pressure IGNORE NULLS) OVER w AS pressure,
       last(visibility IGNORE NULLS) OVER w AS visibility, last(windspeed IGNORE NULLS) OVER w AS windspeed
FROM j WINDOW w AS (PARTITION BY location_uid ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

PANEL_WEATHER_MISSING_KEYS_SQL = "WITH " + WEATHER_HOURS_CTE + "," + PANEL_GRID_CTE + """
SELECT DISTINCT g.location_uid, g.hour_start FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM wh WHERE wh.location_uid = g.location_uid AND wh.ts = g.hour_start)"""

_CLEANED = ", ".join(
    ["location_uid", "ts", "CASE WHEN temp BETWEEN -60 AND 60 THEN temp END AS temp",
     "CASE WHEN pressure BETWEEN 850 AND 1100 THEN pressure END AS pressure"]
    + [c for c in WEATHER_COLUMNS if c not in ("location_uid", "ts", "temp", "pressure", "response_id")])
_FILLED_INNER = ", ".join(
    [c for c in WEATHER_COLUMNS if c not in ("ts", "temp", "pressure", "visibility", "response_id")]
    + ["ts", _INTERP.format(c="temp") + " AS temp", _INTERP.format(c="pressure") + " AS pressure",
       "coalesce(visibility, 16.22) AS visibility"])


def _seconds(c: str) -> str:
    return (f"(try_cast(split_part({c}, ':', 1) AS INT) * 3600 + try_cast(split_part({c}, ':', 2) AS INT) * 60"
            f" + try_cast(split_part({c}, ':', 3) AS INT))")


PREPARE_WEATHER_FEATURES_SQL = "WITH " + WEATHER_HOURS_CTE + f""",
c AS (SELECT {_CLEANED} FROM wh),
p AS (SELECT *, row_number() OVER (PARTITION BY location_uid, ts::DATE ORDER BY ts) AS pos FROM c),
q AS (SELECT *, {_interp_windows("temp")}, {_interp_windows("pressure")} FROM p),
r AS (SELECT {_FILLED_INNER} FROM q)
SELECT location_uid, ts, """ + ", ".join(
    f"coalesce({c}, (SELECT median({c}) FROM r)) AS {c}" for c in MEDIAN_FILLED) + f""",
       CASE WHEN precipprob > 0 THEN 1 ELSE 0 END AS precipprob_binary,
       CASE WHEN coalesce(list_contains(preciptype, 'rain'), false) THEN 1 ELSE 0 END AS rain_bin,
       CASE WHEN coalesce(list_contains(preciptype, 'snow'), false) THEN 1 ELSE 0 END AS snow_bin,
       CASE WHEN coalesce(list_contains(preciptype, 'rain') AND list_contains(preciptype, 'snow'), false)
            THEN 1 ELSE 0 END AS rain_snow_bin,
       {_seconds("sunrise")} AS sunrise_seconds, {_seconds("sunset")} AS sunset_seconds,
       {_seconds("sunset")} - {_seconds("sunrise")} AS daylight_duration_seconds
FROM r"""


def _pair_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    n = f"count(*) FILTER (WHERE {both})"
    vx = f"var_pop({x}) FILTER (WHERE {both})"
    vy = f"var_pop({y}) FILTER (WHERE {both})"
    r = "1.0" if x == y else f"corr({x}, {y}) FILTER (WHERE {both})"
    return (f"SELECT '{x}' AS x, '{y}' AS y, {n} AS n, "
            f"CASE WHEN {n} >= 2 AND {vx} > 0 AND {vy} > 0 THEN {r} END AS r FROM j")


WEATHER_CORRELATION_MATRIX_SQL = "WITH p AS (" + INTERVAL_HISTORY_PANEL_SQL + "), " + WEATHER_HOURS_CTE + """,
j AS (SELECT wh.*, p.is_alarm_active FROM wh JOIN p ON p.location_uid = wh.location_uid AND p.hour_start = wh.ts)
""" + "\nUNION ALL ".join(_pair_sql(x, y) for x in CORRELATED for y in CORRELATED)

WEATHER_UPSERT_STREAM_SQL = "WITH " + WEATHER_HOURS_CTE + """
SELECT location_uid, ts, response_id, temp, pressure, visibility, precip, preciptype FROM wh"""
