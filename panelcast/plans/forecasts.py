"""Stored forecasts: idempotent storage, evaluation against what happened,
threshold tuning, the forecast lookup and the daily forecast documents.

A forecast is a score for a (location, target hour, model version). Reruns
may store a second score for the same key; the earliest ``made_at`` (then the
smaller ``forecast_id``) is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.time import day_start
from panelcast.operators import metrics as M
from panelcast.operators.aggregates import exact_percentiles
from panelcast.operators.relational import join_keys
from panelcast.operators.intervals import latest_end_at_or_before, probe_overlaps
from panelcast.plans.alarms import ALARM_STATES_CTE, alarm_intervals
from panelcast.session import cut_lineage, run_folder
from panelcast.sources.store import insert_ignore, read_stored
from panelcast.sources.tables import read_table, small_side

THRESHOLD = 0.45
FORECAST_KEY = ["location_uid", "target_hour", "model_version"]


def first_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per (location, hour, version): earliest made_at, then smaller id."""
    cols = forecasts.columns
    first = F.min_by(F.struct(*cols), F.struct("made_at", "forecast_id")).alias("f")
    return forecasts.groupBy(*FORECAST_KEY).agg(first).select(*[F.col(f"f.{c}").alias(c) for c in cols])


def labelled_forecasts(spark: SparkSession, source_dir: str, keep_null_scores: bool = False) -> DataFrame:
    """Deduplicated forecasts with the 0/1 label (some interval of the
    location overlaps the target hour) and the prediction ``score > 0.45``."""
    fc = first_forecasts(read_table(spark, source_dir, "forecasts"))
    if not keep_null_scores:
        fc = fc.filter(F.col("score").isNotNull())
    fc = fc.withColumn("_hour_end", F.timestamp_add("HOUR", F.lit(1), F.col("target_hour")))
    probed = probe_overlaps(fc, alarm_intervals(spark, source_dir), "location_uid", ["forecast_id"],
                            "target_hour", "_hour_end")
    return probed.select(
        *fc.columns[:-1],
        F.col("overlaps").cast("int").alias("label"),
        F.when(F.col("score") > THRESHOLD, 1).otherwise(0).alias("prediction"),
        F.to_date("target_hour").alias("date"))


def forecast_classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 per model version."""
    return M.classification_metrics(labelled_forecasts(spark, source_dir), ["model_version"])


def evaluate_forecast_day(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per model version and forecast date: confusion matrix, rates and exact
    ROC AUC. Rows are stored keyed by (model_version, date), first row wins,
    so a rerun adds nothing; the stored rows are returned."""
    store_dir = store_dir or run_folder(spark, "daily-metrics")
    daily = daily_evaluation(spark, source_dir)
    insert_ignore(spark, daily, store_dir, keys=["model_version", "date"], order=[F.col("date")])
    return read_stored(spark, store_dir).select(*daily.columns)


def daily_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = labelled_forecasts(spark, source_dir)
    by = ["model_version", "date"]
    rates = M.classification_metrics(pairs, by)
    auc = M.roc_auc(pairs, by).select(*by, F.col("auc").alias("roc_auc"))
    conf = F.array(F.array("tn", "fp"), F.array("fn", "tp"))
    return join_keys(rates, auc, by).select(
        *by, "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "roc_auc",
        conf.alias("conf_matrix"))


def forecast_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC per (model version, oblast) and per model version over all
    oblasts (oblast_id null); forecasts of unknown locations are dropped."""
    locations = read_table(spark, source_dir, "locations").select("location_uid", "oblast_id")
    pairs = labelled_forecasts(spark, source_dir).join(small_side(locations), on="location_uid")
    groups = F.array(F.struct(F.col("oblast_id").alias("oblast_id"), F.lit(False).alias("_overall")),
                     F.struct(F.lit(None).cast("int").alias("oblast_id"), F.lit(True).alias("_overall")))
    both = pairs.select("model_version", F.inline(groups), "score", "label")
    return M.roc_auc(both, ["model_version", "oblast_id", "_overall"]).drop("_overall")


def forecast_mean_squared_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean squared error of the scores against the label per version and date."""
    return M.mean_squared_error(labelled_forecasts(spark, source_dir), ["model_version", "date"])


def forecast_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether scores can be read as probabilities: per model version and tenth of
    the score range, the mean score against the share of hours with an alarm.
    Scores outside 0 to 1 count in the outer bands; empty bands have no means."""
    band = sum((F.col("score") >= b / 10).cast("int") for b in range(1, 10))
    cells = (labelled_forecasts(spark, source_dir).where("not isnan(score)").groupBy("model_version", band.alias("band"))
             .agg(F.count("*").alias("forecasts"), F.avg("score").alias("mean_score"), F.avg("label").alias("active_rate")))
    by_band = F.map_from_entries(F.collect_list(F.struct("band", F.struct("forecasts", "mean_score", "active_rate"))))
    every = cells.groupBy("model_version").agg(by_band.alias("cells")).select(
        "model_version", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("band"), "cells")
    found = every.withColumn("cell", F.try_element_at("cells", "band")).select("model_version", "band", "cell.*")
    return found.na.fill(0, ["forecasts"]).withColumn("gap", F.col("mean_score") - F.col("active_rate"))


def forecast_pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision and recall at every distinct score used as threshold."""
    return M.pr_curve(labelled_forecasts(spark, source_dir), ["model_version"])


def best_f1_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model version, the threshold with the highest F1 (tuned and scored
    on the same forecasts)."""
    return M.best_f1_threshold(forecast_pr_curve(spark, source_dir), ["model_version"])


def precision_floor_threshold(spark: SparkSession, source_dir: str, floor: float = 0.4) -> DataFrame:
    """Per model version, the highest-recall threshold with precision >= floor."""
    return M.precision_floor_threshold(forecast_pr_curve(spark, source_dir), ["model_version"], floor)


def daily_metric_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily precision, recall, F1 and AUC per model version, with the change
    from that version's previous evaluated day."""
    daily = daily_evaluation(spark, source_dir)
    w = Window.partitionBy("model_version").orderBy("date")
    prev = {c: F.lag(c).over(w) for c in ("date", "recall", "precision", "roc_auc")}
    return daily.select(
        "model_version", "date", "precision", "recall", "f1", "roc_auc",
        prev["date"].alias("prev_date"),
        (F.col("recall") - prev["recall"]).alias("delta_recall"),
        (F.col("precision") - prev["precision"]).alias("delta_precision"),
        (F.col("roc_auc") - prev["roc_auc"]).alias("delta_roc_auc"))


# Daily monitoring goals per metric.
METRIC_GOALS = {"recall": 0.8, "precision": 0.3, "roc_auc": 0.8}


def metric_goal_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model version and metric: days evaluated, days meeting the goal,
    mean, min, exact quartiles and max of the daily values."""
    daily = cut_lineage(daily_evaluation(spark, source_dir))  # a few rows a day, read several times below
    long = daily.select("model_version", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(g).alias("goal"), F.col(m).cast("double").alias("value"))
        for m, g in METRIC_GOALS.items()]))).filter(F.col("value").isNotNull())
    by = ["model_version", "metric", "goal"]
    stats = long.groupBy(*by).agg(
        F.count_if(F.col("value") >= F.col("goal")).alias("days_meeting_goal"),
        F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_percentiles(long, "value", by, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return quart.join(stats, on=by).select(
        "model_version", "metric", "goal", F.col("n").alias("n_days"), "days_meeting_goal",
        "mean", "min", "q1", "median", "q3", "max")


def minutes_since_last_alarm_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every deduplicated forecast: the location's latest alarm end at or
    before the target hour, the minutes since it, and whether an alarm is
    active at that instant."""
    fc = first_forecasts(read_table(spark, source_dir, "forecasts")).select(
        "forecast_id", "location_uid", "target_hour")
    iv = alarm_intervals(spark, source_dir)
    asof = latest_end_at_or_before(fc, iv, "location_uid", ["forecast_id"], "target_hour")
    active = probe_overlaps(fc.withColumn("_t", F.col("target_hour")), iv, "location_uid", ["forecast_id"],
                            "target_hour", "_t", closed_point=True).select("forecast_id", "overlaps")
    minutes = F.timestamp_diff("MICROSECOND", F.col("last_end"), F.col("target_hour")).cast("double") / 60e6
    return asof.join(active, on="forecast_id").select(
        "forecast_id", "location_uid", "target_hour", "last_end", minutes.alias("minutes"),
        F.col("overlaps").alias("active_now"))


def store_forecasts_insert_ignore(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store forecasts idempotently: per (location, hour, version) the first
    score wins; loading the table again, or any part of it, adds nothing."""
    store_dir = store_dir or run_folder(spark, "forecast-store")
    rows = read_table(spark, source_dir, "forecasts").select(
        "location_uid", "target_hour", "model_version", "forecast_id", "score",
        F.when(F.col("score") > THRESHOLD, 1).otherwise(0).cast("tinyint").alias("prediction_value"),
        "made_at", F.to_date("target_hour").alias("target_date"))
    insert_ignore(spark, rows, store_dir, keys=FORECAST_KEY,
                  order=[F.col("made_at"), F.col("forecast_id")], partition_by=["target_date"])
    return read_stored(spark, store_dir).drop("target_date")


def _hour_flags(forecasts: DataFrame) -> DataFrame:
    """Per (location, target hour): the flag of the greatest model version
    (null score counts as false)."""
    flag = F.coalesce(F.col("score") > THRESHOLD, F.lit(False))
    top = F.max_by(flag, F.col("model_version")).alias("flag")
    return first_forecasts(forecasts).groupBy("location_uid", "target_hour").agg(top)


def forecast_lookup(spark: SparkSession, source_dir: str, names: str = "all") -> DataFrame:
    """The latest forecast day for chosen locations (comma-separated titles,
    trimmed, case-insensitive; 'all' or empty for every location) as
    ``HH:mm`` -> flag maps, with the last training time of the boosted model
    and the last predicted hour (taken before the location filter)."""
    forecasts = read_table(spark, source_dir, "forecasts")
    last_hour = forecasts.select(F.max("target_hour")).scalar()
    registry = read_table(spark, source_dir, "model_registry")
    last_train = registry.filter(F.col("model_name") == "hgb").select(F.max("trained_at")).scalar()
    locations = read_table(spark, source_dir, "locations").select("location_uid", "title")
    wanted = [n.strip().lower() for n in (names or "").split(",") if n.strip()]
    if wanted and wanted != ["all"]:
        locations = locations.filter(F.lower(F.col("title")).isin(wanted))
    day = _hour_flags(forecasts.filter(F.col("target_hour") >= day_start(last_hour)))
    entries = F.array_sort(F.collect_list(F.struct(F.date_format("target_hour", "HH:mm").alias("k"),
                                                   F.col("flag").alias("v"))))
    maps = day.groupBy("location_uid").agg(F.map_from_entries(entries).alias("forecast"))
    return maps.join(small_side(locations), on="location_uid").select(
        "location_uid", "title", "forecast",
        F.date_format(last_train, "yyyy-MM-dd HH:mm:ss").alias("last_model_train_time"),
        F.date_format(last_hour, "yyyy-MM-dd HH:mm:ss").alias("last_prediction_time"))


def forecast_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON document per forecast date: ``{"regions_forecast": {title:
    {"HH:MM": flag}}}`` with titles and hours ascending."""
    flags = _hour_flags(read_table(spark, source_dir, "forecasts"))
    titles = read_table(spark, source_dir, "locations").select("location_uid", "title")
    rows = flags.join(small_side(titles), on="location_uid").select(
        F.to_date("target_hour").alias("date"), "title",
        F.date_format("target_hour", "HH:mm").alias("hh"), "flag")
    # Locations that share a title are one entry, flagged where any of them is.
    rows = rows.groupBy("date", "title", "hh").agg(F.bool_or("flag").alias("flag"))
    per_title = rows.groupBy("date", "title").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("hh", "flag")))).alias("hours"),
        F.count_if("flag").alias("n_true"))
    by_title = F.array_sort(
        F.collect_list(F.struct("title", "hours")),
        lambda a, b: F.when(a["title"] < b["title"], -1).when(a["title"] > b["title"], 1).otherwise(0))
    per_day = per_title.groupBy("date").agg(
        F.map_from_entries(by_title).alias("regions_forecast"),
        F.count(F.lit(1)).alias("n_locations"), F.sum("n_true").alias("n_true"))
    return per_day.select("date", F.to_json(F.struct("regions_forecast")).alias("document"),
                          "n_locations", F.col("n_true").cast("long").alias("n_true"))


def export_forecast_documents(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each date's document as one file under ``date=<date>/``; a rerun
    overwrites the same files with equal content. Returns the documents."""
    out_dir = out_dir or run_folder(spark, "forecast-documents")
    docs = forecast_documents(spark, source_dir)
    docs.repartition("date").select("document", "date").write.mode("overwrite").partitionBy("date").text(out_dir)
    return docs


# Reference SQL (DuckDB).
FORECAST_PAIRS_CTE = ALARM_STATES_CTE + """,
fc AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY location_uid, target_hour, model_version
                                     ORDER BY made_at, forecast_id) AS rn FROM forecasts) WHERE rn = 1
),
pairs AS (
    SELECT fc.*, target_hour::DATE AS date,
           CASE WHEN EXISTS (SELECT 1 FROM intervals i WHERE i.location_uid = fc.location_uid
                AND i.start_ts < fc.target_hour + INTERVAL 1 HOUR AND i.end_ts > fc.target_hour) THEN 1 ELSE 0 END AS label,
           CASE WHEN score > 0.45 THEN 1 ELSE 0 END AS prediction
    FROM fc WHERE score IS NOT NULL
)"""

_RATES = """count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp"""

_DERIVED = """coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
                / nullif(coalesce(tp / nullif(tp + fp, 0), 0) + coalesce(tp / nullif(tp + fn, 0), 0), 0), 0) AS f1"""

FORECAST_CLASSIFICATION_METRICS_SQL = "WITH " + FORECAST_PAIRS_CTE + f""",
c AS (SELECT model_version, {_RATES} FROM pairs GROUP BY model_version)
SELECT model_version, tn, fp, fn, tp, {_DERIVED} FROM c"""

EVALUATE_FORECAST_DAY_SQL = "WITH " + FORECAST_PAIRS_CTE + f""",
c AS (SELECT model_version, date, {_RATES} FROM pairs GROUP BY model_version, date),
s AS (SELECT model_version, date, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM pairs GROUP BY ALL),
a AS (SELECT model_version, date,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
                 sum(pos * (2 * neg_below + neg)) / (2.0 * sum(pos) * sum(neg)) END AS roc_auc
      FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version, date ORDER BY score
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM s)
      GROUP BY model_version, date)
SELECT c.model_version, c.date, tn, fp, fn, tp, {_DERIVED}, a.roc_auc,
       [[tn, fp], [fn, tp]] AS conf_matrix
FROM c JOIN a USING (model_version, date)"""

FORECAST_ROC_AUC_SQL = "WITH " + FORECAST_PAIRS_CTE + """,
p2 AS (SELECT p.*, l.oblast_id FROM pairs p JOIN locations l USING (location_uid)),
g AS (SELECT model_version, oblast_id, score, label FROM p2
      UNION ALL SELECT model_version, NULL, score, label FROM p2),
s AS (SELECT model_version, oblast_id, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM g GROUP BY ALL)
SELECT model_version, oblast_id::INT AS oblast_id, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
           sum(pos * (2 * neg_below + neg)) / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version, oblast_id ORDER BY score
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM s)
GROUP BY model_version, oblast_id"""

FORECAST_MEAN_SQUARED_ERROR_SQL = "WITH " + FORECAST_PAIRS_CTE + """
SELECT model_version, date, count(*) AS n, avg((label - score) * (label - score)) AS mse
FROM pairs GROUP BY model_version, date"""

FORECAST_CALIBRATION_SQL = "WITH " + FORECAST_PAIRS_CTE + """,
s AS (SELECT model_version, score, label, CASE WHEN score >= 0.9 THEN 9 WHEN score >= 0.8 THEN 8 WHEN score >= 0.7 THEN 7
             WHEN score >= 0.6 THEN 6 WHEN score >= 0.5 THEN 5 WHEN score >= 0.4 THEN 4 WHEN score >= 0.3 THEN 3
             WHEN score >= 0.2 THEN 2 WHEN score >= 0.1 THEN 1 ELSE 0 END AS band FROM pairs WHERE NOT isnan(score)),
b AS (SELECT * FROM (SELECT DISTINCT model_version FROM s), range(10) r(band))
SELECT b.model_version, b.band::INT AS band, count(s.score) AS forecasts, avg(s.score) AS mean_score, avg(s.label) AS active_rate,
       avg(s.score) - avg(s.label) AS gap
FROM b LEFT JOIN s ON s.band = b.band AND s.model_version IS NOT DISTINCT FROM b.model_version GROUP BY b.model_version, b.band"""

_PR_CTE = """,
s AS (SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM pairs GROUP BY ALL),
curve AS (
    SELECT model_version, score AS threshold,
           sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY model_version) AS total_pos
    FROM s WINDOW w AS (PARTITION BY model_version ORDER BY score DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pr AS (
    SELECT model_version, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(total_pos, 0), 0) AS recall
    FROM curve
),
prf AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM pr)"""

FORECAST_PR_CURVE_SQL = "WITH " + FORECAST_PAIRS_CTE + _PR_CTE + "\nSELECT * FROM prf"

BEST_F1_THRESHOLD_SQL = "WITH " + FORECAST_PAIRS_CTE + _PR_CTE + """
SELECT model_version, threshold, precision, recall, f1 FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold) AS k FROM prf)
WHERE k = 1"""

PRECISION_FLOOR_THRESHOLD_SQL = "WITH " + FORECAST_PAIRS_CTE + _PR_CTE + """
SELECT model_version, threshold, precision, recall FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY recall DESC, threshold) AS k
    FROM prf WHERE precision >= 0.4)
WHERE k = 1"""

DAILY_METRIC_SERIES_SQL = "WITH d AS (" + EVALUATE_FORECAST_DAY_SQL + """)
SELECT model_version, date, precision, recall, f1, roc_auc,
       lag(date) OVER w AS prev_date,
       recall - lag(recall) OVER w AS delta_recall,
       precision - lag(precision) OVER w AS delta_precision,
       roc_auc - lag(roc_auc) OVER w AS delta_roc_auc
FROM d WINDOW w AS (PARTITION BY model_version ORDER BY date)"""

METRIC_GOAL_REPORT_SQL = "WITH d AS (" + EVALUATE_FORECAST_DAY_SQL + """),
long AS (
    SELECT model_version, 'recall' AS metric, 0.8 AS goal, recall AS value FROM d
    UNION ALL SELECT model_version, 'precision', 0.3, precision FROM d
    UNION ALL SELECT model_version, 'roc_auc', 0.8, roc_auc FROM d
)
SELECT model_version, metric, goal::DOUBLE AS goal, count(value) AS n_days,
       count(*) FILTER (WHERE value >= goal) AS days_meeting_goal, avg(value) AS mean, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY model_version, metric, goal"""

MINUTES_SINCE_LAST_ALARM_ASOF_SQL = "WITH " + ALARM_STATES_CTE + """,
fc AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY location_uid, target_hour, model_version
                                     ORDER BY made_at, forecast_id) AS rn FROM forecasts) WHERE rn = 1
),
le AS (
    SELECT fc.forecast_id, fc.location_uid, fc.target_hour,
           (SELECT max(i.end_ts) FROM intervals i WHERE i.location_uid = fc.location_uid
              AND i.end_ts <= fc.target_hour) AS last_end,
           EXISTS (SELECT 1 FROM intervals i WHERE i.location_uid = fc.location_uid
              AND i.start_ts <= fc.target_hour AND i.end_ts > fc.target_hour) AS active_now
    FROM fc
)
SELECT forecast_id, location_uid, target_hour, last_end,
       (epoch_us(target_hour) - epoch_us(last_end)) / 60000000.0 AS minutes, active_now
FROM le"""

STORE_FORECASTS_INSERT_IGNORE_SQL = """
SELECT location_uid, target_hour, model_version, forecast_id, score,
       (CASE WHEN score > 0.45 THEN 1 ELSE 0 END)::TINYINT AS prediction_value, made_at
FROM (SELECT *, row_number() OVER (PARTITION BY location_uid, target_hour, model_version
                                   ORDER BY made_at, forecast_id) AS rn FROM forecasts)
WHERE rn = 1"""
