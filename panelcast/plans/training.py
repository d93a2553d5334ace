"""Training and scoring on the hourly panels: time folds, standardised
history features, class weights, linear and logistic baselines, the
94-feature panel and the MLlib classifiers (forest, boosted trees,
perceptron), backtests, feature rankings and permutation importance."""

from __future__ import annotations

from functools import partial
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import metrics as M
from panelcast.operators import models as ML
from panelcast.operators.importance import permutation_drops
from panelcast.operators.intervals import hour_grid
from panelcast.plans.features import HISTORY_FEATURES, MODEL_FEATURES, Feeds, Preparation, feature_panel, source_feeds
from panelcast.plans.panels import INTERVAL_HISTORY_PANEL_SQL, PERIOD_END, PERIOD_START, interval_history_panel
from panelcast.session import cut_lineage, run_folder

TRAIN_END = "2024-04-01 00:00:00"
Z_FEATURES = [f"z_{c}" for c in HISTORY_FEATURES]
THRESHOLD = 0.45
#: Classifiers fitted at the same time in a backtest: most of their jobs are too short to keep a cluster busy.
FITS_AT_ONCE = 4


def _training(col: str = "hour_start") -> F.Column:
    return F.col(col) < F.lit(TRAIN_END).cast("timestamp_ntz")


def history_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows with the six history features as doubles (true = 1)."""
    panel = interval_history_panel(spark, source_dir)
    return panel.select("location_uid", "hour_start", "is_alarm_active",
                        *[F.col(c).cast("double").alias(c) for c in HISTORY_FEATURES])


def standardized_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = history_rows(spark, source_dir)
    stats = ML.moments(rows.filter(_training()), HISTORY_FEATURES)
    return ML.standardize(rows, stats)


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scores of the history features with means and population deviations
    of the training hours (before 2024-04-01) applied to every hour."""
    return standardized_rows(spark, source_dir).select("location_uid", "hour_start", *Z_FEATURES)


def time_series_folds(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Three expanding-window folds over the panel ordered by (hour_start,
    location_uid): sizes and periods of each fold's train and test rows."""
    rows = numbered_panel(spark, source_dir)
    n = rows.select(F.count(F.lit(1))).first()[0]
    specs = []
    for i, (lo, hi) in enumerate(ML.fold_bounds(n, k)):
        specs.append((i, lo, hi))
    folds = spark.createDataFrame(specs, "fold int, test_lo long, test_hi long")
    # Each row belongs to the training part of every fold whose test rows start
    # after it, and to the test part of one fold at most.
    tagged = rows.select("hour_start", "_row").join(
        folds, F.col("_row") < F.col("test_hi")).withColumn("is_test", F.col("_row") >= F.col("test_lo"))
    agg = tagged.groupBy("fold").agg(
        F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if("is_test").alias("test_rows"),
        F.min(F.when(~F.col("is_test"), F.col("hour_start"))).alias("train_start"),
        F.max(F.when(~F.col("is_test"), F.col("hour_start"))).alias("train_end"),
        F.min(F.when(F.col("is_test"), F.col("hour_start"))).alias("test_start"),
        F.max(F.when(F.col("is_test"), F.col("hour_start"))).alias("test_end"))
    return folds.select("fold").join(agg, on="fold", how="left").select(
        "fold", F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
        "train_start", "train_end", "test_start", "test_end")


def numbered_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return ML.numbered_by_time(interval_history_panel(spark, source_dir), "hour_start", "location_uid")


def balanced_class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weights n / (classes x rows) per label over the training hours."""
    rows = history_rows(spark, source_dir).filter(_training())
    return ML.balanced_weights(rows, "is_alarm_active")


def train_linear_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of the 0/1 label on the standardised history features
    over the training hours (minimum-norm if collinear)."""
    rows = standardized_rows(spark, source_dir).filter(_training())
    intercept, beta = ML.least_squares(rows, Z_FEATURES, "is_alarm_active")
    out = [("intercept", intercept)] + [(c, float(b)) for c, b in zip(Z_FEATURES, beta)]
    return spark.createDataFrame(out, "name string, value double")


def fit_logistic(spark: SparkSession, source_dir: str) -> tuple[float, np.ndarray]:
    """Class-balanced L2 logistic regression on the standardised features of
    the training hours: minimises 0.5 |b|^2 + sum of w x log loss."""
    rows = standardized_rows(spark, source_dir).filter(_training())
    weights = ML.balanced_weights(rows, "is_alarm_active").select("is_alarm_active", F.col("weight").alias("w"))
    data = ML.assemble(rows.join(F.broadcast(weights), on="is_alarm_active"), Z_FEATURES).withColumn(
        "label", F.col("is_alarm_active").cast("double"))
    data = cut_lineage(data.select("features", "label", "w"))
    total_weight = data.agg(F.sum("w")).first()[0]
    model = ML.logistic("w", reg=1.0 / total_weight).fit(data)
    return float(model.intercept), model.coefficients.toArray()


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept and coefficients of the balanced logistic regression."""
    intercept, beta = fit_logistic(spark, source_dir)
    out = [("intercept", intercept)] + [(c, float(b)) for c, b in zip(Z_FEATURES, beta)]
    return spark.createDataFrame(out, "name string, value double")


def score_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every panel hour scored by the logistic model: probability and the
    flag ``score > 0.45``."""
    intercept, beta = fit_logistic(spark, source_dir)
    rows = standardized_rows(spark, source_dir)
    margin = F.lit(intercept)
    for c, b in zip(Z_FEATURES, beta):
        margin = margin + F.lit(float(b)) * F.col(c)
    score = 1.0 / (1.0 + F.exp(-margin))
    return rows.select("location_uid", "hour_start", score.alias("score"),
                       F.when(score > THRESHOLD, 1).otherwise(0).alias("prediction"), "is_alarm_active")


def build_feature_panel(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                        end: str = PERIOD_END, fitted_before: str = TRAIN_END) -> DataFrame:
    """The ordered 94-feature hourly panel per location with the label. Fill
    values and text models are fitted on the time before ``fitted_before``."""
    feeds = source_feeds(spark, source_dir).stored()
    return feature_panel(feeds, Preparation.fit(feeds, fitted_before, start), start, end)


# --- classifiers on the feature panel ---------------------------------------

def model_frame(panel: DataFrame, validation_share: float = 0.2) -> DataFrame:
    """Features vector, label, balanced weight and a fixed 20% validation flag."""
    label = F.col("is_alarm_active").cast("double")
    weights = ML.balanced_weights(panel, "is_alarm_active").select("is_alarm_active", F.col("weight").alias("w"))
    # A row for each label: without the hint the planner may deal out the whole panel by its two labels.
    data = ML.assemble(panel.join(F.broadcast(weights), on="is_alarm_active"), MODEL_FEATURES)
    bucket = F.abs(F.xxhash64("location_uid", "hour_start")) % 100
    return data.select("location_uid", "hour_start", "features", label.alias("label"), "w",
                       (bucket < int(validation_share * 100)).alias("is_validation"))


def evaluate_scores(scored: DataFrame, split: str) -> DataFrame:
    # Stored, since the measures read the rows several times and a model would score them again each time.
    pairs = cut_lineage(scored.select("score", F.col("label").cast("int").alias("label"),
                                      F.when(F.col("score") > THRESHOLD, 1).otherwise(0).alias("prediction"),
                                      F.lit(split).alias("split")))
    rates = M.classification_metrics(pairs, ["split"])
    auc = M.roc_auc(pairs, ["split"])
    return rates.join(auc, on="split").select(
        "split", (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "auc",
        "accuracy", "precision", "recall", "f1")


def _fit_and_report(spark: SparkSession, source_dir: str, name: str, make_estimator,
                    model_dir: str | None = None) -> DataFrame:
    panel = cut_lineage(build_feature_panel(spark, source_dir))
    train = cut_lineage(model_frame(panel.filter(_training())))
    test = cut_lineage(model_frame(panel.filter(~_training())))
    model = make_estimator().fit(train)
    model.write().overwrite().save(model_dir or run_folder(spark, f"model-{name}"))
    out = None
    for split, data in (("train", train), ("test", test)):
        scored = ML.positive_probability(model.transform(data))
        part = evaluate_scores(scored, split)
        out = part if out is None else out.unionByName(part)
    return out.select(F.lit(name).alias("model"), "*")


def train_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced random forest (100 trees, depth 10, leaf 3, square-root
    feature sampling); train and test metrics at threshold 0.45."""
    return _fit_and_report(spark, source_dir, "forest", lambda: ML.forest("w"))


def train_boosted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted trees with the production settings (rate 0.01, 400 rounds,
    depth 6, leaf 40, balanced weights, early stopping on a 20% validation
    share); train and test metrics at threshold 0.45."""
    return _fit_and_report(spark, source_dir, "boosted", lambda: ML.boosted("w", "is_validation"))


def train_mlp(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hidden-layer perceptron (100 units) on the standardised panel."""
    from pyspark.ml.feature import StandardScaler

    def make():
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
        mlp = ML.perceptron(len(MODEL_FEATURES)).setFeaturesCol("scaled")
        return Pipeline(stages=[scaler, mlp])
    return _fit_and_report(spark, source_dir, "mlp", make)


# Reference SQL (DuckDB).
_Z = ", ".join(
    f"({c}::DOUBLE - (SELECT avg({c}::DOUBLE) FROM tr)) / coalesce(nullif((SELECT stddev_pop({c}::DOUBLE) FROM tr), 0), 1)"
    f" AS z_{c}" for c in HISTORY_FEATURES)

STANDARDIZE_FEATURES_SQL = "WITH p AS (" + INTERVAL_HISTORY_PANEL_SQL + """),
tr AS (SELECT * FROM p WHERE hour_start < TIMESTAMP '2024-04-01 00:00:00')
SELECT location_uid, hour_start, """ + _Z + " FROM p"

BALANCED_CLASS_WEIGHTS_SQL = "WITH p AS (" + INTERVAL_HISTORY_PANEL_SQL + """),
tr AS (SELECT * FROM p WHERE hour_start < TIMESTAMP '2024-04-01 00:00:00'),
c AS (SELECT is_alarm_active, count(*) AS rows FROM tr GROUP BY is_alarm_active)
SELECT is_alarm_active, rows, (SELECT count(*) FROM tr) / ((SELECT count(*) FROM c) * rows) AS weight FROM c"""

TIME_SERIES_FOLDS_SQL = "WITH p AS (" + INTERVAL_HISTORY_PANEL_SQL + """),
n AS (SELECT row_number() OVER (ORDER BY hour_start, location_uid) - 1 AS r, hour_start FROM p),
c AS (SELECT count(*) AS n, count(*) // 4 AS t FROM p),
f AS (SELECT i AS fold, n - (3 - i) * t AS lo, n - (2 - i) * t AS hi FROM c, range(3) x(i))
SELECT f.fold::INT AS fold,
       count(*) FILTER (WHERE r < lo) AS train_rows, count(*) FILTER (WHERE r >= lo AND r < hi) AS test_rows,
       min(hour_start) FILTER (WHERE r < lo) AS train_start, max(hour_start) FILTER (WHERE r < lo) AS train_end,
       min(hour_start) FILTER (WHERE r >= lo AND r < hi) AS test_start,
       max(hour_start) FILTER (WHERE r >= lo AND r < hi) AS test_end
FROM f JOIN n ON n.r < f.hi GROUP BY f.fold"""


# --- backtests and feature rankings -----------------------------------------

def numbered_feature_panel(feeds: Feeds, fitted_before: str) -> DataFrame:
    """The feature panel stored, each row numbered in (hour, location) order."""
    panel = feature_panel(feeds, Preparation.fit(feeds, fitted_before), PERIOD_START, PERIOD_END)
    return cut_lineage(ML.numbered_by_time(panel, "hour_start", "location_uid"))


def panel_folds(spark: SparkSession, source_dir: str, k: int = 3) -> tuple[Feeds, list[tuple[int, int, int, str]]]:
    """The stored feeds, and (fold, first test row, row after the last, first test
    hour) of each expanding-window fold. Everything that a fold's panel learns in
    its preparation has to come from before that hour."""
    feeds = source_feeds(spark, source_dir).stored()
    grid = cut_lineage(ML.numbered_by_time(hour_grid(feeds.locations, "location_uid", PERIOD_START, PERIOD_END),
                                           "hour_start", "location_uid"))
    bounds = ML.fold_bounds(grid.count(), k)
    hours = {r["_row"]: r["hour"] for r in grid.where(F.col("_row").isin([lo for lo, _ in bounds])).select(
        "_row", F.col("hour_start").cast("string").alias("hour")).collect()}
    return feeds, [(fold, lo, hi, hours[lo]) for fold, (lo, hi) in enumerate(bounds)]


def _estimators(n_features: int, n_rows: int, rounds: int | None = None) -> dict:
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.regression import LinearRegression

    def scaled(stage):
        scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
        return Pipeline(stages=[scaler, stage])
    return {
        "linear": scaled(LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                                          predictionCol="score")),
        "logistic": scaled(ML.logistic("w", reg=1.0 / n_rows)),
        "forest": scaled(ML.forest("w")),
        "boosted": scaled(ML.boosted("w", "is_validation", **({"maxIter": rounds} if rounds else {}))),
        "mlp": scaled(ML.perceptron(n_features)),
    }


def _model_weights(name: str, fitted: PipelineModel) -> list[float]:
    stage = fitted.stages[-1]
    if name in ("linear", "logistic"):
        return list(stage.coefficients.toArray())
    if name in ("forest", "boosted"):
        return list(stage.featureImportances.toArray())
    return []


def _at_once(spark: SparkSession, tasks: list) -> list:
    """Results of functions that each run many short Spark jobs, a few functions at a time."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(spark)(task) for task in tasks], chunksize=1)


def fold_scores(spark: SparkSession, source_dir: str, models: tuple[str, ...], k: int = 3, rounds: int | None = None) -> list:
    """Fits classifiers on each fold and scores its test rows: (name, fold, first test
    row, row after the last, fitted model, scored rows) for each."""
    feeds, folds = panel_folds(spark, source_dir, k)

    def rows(lo: int, hi: int, first_hour: str) -> tuple[DataFrame, DataFrame]:
        panel = numbered_feature_panel(feeds, first_hour)
        parts = panel.filter(F.col("_row") < lo), panel.filter((F.col("_row") >= lo) & (F.col("_row") < hi))
        return tuple(cut_lineage(model_frame(part).withColumnRenamed("features", "raw_features")) for part in parts)

    def scores(name: str, fold: int, lo: int, hi: int, train: DataFrame, test: DataFrame) -> tuple:
        fitted = _estimators(len(MODEL_FEATURES), max(lo, 1), rounds)[name].fit(train)
        scored = fitted.transform(test)
        if name != "linear":
            scored = ML.positive_probability(scored)
        return name, fold, lo, hi, fitted, scored.select(
            "score", F.col("label").cast("int").alias("label"), F.lit(name).alias("model"), F.lit(fold).alias("fold"))

    frames = _at_once(spark, [partial(rows, *fold[1:]) for fold in folds])
    # Boosting takes longest, one round after another, so it starts first.
    order = sorted(models, key=lambda name: name != "boosted")
    return _at_once(spark, [partial(scores, name, *fold[:3], *frame) for name in order for fold, frame in zip(folds, frames)])


def backtest(spark: SparkSession, source_dir: str, k: int = 3,
             models: tuple[str, ...] = ("linear", "logistic", "forest", "boosted", "mlp"), rounds: int | None = None):
    """Fit classifiers on each expanding-window fold and score its test
    rows. Returns (metrics per model and fold, weights per model, fold and
    feature)."""
    weights, parts, sizes, by = [], None, {}, ["model", "fold"]
    for name, fold, lo, hi, fitted, scored in fold_scores(spark, source_dir, models, k, rounds):
        part = cut_lineage(scored)
        parts = part if parts is None else parts.unionByName(part)
        sizes[fold] = lo, hi - lo
        weights += [(name, fold, MODEL_FEATURES[j], float(w)) for j, w in enumerate(_model_weights(name, fitted))]
    # All models and folds are measured together: one by one, their short jobs take longer than the work in them.
    cut = F.when(F.col("model") == "linear", 0.5).otherwise(THRESHOLD)
    pairs = parts.withColumn("prediction", F.when(F.col("score") > cut, 1).otherwise(0))
    rates = M.classification_metrics(pairs, by)
    auc = M.roc_auc(pairs, by).select(*by, F.col("auc").alias("roc_auc"))
    tuned = M.best_f1_threshold(M.pr_curve(pairs, by), by).select(
        *by, F.col("threshold").alias("tuned_threshold"), F.col("f1").alias("tuned_f1"),
        F.col("precision").alias("tuned_precision"), F.col("recall").alias("tuned_recall"))
    train_rows, test_rows = (F.create_map(*[F.lit(x) for fold, n in sizes.items() for x in (fold, n[i])])[F.col("fold")] for i in (0, 1))
    results = cut_lineage(rates.join(auc, on=by).join(tuned, on=by, how="left").select(
        *by, train_rows.alias("train_rows"), test_rows.alias("test_rows"), cut.alias("threshold"),
        "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "roc_auc",
        "tuned_threshold", "tuned_precision", "tuned_recall", "tuned_f1"))
    weight_df = spark.createDataFrame(weights, "model string, fold int, feature string, weight double")
    return results, weight_df


def backtest_precision_floor(spark: SparkSession, source_dir: str, floor: float = 0.4, k: int = 3,
                             models: tuple[str, ...] = ("logistic", "forest", "boosted", "mlp"),
                             rounds: int | None = None) -> DataFrame:
    """Per classifier and time fold, the score threshold with the highest recall
    whose precision on the test rows is at least ``floor``, and the metrics there.
    If none qualifies, these are null."""
    parts, by = None, ["model", "fold"]
    for *_, scored in fold_scores(spark, source_dir, models, k, rounds):
        part = cut_lineage(scored)
        parts = part if parts is None else parts.unionByName(part)
    chosen = M.precision_floor_threshold(M.pr_curve(parts, by), by, floor).select(*by, "threshold")
    hit = F.when(F.col("score") >= F.col("threshold"), 1).otherwise(0)
    rates = M.classification_metrics(parts.join(chosen, by).withColumn("prediction", hit), by)
    sizes = parts.groupBy(*by).agg(F.count(F.lit(1)).alias("test_rows"), F.sum("label").alias("positives"))
    auc = M.roc_auc(parts, by).select(*by, F.col("auc").alias("roc_auc"))
    return sizes.join(auc, by, "left").join(chosen, by, "left").join(rates.drop("positives", "threshold"), by, "left").select(
        F.when(F.col("model") == "mlp", "perceptron").otherwise(F.col("model")).alias("classifier"), "fold", "test_rows",
        "positives", "threshold", *[F.col(c).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")],
        "accuracy", "precision", "recall", "f1", "roc_auc")


def backtest_classifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per classifier (linear, logistic, forest, boosted, perceptron) and time
    fold: confusion counts and rates at the fixed threshold, ROC AUC, and the
    best-F1 threshold tuned on the same test rows (reported as such)."""
    return backtest(spark, source_dir)[0]


def top_model_features(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """Per model, the ``top`` features by absolute mean weight (coefficients
    or impurity importances) over the backtest folds."""
    weights = backtest(spark, source_dir, models=("linear", "logistic", "forest", "boosted"))[1]
    mean = weights.groupBy("model", "feature").agg(F.avg("weight").alias("mean_weight"))
    w = Window.partitionBy("model").orderBy(F.abs("mean_weight").desc(), "feature")
    return mean.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)


def permutation_importance(spark: SparkSession, source_dir: str, repeats: int = 5, seed: int = 7,
                           rounds: int | None = None) -> DataFrame:
    """Mean drop in ROC AUC of the boosted model on the test rows of the last
    fold when one feature's values are shuffled, over ``repeats`` shuffles."""
    feeds, folds = panel_folds(spark, source_dir)
    _, lo, hi, first_hour = folds[-1]
    panel = numbered_feature_panel(feeds, first_hour)
    train = model_frame(panel.filter(F.col("_row") < lo)).withColumnRenamed("features", "raw_features")
    model = _estimators(len(MODEL_FEATURES), lo, rounds)["boosted"].fit(cut_lineage(train))
    test = panel.filter((F.col("_row") >= lo) & (F.col("_row") < hi)).select(
        F.col("_row").alias("id"), F.col("is_alarm_active").cast("int").alias("label"),
        F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("vals"))
    used = [j for j, weight in enumerate(_model_weights("boosted", model)) if weight > 0]
    return permutation_drops(model, test, MODEL_FEATURES, used, repeats, seed)
