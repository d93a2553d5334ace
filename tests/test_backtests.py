"""Backtests fit their classifiers side by side, and prepare only the folds that they use."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from panelcast.plans import training
from panelcast.plans.features import MODEL_FEATURES


@pytest.fixture
def prepared(spark, monkeypatch):
    """Three folds over 40 made-up hours of one location; lists the hours that panels were prepared for."""
    hours = []
    panel = spark.range(40).select(
        F.col("id").alias("_row"), F.lit(1).alias("location_uid"), F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("hour_start"),
        (F.col("id") % 2).cast("int").alias("is_alarm_active"), *[(F.col("id") % (i + 2)).cast("double").alias(c) for i, c in enumerate(MODEL_FEATURES)])
    monkeypatch.setattr(training, "source_feeds", lambda *_: type("Feeds", (), {"stored": lambda self: self, "locations": None})())
    monkeypatch.setattr(training, "hour_grid", lambda *_: panel.select("location_uid", "hour_start"))
    monkeypatch.setattr(training, "numbered_feature_panel", lambda feeds, hour: hours.append(hour) or panel)
    return hours


def test_classifiers_are_fitted_side_by_side(spark, prepared, monkeypatch):
    all_folds, estimators = Barrier(3, timeout=60), training._estimators

    class Waiting:
        def __init__(self, estimator):
            self.estimator = estimator

        def fit(self, rows):
            all_folds.wait()  # until all three folds have come this far
            return self.estimator.fit(rows)

    monkeypatch.setattr(training, "_estimators", lambda *args: {name: Waiting(e) for name, e in estimators(*args).items()})
    got = training.fold_scores(spark, "", ("linear",))
    assert [(name, fold, lo, hi, scored.count()) for name, fold, lo, hi, _, scored in got] == [
        ("linear", 0, 10, 20, 10), ("linear", 1, 20, 30, 10), ("linear", 2, 30, 40, 10)]
    assert sorted(prepared) == ["1970-01-01 10:00:00", "1970-01-01 20:00:00", "1970-01-02 06:00:00"]


def test_importance_prepares_the_last_fold_alone(spark, prepared):
    drops = training.permutation_importance(spark, "", repeats=1, rounds=1).collect()
    assert len(drops) == len(MODEL_FEATURES) and prepared == ["1970-01-02 06:00:00"]


def test_all_models_and_folds_are_measured_together(spark, prepared, monkeypatch):
    measure, calls = training.M.classification_metrics, []
    monkeypatch.setattr(training.M, "classification_metrics", lambda pairs, by: calls.append(by) or measure(pairs, by))
    results, weights = training.backtest(spark, "", models=("linear", "logistic"))
    rows = sorted(results.collect(), key=lambda r: (r.model, r.fold))
    assert calls == [["model", "fold"]]
    assert [(r.model, r.fold, r.train_rows, r.test_rows, r.threshold) for r in rows] == [
        (name, fold, 10 * fold + 10, 10, cut) for name, cut in (("linear", 0.5), ("logistic", 0.45)) for fold in range(3)]
    assert all(r.tn + r.fp + r.fn + r.tp == 10 and r.tp + r.fn == 5 for r in rows)
    assert weights.count() == 2 * 3 * len(MODEL_FEATURES)


def test_rows_are_scored_once_for_all_measures(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        calls.add(1)
        return i / 40

    rows = spark.range(40).select(score("id").alias("score"), (F.col("id") >= 20).cast("double").alias("label"))
    got = training.evaluate_scores(rows, "test").first()
    assert (got.rows, got.positives, got.auc, got.recall) == (40, 20, 1.0, 1.0) and calls.value == 40
