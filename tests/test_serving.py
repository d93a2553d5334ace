"""Stored models: nothing after the cutoff reaches them, scoring fits nothing, and later feed rows change no earlier score."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.plans import panels, reports, training
from panelcast.plans.features import MODEL_FEATURES, Feeds, Preparation, feature_panel, source_feeds

CUT = "2024-04-21"


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def feeds(spark, folder):
    return source_feeds(spark, folder).stored()


def without_future(feeds: Feeds, day: str) -> Feeds:
    """The feeds up to a midnight, with other alarms, weather and texts after it."""
    late = F.lit(day).cast("timestamp_ntz")
    alarms = feeds.intervals.withColumn("end_ts", F.when(F.col("start_ts") >= late, F.col("end_ts") + F.expr("INTERVAL 9 HOURS")).otherwise(F.col("end_ts")))
    weather = feeds.weather.withColumn("dew", F.when(F.col("ts") >= late, 777.0).otherwise(F.col("dew")))
    texts = feeds.reports.withColumn("content", F.when(F.col("report_date") >= late.cast("date"), "other words").otherwise(F.col("content")))
    return Feeds(feeds.locations, alarms, weather, texts, feeds.messages.where(F.col("ts") < late), feeds.words)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_later_feeds_change_neither_preparation_nor_training_rows(spark, feeds):
    fitted = [Preparation.fit(f, CUT) for f in (feeds, without_future(feeds, CUT))]
    assert fitted[0].values == fitted[1].values and len(fitted[0].values) == 17
    assert rows_of(fitted[0].reports.vocabulary) == rows_of(fitted[1].reports.vocabulary)
    panels_ = [feature_panel(f, fitted[0], "2024-04-10", CUT) for f in (feeds, without_future(feeds, CUT))]
    assert panels_[0].columns == ["location_uid", "hour_start", "is_alarm_active", *MODEL_FEATURES] and len(MODEL_FEATURES) == 94
    first, second = map(rows_of, panels_)
    assert first == second and len(first) == 11 * 24 * feeds.locations.count()
    assert all(v is not None for r in first for v in r)


def test_precision_floor_thresholds(spark, folder):
    got = training.backtest_precision_floor(spark, folder, models=("logistic",)).collect()
    assert [(r.classifier, r.fold) for r in sorted(got, key=lambda r: r.fold)] == [("logistic", i) for i in range(3)]
    n_rows = 90 * 24 * panels.location_entities(spark, folder).count()
    for r in got:
        assert r.test_rows == n_rows // 4
        if r.threshold is not None:
            assert r.precision >= 0.4 and r.tp + r.fn == r.positives and r.tn + r.fp + r.fn + r.tp == r.test_rows
        else:
            assert r.f1 is None
