"""Planted signals for the boosted trees, and stores that start empty or hold several models."""

import random
from datetime import datetime

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from panelcast.operators import models
from panelcast.plans import alarms
from panelcast.session import run_folder


def test_boosted_trees_go_on_past_the_first_round(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        a, b, noise = rng.random(), rng.random(), rng.random()
        rows.append((a, b, noise, float((a > 0.5) != (b > 0.3)), i % 5 == 0, i % 3 == 0))
    df = models.assemble(spark.createDataFrame(rows, "a double, b double, noise double, label double, held boolean, unseen boolean"),
                         ["a", "b", "noise"]).coalesce(1).cache()
    model = models.boosted(None, "held", maxIter=15).fit(df.where("not unseen"))
    assert model.getNumTrees == 15
    scored = models.positive_probability(model.transform(df.where("unseen"))).select("label", "score").collect()
    assert sum((r.score > 0.5) == (r.label == 1) for r in scored) > 0.97 * len(scored)


def test_boosting_gathers_few_rows_in_few_tasks(spark, monkeypatch):
    rows = models.assemble(spark.range(600, numPartitions=6).select(
        F.col("id").cast("double").alias("a"), (F.col("id") % 2).cast("double").alias("label"), (F.col("id") % 5 == 0).alias("held")), ["a"])
    fit, seen = GBTClassifier.fit, []
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, df: seen.append((df.rdd.getNumPartitions(), df.count())) or fit(self, df))
    for task_rows in (1000, 200, 10):
        monkeypatch.setattr(models, "BOOSTING_TASK_ROWS", task_rows)
        models.boosted(None, "held", maxIter=1).fit(rows)
    assert seen == [(1, 480), (3, 480), (6, 480)]


def test_empty_feed_gives_an_empty_store_that_later_rows_fill(spark, sf_dir, tmp_path):
    for table in ("alarm_records", "oblast_aliases"):
        rows = spark.read.parquet(f"{sf_dir}/{table}.parquet")
        (rows.limit(0) if table == "alarm_records" else rows).write.parquet(str(tmp_path / f"{table}.parquet"))
    store = run_folder(spark, "alarms")
    empty = alarms.ingest_alarm_records(spark, str(tmp_path), store)
    assert empty.columns == alarms.INTERVAL_COLUMNS and empty.collect() == []
    assert alarms.ingest_alarm_records(spark, sf_dir, store).count() > 1000
