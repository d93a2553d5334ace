"""Long intervals, noisy losses, shuffled features, alerts closed late and alert logs with snapshots."""

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import functions as F

from panelcast.operators import intervals, models
from panelcast.plans import alarms, forecasts
from panelcast.session import run_folder
from panelcast.sources.schemas import ALARM_RECORDS, SCHEMAS
from panelcast.streaming import feeds


def test_long_intervals_have_few_rows_and_probes_match_brute_force(spark):
    rng, day = random.Random(5), dt.datetime(1968, 12, 30)
    spans = [(1, day, dt.datetime(1979, 6, 1)), (2, day, day), (2, day + dt.timedelta(minutes=30), day + dt.timedelta(minutes=30))]
    for _ in range(120):
        start = day + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 60))
        spans.append((rng.choice([2, 3]), start, start + dt.timedelta(minutes=int(10 ** rng.uniform(0, 4.5)))))
    iv = spark.createDataFrame(spans, "k long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert intervals.length_buckets(iv, "k").groupBy("_k", "_s", "_e").count().agg(F.max("count")).first()[0] <= 2
    probes = [(i, rng.choice([1, 2, 3, 4]), day + dt.timedelta(minutes=30 * rng.randrange(0, 4000))) for i in range(300)]
    probes += [(300, 2, day), (301, 1, dt.datetime(1979, 6, 1)), (302, 1, dt.datetime(1979, 5, 31, 23)), (303, None, day)]
    hour = dt.timedelta(hours=1)
    df = spark.createDataFrame([(i, k, t, t + hour) for i, k, t in probes], "id long, k long, lo timestamp_ntz, hi timestamp_ntz")
    overlap = {r.id: r.overlaps for r in intervals.probe_overlaps(df, iv, "k", ["id"], "lo", "hi").collect()}
    inside = {r.id: r.overlaps for r in intervals.probe_overlaps(df, iv, "k", ["id"], "lo", "hi", closed_point=True).collect()}
    assert overlap == {i: any(k == e and s < t + hour and end > t for e, s, end in spans) for i, k, t in probes}
    assert inside == {i: any(k == e and s <= t < end for e, s, end in spans) for i, k, t in probes}


def test_a_noisy_loss_ends_training_only_after_patience_runs_out():
    losses = [1.0, 0.9, 0.95, 0.92, 0.8] + [0.85] * 29 + [0.7] + [0.75] * 40 + [0.1]
    assert models.best_round(losses, 30) == 35
    assert models.best_round(losses, 2) == 2
    assert models.best_round(losses, 100) == len(losses)
    assert models.best_round([float("nan")] * 4, 30) == 4


@pytest.fixture(scope="module")
def fitted(spark):
    """Boosted trees on made-up rows: ``a`` decides the label but for noise, ``same`` never varies."""
    rng = np.random.default_rng(2)
    a, b = rng.random(1500), rng.random(1500)
    label = ((a > 0.5) ^ (rng.random(1500) < 0.25)).astype(float)
    rows = [(i, float(x), float(y), 1.0, float(z), i % 4 == 0) for i, (x, y, z) in enumerate(zip(a, b, label))]
    df = models.assemble(spark.createDataFrame(rows, "id long, a double, b double, same double, label double, held boolean"),
                         ["a", "b", "same"], "raw_features").coalesce(1).cache()
    boosting = models.boosted(None, "held", patience=3, maxIter=12, stepSize=0.6, maxDepth=4, minInstancesPerNode=5)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return df, boosting, Pipeline(stages=[scaler, boosting]).fit(df)


def test_boosted_trees_are_cut_back_to_their_best_round(spark, fitted):
    df, boosting, pipeline = fitted
    scaled = pipeline.stages[0].transform(df)
    whole = boosting.trees.fit(scaled.where("not held"))
    losses = whole.evaluateEachIteration(scaled.where("held"))
    model = pipeline.stages[1]
    assert model.getNumTrees == models.best_round(losses, 3) < whole.getNumTrees == 12
    assert model.evaluateEachIteration(scaled.where("held")) == pytest.approx(losses[:model.getNumTrees])
    path = run_folder(spark, "cut-model")
    pipeline.save(path)
    again = PipelineModel.load(path)
    assert again.stages[1].getNumTrees == model.getNumTrees and again.stages[1].featureImportances == model.featureImportances
    scores = [[r.probability for r in m.transform(df).orderBy("id").select("probability").collect()] for m in (pipeline, again)]
    assert scores[0] == scores[1]


def alert(alert_id, updated, finished=None, started="2024-03-01T10:00:00Z"):
    """A made-up alert record; columns not named here are null."""
    given = {"alert_id": alert_id, "location_uid": alert_id, "location_oblast": "X", "alert_type": "air_raid",
             "started_at": started, "finished_at": finished, "updated_at": updated}
    return tuple(given.get(f.name) for f in ALARM_RECORDS.fields)


def test_quarantine_lets_go_of_alerts_closed_later(spark):
    aliases = spark.createDataFrame([("alarms", "X", 1)], "feed string, alias string, oblast_id int")
    folder, when = run_folder(spark, "quarantine"), dt.datetime(2024, 3, 1, 12)

    def store(*records):
        states = alarms.alert_states(spark.createDataFrame(list(records), ALARM_RECORDS))
        alarms.store_quarantine(spark, alarms.classify_states(states, aliases), folder)
        return {r.alert_id: r.reason for r in alarms.quarantined(spark, folder).collect()}
    first = [alert(1, when), alert(2, when, started="soon"), alert(3, when, "2024-03-01T11:00:00Z")]
    assert store(*first) == {1: "open", 2: "bad_time"}
    later = alert(1, when + dt.timedelta(hours=1), "2024-03-01T12:30:00Z")
    assert store(*first, later) == {2: "bad_time"}
    n = spark.read.parquet(folder).count()
    assert store(*first, later) == {2: "bad_time"} and spark.read.parquet(folder).count() == n == 3


def test_alert_log_with_snapshots_equals_all_records(spark, tmp_path):
    rng, when = random.Random(1), dt.datetime(2024, 3, 1)
    records = [alert(rng.randrange(12), when + dt.timedelta(minutes=i)) for i in rng.sample(range(500), 60)]
    landing, store = str(tmp_path / "landing"), run_folder(spark, "alert-log")
    assert feeds.stored_alert_states(spark, store).count() == 0
    for i in range(0, 60, 12):
        spark.createDataFrame(records[i:i + 12], ALARM_RECORDS).coalesce(1).write.mode("append").parquet(landing)
    feeds.stream_alarm_states(spark, landing, store, max_files=1, snapshot_every=2)
    assert feeds._last_snapshot(spark, store)[0] == 3
    log = spark.read.parquet(f"{store}/alert_log")
    assert log.select("batch").distinct().count() == 5 and log.count() <= 60
    expected = alarms.alert_states(spark.createDataFrame(records, ALARM_RECORDS))
    assert sorted(map(str, feeds.stored_alert_states(spark, store).collect())) == sorted(map(str, expected.collect()))


def test_locations_that_share_a_title_are_one_entry_of_the_document(spark, tmp_path):
    def table(name, rows):
        """Made-up rows; columns not named in them are null."""
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    hours = [dt.datetime(2024, 5, 1, h) for h in (0, 1)]
    table("locations", [{"location_uid": i, "title": t} for i, t in ((1, "Twin"), (2, "Twin"), (3, "Other"))])
    table("forecasts", [{"forecast_id": 10 * i + h, "location_uid": i, "target_hour": hours[h], "model_version": "v", "score": score, "made_at": hours[0]}
                        for i, h, score in ((1, 0, 0.9), (2, 0, 0.1), (1, 1, 0.2), (2, 1, 0.3), (3, 0, 0.8))])
    row = forecasts.forecast_documents(spark, str(tmp_path)).first()
    assert json.loads(row.document) == {"regions_forecast": {"Other": {"00:00": True}, "Twin": {"00:00": True, "01:00": False}}}


def test_forecast_lookup_matches_a_plain_reading_of_the_tables(spark, sf_dir):
    fc, places, registry = (spark.read.parquet(f"{sf_dir}/{t}.parquet").collect() for t in ("forecasts", "locations", "model_registry"))
    last = max(r.target_hour for r in fc)
    first = {}
    for r in sorted(fc, key=lambda r: (r.made_at, r.forecast_id)):
        first.setdefault((r.location_uid, r.target_hour, r.model_version), r.score)
    flags = {}
    for (uid, hour, _), score in sorted(first.items(), key=lambda item: item[0][2]):
        if hour.date() == last.date():
            flags.setdefault(uid, {})[hour.strftime("%H:%M")] = score is not None and score > 0.45
    trained = str(max(r.trained_at for r in registry if r.model_name == "hgb").replace(microsecond=0))
    expected = {r.location_uid: (r.title, flags[r.location_uid], trained, str(last)) for r in places if r.location_uid in flags}
    got = {r.location_uid: tuple(r)[1:] for r in forecasts.forecast_lookup(spark, sf_dir).collect()}
    assert got == expected and len(got) > 1
    uid, title = next((uid, e[0]) for uid, e in expected.items())
    chosen = forecasts.forecast_lookup(spark, sf_dir, f" {title.upper()} ,nowhere").collect()
    assert {r.location_uid for r in chosen} == {u for u, e in expected.items() if e[0].lower() == title.lower()}
