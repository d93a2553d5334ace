"""Sides of joins with many rows stay with the executors, however small the files they come from."""

from pyspark.sql import functions as F

from panelcast.llm import simhash
from panelcast.operators.aggregates import exact_percentiles
from panelcast.operators.intervals import hourly_activity, interval_history
from panelcast.plans import weather
from panelcast.plans.features import MODEL_FEATURES
from panelcast.plans.training import model_frame
from panelcast.sources.schemas import SCHEMAS


def broadcast_sides(df) -> list[str]:
    """What lies below each broadcast in the plan of ``df``."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    sides = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            sides.append("\n".join(lines[i + 1:end]))
    return sides


def test_percentiles_broadcast_bounds_and_not_values(spark, tmp_path):
    path = str(tmp_path / "values")
    spark.range(50_000).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") % 7).cast("double").alias("v")).write.parquet(path)
    result = exact_percentiles(spark.read.parquet(path), "v", ["g"], [0.5])
    assert not [side for side in broadcast_sides(result) if path in side and "Aggregate" not in side]
    assert {r.g: r.p50 for r in result.collect()} == {"0": 3.0, "1": 3.0, "2": 3.0}


def test_weather_hours_are_not_broadcast(spark, tmp_path):
    hours = [{"datetime": f"{h:02}:00:00", "temp": 1.0} for h in range(23)]
    response = {"response_id": 1, "location_uid": 5, "address": "a", "days": [{"datetime": "2024-02-01", "hours": hours}]}
    tables = {"weather_responses": [response], "locations": [{"location_uid": 5}, {"location_uid": 6}]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    missing = weather.panel_weather_missing_keys(spark, str(tmp_path), "2024-02-01", "2024-02-02")
    filled = weather.forward_fill_weather(spark, str(tmp_path), "2024-02-01", "2024-02-02")
    for df in (missing, filled):
        assert not [side for side in broadcast_sides(df) if "fetched_at" in side]
    assert {(r.location_uid, r.hour_start.hour) for r in missing.collect()} == {(5, 23), *((6, h) for h in range(24))}
    assert filled.where("temp = 1").count() == 24


def test_active_hours_are_not_broadcast(spark):
    intervals = spark.sql("""SELECT * FROM VALUES (5L, timestamp_ntz'2024-02-01 01:30:00', timestamp_ntz'2024-02-01 03:30:00')
        AS t(location_uid, start_ts, end_ts)""")
    locations = spark.sql("SELECT * FROM VALUES (5L), (6L) AS t(location_uid)")
    for build in (interval_history, hourly_activity):
        panel = build(intervals, locations, "location_uid", "2024-02-01", "2024-02-02")
        assert not [side for side in broadcast_sides(panel) if "Generate explode" in side]
        assert sorted((r.location_uid, r.hour_start.hour) for r in panel.where("is_alarm_active = 1").collect()) == [(5, 1), (5, 2), (5, 3)]


def test_class_weights_are_joined_where_the_rows_are(spark):
    rows = spark.range(40).select(F.col("id").alias("location_uid"), F.lit("2024-02-01").cast("timestamp_ntz").alias("hour_start"),
                                  (F.col("id") % 4 == 0).cast("int").alias("is_alarm_active"), *[F.lit(1.0).alias(c) for c in MODEL_FEATURES])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the panel were large
    try:
        frame = model_frame(rows)
        assert "SortMergeJoin" not in frame._jdf.queryExecution().executedPlan().toString()
        assert {(r.label, r.w) for r in frame.collect()} == {(1.0, 2.0), (0.0, 40 / 60)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_masked_fingerprints_are_not_broadcast(spark, tmp_path, monkeypatch):
    spark.sql("SELECT * FROM VALUES (0L), (7L), (-1L) AS t(fingerprint)").write.parquet(f"{tmp_path}/prints")
    stored, store = [], simhash.cut_lineage
    monkeypatch.setattr(simhash, "cut_lineage", lambda df: stored.append(df) or store(df))
    links = simhash.link_fingerprints(spark.read.parquet(f"{tmp_path}/prints"))
    assert {(r.node, r.root) for r in links.collect()} == {(0, 0), (7, 0)}
    assert not [side for side in broadcast_sides(stored[0]) if "Generate explode" in side and "Aggregate" not in side]
