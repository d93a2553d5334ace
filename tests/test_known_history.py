"""History features as known at each midnight, against a separate run per day over the records issued before it."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from panelcast.operators import intervals as iv
from panelcast.plans import alarms, panels

KYIV = ZoneInfo("Europe/Kyiv")


def run_per_day(records, aliases, entities, day):
    midnight = datetime.combine(date.fromisoformat(day), datetime.min.time(), KYIV)
    before = records.where(F.unix_micros("updated_at") < int(midnight.timestamp()) * 1_000_000)
    after = (date.fromisoformat(day) + timedelta(days=1)).isoformat()
    rows = iv.daily_history(alarms.alarm_intervals_from(before, aliases), entities, "location_uid", day, after).collect()
    return {r.location_uid: [None if v is None else float(v) for v in (r[c] for c in iv.HISTORY_COLUMNS[:-1])] for r in rows}


def by_day(rows, column):
    found = {}
    for r in rows:
        found.setdefault((r.date.isoformat(), r.location_uid), {})[r.feature] = r[column]
    return {k: [v[c] for c in iv.HISTORY_COLUMNS[:-1]] for k, v in found.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_a_run_per_day(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    records, aliases = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("alarm_records", "oblast_aliases"))
    rows = panels.history_feature_skew(spark, folder).collect()
    known, entities = by_day(rows, "known"), panels.location_entities(spark, folder)
    assert len(rows) == len(known) * 7 == 90 * 7 * entities.count()
    assert any(r.known != r.final for r in rows)
    for day in ("2024-02-01", "2024-03-05", "2024-04-01", "2024-04-30"):
        for location, values in run_per_day(records, aliases, entities, day).items():
            assert known[day, location] == pytest.approx(values, nan_ok=True), (day, location)


def test_corrections_withdrawals_and_shared_starts(spark):
    """Made-up records of one location: a corrected end, an alert that turns out reversed, and two alerts with one start."""
    record = lambda alert, issued, start, end: (alert, datetime.fromisoformat(issued), 1, "X", start, end)
    records = spark.createDataFrame([
        record(1, "2024-02-01T08:00:00+00:00", "2024-02-01T06:00:00Z", None),
        record(1, "2024-02-02T08:00:00+00:00", "2024-02-01T06:00:00Z", "2024-02-01T07:00:00Z"),
        record(1, "2024-02-05T08:00:00+00:00", "2024-02-01T06:00:00Z", "2024-02-01T09:00:00Z"),
        record(1, "2024-02-05T08:00:00+00:00", "2024-02-01T06:00:00Z", "2024-02-01T09:00:00Z"),
        record(2, "2024-02-02T10:00:00+00:00", "2024-02-02T06:00:00Z", "2024-02-04T07:00:00Z"),
        record(2, "2024-02-04T10:00:00+00:00", "2024-02-02T06:00:00Z", "2024-02-01T07:00:00Z"),
        record(4, "2024-02-03T10:00:00+00:00", "2024-02-03T06:00:00Z", "2024-02-03T07:00:00Z"),
        record(3, "2024-02-06T10:00:00+00:00", "2024-02-03T06:00:00Z", "2024-02-03T17:00:00Z"),
    ], "alert_id long, updated_at timestamp, location_uid long, location_oblast string, started_at string, finished_at string"
    ).withColumn("alert_type", F.lit("air_raid"))
    aliases = spark.createDataFrame([("X", "alarms", 1)], "alias string, feed string, oblast_id int")
    entities = spark.createDataFrame([(1,), (9,)], "location_uid long")
    got = {(str(r.day), r.location_uid): [None if v is None else float(v) for v in r[2:]] for r in iv.history_as_known(
        alarms.interval_versions(records, aliases), entities, "location_uid", "2024-02-01", "2024-02-12").collect()}
    for day in range(1, 12):
        day = f"2024-02-{day:02d}"
        for location, values in run_per_day(records, aliases, entities, day).items():
            assert got[day, location] == pytest.approx(values), (day, location)
