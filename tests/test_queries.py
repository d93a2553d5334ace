"""Queries whose result is not stated by SQL: exact round trips, brute-force
recomputation in Python, an independent solver, and restartable streams
compared with their batch result."""

import json
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import _norm, duck_rows, spark_rows
from panelcast.operators import corpus
from panelcast.plans import alarms, forecasts, messages, panels, profiles, reports, training, weather
from panelcast.sources.tables import read_table
from panelcast.streaming import feeds


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in spark_rows(df)[1]), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_interval_panel_breaks_no_rule(spark, data_root, scale):
    report = panels.validate_interval_panel(spark, os.path.join(data_root, scale)).collect()
    assert {r["rule"] for r in report} >= {"row_count", "duplicate_key", "label_domain"}
    assert all(r["violations"] == 0 for r in report), report


def test_panel_csv_reads_back_to_the_same_rows(spark, sf_dir, tmp_path):
    out = str(tmp_path / "panel-csv")
    back = panels.export_interval_panel_csv(spark, sf_dir, out)
    panel = panels.interval_history_panel(spark, sf_dir).withColumn("date", F.to_date("hour_start"))
    assert back.columns == panel.columns
    assert _rows(back) == _rows(panel)


def test_forecast_documents_round_trip(spark, sf_dir, tmp_path):
    out = str(tmp_path / "docs")
    docs = forecasts.export_forecast_documents(spark, sf_dir, out).collect()
    written = spark.read.text(out).collect()
    by_date = {str(r["date"]): r["document"] for r in docs}
    assert sorted(r["value"] for r in written) == sorted(by_date.values())
    flags = {(r["location_uid"], r["target_hour"]): r["flag"]
             for r in forecasts._hour_flags(read_table(spark, sf_dir, "forecasts")).collect()}
    titles = {r["location_uid"]: r["title"] for r in spark.read.parquet(f"{sf_dir}/locations.parquet").collect()}
    expected = {}
    for (uid, hour), flag in flags.items():
        if uid in titles:
            day = expected.setdefault(str(hour.date()), {})
            day.setdefault(titles[uid], {})[hour.strftime("%H:%M")] = flag
    assert set(by_date) == set(expected)
    for day, doc in by_date.items():
        parsed = json.loads(doc)["regions_forecast"]
        assert parsed == expected[day]
        assert list(parsed) == sorted(parsed)
        assert all(list(h) == sorted(h) for h in parsed.values())


def _flatten(obj, prefix=None):
    for k, v in obj.items():
        key = k if prefix is None else f"{prefix}.{k}"
        if isinstance(v, dict):
            yield from _flatten(v, key)
        else:
            yield key, v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alarm_extra_matches_python_json(spark, data_root, scale):
    sf_dir = os.path.join(data_root, scale)
    got = Counter((r["alert_id"], r["key"], json.dumps(json.loads(r["value"]), sort_keys=True))
                  for r in alarms.expand_alarm_extra(spark, sf_dir).collect())
    table = pq.read_table(f"{sf_dir}/alarm_records.parquet", columns=["alert_id", "extra"]).to_pylist()
    expected = Counter()
    for rec in table:
        try:
            payload = json.loads(rec["extra"]) if rec["extra"] is not None else None
        except ValueError:
            payload = None
        if isinstance(payload, dict):
            for key, value in _flatten(payload):
                expected[(rec["alert_id"], key, json.dumps(value, sort_keys=True))] += 1
    assert got == expected


def test_approximate_quartiles_within_rank_error(spark, sf_dir):
    from panelcast.plans.alarms import ALARM_INTERVALS_SQL
    got = {r["location_uid"]: r for r in profiles.duration_quantiles_approx(spark, sf_dir).collect()}
    _, rows = duck_rows(sf_dir, "WITH iv AS (" + ALARM_INTERVALS_SQL + ") SELECT location_uid, "
                        "list(date_diff('microsecond', start_ts, end_ts) / 60e6) FROM iv GROUP BY 1")
    assert set(got) == {r[0] for r in rows}
    for uid, values in rows:
        values = sorted(values)
        n = len(values)
        assert got[uid]["n"] == n
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")]:
            slack = max(1, int(np.ceil(n / 10_000)))
            lo = values[max(0, int(np.ceil(p * n)) - 1 - slack)]
            hi = values[min(n - 1, int(np.ceil(p * n)) - 1 + slack)]
            assert lo - 1e-9 <= got[uid][name] <= hi + 1e-9, (uid, name)


def test_report_svd_matches_numpy(spark, sf_dir):
    tokens = reports.report_tokens(spark, sf_dir)
    model, weights = reports.fit_text_model(tokens, reports.KEYS, 5)
    terms = sorted(r["term"] for r in model.vocabulary.select("term").collect())
    col = {t: i for i, t in enumerate(terms)}
    docs = {}
    for r in weights.filter(F.col("term").isNotNull()).collect():
        docs.setdefault(tuple(r[k] for k in reports.KEYS), {})[col[r["term"]]] = r["weight"]
    matrix = np.zeros((len(docs), len(terms)))
    for i, entries in enumerate(docs.values()):
        for j, w in entries.items():
            matrix[i, j] = w
    sing = np.linalg.svd(matrix, compute_uv=False)[:5]
    loadings = model.loadings.collect()
    got = sorted({(r["component"], r["singular_value"]) for r in loadings})
    assert np.allclose([s for _, s in got], sing, rtol=1e-6)
    for c in range(1, len(got) + 1):
        v = np.zeros(len(terms))
        for r in loadings:
            if r["component"] == c:
                v[col[r["term"]]] = r["loading"]
        assert np.linalg.norm(v) == pytest.approx(1.0, abs=1e-9)
        assert np.linalg.norm(matrix @ v) == pytest.approx(got[c - 1][1], rel=1e-6)
    topics = {tuple(r[k] for k in reports.KEYS): r["svd"] for r in
              corpus.project(weights, tokens.select(*reports.KEYS), reports.KEYS, model.loadings).collect()}
    for key, entries in docs.items():
        for c in range(1, len(got) + 1):
            v = {col[r["term"]]: r["loading"] for r in loadings if r["component"] == c}
            assert topics[key][c - 1] == pytest.approx(sum(w * v[j] for j, w in entries.items()), abs=1e-9)


def test_logistic_matches_newton_solution(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    rows = training.standardized_rows(spark, sf_dir).filter(training._training()).select(
        "is_alarm_active", *training.Z_FEATURES).collect()
    y = np.array([r[0] for r in rows], dtype=float)
    x = np.hstack([np.ones((len(rows), 1)), np.array([list(r[1:]) for r in rows], dtype=float)])
    pos = y.mean()
    w = np.where(y == 1, 0.5 / pos, 0.5 / (1 - pos))
    beta = np.zeros(x.shape[1])
    penalty = np.eye(x.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (w * (p - y)) + penalty @ beta
        hess = (x * (w * p * (1 - p))[:, None]).T @ x + penalty
        beta -= np.linalg.solve(hess, grad)
    got = {r["name"]: r["value"] for r in training.train_logistic(spark, sf_dir).collect()}
    assert got["intercept"] == pytest.approx(beta[0], abs=1e-4)
    assert [got[c] for c in training.Z_FEATURES] == pytest.approx(list(beta[1:]), abs=1e-4)


def test_linear_probability_matches_numpy(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    rows = training.standardized_rows(spark, sf_dir).filter(training._training()).select(
        "is_alarm_active", *training.Z_FEATURES).collect()
    y = np.array([r[0] for r in rows], dtype=float)
    x = np.hstack([np.ones((len(rows), 1)), np.array([list(r[1:]) for r in rows], dtype=float)])
    expected, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r["name"]: r["value"] for r in training.train_linear_probability(spark, sf_dir).collect()}
    assert [got["intercept"]] + [got[c] for c in training.Z_FEATURES] == pytest.approx(list(expected), abs=1e-8)


def test_streams_survive_restart_and_match_batch(spark, sf_dir, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    for name in ["oblast_aliases", "locations", "oblasts"]:
        os.symlink(f"{sf_dir}/{name}.parquet", land / f"{name}.parquet")
    cases = [
        ("alarm_records", feeds.alarm_intervals_stream, alarms.alarm_intervals(spark, sf_dir)),
        ("weather_responses", feeds.weather_upsert_stream,
         weather.weather_hours(spark, sf_dir).select(*feeds.WEATHER_STREAM_COLUMNS)),
        ("channel_messages", feeds.message_documents_stream,
         messages.daily_documents(messages.messages(spark, sf_dir))),
    ]
    for name, stream, batch in cases:
        table = pq.read_table(f"{sf_dir}/{name}.parquet")
        folder = land / f"{name}.parquet"
        folder.mkdir()
        n, parts = table.num_rows, 5
        pieces = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
        for i, piece in enumerate(pieces[:3]):
            pq.write_table(piece, folder / f"part-{i}.parquet")
        store = str(tmp_path / f"store-{name}")
        stream(spark, str(land), store, max_files=1)
        for i, piece in enumerate(pieces[3:], start=3):
            pq.write_table(piece, folder / f"part-{i}.parquet")
        expected = _rows(batch)
        assert _rows(stream(spark, str(land), store, max_files=1)) == expected, name
        assert _rows(stream(spark, str(land), store, max_files=1)) == expected, name


def test_landed_json_reads_like_the_table(spark, sf_dir, tmp_path):
    from panelcast.sources.tables import read_landed, read_table
    table = read_table(spark, sf_dir, "channel_messages")
    lines = str(tmp_path / "lines")
    table.write.json(lines)
    back = read_landed(spark, lines, "channel_messages", fmt="json")
    assert all(r["_corrupt_record"] is None for r in back.select("message_id", "_corrupt_record").collect())
    assert _rows(back.drop("_corrupt_record")) == _rows(table)


def test_landed_json_arrays_keep_absent_and_bad_records(spark, tmp_path):
    from panelcast.sources.tables import read_landed
    folder = tmp_path / "arrays"
    folder.mkdir()
    # Made-up message dumps for the test: an array with a record lacking
    # "views", and a second file that is not valid JSON.
    (folder / "a.json").write_text(json.dumps([
        {"message_id": 1, "channel_id": 7, "channel": "@x", "sender_id": 3, "posted_at": "2024-02-01T10:00:00+02:00",
         "message": "перший\nрядок", "views": 5, "dumped_at": "2024-02-02T00:00:00Z"},
        {"message_id": 2, "channel_id": 7, "channel": "@x", "posted_at": "2024-02-01T11:00:00+02:00",
         "message": "другий", "dumped_at": "2024-02-02T00:00:00Z"},
    ], ensure_ascii=False))
    (folder / "b.json").write_text('[{"message_id": 3, "channel"')
    rows = read_landed(spark, str(folder), "channel_messages", fmt="json", multi_line=True).collect()
    good = {r["message_id"]: r for r in rows if r["_corrupt_record"] is None}
    assert set(good) == {1, 2}
    assert good[1]["message"] == "перший\nрядок" and good[1]["views"] == 5
    assert good[2]["views"] is None and good[2]["sender_id"] is None
    assert sum(1 for r in rows if r["_corrupt_record"] is not None) == 1
