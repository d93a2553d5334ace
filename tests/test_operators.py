"""Operators on small frames built here, each compared with a brute-force
computation in plain Python. Inputs include nulls, ties, repeated rows and a
hot group holding most rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from panelcast.operators import aggregates, intervals, metrics, models, windows
from panelcast.sources import store


def _np_quantile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_percentiles_match_sorted_ranks(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(30_000)]
    rows += [("small", float(x)) for x in (5, 1, 1, 9)]
    rows += [("one", 3.5), ("nulls", None), ("hot", None), ("ties", 2.0), ("ties", 2.0), ("ties", 2.0)]
    schema = StructType([StructField("g", StringType()), StructField("v", DoubleType())])
    df = spark.createDataFrame(rows, schema)
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r["g"]: r for r in aggregates.exact_percentiles(df, "v", ["g"], probs).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups) | {"nulls"}
    assert got["nulls"]["n"] == 0
    for g, values in groups.items():
        assert got[g]["n"] == len(values)
        for p in probs:
            assert got[g][f"p{int(p * 100)}"] == pytest.approx(_np_quantile(values, p), abs=1e-9), (g, p)


def test_exact_percentiles_without_groups(spark):
    values = [float(x) for x in range(1, 1001)] + [float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = aggregates.exact_percentiles(df, "v", [], [0.5, 0.95]).first()
    assert row["n"] == 1000
    assert row["p50"] == pytest.approx(500.5)
    assert row["p95"] == pytest.approx(_np_quantile(values[:-1], 0.95))


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_and_pr_curve_match_pairwise_counts(spark):
    rng = random.Random(3)
    rows = [("a", round(rng.random(), 1), rng.randint(0, 1)) for _ in range(400)]
    rows += [("only_pos", 0.3, 1), ("only_pos", 0.9, 1), ("tie", 0.5, 1), ("tie", 0.5, 0)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r["g"]: r for r in metrics.roc_auc(df, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        pairs = [(s, y) for gg, s, y in rows if gg == g]
        expected = _brute_auc(pairs)
        assert got[g]["positives"] == sum(y for _, y in pairs)
        if expected is None:
            assert got[g]["auc"] is None
        else:
            assert got[g]["auc"] == pytest.approx(expected, abs=1e-12)
    curve = {(r["g"], r["threshold"]): r for r in metrics.pr_curve(df, ["g"]).collect()}
    a_rows = [(s, y) for g, s, y in rows if g == "a"]
    for t in {s for s, _ in a_rows}:
        tp = sum(1 for s, y in a_rows if s >= t and y == 1)
        fp = sum(1 for s, y in a_rows if s >= t and y == 0)
        r = curve[("a", t)]
        assert (r["tp"], r["fp"]) == (tp, fp)
        assert r["precision"] == pytest.approx(tp / (tp + fp))
    best = metrics.best_f1_threshold(metrics.pr_curve(df, ["g"]), ["g"]).filter("g = 'a'").first()
    top = max(curve[k]["f1"] for k in curve if k[0] == "a")
    assert best["f1"] == pytest.approx(top)
    assert best["threshold"] == min(k[1] for k in curve if k[0] == "a" and curve[k]["f1"] == top)


IV_SCHEMA = StructType([StructField("k", IntegerType()), StructField("start_ts", TimestampNTZType()),
                        StructField("end_ts", TimestampNTZType())])


def _t(s):
    return dt.datetime.fromisoformat(s)


INTERVALS = [
    (1, _t("2024-01-01 00:30"), _t("2024-01-01 02:15")),
    (1, _t("2024-01-01 01:00"), _t("2024-01-01 01:30")),
    (1, _t("2024-01-01 05:10"), _t("2024-01-01 05:10")),
    (1, _t("2024-01-01 05:10"), _t("2024-01-01 05:10")),
    (1, _t("2023-12-31 23:00"), _t("2024-01-01 00:05")),
    (2, _t("2024-01-01 22:00"), _t("2024-01-03 01:00")),
]


def test_hourly_overlap_and_active_hours_match_brute_force(spark):
    df = spark.createDataFrame(INTERVALS, IV_SCHEMA)
    start, end = "2024-01-01", "2024-01-03"
    got = {(r["k"], r["hour_start"]): (r["overlap_us"], r["starts"])
           for r in intervals.hourly_overlap(df, "k", start, end).collect()}
    active = {(r["k"], r["hour_start"]) for r in intervals.active_hours(df, "k", start, end).collect()}
    hours = [_t(start) + dt.timedelta(hours=i) for i in range(48)]
    for k in (1, 2):
        for h in hours:
            nxt = h + dt.timedelta(hours=1)
            ivs = [(s, e) for kk, s, e in INTERVALS if kk == k]
            overlap = sum(max(0, int((min(e, nxt) - max(s, h)).total_seconds() * 1e6)) for s, e in ivs)
            starts = sum(1 for s, _ in ivs if h <= s < nxt)
            is_active = any(s < nxt and e > h for s, e in ivs) or any(h <= s < nxt and s == e for s, e in ivs)
            if (k, h) in got:
                assert got[(k, h)] == (overlap, starts), (k, h)
            else:
                assert overlap == 0 and starts == 0, (k, h)
            assert ((k, h) in active) == is_active, (k, h)


def test_backward_asof_matches_brute_force(spark):
    df = spark.createDataFrame(INTERVALS, IV_SCHEMA)
    probes = [(i, k, _t("2024-01-01 00:00") + dt.timedelta(minutes=37 * i)) for i in range(90) for k in (1, 2, 3)]
    pdf = spark.createDataFrame([(i * 10 + k, k, t) for i, k, t in probes],
                                "pid int, k int, at timestamp_ntz")
    got = {r["pid"]: r["last_end"] for r in
           intervals.latest_end_at_or_before(pdf, df, "k", ["pid"], "at").collect()}
    for i, k, t in probes:
        ends = [e for kk, _, e in INTERVALS if kk == k and e <= t]
        assert got[i * 10 + k] == (max(ends) if ends else None)


def test_forward_fill_and_interpolation(spark):
    rows = [("a", 1, None), ("a", 2, 1.0), ("a", 3, None), ("a", 4, None), ("a", 5, 4.0), ("a", 6, None),
            ("b", 1, None), ("b", 2, None)]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    ff = {(r["g"], r["t"]): r["v"] for r in windows.forward_fill(df, ["v"], ["g"], "t").collect()}
    assert [ff[("a", t)] for t in range(1, 7)] == [None, 1.0, 1.0, 1.0, 4.0, 4.0]
    assert ff[("b", 2)] is None
    ip = {(r["g"], r["t"]): r["v"] for r in windows.interpolate_by_position(df, ["v"], ["g"], "t").collect()}
    assert [ip[("a", t)] for t in range(1, 7)] == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert ip[("b", 1)] is None
    bf = {(r["g"], r["t"]): r["v"] for r in windows.backward_fill(df, ["v"], ["g"], "t").collect()}
    assert [bf[("a", t)] for t in range(1, 7)] == [1.0, 1.0, 4.0, 4.0, 4.0, None]
    assert bf[("b", 1)] is None


def test_fills_match_brute_force_on_a_long_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", t, None if rng.random() < 0.7 else float(t)) for t in range(5_000)]
    rows += [("one", 0, None), ("pair", 0, 2.0), ("pair", 1, None)]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    series = {}
    for g, t, v in sorted(rows):
        series.setdefault(g, []).append(v)

    def ffill(vs):
        out, last = [], None
        for v in vs:
            last = v if v is not None else last
            out.append(last)
        return out

    want_ff = {g: ffill(vs) for g, vs in series.items()}
    want_bf = {g: ffill(vs[::-1])[::-1] for g, vs in series.items()}
    want_ip = {g: _interpolated(vs) for g, vs in series.items()}
    for op, want in ((windows.forward_fill, want_ff), (windows.backward_fill, want_bf),
                     (windows.interpolate_by_position, want_ip)):
        got = {}
        for r in sorted(op(df, ["v"], ["g"], "t").collect(), key=lambda r: (r["g"], r["t"])):
            got.setdefault(r["g"], []).append(r["v"])
        for g in series:
            assert got[g] == pytest.approx(want[g]), (op.__name__, g)


def test_numbered_by_time_is_a_total_order(spark):
    rows = [(t % 5, (t * 7) % 11, t) for t in range(55)]
    df = spark.createDataFrame(rows, "t int, tie int, id int")
    got = sorted((r["_row"], r["t"], r["tie"]) for r in models.numbered_by_time(df, "t", "tie").collect())
    assert [r[0] for r in got] == list(range(55))
    assert [(t, tie) for _, t, tie in got] == sorted((t, tie) for t, tie, _ in rows)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    y = 0.5 + x @ np.array([1.0, -2.0, 0.25]) + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
                               "a double, b double, c double, y double")
    intercept, coef = models.least_squares(df, ["a", "b", "c"], "y")
    design = np.hstack([np.ones((300, 1)), x])
    expected, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert intercept == pytest.approx(expected[0], abs=1e-8)
    assert np.allclose(coef, expected[1:], atol=1e-8)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1,)] * 3 + [(0,)] * 9, "y int")
    got = {r["y"]: (r["rows"], r["weight"]) for r in models.balanced_weights(df, "y").collect()}
    assert got == {1: (3, 12 / 6), 0: (9, 12 / 18)}


def test_fold_bounds_expand():
    assert models.fold_bounds(100, 3) == [(25, 50), (50, 75), (75, 100)]


def test_insert_ignore_and_upsert_are_idempotent(spark, tmp_path):
    schema = StructType([StructField("key", LongType()), StructField("day", StringType()),
                         StructField("v", DoubleType()), StructField("seen", LongType())])
    first = spark.createDataFrame([(1, "d1", 1.0, 1), (1, "d1", 9.0, 2), (2, "d2", 2.0, 1)], schema)
    path = str(tmp_path / "ignore")
    assert store.insert_ignore(spark, first, path, ["key"], [F.col("seen")]) == 2
    assert store.insert_ignore(spark, first, path, ["key"], [F.col("seen")]) == 0
    stored = {r["key"]: r["v"] for r in spark.read.parquet(path).collect()}
    assert stored == {1: 1.0, 2: 2.0}
    up = str(tmp_path / "upsert")
    store.upsert(spark, first, up, ["key"], [F.col("seen")], ["day"])
    later = spark.createDataFrame([(2, "d2", 5.0, 3), (3, "d3", 3.0, 1), (1, "d1", 0.0, 0)], schema)
    store.upsert(spark, later, up, ["key"], [F.col("seen")], ["day"])
    store.upsert(spark, later, up, ["key"], [F.col("seen")], ["day"])
    merged = {r["key"]: r["v"] for r in spark.read.parquet(up).collect()}
    assert merged == {1: 9.0, 2: 5.0, 3: 3.0}


def test_pearson_pairs_match_numpy(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(200, 3))
    rows = [tuple(map(float, r)) for r in data] + [(None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = aggregates.pearson_pairs(df, ["a", "b", "c"]).collect()
    cols = {"a": 0, "b": 1, "c": 2}
    for r in got:
        x, y = r["x"], r["y"]
        pairs = [(row[cols[x]], row[cols[y]]) for row in rows
                 if row[cols[x]] is not None and row[cols[y]] is not None]
        expected = np.corrcoef(np.array(pairs).T)[0, 1]
        assert r["n"] == len(pairs)
        assert r["r"] == pytest.approx(expected, abs=1e-9)


def _interpolated(group):
    """Linear fill by position within one sorted group; edges take the nearest value."""
    known = [(i, v) for i, v in enumerate(group) if v is not None]
    out = []
    for i, v in enumerate(group):
        if v is not None or not known:
            out.append(v)
            continue
        before = [(j, x) for j, x in known if j < i]
        after = [(j, x) for j, x in known if j > i]
        if before and after:
            (j0, x0), (j1, x1) = before[-1], after[0]
            out.append(x0 + (x1 - x0) * (i - j0) / (j1 - j0))
        else:
            out.append((before[-1] if before else after[0])[1])
    return out


def test_impute_by_policy_matches_brute_force(spark):
    from panelcast.plans import weather
    cutoff = dt.datetime(2024, 4, 1)
    rows = []
    for h in range(96):
        ts = dt.datetime(2024, 3, 30) + dt.timedelta(hours=h)
        late = ts >= cutoff
        # Location 1 reports every third hour after the cutoff and not at all on its last day.
        v1 = None if late and (h % 3 or ts.day == 2) else float(h % 7)
        # Location 2 stops reporting at the cutoff; location 3 never misses after it.
        v2 = None if late or h % 5 == 0 else float(h % 4)
        v3 = None if not late and h % 11 == 0 else 10.0 + h % 3
        rows += [(1, ts, v1), (2, ts, v2), (3, ts, v3)]
        if not late:
            rows.append((4, ts, None if h % 2 else 1.5))
    rows.append((1, dt.datetime(2024, 4, 1, 4), None))  # repeated hour
    schema = StructType([StructField("location_uid", LongType()), StructField("ts", TimestampNTZType()),
                         StructField("visibility", DoubleType())])
    hours = spark.createDataFrame(rows, schema)
    policy = weather.derive_imputation_policy(hours, "visibility", "2024-04-01 00:00:00")
    methods = {r["location_uid"]: r["method"] for r in policy.collect()}
    assert methods == {1: "interpolate", 2: "median", 3: "none", 4: "none"}
    got = weather.impute_by_policy(hours, "visibility", policy, "2024-04-01 00:00:00").collect()

    groups = {}
    for loc, ts, v in sorted(rows, key=lambda r: (r[0], r[1])):
        groups.setdefault((loc, ts.date(), ts >= cutoff), []).append((ts, v))
    interp = []
    for (loc, _, late), items in groups.items():
        for (ts, v), f in zip(items, _interpolated([v for _, v in items])):
            interp.append((loc, ts, late, v, f))
    hist = {loc: _np_quantile([v for l2, ts, v in rows if l2 == loc and ts < cutoff and v is not None], 0.5)
            for loc in (2,)}
    partly = []
    for loc, ts, late, v, f in interp:
        m = methods[loc]
        if v is not None:
            partly.append((loc, ts, v, None))
        elif late and m == "interpolate" and f is not None:
            partly.append((loc, ts, f, "interpolated"))
        elif late and m == "median":
            partly.append((loc, ts, hist[loc], "historical_median"))
        else:
            partly.append((loc, ts, None, None))
    overall = _np_quantile([v for _, _, v, _ in partly if v is not None], 0.5)
    want = sorted((loc, ts, overall if v is None else v, "global_median" if v is None else step)
                  for loc, ts, v, step in partly)
    have = sorted((r["location_uid"], r["ts"], r["visibility"], r["filled_by"]) for r in got)
    assert len(have) == len(want)
    for a, b in zip(have, want):
        assert a[:2] == b[:2] and a[3] == b[3] and a[2] == pytest.approx(b[2])
    assert {r["filled_by"] for r in got} == {None, "interpolated", "historical_median", "global_median"}


def test_replicate_entity_copies_source_rows(spark):
    from panelcast.operators.relational import replicate_entity
    rows = [("city", i, float(i)) for i in range(500)] + [("town", 1, None), ("town", 1, None), ("village", 2, 3.0)]
    df = spark.createDataFrame(rows, "key string, hour int, v double")
    pairs = spark.createDataFrame([("city", "region a"), ("village", "region b"), ("absent", "region c")],
                                  "source string, alias string")
    got = sorted(tuple(r) for r in replicate_entity(df, "key", pairs).collect())
    alias = {"city": "region a", "village": "region b"}
    want = sorted(rows + [(alias[k], h, v) for k, h, v in rows if k in alias])
    assert got == want


def test_leakage_cutoff_keeps_rows_up_to_the_last_midnight(spark):
    from panelcast.plans.alarms import leakage_cutoff
    stamps = [dt.datetime(2024, 4, 3, 0, 0), dt.datetime(2024, 4, 3, 15, 30), dt.datetime(2024, 4, 2, 23, 59),
              dt.datetime(2024, 4, 3, 0, 0, 1), None, dt.datetime(2024, 1, 1, 12)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "id int, start_ts timestamp_ntz")
    kept = sorted(r["id"] for r in leakage_cutoff(df).collect())
    assert kept == [0, 2, 5]
    fixed = sorted(r["id"] for r in leakage_cutoff(df, cutoff="2024-04-02 00:00:00").collect())
    assert fixed == [5]


def test_corrections_change_only_their_cells(spark):
    from panelcast.plans.weather import correct_readings
    hours = spark.sql("""SELECT * FROM VALUES (1L, timestamp_ntz'2024-03-01 00:00:00', 99.9D, 1000D),
        (1L, timestamp_ntz'2024-03-01 01:00:00', 4D, 0D), (1L, timestamp_ntz'2024-03-02 00:00:00', null, 1001D)
        AS t(location_uid, ts, temp, pressure)""")
    fixes = spark.sql("""SELECT * FROM VALUES (1L, timestamp_ntz'2024-03-01 00:00:00', 'temp', 2D),
        (1L, timestamp_ntz'2024-03-01 01:00:00', 'pressure', null), (2L, timestamp_ntz'2024-03-01 00:00:00', 'temp', 7D)
        AS t(location_uid, ts, column, value)""")
    once = correct_readings(hours, fixes)
    rows = [tuple(r)[2:] for r in once.orderBy("ts").collect()]
    assert rows == [(2.0, 1000.0, 4.0, 2.0, 1), (4.0, None, 4.0, 2.0, 1), (None, 1001.0, None, None, 0)]
    assert [tuple(r)[2:] for r in correct_readings(once, fixes.union(fixes)).orderBy("ts").collect()] == rows
