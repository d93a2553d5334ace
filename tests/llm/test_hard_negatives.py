import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import hard_negatives


def brute_force(rows, anchors, positives=5, negatives=10):
    """rows: vec_id, vector, label; the last three columns of the result are negative_id and both scores."""
    clean = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        clean[vec_id] = min(clean.get(vec_id, row), row)
    found = set()
    for anchor in filter(anchors, clean):
        label, vector = clean[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, (y, v) in clean.items())
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            band = [(n, i) for n, i, y in scored if y != label and 30 * -p <= 100 * -n <= 90 * -p]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(band[:negatives], 1)}
    return found


def test_lookups_give_inner_products():
    rng = np.random.default_rng(1)
    for dimensions, most in ((1, 1), (8, 3), (13, 200), (64, hard_negatives.LARGEST - 1)):
        a, b = (rng.integers(-most, most + 1, (n, dimensions)) for n in (5, 9))
        assert (hard_negatives.exact_scores(hard_negatives.bit_planes(b), hard_negatives.subset_sums(a)) == b @ a.T).all()


def test_greatest_keeps_the_first_of_ties():
    scores = np.array([[3, 1], [5, 1], [3, 1], [3, hard_negatives.LOWEST]])
    rows, columns = hard_negatives.greatest(scores, 2)
    assert sorted(zip(columns.tolist(), rows.tolist())) == [(0, 0), (0, 1), (1, 0), (1, 1)]


@pytest.mark.parametrize("blocks", [(4096, 256), (7, 3)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.3, (3, 10))
    rows = [(i, (centres[i % 3] + rng.normal(0, 0.2, 10)).astype(np.float32).tolist(), i % 3) for i in range(150)]
    rows += [(i, rows[5][1], 1) for i in range(200, 260)] + [(i, rows[4][1], 2) for i in range(260, 290)]  # many ties
    rows += [rows[5], rows[5], (7, rows[8][1], 0), (300, None, 1), (310, [None] * 10, 1), (320, [math.nan] * 10, 1),
             (330, [math.inf] + [0.1] * 9, 1), (340, rows[1][1], None), (None, rows[1][1], 1), (350, [0.0] * 10, 1), (360, rows[1][1], 77)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("other"))
    got = hard_negatives.mine_hard_negatives(df.repartition(3), "vec_id % 10 = 0")
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) > 500 and len(set(got)) == len(got)
    assert set(got) == brute_force(rows, lambda i: i % 10 == 0)


def test_vectors_of_no_or_other_length_and_empty_tables(spark):
    rows = [(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (3, [], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(df, "vec_id = 0").collect()]
    assert got == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mine_hard_negatives(df.where("false"), "vec_id = 0").count() == 0
