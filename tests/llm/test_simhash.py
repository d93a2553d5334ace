import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from panelcast.llm import simhash
from panelcast.llm.graphs import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=4):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= radius:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("text", [None, "", " \t\n", "one", "One two  THREE", "a b c d e f g a b c d", "Ünï codé x\x0by z É",
                                  "word " * 70_000])
def test_fingerprint_follows_its_definition(text):
    assert simhash.simhash(text) == plain_fingerprint(text)


def test_masks_cover_every_set_of_positions():
    masks = simhash.covering_masks(4)
    assert len(masks) == 31
    rng = random.Random(1)
    for _ in range(3000):
        changed = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & changed == 0 for m in masks)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (7, 3), (3, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{100 + i: 100 for i in range(30)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(5)
    prints = []
    for size in (1, 1, 2, 5, 40, 400):  # the last group is too wide for one pivot
        centre = rng.getrandbits(64)
        for _ in range(size):
            prints.append(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    prints += prints[:20]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(i, p, "x") for i, p in enumerate(signed)], "doc_id long, fingerprint long, component string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(df).collect()}
    assert [got[i] for i in range(len(prints))] == plain_groups(prints)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text, "a"), (1, text.upper(), "b"), (1, text.upper(), "b"), (2, "other words here", "c"), (4, None, "d"),
            (5, "", "e"), (None, "quite another text", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4], rows[6]], key=str)
    assert simhash.drop_near_duplicates(df.where(F.lit(False))).count() == 0
