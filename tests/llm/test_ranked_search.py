import math
import random
import re
from collections import Counter

import pytest

from panelcast.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(documents, items, k=20):
    """Scores every document for every item."""
    terms = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in documents if doc_id is not None]
    n_documents, total = sum(bool(t) for _, t in terms), sum(sum(t.values()) for _, t in terms)
    held = Counter(term for _, t in terms for term in t)
    found = []
    for item_id, text in items:
        wanted, scores = TERM.findall((text or "").translate(LOWER)), []
        for doc_id, t in terms:
            norm = 75 + 25 * sum(t.values()) * n_documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[w] + 1)))
                        * (1000000000 * t[w] // (1000 * t[w] + 12 * norm)) for w in wanted if t[w])
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("block", [4096, 9])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "QUERIES", 4)
    monkeypatch.setattr(ranked_search, "SPLIT", 3)
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "abcdeéжß" for b in "xyZ9"] + ["Common", "the"] * 8
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "_"]) for w in rng.choices(words, k=n))
    documents = [(i, text(rng.choice([0, 3, 20, 200]))) for i in range(300)]
    documents += [(i, documents[1][1]) for i in range(300, 360)] + [(400, None), (401, ""), (402, " .,"), (None, "ax"), (403, "😀 ax"), (5, "ax ay")]
    items = [(i, text(rng.randint(1, 12))) for i in range(10)] + [(20, None), (21, "unknown"), (22, documents[1][1]), (23, "ax AX, ax")]
    got = ranked_search.search(
        ranked_search.build_index(spark.createDataFrame(documents, "doc_id long, text string").repartition(3)),
        spark.createDataFrame(items + items[:2], "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and dict(got.dtypes)["item_id"] == "bigint"
    assert sorted(tuple(r) for r in got.collect()) == brute_force(documents, items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "text")], "item_id long, text string")
    got = ranked_search.search(ranked_search.build_index(documents), items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in got] == [(None, 1, 1)]
    nothing = ranked_search.build_index(documents.where("false"))
    assert ranked_search.search(nothing, items).count() == 0
    assert ranked_search.search(ranked_search.build_index(documents), items.where("false")).count() == 0


def test_benchmark_items(spark, sf_dir):
    got = ranked_search.benchmark_matches(spark, sf_dir).collect()
    documents = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(tuple(r) for r in got) == brute_force(documents, sorted(items))
