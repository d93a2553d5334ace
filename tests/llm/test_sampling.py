import hashlib
import random

from pyspark.sql import functions as F

from panelcast.llm import sampling


def weights(text):
    words = text.split()
    return {w: words.count(w) for w in words}


def test_collision_rate_is_the_generalised_jaccard_similarity(spark):
    rng = random.Random(6)
    pairs = []
    for i in range(60):
        words = [f"w{rng.randint(0, 40)}" for _ in range(rng.randint(20, 200))]
        pairs.append((i, " ".join(words), " ".join(words[:rng.randint(0, len(words))] + [f"v{rng.randint(0, 40)}" for _ in range(30)])))
    df = spark.createDataFrame(pairs, "i long, a string, b string")
    out = sampling.fingerprint_texts(df, ["i"], ["a", "b"], components=64)
    found = {r.i: r.s for r in out.select("i", sampling.likeness("a_print", "b_print").alias("s")).collect()}
    errors = []
    for i, a, b in pairs:
        x, y = weights(a), weights(b)
        terms = x.keys() | y.keys()
        true = sum(min(x.get(t, 0), y.get(t, 0)) for t in terms) / sum(max(x.get(t, 0), y.get(t, 0)) for t in terms)
        errors.append(found[i] - true)
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.3


def test_edited_texts_and_odd_rows(spark, tmp_path):
    texts = {9: "nine words é", 7: "x", 5: None, 4: "", 3: "three " * 30_000, 1: "one two"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(9, texts[9], "x"), (None, "no id here", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, key string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sampling.fingerprinted_documents(spark, str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, *_ in rows)
    order = [9, 7, 5, 4, 3, 1, None]
    texts[None] = "no id here"
    for r in got:
        own, following = texts[r.doc_id] or "", texts[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and (edited != own or r.near_edited == 1)
    assert len({r.fingerprint for r in got}) == 6  # the null and the empty text, and the repeated row, are alike


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sampling.fingerprinted_documents(spark, str(tmp_path)).where(F.lit(True)).collect() == []
