import base64
import random

import numpy as np

from panelcast.llm import quality as q


def test_label_model_finds_accuracies_without_labels():
    rng, truth, patterns = random.Random(1), [], {}
    right = {"signs": 0.99, "marked words": 0.98, "capitals": 0.98, "reported word": 0.99, "reported words": 0.98, "ordinary": 0.99}
    for _ in range(4000):
        kind = rng.choices(q.CLASSES, (0.6, 0.2, 0.2))[0]
        votes = tuple(name for name in q.LABELLERS if name in right
                      and rng.random() < (right[name] if q.LABELLERS[name][0] == kind else (1 - right[name]) / 2))
        truth.append((kind, votes))
        patterns[votes] = patterns.get(votes, 0) + 1
    likely = q.fit_label_model(patterns)
    assert sum(q.CLASSES[np.argmax(likely[v])] == k for k, v in truth) > 0.95 * len(truth)
    assert q.fit_label_model({}) == {}


def test_held_out_documents(spark):
    """Texts are made up: plain ones, noisy ones, and ones with the invented insults grobnik and fleem."""
    rng = random.Random(2)
    common = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "tu") for b in ("ran", "sel", "tin", "vor", "", "da")]
    rows, labels = [], []
    for i in range(600):
        words, kind = rng.choices(common, k=rng.randint(15, 120)), i % 6
        if kind == 0:
            words = [w + "***" for w in words] if i % 12 else [w.upper() + "!!" for w in words]
        if kind == 1:
            words[3:3] = ["grobnik"]
            words[9:9] = ["Fleem,"]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(kind == 1)))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "Two words.", "x"), (1002, "Two words.", "x"), (None, "baran " * 3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, keep string")
    model = q.fit_quality_model(df, spark.createDataFrame([x for x in labels if x[0] < 300], "doc_id long, toxic int"))
    assert set(model.reported) == {"grobnik", "fleem"}
    out = model.score(df).collect()
    assert len(out) == len(rows)
    wrong = [r.doc_id for r in out if r.doc_id is not None and r.keep != (r.doc_id >= 1000 or r.doc_id % 6 > 1)]
    assert len(wrong) < 6 and all(r.keep for r in out if r.doc_id is None or r.doc_id >= 1000)


def test_sample_holds_each_text_once(spark):
    """A third of the rows have no text, a third the same one."""
    df = spark.range(30_000).selectExpr("id as doc_id", "case id % 3 when 0 then null when 1 then 'same' else concat('text ', id) end as text")
    rows = q.sample_texts(df, 1_000).collect()
    assert 800 < len(rows) < 1_200 and len({r.text for r in rows}) == len(rows)
    whole = {r.text: r.copies for r in q.sample_texts(df, 20_000).collect()}
    assert len(whole) == 10_002 and whole[None] == whole["same"] == 10_000


def test_long_texts_of_few_words(spark):
    """Texts are made up; the invented insult is 鬱鱻."""
    rng = random.Random(3)
    signs = [chr(c) for c in range(0x4E00, 0x4F00)]
    chinese = ["".join(rng.choices(signs, k=300)) for _ in range(40)]
    rude = [t[:100] + "鬱鱻" + t[100:] for t in chinese[:20]]
    encoded = base64.b64encode(rng.randbytes(100_000)).decode()
    texts = [*rude, *chinese[20:], encoded, "=#" * 5_000, "ab" * 5_000, "Two words."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    reported = q.learn_reported_words(df, spark.createDataFrame([(i, int(i < 20)) for i in range(40)], "doc_id long, toxic int"))
    assert "鬱鱻" in reported
    votes = [r.votes for r in q.with_votes(df, ["鬱鱻"]).orderBy("doc_id").collect()]
    assert all(v == ["reported word"] for v in votes[:20]) and all(v == ["ordinary"] for v in votes[20:40])
    assert [v[0] for v in votes[40:]] == ["capitals", "signs", "compressible", "short"]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = q.fit_quality_model(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score(empty).collect() == []
