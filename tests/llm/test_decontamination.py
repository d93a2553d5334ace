import random
import re

from panelcast.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_hits(text, items):
    """Word by word comparison of every window with every place."""
    words, hit, ids = WORD.findall(lowered(text)), set(), set()
    for item, passage in items:
        own = WORD.findall(lowered(passage))
        width = min(13, len(own))
        windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if width and tuple(words[i:i + width]) in windows:
                hit |= set(range(i, i + width))
                ids.add(item)
    return len(words), hit, ids


def made_up_texts(rng, n, vocabulary):
    return [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(n)]


def test_hits_equal_window_comparison(spark):
    rng = random.Random(3)
    vocabulary = ["a", "B", "ça", "d-e", "7", "the"]
    items = [(i, t) for i, t in enumerate(made_up_texts(rng, 30, vocabulary))] + [(99, None), (98, "  ."), (97, "the the"), (3, "a a a")]
    texts = [None, "", "..."]
    for t in made_up_texts(rng, 80, vocabulary + ["other", "words"]):
        source = rng.choice(items)[1] or ""
        cut = source.split()[rng.randint(0, 5):][:rng.randint(5, 40)]
        texts.append(t + ", " + "!  ".join(cut).upper() + "\n" + t)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "n_hit")
    documents = documents.selectExpr("n_hit as doc_id", "text", "'x' as matches")
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    for size in (d.AUTOMATON_BYTES, 1500):  # one automaton, several
        for row in d.find_benchmark_passages(documents, benchmark, automaton_bytes=size).collect():
            n, hit, ids = plain_hits(row.text, items)
            assert (row.n_words, row.n_hit, {int(m["item"]) for m in row.matches}) == (n, len(hit), ids)
            assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= n)
            for m in row.matches:
                assert WORD.findall(lowered(row.text))[m["first"]:m["last"]] == WORD.findall(lowered(row.text[m["start"]:m["stop"]]))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [r.n_hit for r in d.find_benchmark_passages(documents, empty).collect()] == [0]
    assert d.find_benchmark_passages(documents.limit(0), empty).collect() == []
