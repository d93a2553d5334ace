"""Text models: texts are cut into terms once, and long documents are cleaned by the same rules as short ones."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.text import WS, clean_text, collapse_ws
from panelcast.operators import corpus
from panelcast.plans import reports
from panelcast.sources.schemas import SCHEMAS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weights_read_stored_term_counts(spark, tmp_path):
    # Pages made up for this test.
    pages = [{"page_id": i, "publisher": "p", "url": "u", "report_date": f"2024-02-{i:02}", "fetched_at": "2024-03-01 00:00:00",
              "html": f'<div class="field-name-body">storm {"wind " * i} [1] {"calm" if i < 7 else "rain"} [1]</div>'} for i in range(1, 11)]
    schema = SCHEMAS["report_pages"]
    spark.createDataFrame(pages, ", ".join(f"{f.name} string" for f in schema if f.name in pages[0])).select(
        *[(F.col(f.name) if f.name in pages[0] else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]).write.parquet(
        f"{tmp_path}/report_pages.parquet")
    spark.createDataFrame([], SCHEMAS["word_lists"]).write.parquet(f"{tmp_path}/word_lists.parquet")
    weights = reports.report_tfidf(spark, str(tmp_path))
    assert "Generate" not in plan_of(weights)
    got = {(r.report_date.day, r.term): r.tf for r in weights.collect()}
    assert {d: tf for (d, term), tf in got.items() if term == "calm"} == {d: 1 for d in range(1, 7)}
    # The other terms are in too many or too few reports; a report without any has one row.
    assert {term for _, term in got} == {"calm", "wind calm", None}


def test_every_document_has_topics(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "storm wind" if i < 5 else "calm") for i in range(9)], "date int, tokens string")
    monkeypatch.setattr(reports, "message_tokens", lambda *_: docs.withColumn("date", F.date_add(F.lit("2024-02-01").cast("date"), "date")))
    topics = {r.date.day: r.svd2_comp_1 for r in reports.message_topic_features(spark, "").collect()}
    assert sorted(topics) == list(range(2, 11))
    assert all((topics[d] > 0) == (d < 7) for d in topics)


def test_cleaning_follows_the_plain_rules(spark):
    rules = [("(?iu)&amp;", "&"), ("(?iu)&#8217;", "'"), ("(?iu)â€™", "'"), ("[’‘]", "'"), ("[“”]", '"'), ("(?iu)&nbsp;", " "),
             (r"(?iu)click here[^.]*\.", ""), (r"\[[0-9]+\]", ""), (r"(?iu)https?://[^\s\x0B\x{85}\p{Z}]*", ""),
             (r"[^\s\x0B\x{85}\p{Z}]+@[^\s\x0B\x{85}\p{Z}]+", "")]
    words = [(r"\p{Nd}", ""), (r"[^\p{L}\p{Nd}_\s\x0B\x{85}\p{Z}-]", ""), (f"(?<={WS})-(?={WS})|(?<={WS})-$|^-", " ")]
    # Corrupted text made up for this test: pieces that the rules look for, in random order.
    pieces = ["-", "--", " ", "\n", "\u00a0", "\u0085", "@", "a", "b@c", "@x@y", "@@", "&amp;", "&AmP;", "&#8217;", "&NBSP;", "â€™", "Â€™", "’", "“",
              "Click here", "clic\u212a here", ".", "[12]", "http://x.y/z", "HTTP\u017f://k", "7", "٣", "Ї", "e\u0301", "_", "слово", "-word", "word-"]
    rng = random.Random(5)
    texts = spark.createDataFrame([("".join(rng.choices(pieces, k=rng.randint(0, 14))),) for _ in range(5000)], "text string")
    plain = F.col("text")
    for pattern, replacement in rules:
        plain = F.regexp_replace(plain, pattern, replacement)
    plain = F.lower(plain)
    for pattern, replacement in words:
        plain = F.regexp_replace(plain, pattern, replacement)
    assert texts.where(clean_text(F.col("text")) != collapse_ws(plain)).collect() == []


@pytest.mark.parametrize("n_docs, n_terms", [(5, 12), (12, 5)])
def test_topics_come_from_a_matrix_of_the_shorter_side(spark, monkeypatch, n_docs, n_terms):
    rng, solve, sizes = np.random.default_rng(4), np.linalg.eigh, []
    monkeypatch.setattr(np.linalg, "eigh", lambda gram: sizes.append(gram.shape) or solve(gram))
    matrix = rng.random((n_docs, n_terms)) * (rng.random((n_docs, n_terms)) < 0.7)
    # One document has a null among its keys.
    entries = [(f"p{d % 2}" if d else None, d, f"t{t:02}", float(matrix[d, t])) for d in range(n_docs) for t in range(n_terms) if matrix[d, t]]
    weights = spark.createDataFrame([*entries, ("p", 99, None, 0.0)], "publisher string, day int, term string, weight double")
    vocabulary = spark.createDataFrame([(f"t{t:02}",) for t in range(n_terms)], "term string")
    got = {(r.component, r.term): (r.loading, r.singular_value) for r in corpus.fit_svd(weights, vocabulary, ["publisher", "day"], 3).collect()}
    assert sizes == [(5, 5)] and len(got) == 3 * n_terms
    _, values, vectors = np.linalg.svd(matrix, full_matrices=False)
    for c in range(3):
        v = vectors[c] * np.sign(vectors[c][np.argmax(np.abs(vectors[c]))])
        assert [got[c + 1, f"t{t:02}"] for t in range(n_terms)] == [pytest.approx((x, values[c]), abs=1e-9) for x in v]


def test_large_matrices_are_solved_in_part(spark, monkeypatch):
    rng, solve, sizes = np.random.default_rng(6), np.linalg.eigh, []
    monkeypatch.setattr(np.linalg, "eigh", lambda matrix: sizes.append(len(matrix)) or solve(matrix))
    monkeypatch.setattr(corpus, "GRAM_TASK_ROWS", 30)
    # Topics of falling weight, the first two of equal weight.
    left, right = (np.linalg.qr(rng.standard_normal((n, 60)))[0] for n in (90, 60))
    matrix = left * np.array([1.0, 1.0, *0.7 ** np.arange(1, 59)]) @ right.T
    weights = spark.createDataFrame([(d, f"t{t:02}", float(matrix[d, t])) for d in range(90) for t in range(60)], "day int, term string, weight double")
    got = corpus.fit_svd(weights, weights.select("term").distinct(), ["day"], 4).orderBy("component", "term").collect()
    assert sizes and max(sizes) < 60
    found = np.array([r.loading for r in got]).reshape(4, 60)
    assert [r.singular_value for r in got[::60]] == pytest.approx([1, 1, 0.7, 0.49], abs=1e-9)
    assert found.T @ found == pytest.approx(right[:, :4] @ right[:, :4].T, abs=1e-9)
