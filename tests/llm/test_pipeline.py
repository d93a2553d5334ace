from pyspark.sql import functions as F

import corpus_pipeline


def test_whole_corpus(spark, odd_dir):
    """A table with nulls and repeated rows runs through all stages; none but the last changes the columns."""
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_dir)
    assert out.columns == [*documents.columns, "ids"]
    rows = out.collect()
    assert 0 < len(rows) < documents.count()
    assert not any("AKIA" in (r.text or "") or "@@@" in (r.text or "") for r in rows)


def test_columns_named_like_a_stages_own_stay(spark, odd_dir):
    names = ["fit", "noisy", "keep", "n_words", "n_hit", "matches", "contaminated", "row", "carried"]
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(60).withColumns({c: F.lit(f"my {c}") for c in names})
    for _, stage in corpus_pipeline.STAGES[:4]:
        for rows in (documents, documents.where("false")):
            out = stage(spark, rows, odd_dir)
            assert out.columns == documents.columns
            assert {tuple(r) for r in out.select(names).distinct().collect()} <= {tuple(f"my {c}" for c in names)}
