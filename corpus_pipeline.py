"""Prepares a text corpus for training: filter, deduplicate, decontaminate, mask and tokenize.

Each stage takes the documents that the one before kept and returns documents with
the same columns; the last adds their token ids. ``run`` stores each stage's result
in a folder of its own, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import decontamination, quality, secret_scan, simhash, tokens
from panelcast.session import cut_lineage


def _carried(documents: DataFrame) -> DataFrame:
    """The texts with all other columns in one, whose names then can't clash with those of a stage."""
    return documents.select("text", F.struct(*[f"`{c}`" for c in documents.columns if c != "text"]).alias("carried"))


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text" if c == "text" else f"carried.`{c}`").alias(c) for c in columns])


def keep_fit_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Drops noisy and abusive documents."""
    model = quality.fit_quality_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _restored(model.score(_carried(documents)).where("keep"), documents.columns)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(documents)


def drop_contaminated_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more are passages of benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(_carried(documents), benchmark)
    return _restored(found.where("not contaminated"), documents.columns)


def mask_secrets(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts; the stated length follows the text."""
    masked = documents.withColumn("text", secret_scan.mask_secrets("text"))
    return masked.selectExpr(*["cast(length(text) as long) as n_chars" if c == "n_chars" else f"`{c}`" for c in documents.columns])


def encode(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return tokens.encode_documents(documents, tokens.vocabulary_file())


STAGES = [
    ("quality classifier", keep_fit_documents),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("secret masking", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` under ``sf_dir``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        documents = cut_lineage(stage(spark, documents, sf_dir))
    return documents
