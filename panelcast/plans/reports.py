"""Daily analysis reports: page extraction, cleaning, tokens, the report
text model (vocabulary, TF-IDF, SVD) and dated topic vectors; and the same
text model applied to the daily message documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.text import clean_text, extract_body
from panelcast.operators import corpus
from panelcast.plans.messages import daily_documents, messages
from panelcast.plans.panels import PERIOD_END, PERIOD_START
from panelcast.session import cut_lineage, run_folder
from panelcast.sources.store import read_stored, upsert
from panelcast.sources.tables import read_table

KEYS = ["publisher", "report_date"]
N_COMPONENTS = 30


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per (publisher, report_date) the page of the latest fetch, then larger id."""
    cols = [c for c in pages.columns if c not in KEYS]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id")).alias("p")
    return pages.groupBy(*KEYS).agg(best).select(*KEYS, *[F.col(f"p.{c}").alias(c) for c in cols])


def report_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One report per publisher and date with its extracted body ``content``
    (null when the page has no body or no source list)."""
    kept = latest_pages(read_table(spark, source_dir, "report_pages"))
    return kept.select(*KEYS, "page_id", "url", extract_body(F.col("html")).alias("content"), "fetched_at")


def ingest_report_pages(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the extracted reports into a table keyed by (publisher,
    report_date), the latest fetch winning; return the stored reports."""
    store_dir = store_dir or run_folder(spark, "report-store")
    rows = report_rows(spark, source_dir).withColumn("month", F.trunc("report_date", "month"))
    upsert(spark, rows, store_dir, keys=KEYS, order=[F.col("fetched_at"), F.col("page_id")],
           partition_by=["month"])
    return read_stored(spark, store_dir).select(*KEYS, "page_id", "url", "content")


def report_calendar_gaps(spark: SparkSession, source_dir: str, first_date: str = PERIOD_START,
                         last_date: str = "2024-04-30") -> DataFrame:
    """Per publisher and calendar date without a usable report: 'missing' when
    no page was fetched, 'no_body' when the kept page has no body."""
    reports = report_rows(spark, source_dir).select(F.col("publisher"), F.col("report_date").alias("date"), "content")
    publishers = read_table(spark, source_dir, "report_pages").select("publisher").distinct()
    calendar = publishers.select("publisher", F.explode(F.sequence(
        F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))).alias("date"))
    reason = F.when(F.col("content").isNull() & F.col("_has").isNull(), "missing").when(
        F.col("content").isNull(), "no_body")
    joined = calendar.join(reports.withColumn("_has", F.lit(True)), on=["publisher", "date"], how="left")
    return joined.select("publisher", "date", reason.alias("reason")).filter(F.col("reason").isNotNull())


def report_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_rows(spark, source_dir).filter(F.col("content").isNotNull()).select(*KEYS, "content")


def clean_report_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each report text repaired, stripped of boilerplate and normalised."""
    return report_texts(spark, source_dir).select(*KEYS, clean_text(F.col("content")).alias("clean_text"))


def report_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each cleaned report without stop words, short or edge-hyphen
    tokens, mapped to lemmas from the caller's lexicon."""
    return report_text_tokens(report_texts(spark, source_dir), read_table(spark, source_dir, "word_lists"))


def report_text_tokens(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Tokens of report texts (publisher, report_date, content)."""
    cleaned = texts.select(*KEYS, clean_text(F.col("content")).alias("clean_text"))
    return corpus.filter_tokens(cleaned, KEYS, "clean_text", corpus.stop_words(words), corpus.lemmas(words))


class TextModel:
    """A fitted text model: vocabulary with idf and SVD loadings."""

    def __init__(self, vocabulary: DataFrame, loadings: DataFrame):
        self.vocabulary = vocabulary
        self.loadings = loadings

    def save(self, path: str) -> None:
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        self.loadings.write.mode("overwrite").parquet(f"{path}/loadings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModel":
        return cls(spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/loadings"))


def _counts_and_vocab(tokens: DataFrame, keys: list[str]):
    """Term counts, stored since the vocabulary and the weights read them several times, and the vocabulary."""
    counts = cut_lineage(corpus.term_counts(tokens, keys, "tokens"))
    n_docs = tokens.select(F.count(F.lit(1))).scalar()
    return counts, corpus.fit_vocabulary(counts, n_docs)


def fit_report_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unigram and bigram vocabulary of the reports (df between 5 and 80% of
    documents, top 3,000 by total count) with rank and idf."""
    return _counts_and_vocab(cut_lineage(report_tokens(spark, source_dir)), KEYS)[1]


def report_tfidf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sublinear, L2-normalised TF-IDF weights of each report."""
    tokens = cut_lineage(report_tokens(spark, source_dir))
    counts, vocab = _counts_and_vocab(tokens, KEYS)
    return corpus.tfidf(counts, tokens, KEYS, cut_lineage(vocab))


def fit_text_model(tokens: DataFrame, keys: list[str], k: int = N_COMPONENTS) -> tuple[TextModel, DataFrame]:
    """Fit vocabulary and SVD on tokenised documents; also return the weights, which hold every document."""
    tokens = cut_lineage(tokens)
    counts, vocab = _counts_and_vocab(tokens, keys)
    vocab = cut_lineage(vocab)
    weights = cut_lineage(corpus.tfidf(counts, tokens, keys, vocab))
    loadings = corpus.fit_svd(weights, vocab, keys, k)
    return TextModel(vocab, loadings), weights


def serve_topics(tokens: DataFrame, keys: list[str], model: TextModel) -> DataFrame:
    """Topic vectors ``svd`` of tokenised documents with a fitted model, and how many
    of its terms each holds. Nothing is fitted: a document's vector depends on its
    own words alone. Unknown terms are ignored; without known ones the vector is zero."""
    tokens = cut_lineage(tokens)
    counts = cut_lineage(corpus.term_counts(tokens, keys, "tokens"))
    weights = cut_lineage(corpus.tfidf(counts, tokens, keys, model.vocabulary))
    known = weights.groupBy(*keys).agg(F.count("term").alias("known_terms"))
    return corpus.project(weights, tokens, keys, model.loadings).join(known, keys)


def fit_report_svd(spark: SparkSession, source_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Loadings and singular values of the report TF-IDF matrix's top ``k``
    right singular vectors (uncentred)."""
    model, _ = fit_text_model(report_tokens(spark, source_dir), KEYS, k)
    return model.loadings


def project_report_topics(spark: SparkSession, source_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Each report's topic vector (X x V) from the fitted report model."""
    model, weights = fit_text_model(report_tokens(spark, source_dir), KEYS, k)
    return corpus.project(weights, weights.select(*KEYS).distinct(), KEYS, model.loadings)


def topic_columns(vectors: DataFrame, date_col: str, prefix: str, k: int = N_COMPONENTS) -> DataFrame:
    """Mean topic vector per date spread into ``<prefix>1..k`` columns."""
    per_date = vectors.groupBy(F.col(date_col).alias("date")).agg(
        *[F.avg(F.get(F.col("svd"), i)).alias(f"{prefix}{i + 1}") for i in range(k)])
    return per_date.select("date", *[F.coalesce(F.col(f"{prefix}{i + 1}"), F.lit(0.0)).alias(f"{prefix}{i + 1}")
                                     for i in range(k)])


def report_topic_features(spark: SparkSession, source_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Daily report topics: the mean topic vector of the day's reports as
    ``svd_comp_1..k`` per report date."""
    return topic_columns(project_report_topics(spark, source_dir, k), "report_date", "svd_comp_", k)


def message_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily message documents cleaned and tokenised like reports."""
    return message_document_tokens(messages(spark, source_dir), read_table(spark, source_dir, "word_lists"))


def message_document_tokens(msgs: DataFrame, words: DataFrame) -> DataFrame:
    """Tokens of each local day's messages."""
    docs = daily_documents(msgs).select("date", clean_text(F.col("content")).alias("clean_text"))
    return corpus.filter_tokens(docs, ["date"], "clean_text", corpus.stop_words(words), corpus.lemmas(words))


def message_topic_features(spark: SparkSession, source_dir: str, k: int = N_COMPONENTS,
                           lag_days: int = 1) -> DataFrame:
    """Daily message topics from the message text model, dated ``lag_days``
    later so each row feeds the next day's panel: ``svd2_comp_1..k``."""
    model, weights = fit_text_model(message_tokens(spark, source_dir), ["date"], k)
    vectors = corpus.project(weights, weights.select("date").distinct(), ["date"], model.loadings)
    shifted = vectors.select(F.date_add("date", lag_days).alias("date"), "svd")
    return topic_columns(shifted, "date", "svd2_comp_", k)


# Reference SQL (DuckDB). Java's look-around for lone hyphens is written here
# as: a leading hyphen becomes a space, then tokens equal to "-" are dropped.
_WS = r"[\s\x0B\x{85}\p{Z}]"


def _normalize_sql(x: str) -> str:
    t = f"lower({x})"
    t = f"regexp_replace({t}, '\\p{{Nd}}', '', 'g')"
    t = f"regexp_replace({t}, '[^\\p{{L}}\\p{{Nd}}_\\s\\x0B\\x{{85}}\\p{{Z}}-]', '', 'g')"
    t = f"(CASE WHEN {t} LIKE '-%' THEN ' ' || substr({t}, 2) ELSE {t} END)"
    return (f"array_to_string(list_filter(regexp_split_to_array({t}, '{_WS}+'), "
            f"lambda w: w <> '' AND w <> '-'), ' ')")


def _repair_sql(x: str) -> str:
    t = x
    for pattern, repl in [("(?i)&amp;", "&"), ("(?i)&#8217;", "''"), ("(?i)â€™", "''"), ("[’‘]", "''"),
                          ("[“”]", '"'), ("(?i)&nbsp;", " ")]:
        t = f"regexp_replace({t}, '{pattern}', '{repl}', 'g')"
    for pattern in [r"(?i)click here[^.]*\.", r"\[[0-9]+\]", r"(?i)https?://[^\s\x0B\x{85}\p{Z}]*",
                    r"[^\s\x0B\x{85}\p{Z}]+@[^\s\x0B\x{85}\p{Z}]+"]:
        t = f"regexp_replace({t}, '{pattern}', '', 'g')"
    return t


_BODY_SQL_PATTERN = (r"(?is)<div\b[^>]*?\sclass\s*=\s*(?:\"(?:[^\"]*" + _WS + r")?field-name-body(?:" + _WS
                     + r"[^\"]*)?\"|''(?:[^'']*" + _WS + r")?field-name-body(?:" + _WS
                     + r"[^'']*)?'')[^>]*>(.*?\[1\].*?\[1\])")

REPORTS_CTE = f"""
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY publisher, report_date ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM report_pages) WHERE rn = 1
),
reports AS (
    SELECT publisher, report_date, page_id, url,
           CASE WHEN regexp_matches(html, '{_BODY_SQL_PATTERN}') THEN
               trim(regexp_replace(regexp_replace(regexp_extract(html, '{_BODY_SQL_PATTERN}', 1), '<[^>]*>', '', 'g'),
                                   '{_WS}+', ' ', 'g')) END AS content
    FROM kept
),
cleaned AS (
    SELECT publisher, report_date, {_normalize_sql(_repair_sql("content"))} AS clean_text
    FROM reports WHERE content IS NOT NULL
)"""

INGEST_REPORT_PAGES_SQL = "WITH " + REPORTS_CTE + "\nSELECT * FROM reports"

REPORT_CALENDAR_GAPS_SQL = "WITH " + REPORTS_CTE + """,
cal AS (SELECT p.publisher, d::DATE AS date
        FROM (SELECT DISTINCT publisher FROM report_pages) p,
             unnest(generate_series(DATE '2024-02-01', DATE '2024-04-30', INTERVAL 1 DAY)) t(d))
SELECT c.publisher, c.date, CASE WHEN r.publisher IS NULL THEN 'missing' ELSE 'no_body' END AS reason
FROM cal c LEFT JOIN reports r ON r.publisher = c.publisher AND r.report_date = c.date
WHERE r.content IS NULL"""

CLEAN_REPORT_TEXT_SQL = "WITH " + REPORTS_CTE + "\nSELECT * FROM cleaned"

TOKENS_CTE = REPORTS_CTE + f""",
stop AS (SELECT DISTINCT {_normalize_sql("word")} AS token FROM word_lists WHERE list_name IN ('stop_en', 'stop_uk')),
lem AS (SELECT word AS token, min(lemma) AS lemma FROM word_lists
        WHERE list_name = 'lemma' AND lemma IS NOT NULL GROUP BY word),
tok AS (SELECT publisher, report_date, unnest(string_split(clean_text, ' ')) AS token,
               unnest(range(len(string_split(clean_text, ' ')))) AS pos FROM cleaned),
kept_tok AS (
    SELECT t.publisher, t.report_date, t.pos, coalesce(l.lemma, t.token) AS token
    FROM tok t LEFT JOIN lem l ON l.token = t.token
    WHERE length(t.token) >= 3 AND NOT starts_with(t.token, '-') AND NOT ends_with(t.token, '-')
      AND t.token NOT IN (SELECT token FROM stop WHERE token NOT LIKE '% %')
),
tokens AS (
    SELECT c.publisher, c.report_date,
           coalesce(string_agg(k.token, ' ' ORDER BY k.pos), '') AS tokens, count(k.token) AS n_tokens
    FROM cleaned c LEFT JOIN kept_tok k ON k.publisher = c.publisher AND k.report_date = c.report_date
    GROUP BY c.publisher, c.report_date
)"""

REPORT_TOKENS_SQL = "WITH " + TOKENS_CTE + "\nSELECT * FROM tokens"

VOCAB_CTE = TOKENS_CTE + """,
runs AS (SELECT publisher, report_date,
                list_filter(regexp_extract_all(tokens, '[\\p{L}\\p{N}_]+'), lambda x: length(x) >= 2) AS r FROM tokens),
terms AS (SELECT publisher, report_date,
                 unnest(r || list_transform(range(1, len(r)), lambda i: r[i] || ' ' || r[i + 1])) AS term FROM runs),
tf AS (SELECT publisher, report_date, term, count(*) AS tf FROM terms GROUP BY ALL),
st AS (SELECT term, count(*) AS df, sum(tf)::BIGINT AS total FROM tf GROUP BY term),
nd AS (SELECT count(*) AS n FROM tokens),
vocab AS (
    SELECT term, df, total, row_number() OVER (ORDER BY total DESC, term)::INT AS rank,
           ln((1 + (SELECT n FROM nd)) / (1 + df)) + 1 AS idf
    FROM st WHERE df >= 5 AND df <= 0.8 * (SELECT n FROM nd)
    ORDER BY total DESC, term LIMIT 3000
)"""

FIT_REPORT_VOCABULARY_SQL = "WITH " + VOCAB_CTE + "\nSELECT * FROM vocab"

REPORT_TFIDF_SQL = "WITH " + VOCAB_CTE + """,
raw AS (SELECT tf.publisher, tf.report_date, tf.term, tf.tf, (1 + ln(tf.tf)) * v.idf AS raw
        FROM tf JOIN vocab v USING (term))
SELECT publisher, report_date, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY publisher, report_date)) AS weight
FROM raw
UNION ALL
SELECT publisher, report_date, NULL, NULL, 0.0 FROM tokens t
WHERE NOT EXISTS (SELECT 1 FROM raw WHERE raw.publisher = t.publisher AND raw.report_date = t.report_date)"""
