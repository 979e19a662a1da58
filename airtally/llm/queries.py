"""Queries that run each corpus operator with production settings on a full table in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label).
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, length, sha1, sha2, size

from airtally.llm import (
    decontamination,
    embeddings,
    jaccard,
    pieces,
    pii,
    quality,
    secret_scan,
    toxicity,
    urls,
    warc,
)
from airtally.llm.spans import format_spans
from airtally.sources.tables import table_path
from airtally.storage.scratch import create_scratch_folder

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for the named query, or None if it has no SQL equivalent."""
    sql_file = resources.files("airtally.llm") / "sql" / f"{query_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify `docs` with a classifier chain trained on `labels` that predicts junk first, then toxicity."""
    categories = labels.select("doc_id", (col("quality") == 0).alias("junk"), "toxic")
    return toxicity.classify(
        docs, toxicity.fit_chain(docs, categories, ["junk", "toxic"]), reject=["toxic"]
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard.jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of those spans, and all detected spans."""
    scanned = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.select(
        "doc_id", *_span_report(col("secrets"), list(secret_scan.SHAPES))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to its similarity to URLs that match a rule."""
    classified = urls.filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def warc_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to `output` (scratch space by default) and return the records read back.

    The size and digest of a response record are computed from the payload read from the archive.
    """
    output_dir = output or create_scratch_folder(spark, "archives")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return warc.read_warc(spark, output_dir).select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of those spans, and all spans including revealing terms."""
    sanitized = pii.sanitize(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return sanitized.select(
        "doc_id",
        *_span_report(col("pii"), [detector.kind for detector in pii.DETECTORS]),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and its predicted toxicity label."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return classify_toxicity(docs, read_corpus_table(spark, data_dir, "labels")).select(
        "doc_id",
        col("rejected").alias("toxic"),
        col("probabilities")["toxic"].alias("toxic_probability"),
        col("probabilities")["junk"].alias("junk_probability"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, model_path).drop("text")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.93, and keep the first of each group."""
    return embeddings.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def quality_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by perplexity under a model trained on documents labeled high quality."""
    trusted_ids = read_corpus_table(spark, data_dir, "labels").filter(
        col("quality") == 1
    )
    return quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"), trusted_ids
    )


QUERIES = (
    jaccard_components,
    secret_spans,
    url_verdicts,
    warc_records,
    personal_data_spans,
    benchmark_overlap,
    toxicity_scores,
    piece_ids,
    embedding_components,
    quality_perplexities,
)


def _span_report(spans: Column, pattern_kinds: list[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in pattern_kinds
    ]
    return [
        *counts,
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
