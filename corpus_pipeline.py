"""From raw documents to token ids for training: filter, deduplicate, decontaminate, sanitize and encode.

Every stage takes a session, the previous stage's output, and the data directory containing the labels and the
benchmark. All stages but the last return exactly their input columns, regardless of column names.

In every stage, texts are processed without truncation, null text is treated as empty but stays null, nulls in other
columns pass through, and empty input produces empty output. Duplicate rows are processed identically until
deduplication keeps one of them.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from airtally.llm import decontamination, jaccard, pieces, pii
from airtally.llm.columns import named
from airtally.llm.queries import classify_toxicity, read_corpus_table
from airtally.session import build_session
from airtally.storage.scratch import materialize_with_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents."""
    classified = classify_toxicity(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return classified.filter(~col("rejected")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID in each group and all documents without words."""
    return jaccard.drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that consist mostly of such passages."""
    decontaminated = decontamination.decontaminate(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(decontaminated.filter("kept"), "clean_text")


def sanitize_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII, and generalize or remove terms that could reveal it."""
    return _unwrap_with_text(pii.sanitize(_wrap_rows(docs)), "sanitized")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's SentencePiece `ids`, `n_tokens` and `round_trip`, replacing any columns with those names."""
    return pieces.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("pii", sanitize_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table. Each result is written as Parquet and read by the next stage."""
    return _run_stages(
        STAGES, spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir
    )


def _run_stages(
    stages: Sequence[tuple[str, Callable]],
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
) -> DataFrame:
    """Run `stages` and materialize the final result. Each intermediate result is deleted once it has been read."""
    if not stages:
        return docs
    *upstream, (_, last_stage) = stages
    return materialize_with_cleanup(
        spark,
        lambda: last_stage(spark, _run_stages(upstream, spark, docs, sf_dir), sf_dir),
    )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a `document` struct, so operator output cannot overwrite the original columns."""
    return docs.select(
        "doc_id", "text", struct(*map(named, docs.columns)).alias("document")
    )


def _unwrap_with_text(df: DataFrame, text_column: str) -> DataFrame:
    """Unpack the `document` struct, taking `text` from `text_column` and updating any `n_chars` for changed texts."""
    document = col("document").withField("text", col(text_column))
    if "n_chars" in (document_schema := df.schema["document"].dataType).names:
        length = F.length(text_column).cast(document_schema["n_chars"].dataType)
        is_unchanged = col(text_column).eqNullSafe(col("document.text"))
        document = document.withField(
            "n_chars", when(is_unchanged, col("document.n_chars")).otherwise(length)
        )
    return df.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("output", help="new Parquet folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
