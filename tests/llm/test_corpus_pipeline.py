# The insult and the personal data in this file are synthetic test data.
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from airtally.llm.pieces import decode
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

BENCHMARK_ITEM = " ".join(generate_words(-1, 25))


def make_clean_text(seed: int) -> str:
    return " ".join(generate_words(1000 + seed, 120))


def write_tables(
    spark, folder, texts: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("web"),
            "n_chars": length("text").cast("long"),
        }
    )
    with_conflicting_columns(
        docs, "kept", "rejected", "pii", "document", "key"
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    texts = [
        (doc_id, make_clean_text(doc_id) + " snorkwit" * (doc_id < 40))
        for doc_id in range(200)
    ]
    texts += [
        (200, f"{make_clean_text(200)} snorkwit"),
        (201, make_clean_text(200)),
        (202, f"{make_clean_text(200)} again"),
        (203, make_clean_text(50)),
        *[(204, f"{make_clean_text(204)} {BENCHMARK_ITEM}.")] * 2,
        (205, f"Only {BENCHMARK_ITEM}"),
        (206, f"{make_clean_text(206)} ann@example.org"),
        (207, None),
        (208, ""),
        (None, " ".join(generate_words(5, 100_000))),
    ]
    labels = [(doc_id, 1, int(doc_id < 40)) for doc_id in range(200)] + [
        (None, None, None)
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        texts,
        labels,
        [(1, BENCHMARK_ITEM), (2, None)],
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    result = corpus_pipeline.run(spark, corpus)
    expected = {None: " ".join(generate_words(5, 100_000))} | {
        doc_id: make_clean_text(doc_id) for doc_id in range(40, 200)
    }
    expected |= {
        201: make_clean_text(200),
        204: f"{make_clean_text(204)} ….",
        206: f"{make_clean_text(206)} [EMAIL]",
        207: None,
        208: "",
    }
    assert collect_sorted_rows(
        decode(result), "doc_id", "text", "n_chars", "decoded"
    ) == [
        (doc_id, text, None if text is None else len(text), text or "")
        for doc_id, text in expected.items()
    ]
    added_dtypes = [
        ("ids", "array<int>"),
        ("n_tokens", "bigint"),
        ("round_trip", "boolean"),
    ]
    assert (
        result.dtypes
        == spark.read.parquet(f"{corpus}/documents.parquet").dtypes + added_dtypes
    )
    conflicting_cols = ("kept", "rejected", "pii", "document", "key", "row")
    assert set(collect_sorted_rows(result, *conflicting_cols)) == {
        tuple(f"my {name}" for name in conflicting_cols)
    }


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
