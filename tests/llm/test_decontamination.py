import random

import pytest

from airtally.llm import queries
from airtally.llm.decontamination import decontaminate
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_query_matches_sql,
    create_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_window_matches(
    words: list[str], items: list[list[str]], window: int
) -> tuple[int, list[str]]:
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in enumerate(items):
        length = min(window, len(item))
        ngrams = [
            item[start : start + length]
            for start in range(len(item) - length + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(str(item_id))
    return len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "window, automaton_bytes", [(6, 2_000_000), (4, 300), (1, 2_000_000)]
)
def test_hits_match_brute_force_search(spark, window, automaton_bytes):
    rng = random.Random(window)
    items = [
        rng.choices("abc", k=rng.choice([0, 3, 4, 5, 9, 20])) for _ in range(40)
    ] + [["d"]]
    docs = [
        rng.choices("abcde", [9, 9, 9, 1, 2], k=rng.randrange(40)) for _ in range(300)
    ]
    benchmark = spark.createDataFrame(
        [(item_id, ", ".join(item).upper()) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    result = decontaminate(
        create_docs_df(spark, map(" ".join, docs)),
        benchmark,
        window,
        automaton_bytes=automaton_bytes,
    )
    expected = [
        (doc_id, len(words), *brute_force_window_matches(words, items, window))
        for doc_id, words in enumerate(docs)
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "items") == expected
    )
    rescanned = decontaminate(
        result.select("clean_text"), benchmark, window, text_column="clean_text"
    )
    assert rescanned.filter("n_hit > 0").isEmpty()


def test_removes_passages_and_handles_edge_cases(spark):
    item = " ".join(generate_words(1, 30))
    filler = " ".join(generate_words(2, 400_000))
    benchmark = spark.createDataFrame(
        [(7, item), (7, item), (None, "Ünnamed item"), (8, None), (9, "?!")],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{filler} 😀 ({item.upper()}) end"),
        (4, item),
        (4, item),
    ]
    rows.append((None, "a b Ünnamed-item"))
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "items", "cut", "KEPT"
    )
    result = decontaminate(docs, benchmark)
    assert collect_sorted_rows(
        result, "doc_id", "n_hit", "longest_match", "items", "clean_text", "kept"
    ) == [
        (None, 2, 2, [], "a b …", True),
        (1, 0, 0, [], None, True),
        (2, 0, 0, [], "", True),
        (3, 30, 30, ["7"], f"{filler} 😀 (…) end", True),
        *[(4, 30, 30, ["7"], "…", False)] * 2,
    ]
    assert set(collect_sorted_rows(result, "cut", "row")) == {("my cut", "my row")}


def test_empty_tables(spark):
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    assert collect_sorted_rows(
        decontaminate(create_docs_df(spark, ["a b"]), empty_benchmark),
        "n_words",
        "n_hit",
        "kept",
    ) == [(2, 0, True)]
    assert (
        decontaminate(
            create_docs_df(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, queries.benchmark_overlap, sample_dir)
