import random

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import jaccard, queries
from airtally.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_query_matches_sql,
    brute_force_components,
    create_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def shingle_set(text: str, shingle_size: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


def tangled_corpus() -> list[str]:
    """Generate a large near-duplicate cluster, chains of successive edits, templated pages and very short texts."""
    rng = random.Random(7)

    def apply_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(30)}"
        return words[: len(words) - rng.randrange(3)]

    texts = [apply_edits(generate_words(1, 70), rng.randrange(3)) for _ in range(150)]
    for seed in range(2, 6):
        revision = generate_words(seed, 60 * seed)
        texts += [revision := apply_edits(revision, seed - 1) for _ in range(12)]
    texts += [
        generate_words(6, 90) + generate_words(seed, rng.randrange(5, 40))
        for seed in range(100, 160)
    ]
    texts += [rng.choices(["a", "A", "b"], k=rng.randrange(14)) for _ in range(120)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [(SimilarityConfig(), 4000), (SimilarityConfig(2, 55), 2**17)],
)
def test_links_and_components_match_brute_force(spark, similarity, block_shingles):
    texts = tangled_corpus()
    shingles = [shingle_set(text, similarity.shingle_words) for text in texts]

    def is_linked(i: int, j: int) -> bool:
        return (
            100 * len(shingles[i] & shingles[j])
            >= similarity.percent * len(shingles[i] | shingles[j])
            > 0
        )

    result = jaccard_join(
        create_docs_df(spark, texts), similarity, block_shingles=block_shingles
    )
    assert collect_sorted_rows(
        result, "doc_id", "component_id", "n_links"
    ) == brute_force_components(range(len(texts)), is_linked)
    assert collect_sorted_rows(result, "doc_id", "n_shingles") == list(
        enumerate(map(len, shingles))
    )


def bridged_families() -> list[str]:
    """Generate two clusters connected by one text, and a third that shares most of their words but links to neither."""
    shared_words = generate_words(20, 160, 10**7)
    first, second, third = (generate_words(seed, 30, 10**7) for seed in (21, 22, 23))
    texts = [[*first, *shared_words, f"end{i}"] for i in range(60)]
    texts += [
        [f"start{i}", *shared_words, *suffix]
        for suffix in (second, third)
        for i in range(60)
    ]
    return [" ".join(words) for words in [*texts, first + shared_words + second]]


@pytest.mark.parametrize("corpus", [tangled_corpus, bridged_families])
def test_components_without_link_counts_match_brute_force(spark, monkeypatch, corpus):
    monkeypatch.setattr(jaccard, "_TREE_FAN_OUT", 2)
    texts = corpus()
    shingles = [shingle_set(text, 5) for text in texts]

    def is_linked(i: int, j: int) -> bool:
        return (
            5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j]) > 0
        )

    expected = brute_force_components(range(len(texts)), is_linked)
    result = jaccard_join(
        create_docs_df(spark, texts), block_shingles=4000, count_links=False
    )
    assert collect_sorted_rows(result, "doc_id", "component_id", "linked") == [
        (*row[:2], row[2] > 0) for row in expected
    ]


def test_cluster_is_connected_with_linear_visit_count(spark, monkeypatch):
    visit_counts, original_tiles = [], jaccard._tiles

    def record_visit_count(assigned_docs, visits):
        visit_counts.append(visits.count())
        return original_tiles(assigned_docs, visits)

    monkeypatch.setattr(jaccard, "_tiles", record_visit_count)
    texts = [" ".join([*generate_words(1, 100), f"copy{i}"]) for i in range(1500)]
    result = jaccard_join(
        create_docs_df(spark, texts), block_shingles=8000, count_links=False
    )
    assert set(collect_sorted_rows(result, "component_id", "linked")) == {(0, True)}
    assert sum(visit_counts) < 2 * len(texts)


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_similar_sets_share_signature_regardless_of_shingle_frequency(percent):
    rng = np.random.default_rng(percent)
    for _ in range(600):
        size = int(rng.integers(1, 200))
        union = np.sort(rng.integers(-(2**63), 2**63, size))
        frequency_levels = rng.choice(
            [0, 4, 9, 12, 20], size, p=rng.dirichlet([0.4] * 5)
        )
        # The sets differ by as much as the threshold allows, and mostly in their rarest shingles.
        rarest_first = np.argsort(
            frequency_levels + rng.choice([0, 9]) * rng.random(size), kind="stable"
        )
        differing = rarest_first[
            : size - SimilarityConfig(5, percent).least_overlap(size)
        ]
        right_only = rng.random(len(differing)) < rng.choice([0, 0.5])
        members = [
            np.delete(np.arange(size), missing)
            for missing in (differing[right_only], differing[~right_only])
        ]
        columns = zip(
            *(
                (union[indices], np.arange(len(indices)), frequency_levels[indices])
                for indices in members
            )
        )
        _, (left, right) = jaccard._compute_batch_signatures(
            SimilarityConfig(5, percent), *map(pa.array, columns)
        )
        assert set(left) & set(right)


def test_frequent_shingles_are_indexed_only_in_combinations_with_linear_signature_count():
    shingles = np.sort(np.random.default_rng(0).integers(-(2**63), 2**63, 20_000))
    columns = [shingles, np.arange(len(shingles)), np.full(len(shingles), 8)]
    _, (signatures,) = jaccard._compute_batch_signatures(
        SimilarityConfig(), *(pa.array([column]) for column in columns)
    )
    assert max(signatures) < 0 and len(signatures) < 2 * len(shingles)


def test_edge_case_rows(spark):
    long_doc_words = generate_words(1, 150_000, 10**7)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Just TWO"),
        (5, "just\x0btwo"),
        (None, "just two"),
        (6, "É"),
        (7, "é"),
        (8, "a b c d e f g h"),
        (9, "a b c d e f g h i"),
        (10, "twice"),
        (10, "twice"),
        (11, " ".join(long_doc_words)),
        (12, " ".join(generate_words(2, 9000) + long_doc_words)),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "id", "key", "size", "component_id"
    )
    assert collect_sorted_rows(
        jaccard_join(docs), "doc_id", "component_id", "n_links"
    ) == [
        (None, 4, 2),
        *[(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 2), (5, 4, 2), (6, 6, 0), (7, 7, 0)],
        *[(8, 8, 1), (9, 8, 1), (10, 10, 1), (10, 10, 1), (11, 11, 1), (12, 11, 1)],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "key") == [
        (doc_id, "my key") for doc_id in (1, 2, 3, 4, 6, 7, 8, 10, 11)
    ]


def test_empty_table(spark):
    assert jaccard_join(create_docs_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, queries.jaccard_components, sample_dir)
