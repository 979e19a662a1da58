import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.embeddings import Quantized, near_duplicate_vectors
from tests.llm.support import (
    assert_query_matches_sql,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("dimensions", [1, 3, 64, 2000])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    vectors = np.random.default_rng(dimensions).standard_t(5, (200, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantized = Quantized.of(unit_vectors)
    slack = (
        quantized.upper_bounds(np.arange(200), np.arange(200))
        - unit_vectors @ unit_vectors.T
    )
    assert quantized.codes.dtype == np.int8
    assert slack.min() >= 0 and np.median(slack) < 0.05


def test_links_near_threshold_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(8, 16))[rng.integers(0, 8, 500)] + rng.normal(
        0, 0.33, (500, 16)
    )
    vectors[400:] = vectors[rng.integers(0, 5, 100)]
    labels = rng.choice([0, 0, 0, 1], 500).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    assert (np.abs(cosines - 0.93) < 0.001).sum() > 100
    vectors_df = spark.createDataFrame(
        list(zip(range(500), vectors.tolist(), labels)), VECTORS_SCHEMA
    )
    expected = brute_force_components(
        range(500), lambda i, j: labels[i] == labels[j] and cosines[i, j] >= 0.93
    )
    result = collect_sorted_rows(
        near_duplicate_vectors(vectors_df, block_rows=60),
        "vec_id",
        "component_id",
        "n_links",
        "kept",
    )
    assert result == [(*row, row[0] == row[1]) for row in expected]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
        (14, [1.0, 1.0, 0.0], 1),
        (15, [1.0, 1.0], 2),
    ]
    rows += [
        (20, [1e300, 1e300], 1),
        (21, [1e-310, 1e-310], 1),
        (21, [1e-310, 1e-310], 1),
        (None, [1.0, 1.0], 1),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "id", "vector", "kept"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(16)]
    linked = [(20, 3, 20, True), (21, 3, 20, False), (21, 3, 20, False)]
    assert collect_sorted_rows(near_duplicate_vectors(vectors_df)) == [
        (None, 3, 20, False),
        *singletons,
        *linked,
    ]


def test_cosine_threshold_is_inclusive(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], 1)], VECTORS_SCHEMA
    )
    assert collect_sorted_rows(
        near_duplicate_vectors(vectors_df, 0.8), "component_id"
    ) == [(1,), (1,)]


def test_empty_table(spark):
    assert (
        near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, queries.embedding_components, sample_dir)
