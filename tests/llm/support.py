"""Small synthetic corpora and single-machine reference implementations for testing the operators."""

import random
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from airtally.llm.queries import get_reference_sql
from tests.support.compare import assert_same_tables, run_sql

DOCS_SCHEMA = "doc_id long, text string"


def generate_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words without digits, following a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(length))
    return [
        "w" + str(rank).translate(str.maketrans("0123456789", "aeioulmnrs"))
        for rank in ranks
    ]


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns that collide with an operator's own, a map column, and a column whose name needs quoting."""
    extra_columns = {
        name: lit(f"my {name}") for name in (*column_names, "row", "_salt", "odd.na`me")
    }
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def brute_force_components(
    ids: Sequence[int], is_linked: Callable[[int, int], bool]
) -> list[tuple[int, int, int]]:
    """Return each row's ID, smallest reachable ID and neighbor count by comparing all pairs of row indices."""
    neighbors: list[set[int]] = [set() for _ in ids]
    for i in range(len(ids)):
        for j in range(i):
            if is_linked(i, j):
                neighbors[i].add(j)
                neighbors[j].add(i)
    min_ids = list(ids)
    while (
        updated := [
            min(min_ids[row] for row in {node, *neighbors[node]})
            for node in range(len(ids))
        ]
    ) != min_ids:
        min_ids = updated
    return sorted(zip(ids, min_ids, map(len, neighbors)))


def assert_query_matches_sql(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str
) -> None:
    assert_same_tables(
        query(spark, data_dir).toArrow(),
        run_sql(data_dir, get_reference_sql(query.__name__)),
    )
