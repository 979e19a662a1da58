"""Reading results, and comparing them with what DuckDB computes from the same tables."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.plans.catalog import get_reference_sql, with_shared_ctes


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or the named columns of them, as sorted tuples."""
    return sorted(
        map(tuple, result.select(*(columns or ["*"])).collect()), key=_sort_key
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 4}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def select(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query that may use the shared terms, such as `topups` and `timed_topups`."""
    return run_sql(data_dir, with_shared_ctes(query)).to_pandas()


def assert_matches_sql(result: DataFrame, job: str, data_dir: str) -> None:
    """The result has the columns, types and rows that the job's SQL gives."""
    assert_same_tables(result.toArrow(), run_sql(data_dir, get_reference_sql(job)))


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _values_match(got: object, wanted: object) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-12) if both_floats else got == wanted
