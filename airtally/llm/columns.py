"""Schema-agnostic helpers for reading an operator's input columns and adding its output columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_valid_utf8(name: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit(""))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return struct(*map(named, df.columns)).alias("row")


def unpack_row(df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
    """Unpack the struct from `pack_row` and append `output_columns`, replacing columns with the same name."""
    passthrough_columns = _exclude_names(
        df.schema["row"].dataType.names, output_columns
    )
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *output_columns
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of `struct_column` as top-level columns, replacing columns with the same name.

    A generator unpacks the struct, so it is evaluated once per row regardless of how many fields downstream
    projections or filters reference.
    """
    fields = inline(array(struct_column))
    return df.select(
        *map(named, _exclude_names(df.columns, df.select(fields).columns)), fields
    )


def _exclude_names(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in names if name.lower() not in map(str.lower, excluded)]
