"""Province lookup table, parsed from `code name` text lines, and its later corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    regexp_extract,
    sort_array,
    struct,
    try_element_at,
)

from airtally.operators.lookup import lookup
from airtally.storage.table import Table

UNKNOWN = "UNKNOWN"

DICTIONARY = Table(
    "province_dictionary",
    "province_code string, province string",
    key=("province_code",),
)
INVALID_LINES = Table(
    "unusable_province_lines", "line_no bigint, line_text string", key=("line_no",)
)

_VALID_LINE_PATTERN = r"\A([^ ]+) ([^ ]+)"


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that start with a code, one space and a name, and extract `province_code` and `province`."""
    return lines.filter(col("line_text").rlike(_VALID_LINE_PATTERN)).withColumns(
        {
            "province_code": regexp_extract("line_text", _VALID_LINE_PATTERN, 1),
            "province": regexp_extract("line_text", _VALID_LINE_PATTERN, 2),
        }
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, which are excluded from the dictionary."""
    return lines.filter(~col("line_text").rlike(_VALID_LINE_PATTERN))


def dictionary(lines: DataFrame) -> DataFrame:
    """Return the name from each code's last valid line; `is_conflicting` flags codes with more than one name."""
    return (
        parse_valid_lines(lines)
        .groupBy("province_code")
        .agg(
            max_by("province", "line_no").alias("province"),
            F.max("line_no").alias("line_no"),
            count("*").alias("line_count"),
            (F.min("province") != F.max("province")).alias("is_conflicting"),
        )
    )


def get_latest_corrections(updates: DataFrame) -> DataFrame:
    """Return the latest name for each corrected province code."""
    latest_name = max_by("province", struct("valid_from", "update_id"))
    return (
        parse_valid_lines(updates)
        .groupBy("province_code")
        .agg(latest_name.alias("province"))
    )


def with_province(
    df: DataFrame, province_names: DataFrame, spread_by: str = "msg_offset"
) -> DataFrame:
    """Add `province` by looking up `province_code` in `province_names`, defaulting to `UNKNOWN`."""
    joined = lookup(
        df,
        province_names.select("province_code", "province"),
        ["province_code"],
        spread_by,
    )
    return joined.withColumn("province", coalesce_unknown(col("province")))


def apply_point_in_time_corrections(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace each order's `province` with its code's latest correction effective as of `sent_at`, if any.

    Each code has few corrections, so they are collected into one sorted array to avoid join fan-out.
    """
    sorted_corrections = sort_array(
        collect_list(struct("valid_from", "update_id", "province"))
    )
    history = (
        parse_valid_lines(updates)
        .groupBy("province_code")
        .agg(sorted_corrections.alias("corrections"))
    )
    effective_corrections = F.filter(
        "corrections", lambda correction: correction.valid_from <= col("sent_at")
    )
    return (
        lookup(orders, history, ["province_code"], spread_by="msg_offset")
        .withColumn(
            "province",
            coalesce(
                try_element_at(effective_corrections, lit(-1)).province, "province"
            ),
        )
        .drop("corrections")
    )


def coalesce_unknown(province: Column) -> Column:
    """Replace a null province name with `UNKNOWN`."""
    return coalesce(province, lit(UNKNOWN))
