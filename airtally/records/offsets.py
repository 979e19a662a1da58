"""Consumer offset store: per consumer group, a `topic-partition` field holds the next offset to read as a string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    max_by,
    regexp_extract,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from airtally.operators.lookup import lookup
from airtally.sources.tables import PARTITION, POSITION, SCHEMAS
from airtally.storage.scratch import materialize
from airtally.storage.store import Change, Store
from airtally.storage.table import Table

OFFSETS = Table(
    "consumer_offsets", SCHEMAS["offset_hashes"], key=("group_name", "field_name")
)

# Topic names may contain dashes, so split the field name on the last one.
_FIELD_NAME_PATTERN = r"(?s)\A(.+)-(0|[1-9][0-9]{0,8})\z"
_FIELD_VALUE_PATTERN = r"\A[0-9]{1,18}\z"


def unpack(entries: DataFrame) -> DataFrame:
    """Add an `is_valid` flag and the parsed `topic`, `partition_no` and `until_offset` (null for invalid entries)."""
    name = col("field_name")
    value = col("field_value")
    is_valid = name.rlike(_FIELD_NAME_PATTERN) & value.rlike(_FIELD_VALUE_PATTERN)
    return entries.withColumns(
        {
            "is_valid": is_valid,
            "topic": when(is_valid, regexp_extract(name, _FIELD_NAME_PATTERN, 1)),
            "partition_no": when(
                is_valid, regexp_extract(name, _FIELD_NAME_PATTERN, 2).try_cast("int")
            ),
            "until_offset": when(is_valid, value.try_cast("bigint")),
        }
    )


def get_committed_offsets(entries: DataFrame, group: str) -> DataFrame:
    """Return the consumer group's valid `until_offset` per topic and partition."""
    return (
        unpack(entries)
        .filter(col("is_valid") & (col("group_name") == group))
        .select(*PARTITION, "until_offset")
    )


def unread(messages: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Return the messages at or above their partition's `until_offset`, and all messages of partitions without one."""
    until_offset = col("until_offset")
    return (
        lookup(messages, group_offsets, PARTITION, spread_by="msg_offset")
        .filter(until_offset.isNull() | (col("msg_offset") >= until_offset))
        .select(*messages.columns)
    )


def filter_consumed(messages: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Return the messages below their partition's `until_offset`, the complement of `unread`."""
    with_offsets = lookup(messages, group_offsets, PARTITION, spread_by="msg_offset")
    return with_offsets.filter(col("msg_offset") < col("until_offset")).select(
        *messages.columns
    )


def filter_unread_in_files(stored: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Apply `unread` to file-backed messages, avoiding a full scan when consumer lag is small.

    A scan of only the position columns finds the oldest file with an unread message. Older files are then pruned.
    """
    modified_at = col("_metadata.file_modification_time")
    backlog = unread(
        stored.select(*POSITION, modified_at.alias("written")), group_offsets
    )
    cutoff_us = backlog.agg(unix_micros(F.min("written"))).first()[0]
    return unread(
        stored.filter(modified_at >= timestamp_micros(lit(cutoff_us).cast("bigint"))),
        group_offsets,
    )


def compute_offset_bounds(messages: DataFrame) -> DataFrame:
    """Return the `lowest` and `highest` offset per topic partition, materialized to give lookups a size estimate."""
    bounds = F.min("msg_offset").alias("lowest"), F.max("msg_offset").alias("highest")
    return materialize(messages.groupBy(*PARTITION).agg(*bounds))


def compute_end_offsets(messages: DataFrame) -> DataFrame:
    """Return the next offset to read after `messages` as `until_offset`, per topic and partition."""
    return messages.groupBy(*PARTITION).agg(
        (F.max("msg_offset") + 1).alias("until_offset")
    )


def pack(group_offsets: DataFrame, group: str | None = None) -> DataFrame:
    """Serialize offsets as offset store entries. If `group` is omitted, use each row's `group_name`."""
    return group_offsets.select(
        "group_name" if group is None else lit(group).alias("group_name"),
        concat_ws("-", *PARTITION).alias("field_name"),
        col("until_offset").cast("string").alias("field_value"),
    )


def commit(
    store: Store, group: str, messages: DataFrame, change: Change | None = None
) -> None:
    """Commit the end offsets of `messages` for `group`. Valid offsets never decrease; invalid ones are replaced."""
    store.merge(
        OFFSETS, pack(compute_end_offsets(messages), group), _merge_max_offsets, change
    )


def _merge_max_offsets(stored: DataFrame, proposed: DataFrame) -> DataFrame:
    entries = stored.withColumn("is_stored", lit(True)).unionByName(
        proposed.withColumn("is_stored", lit(False))
    )
    max_offset = max_by("field_value", struct("until_offset", "is_stored"))
    return unpack(entries).groupBy(*OFFSETS.key).agg(max_offset.alias("field_value"))
