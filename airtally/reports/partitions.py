"""Topic partition health reports: backlog, consumer lag, offset gaps, load and replay ranges.

A skewed partition may hold a third of all messages, so these reports avoid sorting a whole partition in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftright,
    struct,
    when,
)

from airtally.functions.clock import SECOND_MS, day_key, floor_to, sent_ms
from airtally.operators.lookup import lookup
from airtally.operators.ordered import OrderedGroups
from airtally.operators.ranges import with_count_in_range
from airtally.records import offsets
from airtally.sources.tables import PARTITION
from airtally.storage.scratch import materialize
from airtally.storage.table import Table

BATCH_FAILURES = Table(
    "batch_failures",
    "batch_range string, batch_no bigint, hour string, province string, failures bigint, running_failures bigint",
    key=("batch_no", "hour", "province"),
    partition_by="batch_range",
    own_partition="[0-9]+",
)

_GAP_BLOCK_BITS = 16
_BATCHES_PER_RANGE = 10_000


def batch_range() -> Column:
    """Return the `batch_range` partition column: `batch_no` floored to the start of its range, as a string."""
    return (
        floor_to(col("batch_no"), _BATCHES_PER_RANGE)
        .cast("string")
        .alias("batch_range")
    )


def with_batch(messages: DataFrame, batch_size: int) -> DataFrame:
    """Add `batch_no`, `from_offset` and `until_offset` for batches of `batch_size` offsets per partition."""
    batch_no = call_function("div", col("msg_offset") - col("lowest"), lit(batch_size))
    from_offset = col("lowest") + batch_no * batch_size
    return lookup(
        messages,
        offsets.compute_offset_bounds(messages),
        PARTITION,
        spread_by="msg_offset",
    ).select(
        *messages.columns,
        batch_no.alias("batch_no"),
        from_offset.alias("from_offset"),
        least(from_offset + batch_size, col("highest") + 1).alias("until_offset"),
    )


def compute_batch_ranges(messages: DataFrame, batch_size: int) -> DataFrame:
    """Return the offset range and message count for each non-empty batch and partition."""
    return (
        with_batch(messages, batch_size)
        .groupBy("batch_no", *PARTITION, "from_offset", "until_offset")
        .agg(count("*").alias("messages"))
    )


def compute_batch_failures(orders: DataFrame) -> DataFrame:
    """Count failures per `batch_no`, hour and province, with a running total across batches."""
    per_batch = orders.groupBy("batch_no", "hour", "province").agg(
        count_if(~col("is_success")).alias("failures")
    )
    ordered_batches = OrderedGroups.by_position(
        per_batch, ["hour", "province"], "batch_no"
    )
    return ordered_batches.with_running_total("running_failures", col("failures"))


def compute_consumer_lag(messages: DataFrame, offset_entries: DataFrame) -> DataFrame:
    """Return the lag and committed offset status for each consumer group and non-empty partition."""
    offset = col("msg_offset")
    committed_offset = col("until_offset")
    commits = (
        offsets.unpack(offset_entries)
        .filter("is_valid")
        .select("group_name", *PARTITION, "until_offset")
    )

    # Committed offsets split a partition into a few segments. A group has consumed either all or none of a segment.
    boundaries = commits.groupBy(*PARTITION).agg(
        collect_set("until_offset").alias("cuts")
    )
    segments = (
        lookup(messages, boundaries, PARTITION, spread_by="msg_offset")
        .groupBy(
            *PARTITION,
            array_max(F.filter("cuts", lambda boundary: boundary <= offset)).alias(
                "cut"
            ),
        )
        .agg(
            count("*").alias("messages"),
            F.min(offset).alias("lowest"),
            F.max(offset).alias("highest"),
            F.min("sent_at").alias("oldest"),
        )
    )
    is_unread = committed_offset.isNull() | (col("lowest") >= committed_offset)
    status = (
        when(committed_offset.isNull(), "new")
        .when(committed_offset < col("lowest"), "expired")
        .when(committed_offset > col("end_offset"), "ahead")
        .when(committed_offset == col("end_offset"), "current")
        .otherwise("behind")
    )
    return (
        segments.withColumn(
            "groups", offset_entries.agg(collect_set("group_name")).scalar()
        )
        .withColumn("group_name", explode("groups"))
        .join(commits, ["group_name", *PARTITION], "left")
        .groupBy("group_name", *PARTITION, "until_offset")
        .agg(
            F.min("lowest").alias("lowest"),
            (F.max("highest") + 1).alias("end_offset"),
            F.sum(when(is_unread, col("messages")).otherwise(0)).alias("unread"),
            F.min(when(is_unread, col("oldest"))).alias("oldest_unread"),
        )
        .withColumn("status", status)
        .drop("lowest")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition.

    Offsets are first aggregated into blocks. Gaps between blocks are derived from the block bounds, so messages
    only need sorting in blocks whose message count is smaller than their offset span.
    """
    offset = col("msg_offset")
    message_offsets = messages.select(
        *PARTITION,
        offset,
        shiftright(offset, _GAP_BLOCK_BITS).alias("block"),
        struct(offset, "sent_at").alias("message"),
    )

    def get_block_bound(agg_fn, agg_by_fn):
        return struct(
            agg_fn(offset).alias("msg_offset"),
            agg_by_fn("message.sent_at", offset).alias("sent_at"),
        )

    blocks = materialize(
        message_offsets.groupBy(*PARTITION, "block").agg(
            get_block_bound(F.min, min_by).alias("first"),
            get_block_bound(F.max, max_by).alias("last"),
            (count("*") <= F.max(offset) - F.min(offset)).alias("has_gaps"),
        )
    )
    between_blocks = blocks.select(
        *PARTITION,
        lag("last")
        .over(Window.partitionBy(*PARTITION).orderBy("block"))
        .alias("before"),
        col("first").alias("after"),
    )
    within_blocks = message_offsets.join(
        blocks.filter("has_gaps"), [*PARTITION, "block"], "left_semi"
    ).select(
        *PARTITION,
        lag("message")
        .over(Window.partitionBy(*PARTITION, "block").orderBy(offset))
        .alias("before"),
        col("message").alias("after"),
    )
    before, after = col("before"), col("after")
    return (
        between_blocks.unionByName(within_blocks)
        .filter(after.msg_offset - before.msg_offset > 1)
        .select(
            *PARTITION,
            (before.msg_offset + 1).alias("first_missing"),
            (after.msg_offset - 1).alias("last_missing"),
            (after.msg_offset - before.msg_offset - 1).alias("missing"),
            before.sent_at.alias("sent_before"),
            after.sent_at.alias("sent_after"),
        )
    )


def compute_peak_load(
    messages: DataFrame, batch_seconds: int, rate_limit: int
) -> DataFrame:
    """Return volume, peak batch interval and the count of intervals over the rate limit per partition and arrival day."""
    load = col("load")
    interval = col("interval_ms")
    intervals = messages.groupBy(
        *PARTITION, floor_to(sent_ms(), batch_seconds * SECOND_MS).alias("interval_ms")
    ).agg(
        count("*").alias("load"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("bytes"),
    )
    return intervals.groupBy(*PARTITION, day_key(interval).alias("sent_day")).agg(
        F.sum(load).alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        F.max(load).alias("peak_messages"),
        max_by(interval, struct(load, -interval)).alias("peak_start_ms"),
        count_if(load > batch_seconds * rate_limit).alias("intervals_over"),
    )


def compute_replay_ranges(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the offset range covering each business day's orders per partition, with the range's message count."""
    offset_ranges = orders.groupBy("day", *PARTITION).agg(
        count("*").alias("total"),
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
    )
    return with_count_in_range(
        offset_ranges,
        messages,
        PARTITION,
        "msg_offset",
        col("from_offset"),
        col("until_offset"),
        "messages_in_range",
    )
