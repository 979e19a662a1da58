"""The order table: orders parsed once into columns and partitioned by day.

JSON parsing dominates the cost of every report. Reports on this table skip it and benefit from column and
partition pruning. A companion coverage table tracks which messages have been loaded, so that the remaining ones can be
parsed incrementally.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from airtally.operators.lookup import lookup
from airtally.operators.ranking import first_per_group
from airtally.records import notifications, offsets
from airtally.records.provinces import with_province
from airtally.sources.tables import PARTITION, POSITION
from airtally.storage.scratch import materialize, scratch_scope
from airtally.storage.store import Change, Store
from airtally.storage.table import Table

# An order's source is either a topic offset or a log file line; the other source's columns are null.
ORDERS = Table(
    "topup_orders",
    "topic string, partition_no int, msg_offset bigint, sent_at timestamp, file_name string, line_no bigint,"
    " request_id string, day string, hour string, minute string, start_ms bigint, end_ms bigint,"
    " province_code string, province string, subscriber_no string, channel_code string, business_result string,"
    " amount decimal(18,2), is_success boolean, fee decimal(18,2), is_paid boolean, cost_ms bigint",
    partition_by="day",
)
# Per writer and topic partition, the number of messages processed into the table, all below `until_offset`.
COVERAGE = Table(
    "topup_orders_coverage",
    "writer string, topic string, partition_no int, until_offset bigint, messages bigint",
    key=("writer", *PARTITION),
)
BASE_COLUMNS = (
    *POSITION,
    "day",
    "hour",
    "minute",
    "province",
    "is_success",
    "fee",
    "is_paid",
    "cost_ms",
)

_BATCH_WRITER = "batch"


def publish(store: Store, messages: DataFrame, province_names: DataFrame) -> DataFrame:
    """Overwrite the table with the orders in `messages` and return its contents."""
    store.replace(
        ORDERS, with_province(notifications.extract_orders(messages), province_names)
    )
    store.upsert(COVERAGE, _compute_coverage(messages, _BATCH_WRITER))
    return store.read(ORDERS)


def append_new_orders(
    store: Store, messages: DataFrame, province_names: DataFrame
) -> None:
    """Append orders from the file-backed messages that the table does not cover yet. Existing rows are unchanged."""
    with scratch_scope(messages.sparkSession):
        new_messages = offsets.filter_unread_in_files(
            messages, get_covered_offsets(store, messages)
        )
        orders = materialize(
            ORDERS.conform(
                with_province(
                    notifications.extract_orders(new_messages), province_names
                )
            )
        )
        store.insert_missing(ORDERS, orders, on=["day", *POSITION])
    store.upsert(COVERAGE, _compute_coverage(messages, _BATCH_WRITER))


def extend_coverage(store: Store, batch: DataFrame, change: Change) -> None:
    """Record in the coverage table that a micro-batch's orders have been loaded."""

    def merge_coverage(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        grouped = stored.unionByName(incoming).groupBy(*COVERAGE.key)
        return grouped.agg(
            F.max("until_offset").alias("until_offset"),
            F.sum("messages").alias("messages"),
        )

    store.merge(
        COVERAGE, _compute_coverage(batch, change.writer), merge_coverage, change
    )


def get_covered_offsets(store: Store, messages: DataFrame) -> DataFrame:
    """Return, per partition, the `until_offset` below which the table holds exactly the orders in `messages`.

    A writer's coverage is valid only if its message count still matches the number of messages below its offset,
    which detects both late-arriving and expired files. No payloads are read.
    """
    with_coverage = lookup(
        messages.select(*POSITION),
        store.read(COVERAGE),
        PARTITION,
        spread_by="msg_offset",
    )
    counts = (
        with_coverage.filter(col("msg_offset") < col("until_offset"))
        .groupBy(*COVERAGE.schema.names)
        .count()
    )
    valid_coverage = counts.filter(col("count") == col("messages"))
    return materialize(
        valid_coverage.groupBy(*PARTITION).agg(
            F.max("until_offset").alias("until_offset")
        )
    )


def read_current_orders(
    store: Store, messages: DataFrame, day: str | None = None
) -> DataFrame:
    """Return the orders in file-backed messages without `province`, parsing only what the table does not cover."""
    covered_offsets = get_covered_offsets(store, messages)
    stored = offsets.filter_consumed(
        read_topic_orders(store, day).drop("province"), covered_offsets
    )
    parsed = notifications.extract_orders(
        offsets.filter_unread_in_files(messages, covered_offsets), day
    )
    return stored.unionByName(parsed.select(*stored.columns))


def read_topic_orders(store: Store, day: str | None = None) -> DataFrame:
    """Read the stored orders ingested from topics, optionally for a single day."""
    stored = store.read(ORDERS) if day is None else store.read_one(ORDERS, day)
    return stored.filter(col("file_name").isNull()).drop("file_name", "line_no")


def read_backfilled_orders(store: Store) -> DataFrame:
    """Read the orders backfilled from log files, excluding requests that have since been ingested from topics."""
    backfilled = store.read(ORDERS).filter(col("file_name").isNotNull())
    return backfilled.join(
        read_topic_orders(store).select("request_id").distinct(),
        "request_id",
        "left_anti",
    )


def backfill(store: Store, lines: DataFrame, province_names: DataFrame) -> None:
    """Insert the first logged order of each request missing from the table. Existing rows are unchanged."""
    log_orders = notifications.extract_orders(
        lines.withColumnRenamed("line_text", "payload")
    )
    orders = ORDERS.conform(
        with_province(log_orders, province_names, spread_by="line_no")
    )
    value_columns = [name for name in orders.columns if name != "request_id"]
    deduplicated = first_per_group(
        orders, ["request_id"], ["file_name", "line_no"], value_columns
    )
    with scratch_scope(lines.sparkSession):
        store.insert_missing(
            ORDERS, materialize(deduplicated), on=["day", "request_id"]
        )


def _compute_coverage(messages: DataFrame, writer: str) -> DataFrame:
    partitions = messages.groupBy(lit(writer).alias("writer"), *PARTITION)
    return partitions.agg(
        (F.max("msg_offset") + 1).alias("until_offset"), count("*").alias("messages")
    )
