"""Jobs for consumer groups, offset management and partition load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from airtally.plans.inputs import (
    create_backlog_subscription,
    parse_orders,
    read_messages,
    read_province_names,
)
from airtally.records import notifications, offsets, provinces
from airtally.reports import partitions
from airtally.sources.brokers import BATCH_SECONDS, INTAKE_LIMIT
from airtally.sources.tables import read_table
from airtally.storage.folder import Output, open_store
from airtally.storage.scratch import materialize, scratch_scope
from airtally.streaming.consumer import resume_groups


def offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's end offset, which a consumer commits after reading all messages."""
    return offsets.compute_end_offsets(read_messages(spark, data_dir))


def offset_ledger_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored consumer offsets and parse each into topic, partition and offset."""
    return offsets.unpack(read_table(spark, data_dir, "offset_hashes")).drop(
        "field_value"
    )


def resume_scan(
    spark: SparkSession, data_dir: str, group: str = "monitor-audit"
) -> DataFrame:
    """Read the messages that a consumer group has not yet processed."""
    committed_offsets = offsets.get_committed_offsets(
        read_table(spark, data_dir, "offset_hashes"), group
    )
    return offsets.filter_unread_in_files(
        read_messages(spark, data_dir), committed_offsets
    )


def offset_commit(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    group: str = "monitor-main",
) -> DataFrame:
    """Commit a group's end offsets to a stored copy of the offset table and return each row with its merge action."""
    initial_offsets = read_table(spark, data_dir, "offset_hashes")
    store = open_store(spark, output)
    store.seed(offsets.OFFSETS, initial_offsets)
    offsets.commit(store, group, read_messages(spark, data_dir))

    previous = col("before")
    action = (
        when(previous.isNull(), "inserted")
        .when(previous == col("field_value"), "kept")
        .otherwise("updated")
    )
    return (
        store.read(offsets.OFFSETS)
        .join(
            initial_offsets.withColumnRenamed("field_value", "before"),
            list(offsets.OFFSETS.key),
            "left",
        )
        .select(*initial_offsets.columns, action.alias("merge_action"))
    )


def ledger_partition_resume(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Resume each group on the topics in its stored offsets, including new partitions, and report its progress."""
    store = open_store(spark, output)
    store.seed(offsets.OFFSETS, read_table(spark, data_dir, "offset_hashes"))
    return resume_groups(create_backlog_subscription(spark, data_dir), store)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag by group and partition, and flag out-of-range offsets."""
    return partitions.compute_consumer_lag(
        read_messages(spark, data_dir), read_table(spark, data_dir, "offset_hashes")
    )


def rate_limited_batches(
    spark: SparkSession,
    data_dir: str,
    batch_seconds: int = BATCH_SECONDS,
    intake_limit: int = INTAKE_LIMIT,
) -> DataFrame:
    """Split the backlog into per-batch offset ranges for a rate-limited consumer."""
    return partitions.compute_batch_ranges(
        read_messages(spark, data_dir), batch_seconds * intake_limit
    )


def batch_failure_appends(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    batch_seconds: int = BATCH_SECONDS,
    intake_limit: int = INTAKE_LIMIT,
) -> DataFrame:
    """Append each rate-limited batch's failure counts by hour and province, updating batches that have since grown."""
    batched = partitions.with_batch(
        read_messages(spark, data_dir), batch_seconds * intake_limit
    )
    orders = provinces.with_province(
        notifications.extract_orders(batched), read_province_names(spark, data_dir)
    )
    store = open_store(spark, output)
    with scratch_scope(spark):
        batch_failures = materialize(
            partitions.compute_batch_failures(orders).select(
                "*", partitions.batch_range()
            )
        )
        store.synchronize(partitions.BATCH_FAILURES, batch_failures)
    return store.read(partitions.BATCH_FAILURES).drop("batch_range")


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition to audit possible message loss."""
    return partitions.find_offset_gaps(read_messages(spark, data_dir))


def partition_peak_load(
    spark: SparkSession,
    data_dir: str,
    batch_seconds: int = BATCH_SECONDS,
    intake_limit: int = INTAKE_LIMIT,
) -> DataFrame:
    """Measure each partition's daily volume and peak load against the rate limit."""
    return partitions.compute_peak_load(
        read_messages(spark, data_dir), batch_seconds, intake_limit
    )


def day_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges needed to reprocess each business day, with the volume each replay would read."""
    return partitions.compute_replay_ranges(
        parse_orders(spark, data_dir), read_messages(spark, data_dir)
    )
