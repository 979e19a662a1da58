"""Archive raw topics and compact the archive for fast replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length

from airtally.functions.clock import sent_day
from airtally.sources.tables import MESSAGE_SCHEMA, POSITION, create_literal_df
from airtally.storage.folder import FolderStore
from airtally.storage.store import Change
from airtally.storage.table import Table
from airtally.streaming.job import StreamJob

# Use a long trigger interval: the archive is not latency-sensitive, and every batch writes new files.
ARCHIVE_BATCH_SECONDS = 300
TARGET_FILE_BYTES = 128_000_000

ARCHIVE = Table(
    "messages",
    f"{MESSAGE_SCHEMA}, sent_day string",
    key=POSITION,
    partition_by="sent_day",
    own_partition="[0-9]{8}",
)
COMPACT_DAYS = Table(
    "compact_days", "sent_day string, files bigint, bytes bigint, target_bytes bigint"
)


class Archiver(StreamJob):
    """Appends every raw message exactly once to a table partitioned by arrival day."""

    name = "archive"
    appends_to = (ARCHIVE,)

    def _process(self, batch_df: DataFrame, change: Change) -> None:
        self.store.append(ARCHIVE, batch_df.select("*", sent_day()), change)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived messages, including the `sent_day` partition column."""
    return FolderStore(spark, path).read(ARCHIVE)


def compact(
    spark: SparkSession, path: str, before: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each day partition earlier than `before` (`yyyyMMdd`) to one file per `target_bytes` of payload.

    Returns one row per `sent_day` with `is_finished`, `files_before` and `files_after`. Partitions unchanged since a
    previous run are skipped, and the next write completes an interrupted run. Tables support only one writer at a
    time, so run this between archiver runs.
    """
    store = FolderStore(spark, path)
    store.settle(ARCHIVE)
    stats_before = store.footprint(ARCHIVE)
    compacted = set(map(tuple, store.read(COMPACT_DAYS).collect()))
    changed_days = [
        day
        for day, stats in stats_before.items()
        if day < before and (day, *stats, target_bytes) not in compacted
    ]
    sizes = (
        summarize_archive(store.read(ARCHIVE, changed_days), "sent_day")
        .select("sent_day", "payload_bytes")
        .collect()
    )
    target_file_counts = {day: max(-(-size // target_bytes), 1) for day, size in sizes}
    store.repack(
        ARCHIVE,
        {
            day: count
            for day, count in target_file_counts.items()
            if count < stats_before[day][0]
        },
    )

    stats_after = stats_before | store.footprint(ARCHIVE, changed_days)
    compacted_rows = [
        (day, *stats, target_bytes)
        for day, stats in stats_after.items()
        if day < before
    ]
    store.replace(
        COMPACT_DAYS, create_literal_df(spark, compacted_rows, COMPACT_DAYS.columns)
    )
    report_rows = [
        (day, day < before, count, stats_after[day][0])
        for day, (count, _) in stats_before.items()
    ]
    return create_literal_df(
        spark,
        report_rows,
        "sent_day string, is_finished boolean, files_before bigint, files_after bigint",
    )


def summarize_archive(archive_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate message counts, payload sizes and offset ranges by `keys`, such as arrival day and partition."""
    return archive_df.groupBy(*keys).agg(
        F.count("*").alias("messages"),
        count_if(col("payload").isNull()).alias("null_payloads"),
        coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
    )
