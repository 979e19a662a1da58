"""Jobs that simulate ingestion, shutdown and recovery in scratch storage, using a data directory's traffic."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.amounts import cast_decimal_columns
from airtally.plans.inputs import read_messages, read_province_names
from airtally.reports.indicators import DAY_TOTALS, HOUR_PAID, HOUR_PROVINCE_FAILURES
from airtally.sources import text_files
from airtally.sources.brokers import Broker, FolderBroker
from airtally.sources.loader import publish_files, publish_missing
from airtally.sources.replay import Replay
from airtally.sources.tables import PARTITION, POSITION, read_table
from airtally.storage.folder import open_store
from airtally.storage.scratch import create_scratch_folder
from airtally.storage.store import Store
from airtally.streaming import archive
from airtally.streaming.job import Subscription
from airtally.streaming.monitor import DayCounter, Monitor


class PlannedStop(Exception):
    """Raised to simulate a stream failure during a recovery test."""


def topup_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a monitor crash between write and commit, then aggregate its outputs by day.

    The topics are replayed into scratch storage in up to three batches. The job fails on the middle batch, which a
    new instance reprocesses using only persisted state. Raises RuntimeError unless both the failure and retry occur.
    """
    replay = Replay(read_messages(spark, data_dir), instalments=3)
    output_dir = create_scratch_folder(spark, "output")
    province_names = read_province_names(spark, data_dir)
    num_batches = replay.remaining
    failing_batch = replay.remaining // 2
    written_batches: list[int] = []

    def inject_failure_once(batch_id: int) -> None:
        written_batches.append(batch_id)
        if batch_id == failing_batch and written_batches.count(batch_id) == 1:
            raise PlannedStop(f"batch {batch_id} is written but not committed")

    needs_restart = False
    while replay.remaining or needs_restart:
        if replay.remaining:
            replay.deliver_next()
        job = Monitor(
            Subscription.backlog(replay.broker),
            open_store(spark, output_dir),
            province_names,
            before_commit=inject_failure_once,
        )
        needs_restart = _run_until_planned_stop(job)
    if num_batches and written_batches != sorted([*range(num_batches), failing_batch]):
        raise RuntimeError(
            f"batch {failing_batch} of {num_batches} was to be written twice, but the job wrote {written_batches}"
        )
    return cast_decimal_columns(_read_daily_indicators(open_store(spark, output_dir)))


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topics by arrival day, restarting halfway through, and summarize the archive."""
    replay = Replay(read_messages(spark, data_dir), instalments=2)
    archive_dir = create_scratch_folder(spark, "archive")
    while replay.remaining:
        replay.deliver_next()
        archive.Archiver(
            Subscription.backlog(replay.broker), open_store(spark, archive_dir)
        ).catch_up()
    return archive.summarize_archive(
        archive.read_archive(spark, archive_dir), "sent_day", *PARTITION
    )


def finish_log_loads(
    spark: SparkSession, data_dir: str, topic: str = "topup", folder: str | None = None
) -> DataFrame:
    """Backfill missing log lines into a copy of the topics and return them with their new offsets.

    Pass `folder` to persist the copy across runs. `airtally load --only-missing` does the same for real topics.
    """
    folder = folder or create_scratch_folder(spark, "topics")
    broker = FolderBroker(spark, folder)
    if broker.read().isEmpty():
        read_messages(spark, data_dir).write.parquet(folder, mode="append")
    return publish_missing(
        broker, read_table(spark, data_dir, "topup_log_lines"), topic
    )


def publish_log_lines(
    spark: SparkSession, data_dir: str, topic: str = "topup"
) -> DataFrame:
    """Publish every gateway log line to an empty topic, unchanged and without a key, and read the messages back.

    `airtally load` does the same for any text files and any topic.
    """
    return (
        _load_logs(spark, data_dir, topic)
        .read([topic])
        .select(*POSITION, "msg_key", "payload")
    )


def log_files_to_day_totals(
    spark: SparkSession, data_dir: str, topic: str = "topup"
) -> DataFrame:
    """Run the pipeline end to end: load the gateway logs into an empty topic, consume it and compute daily totals."""
    subscription = Subscription.backlog(_load_logs(spark, data_dir, topic))
    return cast_decimal_columns(
        DayCounter(subscription, open_store(spark, None)).catch_up().day_totals()
    )


def _run_until_planned_stop(job: Monitor) -> bool:
    try:
        job.catch_up()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
        return True
    return False


def _load_logs(spark: SparkSession, data_dir: str, topic: str) -> Broker:
    """Restore the log files from the log line table and publish them to a new file-backed broker."""
    log_dir = f"{create_scratch_folder(spark, 'logs')}/files"
    text_files.restore_text_files(
        read_table(spark, data_dir, "topup_log_lines"), log_dir
    )
    broker = FolderBroker(spark, create_scratch_folder(spark, "topics"))
    publish_files(broker, log_dir, topic, line_break="\n")
    return broker


def _read_daily_indicators(store: Store) -> DataFrame:
    failures = (
        store.read(HOUR_PROVINCE_FAILURES)
        .groupBy("day")
        .agg(F.sum("failures").alias("failures"))
    )
    paid_counts = (
        store.read(HOUR_PAID).groupBy("day").agg(F.sum("paid_count").alias("paid"))
    )
    return (
        store.read(DAY_TOTALS)
        .join(failures, "day", "left")
        .join(paid_counts, "day", "left")
        .fillna(0)
    )
