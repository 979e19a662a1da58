"""Batches respect the per-partition rate limit and the batch interval."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from airtally.plans import live
from airtally.plans.inputs import create_backlog_subscription
from airtally.records import offsets
from airtally.storage.folder import FolderStore
from airtally.streaming.job import StreamJob, Subscription
from airtally.streaming.monitor import DayCounter, Monitor
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.counters import counting
from tests.support.tables import (
    NOON,
    add_rows,
    notification,
    make_partition_messages,
    write_data,
)


@pytest.fixture
def backlog_dir(tmp_path) -> str:
    """Write seven messages to partition 0 (with an offset gap, higher offsets in the first file) and two to partition 1."""
    data_dir = write_data(
        tmp_path / "data",
        topup_messages=make_partition_messages([notification()] * 5, 2**32),
    )
    small_partition = make_partition_messages([notification()] * 2, partition_no=1)
    add_rows(
        data_dir,
        "topup_messages",
        make_partition_messages([None, "{}"]) + small_partition,
    )
    return data_dir


class BatchTimeRecorder(StreamJob):
    """Records the time at which each batch is processed."""

    name = "stopwatch"

    def __init__(self, subscription, store):
        super().__init__(subscription, store)
        self.times: list[float] = []

    def _process(self, batch_df, change):
        self.times.append(time.monotonic())


class BatchOffsetRecorder(StreamJob):
    """Records the partition and offset of every message in each batch."""

    name = "recorder"

    def __init__(self, subscription, store):
        super().__init__(subscription, store)
        self.batches: list[list[tuple]] = []

    def _process(self, batch_df, change):
        self.batches.append(collect_sorted_rows(batch_df, "partition_no", "msg_offset"))


def rate_limited_subscription(
    spark, data_dir: str, max_per_partition: int | None, paced: bool = False
) -> Subscription:
    return Subscription(
        create_backlog_subscription(spark, data_dir).broker,
        None,
        1,
        max_per_partition,
        paced,
    )


def test_each_batch_reads_next_offsets_per_partition(spark, backlog_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    assert collect_sorted_rows(
        live.throttled_catch_up(
            spark, backlog_dir, output_dir, allowance=1, max_batches=3
        )
    ) == [
        (0, "topup", 0, 3, 1, 0, 2**32 + 1),
        (0, "topup", 1, 2, 2, 0, 2),
        (1, "topup", 0, 3, 3, 2**32 + 1, 2**32 + 4),
        (2, "topup", 0, 1, 1, 2**32 + 4, 2**32 + 5),
    ]
    assert_matches_sql(
        live.topup_monitor(spark, backlog_dir, output_dir), "topup_monitor", backlog_dir
    )


def test_backlog_is_counted_queued_and_consumed_in_one_scan_each(spark, tmp_path):
    messages = [
        message
        for partition in range(2)
        for message in make_partition_messages(["{}"] * 40_000, partition_no=partition)
    ]
    data_dir = write_data(tmp_path / "data", topup_messages=messages[::-1])
    with counting(spark) as metrics:
        job = BatchOffsetRecorder(
            rate_limited_subscription(spark, data_dir, 10_000),
            FolderStore(spark, str(tmp_path / "output")),
        ).catch_up()
    assert job.batches == [
        [
            (partition, offset)
            for partition in range(2)
            for offset in range(start_offset, start_offset + 10_000)
        ]
        for start_offset in range(0, 40_000, 10_000)
    ]
    assert len(messages) <= metrics.rows_read < 3.2 * len(messages)
    assert metrics.rows_shuffled < 1.1 * len(messages)


def test_duplicates_count_toward_rate_limit_and_null_positions_are_skipped(
    spark, tmp_path
):
    # Synthetic messages with duplicate, negative and sparse offsets, or a null topic, partition or offset.
    positions = [
        (0, 2**62),
        (0, 7),
        (0, 7),
        (0, 7),
        (0, -1),
        (0, 2**40),
        (1, 3),
        (1, None),
        (None, 4),
    ]
    messages = [("topup", *position, NOON, None) for position in positions] + [
        (None, 0, 5, NOON, None)
    ]
    data_dir = write_data(tmp_path / "data", topup_messages=messages)
    job = BatchOffsetRecorder(
        rate_limited_subscription(spark, data_dir, 2),
        FolderStore(spark, str(tmp_path / "output")),
    ).catch_up()
    assert job.batches == [
        [(0, -1), (0, 7), (1, 3)],
        [(0, 7), (0, 7)],
        [(0, 2**40), (0, 2**62)],
    ]


def test_monitor_applies_topics_dictionary_interval_and_rate_limit(
    spark, backlog_dir, tmp_path, monkeypatch
):
    add_rows(
        backlog_dir,
        "topup_messages",
        make_partition_messages([notification()], topic="other"),
    )
    (tmp_path / "names.txt").write_text("1 Coast\n")
    batch_sizes = []
    original_process = Monitor._process

    def record_batch_size(monitor, batch_df, change):
        batch_sizes.append(
            collect_sorted_rows(batch_df.groupBy("partition_no").count())
        )
        original_process(monitor, batch_df, change)

    monkeypatch.setattr(Monitor, "_process", record_batch_size)
    settings = {
        "topics": ["topup"],
        "dictionary": f"{tmp_path}/names.txt",
        "batch_seconds": 2,
        "intake_limit": 2,
    }
    result_df = live.topup_monitor(spark, backlog_dir, **settings)
    assert batch_sizes == [[(0, 4), (1, 2)], [(0, 3)]]
    assert set(collect_sorted_rows(result_df, "province", "total")) == {
        ("ALL", 7),
        ("ALL", None),
        ("Coast", None),
    }


def test_interrupted_fetch_is_counted_once_after_rate_limit_changes(
    spark, backlog_dir, tmp_path
):
    store = FolderStore(spark, str(tmp_path / "output"))
    written_batches = []

    def fail_once(batch_no: int) -> None:
        written_batches.append(batch_no)
        if written_batches == [0, 1]:
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        DayCounter(
            rate_limited_subscription(spark, backlog_dir, 3),
            store,
            before_commit=fail_once,
        ).catch_up()
    add_rows(
        backlog_dir,
        "topup_messages",
        make_partition_messages([notification()] * 4, 2, partition_no=1),
    )
    counter = DayCounter(
        rate_limited_subscription(spark, backlog_dir, None),
        store,
        before_commit=fail_once,
    ).catch_up()
    assert written_batches == [0, 1, 0, 1, 2, 3]
    assert collect_sorted_rows(counter.day_totals(), "total") == [(11,)]
    assert collect_sorted_rows(store.read(offsets.OFFSETS), "field_value") == [
        (str(2**32 + 5),),
        ("6",),
    ]


def test_paced_batches_respect_interval_and_end_when_query_stops(
    spark, backlog_dir, tmp_path
):
    job = BatchTimeRecorder(
        rate_limited_subscription(spark, backlog_dir, 1, paced=True),
        FolderStore(spark, str(tmp_path / "output")),
    )
    query = job.start()
    while len(job.times) < 2 and query.isActive:
        time.sleep(0.05)
    query.stop()
    time.sleep(2.5)
    assert 2 <= len(job.times) <= 3
    assert job.times[1] - job.times[0] > 0.9
