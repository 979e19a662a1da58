"""Tests that streaming results match batch results despite out-of-order messages, restarts and batch replays."""

import os
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from airtally.plans import live
from airtally.plans.inputs import create_backlog_subscription, read_province_names
from airtally.storage.folder import FolderStore
from airtally.streaming.keyed import (
    ORDER_STATE,
    SESSIONS,
    OrderState,
    SubscriberSessions,
)
from airtally.streaming.pairing import (
    ANSWERED_SUBMITS,
    UNANSWERED_SUBMITS,
    SubmitPairing,
)
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.concurrency import side_by_side
from tests.support.counters import counting
from tests.support.streams import single_file_subscription
from tests.support.tables import (
    NOON,
    add_rows,
    notification,
    make_partition_messages,
    submit,
    write_data,
)


def test_reads_restored_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_data(
        tmp_path / "data", topup_messages=make_partition_messages([notification()])
    )
    output = f"{tmp_path}/out"
    live.stream_order_table(spark, data_dir, output)
    add_rows(data_dir, "topup_messages", make_partition_messages([notification()], 1))
    os.utime(
        max((tmp_path / "data/topup_messages.parquet").iterdir()),
        (NOON.timestamp(), NOON.timestamp()),
    )
    assert live.stream_order_table(spark, data_dir, output).count() == 2


def test_joins_submit_to_notification_across_midnight_and_batches(spark, tmp_path):
    sent_at = NOON + timedelta(hours=11, minutes=55)
    data_dir = write_data(
        tmp_path / "data", topup_messages=make_partition_messages([(sent_at, submit())])
    )
    output = f"{tmp_path}/out"
    assert collect_sorted_rows(
        live.stream_submit_notify_join(spark, data_dir, output), "wait_ms"
    ) == [(None,)]
    notifications = [
        (sent_at + timedelta(minutes=10, milliseconds=late_ms), notification())
        for late_ms in (0, 1)
    ]
    add_rows(data_dir, "topup_messages", make_partition_messages(notifications, 1))
    assert collect_sorted_rows(
        live.stream_submit_notify_join(spark, data_dir, output), "wait_ms"
    ) == [(600_000,)]


@pytest.mark.parametrize(
    ("rewrite_up_to", "stored_rows"), [(8, [8, 8, 8, 8]), (7, [8, 8, 9, 8])]
)
def test_only_large_partitions_defer_merge_until_growth_threshold(
    spark, tmp_path, rewrite_up_to, stored_rows
):
    data_dir = write_data(tmp_path / "data")
    for batch_id, num_requests in enumerate([8, 8, 1, 1]):
        payloads = [notification(serial=serial) for serial in range(num_requests)]
        add_rows(
            data_dir, "topup_messages", make_partition_messages(payloads, 10 * batch_id)
        )
    store = FolderStore(spark, str(tmp_path / "output"))
    row_counts = []
    job = OrderState(
        single_file_subscription(spark, data_dir),
        store,
        read_province_names(spark, data_dir),
    )
    job.rewrite_up_to, job.upkeep_every = rewrite_up_to, 1
    job.upkeep = lambda: row_counts.append(
        (store.read(job.table).count(), job.current().count())
    )
    job.catch_up()
    assert row_counts[1:] == [(stored_count, 8) for stored_count in stored_rows]
    assert collect_sorted_rows(job.current(), "notifications") == [(2,)] * 7 + [(4,)]


@pytest.mark.parametrize("rewrite_up_to", [0, 1000])
def test_late_orders_merge_into_existing_sessions_across_days(
    spark, tmp_path, rewrite_up_to
):
    def make_orders(minutes, first_offset: int) -> list[tuple]:
        return make_partition_messages(
            [notification(NOON + timedelta(minutes=minute)) for minute in minutes],
            first_offset,
        )

    three_days = range(-9000, -4680, 30)
    before_midnight = range(420, 720, 30)
    data_dir = write_data(
        tmp_path / "data",
        topup_messages=make_orders([*three_days, *before_midnight, 750, 781], 0),
    )
    add_rows(data_dir, "topup_messages", make_orders([720], 1000))
    add_rows(data_dir, "topup_messages", make_orders([-6001], 2000))
    job = SubscriberSessions(
        single_file_subscription(spark, data_dir),
        FolderStore(spark, str(tmp_path / "output")),
    )
    job.rewrite_up_to = rewrite_up_to
    job.catch_up()
    sessions_df = spark.read.parquet(str(tmp_path / "output/subscriber_sessions"))
    assert collect_sorted_rows(sessions_df, "day", "total") == [
        (None, 145),
        ("20170412", 12),
        ("20170413", 1),
    ]


@pytest.mark.parametrize(
    ("stream", "answer"),
    [
        (SubmitPairing, UNANSWERED_SUBMITS),
        (OrderState, ORDER_STATE),
        (SubscriberSessions, SESSIONS),
    ],
)
@side_by_side
def test_batch_writes_result_without_reading_unrelated_partitions(
    request, spark, tmp_path_factory, stream, answer
):
    folder = tmp_path_factory.mktemp(stream.name)
    data_dir = write_data(folder / "data")
    store = FolderStore(spark, str(folder / "output"))
    extra_args = [read_province_names(spark, data_dir)] if stream is OrderState else []

    def run_batch(first_offset: int, sent_at, payloads: list[str]) -> None:
        add_rows(
            data_dir,
            "topup_messages",
            make_partition_messages(
                [(sent_at, payload) for payload in payloads], first_offset
            ),
        )
        job = stream(create_backlog_subscription(spark, data_dir), store, *extra_args)
        job.upkeep_every = 1
        job.catch_up()

    last_week = NOON - timedelta(days=7)
    run_batch(
        0, last_week, [submit(last_week), notification(last_week), submit(last_week, 1)]
    )
    unrelated_files = list(folder.glob("output/*/*=20170405/*.parquet"))
    for file in unrelated_files:
        file.write_text("spoilt on purpose, so that opening it would fail")
    run_batch(
        10,
        NOON,
        [submit(), submit(serial=1)] if stream is SubmitPairing else [notification()],
    )
    run_batch(20, NOON, [notification()])
    assert unrelated_files and store.read_one(answer, "20170412").count() == 1


def test_skewed_join_key_is_distributed_across_tasks(spark, tmp_path):
    class SpyStore(FolderStore):
        def append(self, table, df, change=None):
            if table is ANSWERED_SUBMITS:
                pairs_per_task.extend(
                    count
                    for _, count in collect_sorted_rows(
                        df.groupBy(spark_partition_id()).count()
                    )
                )

    pairs_per_task = []
    data_dir = write_data(
        tmp_path / "data",
        topup_messages=make_partition_messages([submit(), notification()] * 300),
    )
    SubmitPairing(
        create_backlog_subscription(spark, data_dir),
        SpyStore(spark, str(tmp_path / "output")),
    ).catch_up()
    assert sum(pairs_per_task) == 90_000 and max(pairs_per_task) < 36_000


def test_unique_requests_are_paired_with_single_join(spark, tmp_path):
    num_requests = 1000
    payloads = [
        make_payload(serial=serial)
        for serial in range(num_requests)
        for make_payload in (submit, notification)
    ]
    timed_payloads = [
        (NOON + timedelta(seconds=9 * i), payload) for i, payload in enumerate(payloads)
    ]
    data_dir = write_data(
        tmp_path / "data", topup_messages=make_partition_messages(timed_payloads)
    )
    with counting(spark) as metrics:
        pairs_df = live.stream_submit_notify_join(spark, data_dir)
    assert collect_sorted_rows(pairs_df, "wait_ms") == [(9000,)] * num_requests
    # Each request shuffles one row for the count, two for the join and three for the write.
    # Time slot boundaries add a few more.
    assert num_requests <= metrics.rows_shuffled < 7 * num_requests


def test_join_handles_duplicate_skewed_and_malformed_messages_across_batches(
    spark, tmp_path
):
    # Synthetic traffic: a request that recurs for hours, three bursts, malformed payloads and duplicate messages.
    recurring = [
        (
            NOON + timedelta(minutes=5 * step, microseconds=400 * (step % 4)),
            make_payload(),
        )
        for step in range(-15, 15)
        for make_payload in (submit, notification)
    ]
    bursts = [submit(serial=1), notification(serial=1)] * 100 + [
        submit(serial=2),
        notification(serial=3),
    ] * 4000
    malformed = [
        None,
        "",
        "{",
        submit(requestId=None),
        notification(requestId=None),
        notification(bussinessRst=None),
    ]
    messages = make_partition_messages(recurring + bursts + malformed)
    data_dir = write_data(tmp_path / "data")
    output = str(tmp_path / "output")
    for batch in (messages[::3] + messages[1::3] + messages[:2], [], messages[2::3]):
        add_rows(data_dir, "topup_messages", batch)
        pairs_df = live.stream_submit_notify_join(spark, data_dir, output)
        assert_matches_sql(pairs_df, "stream_submit_notify_join", data_dir)
