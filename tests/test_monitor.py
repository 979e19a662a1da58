"""The monitoring job counts each message exactly once, regardless of batch boundaries and restarts."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from airtally.functions.amounts import cast_decimal_columns
from airtally.plans import drills, live
from airtally.plans.inputs import create_backlog_subscription, read_province_names
from airtally.records import faults, offsets
from airtally.reports.indicators import (
    DAY_TOTALS,
    HOUR_PAID,
    HOUR_PROVINCE_FAILURES,
    PROVINCE_SUCCESS_RATE,
)
from airtally.sources.tables import read_table
from airtally.storage.folder import FolderStore
from airtally.storage.jdbc import JdbcStore
from airtally.streaming.consumer import DEFAULT_GROUP, UNUSED_OFFSETS, resume_groups
from airtally.streaming.monitor import DayCounter, Monitor
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.streams import (
    remove_last_commit,
    single_file_subscription,
    wait_until_idle,
)
from tests.support.tables import (
    NOON,
    add_rows,
    epoch_ms,
    failure,
    notification,
    make_partition_messages,
    write_data,
)


def assert_matches_batch_outputs(store, data_dir: str) -> None:
    """Assert that each stored output matches the batch result over all messages."""
    outputs = {
        "day_totals": store.read(DAY_TOTALS),
        "hour_province_failures": store.read(HOUR_PROVINCE_FAILURES).drop("day"),
        "province_success_rate": store.read(PROVINCE_SUCCESS_RATE).drop("success"),
        "hour_paid": store.read(HOUR_PAID).drop("day"),
        "quarantine_messages": store.read(faults.QUARANTINE).drop("sent_day"),
        "offset_ledger": offsets.get_committed_offsets(
            store.read(offsets.OFFSETS), DEFAULT_GROUP
        ),
    }
    for job_name, stored_df in outputs.items():
        assert_matches_sql(cast_decimal_columns(stored_df), job_name, data_dir)


class DiskFullStore(FolderStore):
    """Fails the HOUR_PAID write in the second batch while writes to other tables succeed."""

    def _write(self, table, df, mode, partitions, change):
        if table is HOUR_PAID and change.number == 1:
            raise OSError("no space left")
        super()._write(table, df, mode, partitions, change)


def test_restart_completes_partially_written_batch(spark, awkward_dir, tmp_path):
    subscription = single_file_subscription(spark, awkward_dir)
    province_names = read_province_names(spark, awkward_dir)
    committed_batches = []
    with pytest.raises(StreamingQueryException, match="no space left"):
        Monitor(
            subscription,
            DiskFullStore(spark, str(tmp_path)),
            province_names,
            before_commit=committed_batches.append,
        ).catch_up()
    assert committed_batches == [0]

    store = FolderStore(spark, str(tmp_path))
    Monitor(
        subscription, store, province_names, before_commit=committed_batches.append
    ).catch_up()
    assert committed_batches == [0, 1, 2]
    assert_matches_batch_outputs(store, awkward_dir)


def test_jdbc_store_matches_batch_outputs_after_replay(
    spark, awkward_dir, database_url, tmp_path
):
    store = JdbcStore(spark, database_url, checkpoints=str(tmp_path / "_checkpoints"))
    monitor = Monitor(
        single_file_subscription(spark, awkward_dir),
        store,
        read_province_names(spark, awkward_dir),
    ).catch_up()
    remove_last_commit(tmp_path)
    monitor.catch_up()
    assert_matches_batch_outputs(store, awkward_dir)


def test_stream_runs_until_stopped_and_commits_offsets_after_outputs(spark, tmp_path):
    other_topic_messages = make_partition_messages([notification()], topic="other")
    data_dir = write_data(
        tmp_path / "data",
        topup_messages=make_partition_messages([notification(), None])
        + other_topic_messages,
    )
    store = FolderStore(spark, str(tmp_path / "output"))
    pre_commit_snapshots = []

    def capture_snapshot(batch_no):
        pre_commit_snapshots.append(
            (
                collect_sorted_rows(store.read(DAY_TOTALS), "total"),
                collect_sorted_rows(store.read(offsets.OFFSETS)),
            )
        )

    subscription = single_file_subscription(
        spark, data_dir, topics=["topup"], batch_seconds=1
    )
    query = DayCounter(
        subscription, store, "night-shift", before_commit=capture_snapshot
    ).start()
    try:
        wait_until_idle(query)
        add_rows(
            data_dir,
            "topup_messages",
            make_partition_messages(
                [failure(), notification(NOON - timedelta(days=9))], 2
            ),
        )
        wait_until_idle(query)
        assert query.isActive
    finally:
        query.stop()

    assert pre_commit_snapshots == [
        ([(1,)], []),
        ([(1,), (2,)], [("night-shift", "topup-0", "2")]),
    ]
    assert collect_sorted_rows(store.read(offsets.OFFSETS)) == [
        ("night-shift", "topup-0", "4")
    ]
    assert collect_sorted_rows(store.read(DAY_TOTALS)) == [
        ("20170403", 1, 1, Decimal(50), 1000),
        ("20170412", 2, 1, Decimal(50), 1000),
    ]


def test_batch_without_orders_advances_offsets(spark, tmp_path):
    data_dir = write_data(
        tmp_path / "data", topup_messages=make_partition_messages(["{}", ""])
    )
    assert live.topup_monitor(spark, data_dir, str(tmp_path / "output")).isEmpty()
    offsets_df = FolderStore(spark, str(tmp_path / "output")).read(offsets.OFFSETS)
    assert collect_sorted_rows(offsets_df) == [(DEFAULT_GROUP, "topup-0", "2")]


def test_request_ids_with_invalid_dates_are_counted_in_one_fallback_partition(
    spark, tmp_path
):
    payloads = [
        notification(requestId=f"{70_000_000 + serial}0000") for serial in range(3000)
    ]
    data_dir = write_data(
        tmp_path / "data", topup_messages=make_partition_messages(payloads)
    )
    assert_matches_sql(
        live.topup_monitor(spark, data_dir, str(tmp_path / "output")),
        "topup_monitor",
        data_dir,
    )
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("output/*/by_day=*")
    } == {"by_day=other"}


def test_total_duration_overflowing_long_does_not_fail_stream(spark, tmp_path):
    far_future_payload = notification(receiveNotifyTime="99991231235959999")
    data_dir = write_data(
        tmp_path / "data",
        topup_messages=make_partition_messages([far_future_payload] * 40_000),
    )
    store = FolderStore(spark, str(tmp_path / "output"))
    assert collect_sorted_rows(
        live.stream_day_totals(spark, data_dir, store), "total", "time_ms"
    ) == [(40_000, None)]
    assert store.read(DAY_TOTALS).first().time_ms == 40_000 * (
        253_402_300_799_999 - epoch_ms(NOON)
    )


def test_resume_is_idempotent(spark, awkward_dir, tmp_path):
    live.topup_monitor_resume(spark, awkward_dir, str(tmp_path))
    remove_last_commit(tmp_path)
    rerun_df = live.topup_monitor_resume(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, "topup_monitor_resume", awkward_dir)


def test_resumes_from_stored_offsets_after_checkpoint_loss(
    spark, database_url, tmp_path
):
    data_dir = write_data(tmp_path / "data")
    for offset, checkpoint_dir in enumerate(["lost", "new"]):
        add_rows(
            data_dir,
            "topup_messages",
            make_partition_messages([notification()], offset),
        )
        store = JdbcStore(
            spark, database_url, checkpoints=str(tmp_path / checkpoint_dir)
        )
        assert collect_sorted_rows(
            live.stream_day_totals(spark, data_dir, store), "total"
        ) == [(offset + 1,)]


@pytest.mark.parametrize(
    ("first_offsets", "expected"),
    [
        ((0, 2**32), ["0", "commit", "1", "1", "commit", "2", "commit"]),
        ((), ["0", "0", "commit"]),
    ],
)
def test_restart_drill_stops_once_and_replays_one_batch(
    spark, tmp_path, monkeypatch, first_offsets, expected
):
    messages = [
        message
        for first_offset in first_offsets
        for message in make_partition_messages([notification()] * 3, first_offset)
    ]
    data_dir = write_data(
        tmp_path,
        topup_messages=messages + make_partition_messages([failure()], partition_no=1),
    )
    calls = []
    original_process = Monitor._process
    original_commit = offsets.commit
    monkeypatch.setattr(
        Monitor,
        "_process",
        lambda *args: calls.append(str(args[2].number)) or original_process(*args),
    )
    monkeypatch.setattr(
        offsets,
        "commit",
        lambda *args: calls.append("commit") or original_commit(*args),
    )
    assert_matches_sql(
        drills.topup_monitor_restart(spark, data_dir), "topup_monitor_restart", data_dir
    )
    assert calls == expected


def test_consumer_group_reads_own_topics_and_new_partitions_and_preserves_offsets(
    spark, tmp_path
):
    group_id = "night/shift *"
    offset_entries = [
        (group_id, "topup-0", "1"),
        (group_id, "topup-40", "9"),
        (group_id, "other-0", "unset"),
    ]
    messages = make_partition_messages(["read", "unread"]) + make_partition_messages(
        ["foreign"], topic="other"
    )
    data_dir = write_data(
        tmp_path / "data", topup_messages=messages, offset_hashes=offset_entries
    )
    store = FolderStore(spark, str(tmp_path / "output"))
    delivered_batches = []
    store.seed(offsets.OFFSETS, read_table(spark, data_dir, "offset_hashes"))

    def resume() -> None:
        subscription = create_backlog_subscription(spark, data_dir)
        resume_groups(
            subscription,
            store,
            lambda name, batch_df, change: delivered_batches.append(
                collect_sorted_rows(batch_df, "payload")
            ),
        )

    resume()
    add_rows(
        data_dir,
        "topup_messages",
        make_partition_messages(["added"], 5, partition_no=3),
    )
    resume()
    assert delivered_batches == [[("unread",)], [("added",)]]
    stored_offsets = dict(
        collect_sorted_rows(store.read(offsets.OFFSETS), "field_name", "field_value")
    )
    assert stored_offsets == {
        "topup-0": "2",
        "topup-3": "6",
        "topup-40": "9",
        "other-0": "unset",
    }
    unused_offsets = collect_sorted_rows(
        store.read(UNUSED_OFFSETS), "field_name", "reason"
    )
    assert unused_offsets == [("other-0", "invalid"), ("topup-40", "absent")]
