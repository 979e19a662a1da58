"""Test exactly-once archiving, compaction and rebuilding totals from the archive."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from airtally.functions.amounts import cast_decimal_columns
from airtally.plans.inputs import (
    create_backlog_subscription,
    read_messages,
    read_province_names,
)
from airtally.reports import indicators
from airtally.storage.folder import FolderStore
from airtally.streaming import archive
from airtally.streaming.rebuild import ArchiveThenLive
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.streams import (
    inject_crash_on_rename,
    copy_files_incrementally,
    remove_last_commit,
)
from tests.support.tables import (
    NOON,
    add_rows,
    notification,
    make_partition_messages,
    write_data,
)


def append_and_archive(spark, data_dir: str, archive_dir, first_offset: int) -> None:
    """Append one message for each of three days and archive them in a single batch."""
    records = [
        (NOON + timedelta(days=day), payload)
        for day, payload in enumerate([None, "x" * 100, "雾\n"])
    ]
    add_rows(data_dir, "topup_messages", make_partition_messages(records, first_offset))
    archive.Archiver(
        create_backlog_subscription(spark, data_dir),
        FolderStore(spark, str(archive_dir)),
    ).catch_up()


def assert_archived_once(spark, data_dir: str, archive_dir) -> None:
    archived_df = archive.read_archive(spark, str(archive_dir))
    assert collect_sorted_rows(archived_df.drop("sent_day")) == collect_sorted_rows(
        read_messages(spark, data_dir)
    )


def test_archives_every_message_exactly_once_and_unchanged(
    spark, awkward_dir, tmp_path
):
    archive_dir = tmp_path / "archive"
    for run_index, incremental_dir in enumerate(
        copy_files_incrementally(awkward_dir, tmp_path / "data")
    ):
        if run_index == 2:
            remove_last_commit(archive_dir)
            archive.compact(spark, str(archive_dir), before="20170413")
        archive.Archiver(
            create_backlog_subscription(spark, incremental_dir),
            FolderStore(spark, str(archive_dir)),
        ).catch_up()
    assert_archived_once(spark, awkward_dir, archive_dir)


def test_compacts_only_closed_partitions_and_retains_late_messages(spark, tmp_path):
    data_dir = write_data(tmp_path / "data")
    archive_dir = tmp_path / "archive"
    for batch in range(3):
        append_and_archive(spark, data_dir, archive_dir, 10 * batch)
    open_partition_files = set(archive_dir.glob("messages/*=20170414/*.parquet"))
    first_day, second_day, third_day = collect_sorted_rows(
        archive.compact(spark, str(archive_dir), "20170414", target_bytes=150)
    )
    assert (first_day, third_day) == (
        ("20170412", True, 3, 1),
        ("20170414", False, 3, 3),
    )
    assert second_day[:3] == ("20170413", True, 3) and second_day[3] <= 2
    assert (
        set(archive_dir.glob("messages/*=20170414/*.parquet")) == open_partition_files
    )

    append_and_archive(spark, data_dir, archive_dir, 30)
    assert collect_sorted_rows(
        archive.compact(spark, str(archive_dir), "20170414"), "files_after"
    ) == [(1,), (1,), (4,)]
    assert_archived_once(spark, data_dir, archive_dir)


def test_compaction_writes_one_file_per_task_near_target_size(spark, tmp_path):
    data_dir = write_data(tmp_path / "data")
    archive_dir = tmp_path / "archive"
    # Synthetic payloads that total 1x, 2x and 3x the target size in the three daily partitions.
    records = [
        (NOON + timedelta(days=day), "x" * 10)
        for day in range(3)
        for _ in range(250 * (day + 1))
    ]
    for batch in range(4):
        add_rows(
            data_dir,
            "topup_messages",
            make_partition_messages(records, batch * len(records)),
        )
        archive.Archiver(
            create_backlog_subscription(spark, data_dir),
            FolderStore(spark, str(archive_dir)),
        ).catch_up()

    report_df = archive.compact(
        spark, str(archive_dir), "20170415", target_bytes=10_000
    )
    files = list(archive_dir.glob("messages/*/*.parquet"))
    task_ids = {file.name.split("-")[1] for file in files}
    assert len(task_ids) == len(files) == 6
    assert collect_sorted_rows(report_df, "sent_day", "files_after") == [
        ("20170412", 1),
        ("20170413", 2),
        ("20170414", 3),
    ]
    assert [pq.read_metadata(file).num_rows for file in files] == pytest.approx(
        [1000] * 6, rel=0.1
    )
    assert_archived_once(spark, data_dir, archive_dir)


@pytest.mark.parametrize("fatal_rename", [0, 2])
def test_interrupted_compaction_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, fatal_rename
):
    data_dir = write_data(tmp_path / "data")
    archive_dir = tmp_path / "archive"
    for batch in range(2):
        append_and_archive(spark, data_dir, archive_dir, 10 * batch)
    inject_crash_on_rename(monkeypatch, fatal_rename)
    with pytest.raises(SystemExit):
        archive.compact(spark, str(archive_dir), "20170414")
    assert_archived_once(spark, data_dir, archive_dir)
    append_and_archive(spark, data_dir, archive_dir, 20)
    assert_archived_once(spark, data_dir, archive_dir)


def test_totals_rebuilt_from_archive_and_live_topics_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    archived_df = read_messages(spark, awkward_dir).filter("msg_offset < 200")
    store = FolderStore(spark, str(tmp_path))
    province_names = read_province_names(spark, awkward_dir)
    totals_df = (
        ArchiveThenLive(
            create_backlog_subscription(spark, awkward_dir),
            store,
            province_names,
            archived_df,
        )
        .catch_up()
        .totals()
    )
    assert_matches_sql(
        cast_decimal_columns(indicators.day_totals(totals_df)),
        "day_totals",
        awkward_dir,
    )
    assert all(totals_df.groupBy().sum("from_archive", "from_stream").first())


def test_cutover_reports_offset_gaps_and_rerun_counts_only_new_messages(
    spark, tmp_path
):
    def make_orders(first_offset: int, count: int, partition_no: int) -> list[tuple]:
        return make_partition_messages(
            [notification()] * count, first_offset, partition_no
        )

    historical_dir = write_data(
        tmp_path / "old", topup_messages=make_orders(0, 4, 0) + make_orders(0, 2, 1)
    )
    live_dir = write_data(
        tmp_path / "live",
        topup_messages=make_orders(2, 3, 0)
        + make_orders(7, 1, 1)
        + make_orders(5, 1, 2),
    )

    def rebuild() -> ArchiveThenLive:
        store = FolderStore(spark, str(tmp_path / "output"))
        province_names = read_province_names(spark, live_dir)
        return ArchiveThenLive(
            create_backlog_subscription(spark, live_dir),
            store,
            province_names,
            read_messages(spark, historical_dir),
        ).catch_up()

    assert collect_sorted_rows(
        rebuild().totals(), "total", "from_archive", "from_stream"
    ) == [(9, 6, 3)]
    for data_dir in (historical_dir, live_dir):
        add_rows(data_dir, "topup_messages", make_orders(8, 1, 1))
    remove_last_commit(tmp_path / "output")
    job = rebuild()
    assert collect_sorted_rows(
        job.totals(), "total", "from_archive", "from_stream"
    ) == [(10, 6, 4)]
    assert collect_sorted_rows(job.gaps()) == [("topup", 1, 2, 7, 5)]
