"""Jobs that write tables are safe to rerun, and reports can read the order table instead of raw messages."""

import shutil
from datetime import timedelta

import pytest

from airtally.plans import business, consumers, intake, live
from airtally.plans.catalog import jobs
from airtally.reports import indicators, settlement
from airtally.storage.folder import FolderStore
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.concurrency import side_by_side
from tests.support.tables import (
    NOON,
    add_rows,
    failure,
    notification,
    make_partition_messages,
    write_data,
)

# Together, these reports cover every column of the order table.
ORDER_REPORTS = [
    "indicator_rollup",
    "province_failures",
    "province_code_coverage",
    "failure_code_breakdown",
    "retry_recovery",
    "slowest_orders",
]


def data_files(directory) -> set:
    return set(directory.rglob("*.parquet"))


def test_rerun_completes_partially_filled_batch(spark, tmp_path):
    data_dir = write_data(
        tmp_path / "data", topup_messages=make_partition_messages([failure()] * 100)
    )
    output_dir = f"{tmp_path}/out"
    consumers.batch_failure_appends(spark, data_dir, output_dir)
    add_rows(
        data_dir, "topup_messages", make_partition_messages([failure()] * 300, 100)
    )
    stored_df = consumers.batch_failure_appends(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        stored_df, "batch_no", "failures", "running_failures"
    ) == [(0, 300, 300), (1, 100, 400)]


def test_revised_outcome_is_posted_on_day_sent_without_changing_closed_days(
    spark, tmp_path
):
    data_dir = write_data(
        tmp_path / "data", topup_messages=make_partition_messages([notification()] * 2)
    )
    store = FolderStore(spark, str(tmp_path / "output"))
    business.daily_settlement(spark, data_dir, store)
    closed_day_files = data_files(tmp_path / "output" / settlement.JOURNAL.name)
    late_payloads = [
        notification(took_ms=3000),
        failure(took_ms=2000),
        notification(took_ms=3000, chargefee="20"),
    ]
    for day, payload in enumerate(late_payloads, 1):
        add_rows(
            data_dir,
            "topup_messages",
            make_partition_messages([(NOON + timedelta(days=day), payload)], 10 * day),
        )
        balances_df = business.daily_settlement(spark, data_dir, store)
    assert collect_sorted_rows(balances_df.drop("day")) == [
        ("20170412", 1, 50, 0, 0, 50),
        ("20170415", 0, 0, 1, -30, 20),
    ]
    assert closed_day_files < data_files(tmp_path / "output" / settlement.JOURNAL.name)


@pytest.mark.parametrize("first_offset", [0, 20], ids=["a late file", "new messages"])
def test_reports_count_each_order_once_with_stale_or_current_order_table(
    spark, tmp_path, first_offset
):
    data_dir = write_data(
        tmp_path, topup_messages=make_partition_messages([notification()] * 3, 10)
    )
    intake.base_measures(spark, data_dir, data_dir)
    add_rows(
        data_dir,
        "topup_messages",
        make_partition_messages([notification()] * 4, first_offset),
    )
    assert collect_sorted_rows(business.day_hour_totals(spark, data_dir), "total") == [
        (7,)
    ]
    assert live.stream_order_table(spark, data_dir, data_dir).count() == 7
    report_df = business.day_hour_totals(spark, data_dir)
    for file in data_files(tmp_path / "topup_messages.parquet"):
        file.write_text("spoilt on purpose, so that parsing it would fail")
    assert collect_sorted_rows(report_df, "total") == [(7,)]


@pytest.mark.parametrize(
    ("job", "table"),
    [(business.province_failures, indicators.PROVINCE_FAILURES)],
)
def test_overwrites_only_target_day_partition(spark, awkward_dir, tmp_path, job, table):
    job(spark, awkward_dir, str(tmp_path), day="20170412")
    files_before = data_files(tmp_path / table.name)
    job(spark, awkward_dir, str(tmp_path), day="20170405")
    assert {
        file.parent.name for file in files_before ^ data_files(tmp_path / table.name)
    } == {"by_day=20170405"}


@pytest.fixture(scope="module")
def orders_only_dir(spark, awkward_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("orders") / "data"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns("topup_messages.parquet")
    )
    intake.base_measures(spark, awkward_dir, str(data_dir))
    return str(data_dir)


@pytest.mark.parametrize("name", ORDER_REPORTS)
@side_by_side
def test_reports_run_from_order_table_without_raw_messages(
    request, spark, awkward_dir, orders_only_dir, name
):
    assert_matches_sql(jobs()[name](spark, orders_only_dir), name, awkward_dir)
