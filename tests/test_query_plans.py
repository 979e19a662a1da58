"""Physical plans include the optimizations needed to scale to large inputs."""

import os

import pytest

from airtally.operators import lookup
from airtally.plans import business, consumers, service
from airtally.plans.inputs import read_orders
from airtally.records.notifications import measured
from tests.support.compare import collect_sorted_rows
from tests.support.tables import add_rows, make_partition_messages, write_data


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_indicator_parses_only_required_fields_once_and_preaggregates_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(business.day_totals(spark, sample_dir))
    assert "ReadSchema: struct<payload:string>" in plan
    assert plan.count("json_tuple(") == plan.count("hashpartitioning(") == 1
    assert "subscriberNo" not in plan
    assert "partial_sum" in plan
    assert "Python" not in plan


def test_province_lookup_is_broadcast(spark, sample_dir, plan_of):
    plan = plan_of(business.province_totals(spark, sample_dir))
    assert "BroadcastHashJoin LeftOuter" in plan
    assert "SortMergeJoin" not in plan


def test_filters_do_not_reparse_timestamps(spark, sample_dir, plan_of):
    durations_df = (
        measured(read_orders(spark, sample_dir))
        .filter("cost_ms > 0")
        .select("cost_ms", "start_ms")
    )
    assert plan_of(durations_df).count("unix_date(") == 2


def test_offset_jobs_do_not_read_payloads(spark, sample_dir, plan_of):
    for job in (consumers.offset_ledger, consumers.consumer_lag, consumers.offset_gaps):
        assert "payload" not in plan_of(job(spark, sample_dir))


def test_resume_scan_skips_fully_consumed_files(spark, tmp_path):
    offset_entries = [("auditors", "topup-0", "3")]
    data_dir = write_data(
        tmp_path,
        topup_messages=make_partition_messages(["read", "read"]),
        offset_hashes=offset_entries,
    )
    (old_file,) = (tmp_path / "topup_messages.parquet").iterdir()
    os.utime(old_file, (1000, 1000))
    add_rows(data_dir, "topup_messages", make_partition_messages(["read", "unread"], 2))

    unread_df = consumers.resume_scan(spark, data_dir, "auditors")
    old_file.write_text("spoilt on purpose, so that opening it would fail")
    assert collect_sorted_rows(unread_df, "msg_offset", "payload") == [(3, "unread")]


def test_small_aggregate_of_large_table_is_broadcast(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 16 * 1024)
    assert "_salt" not in plan_of(service.duration_percentiles(spark, sample_dir))


def test_rankings_apply_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        service.slowest_orders(spark, sample_dir)
    )
