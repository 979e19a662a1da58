"""Test that injected outages and traffic gaps raise and clear alerts, with no false positives."""

from datetime import timedelta
from itertools import product
from unittest.mock import Mock

import pytest

from airtally.plans import live
from airtally.plans.inputs import create_backlog_subscription, read_province_names
from airtally.storage.folder import FolderStore
from airtally.streaming import alerts
from tests.support.compare import collect_sorted_rows
from tests.support.concurrency import side_by_side
from tests.support.streams import remove_last_commit, single_file_subscription
from tests.support.tables import (
    NOON,
    add_rows,
    epoch_ms,
    failure,
    notification,
    make_partition_messages,
    write_data,
)

OUTAGE, SILENCE = range(60, 90), range(180, 260)
EXPECTED_ALERTS = [
    ("North", "failure_rate", 65, "raised"),
    ("North", "failure_rate", 120, "cleared"),
    ("South", "silence", 210, "raised"),
    ("South", "silence", 265, "cleared"),
]


def generate_traffic(minutes: range) -> list[tuple]:
    """Generate two orders a minute in each of three provinces, with 1 in 40 failing. Minutes are relative to noon."""
    records = []
    for minute, province_code, serial in product(minutes, "123", range(2)):
        start = NOON + timedelta(minutes=minute)
        is_failure = (province_code == "1" and minute in OUTAGE) or (
            minute % 20,
            serial,
        ) == (10, 0)
        if not (province_code == "2" and minute in SILENCE):
            records.append(
                (
                    start,
                    (failure if is_failure else notification)(
                        start, serial, provinceCode=province_code
                    ),
                )
            )
    return make_partition_messages(records, first_offset=10 * (minutes.start + 1440))


def collect_events_in_minutes(events_df) -> list[tuple]:
    minute = ((events_df.at_ms - epoch_ms(NOON)) / 60_000).cast("int")
    return collect_sorted_rows(events_df.select("province", "alert", minute, "event"))


def test_injected_anomalies_raise_and_clear_alerts(spark, tmp_path):
    data_dir = write_data(tmp_path, topup_messages=generate_traffic(range(-1440, 300)))
    assert (
        collect_events_in_minutes(live.stream_live_alerts(spark, data_dir))
        == EXPECTED_ALERTS
    )


def test_alerts_are_emitted_incrementally_and_replay_is_idempotent(spark, tmp_path):
    data_dir = write_data(tmp_path / "data")
    output_dir = tmp_path / "output"
    for minutes, expected_count in [
        (range(-1440, 72), 1),
        (range(72, 223), 3),
        (range(223, 300), 4),
    ]:
        add_rows(data_dir, "topup_messages", generate_traffic(minutes))
        if expected_count == 4:
            remove_last_commit(output_dir)
        assert (
            collect_events_in_minutes(
                live.stream_live_alerts(spark, data_dir, str(output_dir))
            )
            == EXPECTED_ALERTS[:expected_count]
        )


def test_batches_in_same_tick_are_evaluated_together_when_it_closes(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data(tmp_path / "data")
    store = FolderStore(spark, str(tmp_path / "output"))
    job = alerts.LiveAlerts(
        create_backlog_subscription(spark, data_dir),
        store,
        read_province_names(spark, data_dir),
    )
    monkeypatch.setattr(alerts, "verdicts", Mock(wraps=alerts.verdicts))
    for minutes in (range(-1440, 61), range(61, 65), range(65, 66)):
        add_rows(data_dir, "topup_messages", generate_traffic(minutes))
        job.catch_up()
    assert alerts.verdicts.call_count == 2
    assert collect_events_in_minutes(job.events()) == EXPECTED_ALERTS[:1]


def test_daily_seasonality_raises_no_alerts(spark, tmp_path):
    records = []
    for minute, province_code in product(range(-720, 1440), "123"):
        start = NOON + timedelta(minutes=minute)
        is_nightly_failure = province_code == "1" and start.hour == 2 and minute % 2
        if not (province_code == "2" and start.hour in (3, 4, 5)):
            records += [
                (
                    start,
                    (failure if is_nightly_failure else notification)(
                        start, provinceCode=province_code
                    ),
                )
            ] * 2
    assert live.stream_live_alerts(
        spark, write_data(tmp_path, topup_messages=make_partition_messages(records))
    ).isEmpty()


@pytest.mark.parametrize("year", [2009, 2019, 2999])
@side_by_side
def test_backfilled_and_clock_skewed_messages_are_counted_without_alerts(
    request, spark, tmp_path_factory, year
):
    backfill_records = [
        (NOON, failure(NOON - timedelta(days=3), serial)) for serial in range(200)
    ]
    messages = generate_traffic(range(-1440, 50)) + make_partition_messages(
        backfill_records, partition_no=1
    )
    base_dir = tmp_path_factory.mktemp(f"year-{year}-")
    data_dir = write_data(base_dir / "data", topup_messages=messages)
    store = FolderStore(spark, str(base_dir / "output"))
    skewed_time = NOON.replace(year=year)
    add_rows(
        data_dir,
        "topup_messages",
        make_partition_messages(
            [(skewed_time, notification(skewed_time))], 200, partition_no=1
        ),
    )
    job = alerts.LiveAlerts(
        single_file_subscription(spark, data_dir, intake_limit=None),
        store,
        read_province_names(spark, data_dir),
    )
    assert job.catch_up().events().isEmpty()
    assert collect_sorted_rows(
        store.read(alerts.PROVINCE_TICK_COUNTS).groupBy().sum("total", "arrived")
    ) == [(len(messages) + 1,) * 2]


def test_late_arriving_failures_raise_failure_rate_alert_but_no_silence_alert(
    spark, tmp_path
):
    on_time_messages = [
        row
        for row in generate_traffic(range(-1440, 170))
        if row[3] < NOON or '"provinceCode": "1"' not in row[4]
    ]
    start_times = [NOON + timedelta(minutes=minute) for minute in range(109)]
    late_records = [
        (start + timedelta(minutes=61), failure(start, serial))
        for start in start_times
        for serial in range(2)
    ]
    data_dir = write_data(
        tmp_path,
        topup_messages=on_time_messages
        + make_partition_messages(late_records, partition_no=1),
    )
    assert collect_events_in_minutes(live.stream_live_alerts(spark, data_dir)) == [
        ("North", "failure_rate", 5, "raised")
    ]


def test_nationwide_silence_is_detected_when_traffic_resumes(spark, tmp_path):
    data_dir = write_data(
        tmp_path,
        topup_messages=generate_traffic(range(-1440, 0))
        + generate_traffic(range(600, 620)),
    )
    transitions = [(30, "raised"), (605, "cleared")]
    expected = [
        (province, "silence", *transition)
        for province in ("North", "South", "West")
        for transition in transitions
    ]
    assert (
        collect_events_in_minutes(live.stream_live_alerts(spark, data_dir)) == expected
    )


def test_heartbeats_advance_stream_time_without_orders(spark, tmp_path):
    data_dir = write_data(
        tmp_path / "data", topup_messages=generate_traffic(range(-1440, 0))
    )
    output_dir = f"{tmp_path}/output"
    assert live.stream_live_alerts(spark, data_dir, output_dir).isEmpty()
    heartbeats = [
        (NOON + timedelta(minutes=minute), '{"serviceName": "heartbeat"}')
        for minute in range(49 * 60)
    ]
    add_rows(data_dir, "topup_messages", make_partition_messages(heartbeats, 10**6))
    expected = [
        (province, "silence", 30, "raised") for province in ("North", "South", "West")
    ]
    assert (
        collect_events_in_minutes(live.stream_live_alerts(spark, data_dir, output_dir))
        == expected
    )
