"""Test incident detection and root cause analysis on outages injected into steady traffic."""

from datetime import timedelta
from itertools import product

import pytest

from airtally.operators import lookup
from airtally.plans import modelling
from tests.support.compare import collect_sorted_rows, select
from tests.support.tables import NOON, notification, make_partition_messages, write_data


def injected_result_code(
    hour: int, province: str, channel: str | None, serial: int
) -> str:
    if hour in (5, 6) and province == "1" and serial < 16:
        return "7002"
    if hour == 12 and channel == "web" and serial < 14:
        return "8800"
    if hour == 20 and (province, channel) == ("2", "app"):
        return "4410"
    if hour == 20 and (province, channel) == ("3", None) and serial < 12:
        return "3016"
    return "1307" if serial == 19 else "0000"


def generate_traffic(hours: range) -> list[tuple]:
    return make_partition_messages(
        notification(
            NOON + timedelta(hours=hour),
            serial,
            provinceCode=province,
            channelCode=channel,
            bussinessRst=injected_result_code(hour, province, channel, serial),
        )
        for hour, province, channel, serial in product(
            hours, "123", ["app", "web", None], range(20)
        )
    )


@pytest.mark.parametrize(
    "broadcast_limit", [lookup.BROADCAST_LIMIT_BYTES, -1], ids=["broadcast", "salted"]
)
def test_identifies_root_causes_of_injected_outages(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    result_df = modelling.incident_root_cause(
        spark, write_data(tmp_path, topup_messages=generate_traffic(range(24)))
    )
    assert collect_sorted_rows(
        result_df,
        "first_hour",
        "last_hour",
        "place",
        "province",
        "channel_code",
        "business_result",
    ) == [
        ("2017041217", "2017041218", 1, "North", None, "7002"),
        ("2017041300", "2017041300", 1, None, "web", "8800"),
        ("2017041308", "2017041308", 1, "South", "app", "4410"),
        ("2017041308", "2017041308", 2, "West", "(none)", "3016"),
    ]
    explained_shares = result_df.toPandas().groupby("first_hour").explained_share.sum()
    assert explained_shares.tolist() == pytest.approx([1, 1, 1], abs=0.05)


def test_steady_traffic_has_no_incidents(spark, tmp_path):
    assert modelling.incident_root_cause(
        spark, write_data(tmp_path, topup_messages=generate_traffic(range(5)))
    ).isEmpty()


def test_daily_seasonal_failures_are_not_incidents(spark, tmp_path):
    payloads = (
        notification(
            NOON + timedelta(day, hours=hour),
            serial,
            bussinessRst="7002" if serial < failure_count else "0000",
        )
        for day, (hour, failure_count), serial in product(
            range(3), [(0, 10), (1, 10), (2, 10), (14, 80)], range(200)
        )
    )
    assert modelling.incident_root_cause(
        spark, write_data(tmp_path, topup_messages=make_partition_messages(payloads))
    ).isEmpty()


def test_reported_counts_match_source_orders(spark, data_dir):
    orders_pdf = select(
        data_dir,
        "SELECT hour, province, channel_code, business_result, is_success FROM timed_topups",
    )
    orders_pdf = orders_pdf.fillna("(none)")
    for _, causes_pdf in (
        modelling.incident_root_cause(spark, data_dir).toPandas().groupby("first_hour")
    ):
        incident_orders_pdf = orders_pdf[
            orders_pdf.hour.between(
                causes_pdf.first_hour.iloc[0], causes_pdf.last_hour.iloc[0]
            )
        ]
        unexplained_pdf = incident_orders_pdf[~incident_orders_pdf.is_success]
        for _, cause in causes_pdf.sort_values("place").iterrows():
            assert cause.total == len(incident_orders_pdf)
            assert cause.success_pct < cause.usual_success_pct
            dimension_values = cause[
                ["province", "channel_code", "business_result"]
            ].dropna()
            matches_cause = (
                unexplained_pdf[dimension_values.index] == dimension_values
            ).all(axis=1)
            assert cause.failures == matches_cause.sum() > cause.expected_failures
            unexplained_pdf = unexplained_pdf[~matches_cause]
