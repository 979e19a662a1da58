"""Value-level tests for parsing payloads, amounts and timestamps. The malformed payloads are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql.functions import col

from airtally.functions import clock
from airtally.functions.ratios import percentage
from airtally.records import faults, notifications
from tests.support.tables import (
    ABSENT,
    format_compact_timestamp,
    epoch_ms,
    failure,
    notification,
)

# Maps the raw JSON value of `chargefee` to the expected parsed amount.
AMOUNTS = {
    '"12.5"': "12.50",
    "12.5": "12.50",
    "0.005": "0.01",
    "-0.005": "-0.01",
    "1.00499999999999999999": "1.00",
    "1234567890123456.78": "1234567890123456.78",
    '" +1e2 "': "100.00",
    "1E+2": "100.00",
    '"5."': "5.00",
    '"1e-99999999999"': "0.00",
    '"0e99999999999"': "0.00",
    '"9999999999999999.994"': "9999999999999999.99",
    '"9999999999999999.995"': None,
    '"1e99999999999"': None,
    '"NaN"': None,
    '"12d"': None,
    '"1,5"': None,
    '"\\t5"': None,
    '"５"': None,
    '""': None,
    "true": None,
    "[5]": None,
    "null": None,
}


def apply_transform(spark, values, transform) -> dict:
    """Load `values` into a `payload` column, apply `transform` and return the results keyed by input value."""
    df = spark.createDataFrame(pa.table({"payload": list(values)}))
    return {
        value: result[0] if len(result) == 1 else tuple(result)
        for value, *result in transform(df).collect()
    }


def test_quoted_and_unquoted_amounts_are_parsed_exactly(spark):
    expected = {
        f'{{"chargefee": {text}}}': amount and Decimal(amount)
        for text, amount in AMOUNTS.items()
    }
    assert (
        apply_transform(
            spark,
            expected,
            lambda df: notifications.parse(df).select("payload", "amount"),
        )
        == expected
    )


def test_extract_orders_computes_measures_per_order(spark):
    just_before_midnight = datetime(2017, 4, 12, 23, 59, 59, 999_000, UTC)
    timestamp_fields = {
        "requestId": "20170412030007090123",
        "receiveNotifyTime": "20170412030013393",
    }
    expected = {
        notification(chargefee=12.5, **timestamp_fields): (
            "201704120300",
            True,
            Decimal("12.5"),
            True,
            6303,
        ),
        notification(chargefee=0): ("201704121200", True, 0, False, 1000),
        notification(chargefee="n/a"): ("201704121200", True, 0, False, 1000),
        notification(took_ms=-7): ("201704121200", True, 50, True, -7),
        notification(just_before_midnight, took_ms=2): (
            "201704122359",
            True,
            50,
            True,
            2,
        ),
        notification(requestId=20171312240000000): ("201713122400", True, 50, True, 0),
        notification(bussinessRst=None): ("201704121200", False, 0, False, 0),
        failure(serviceName="RECHARGEnotifyREQ"): ("201704121200", False, 0, False, 0),
    }
    non_order_payloads = [
        notification(interFacRst="9999"),
        notification(serviceName="x"),
        notification(requestId="2017"),
        "{",
    ]
    columns = ("payload", "minute", "is_success", "fee", "is_paid", "cost_ms")
    orders = apply_transform(
        spark,
        [*expected, *non_order_payloads],
        lambda df: notifications.extract_orders(df).select(*columns),
    )
    assert orders == expected


def test_invalid_payloads_get_quarantine_reasons(spark):
    expected = {
        notification(): None,
        notification(serviceName="heartbeat", interFacRst=ABSENT): None,
        failure(chargefee="n/a", receiveNotifyTime=ABSENT): None,
        None: "not_record",
        "[]": "not_record",
        notification()[:-1]: "not_record",
        "{}": "no_service",
        notification(interFacRst=None): "no_interface_result",
        notification(requestId="20170412"): "bad_request_id",
        notification(bussinessRst=ABSENT): "no_business_result",
        notification(
            requestId="201704121200", chargefee=None, receiveNotifyTime=""
        ): "bad_start bad_amount bad_end",
    }

    def get_quarantine_reasons(df):
        return faults.with_quarantine_reasons(notifications.parse(df)).select(
            "payload", "reasons"
        )

    assert apply_transform(spark, expected, get_quarantine_reasons) == expected


def calendar_ms(text: str) -> int | None:
    if len(text) != 17 or not (text.isascii() and text.isdigit()):
        return None
    parts = [
        int(text[:4]),
        *(int(text[i : i + 2]) for i in range(4, 14, 2)),
        int(text[14:]) * 1000,
    ]
    try:
        return epoch_ms(datetime(*parts, UTC))
    except ValueError:
        return None


def test_timestamp_parsing_matches_python_datetime(spark):
    rng = random.Random(5)
    parts = [
        [
            "0000",
            "0001",
            "1582",
            "1900",
            "1969",
            "2000",
            "2016",
            "2017",
            "9999",
            "+017",
            " 017",
            "２017",
        ],
        ["00", "01", "02", "02", "04", "10", "12", "13"],
        ["00", "01", "10", "28", "29", "30", "31", "32"],
        ["00", "02", "23", "24"],
        ["00", "00", "59", "60"],
        ["00000", "59999", "59999", "60000", "0000", "000000", "00000\n"],
    ]
    expected = {
        text: calendar_ms(text)
        for text in ("".join(map(rng.choice, parts)) for _ in range(20_000))
    }
    actual = apply_transform(
        spark,
        expected,
        lambda df: df.select("payload", clock.parse_epoch_ms(col("payload"))),
    )
    assert actual == expected


def test_minute_key_matches_compact_timestamp_prefix(spark):
    stride = timedelta(days=3651, minutes=97, seconds=7)
    timestamps = [datetime(1, 1, 1, tzinfo=UTC) + step * stride for step in range(999)]
    expected = {
        epoch_ms(timestamp): format_compact_timestamp(timestamp)[:12]
        for timestamp in timestamps
    }
    actual = apply_transform(
        spark,
        expected,
        lambda df: df.select("payload", clock.minute_key(col("payload"))),
    )
    assert actual == expected


def test_percentage_rounds_shortest_float_repr_half_up(spark):
    pairs_df = spark.range(1, 2001).selectExpr(
        "id as whole", "explode(array(0, 1, 3, id div 3, id)) as part"
    )
    for denominator, numerator, actual in pairs_df.select(
        "*", percentage(col("part"), col("whole"), 1)
    ).collect():
        assert actual == float(
            Decimal(repr(numerator / denominator * 100)).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
        )
