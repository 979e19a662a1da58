"""Parse JSON payloads into orders, for both batch and streaming DataFrames.

A *record* is a payload that is one JSON object. A record is *accepted* if it is a top-up notification with a
successful interface result, and an *order* if its request id also starts with 12 digits. A *submit* is the request
that a notification responds to. An order is *timed* if its start is a valid timestamp, and *measured* if it
succeeded and both its start and end are valid timestamps.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    json_object_keys,
    json_tuple,
    lit,
    lower,
    sha2,
    struct,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from airtally.functions.amounts import AMOUNT_TYPE, parse_amount
from airtally.functions.clock import parse_epoch_ms
from airtally.operators.ranking import first_per_group
from airtally.sources.tables import ARRIVAL_ORDER

# Gateway message format: service names, the success code, and the mapping from column name to JSON field.
NOTIFY_SERVICE = "reChargeNotifyReq"
SUBMIT_SERVICE = "topUpSubmitReq"
SUCCESS_CODE = "0000"
FIELDS = {
    "service_name": "serviceName",
    "interface_result": "interFacRst",
    "business_result": "bussinessRst",
    "amount_text": "chargefee",
    "request_id": "requestId",
    "receive_time": "receiveNotifyTime",
    "province_code": "provinceCode",
    "subscriber_no": "subscriberNo",
    "channel_code": "channelCode",
}


def parse(messages: DataFrame) -> DataFrame:
    """Parse `payload` into columns, keeping every row. Malformed payloads never raise an error.

    Besides the columns of `FIELDS`, it adds `amount`, the time keys `day`, `hour` and `minute`, `start_ms`,
    `end_ms`, `fee`, `cost_ms`, and the flags `is_record`, `is_notification`, `is_accepted`, `is_order`,
    `is_submit`, `is_success` and `is_paid`, which are never null. Spark prunes any unused columns.
    """
    for columns in _build_parsing_steps(messages.sparkSession.sparkContext):
        messages = messages.select("*", *columns)
    return messages.drop("amount_text")


def extract_accepted_notifications(messages: DataFrame) -> DataFrame:
    """Return the top-up notifications with a successful interface result."""
    return parse(messages.filter(_may_contain(NOTIFY_SERVICE))).filter("is_accepted")


def extract_orders(messages: DataFrame, day: str | None = None) -> DataFrame:
    """Return the orders in `messages`, including duplicates, optionally filtered by start `day` (`yyyyMMdd`)."""
    if day is not None:
        return extract_orders(messages.filter(_may_contain(day))).filter(
            col("day") == day
        )
    return extract_accepted_notifications(messages).filter("is_order")


def extract_orders_and_submits(messages: DataFrame) -> DataFrame:
    """Return both orders and submit requests, distinguished by `is_submit`."""
    return parse(messages).filter(col("is_order") | col("is_submit"))


def filter_valid_start_time(orders: DataFrame) -> DataFrame:
    """Return the orders with a valid start timestamp."""
    return with_pushdown_barrier(orders, "start_ms").filter(col("start_ms").isNotNull())


def measured(orders: DataFrame) -> DataFrame:
    """Return the successful orders with valid start and end timestamps, for which `cost_ms` is an actual duration."""
    successes = with_pushdown_barrier(
        orders.filter("is_success"), "start_ms", "end_ms", "cost_ms"
    )
    return successes.filter(col("start_ms").isNotNull() & col("end_ms").isNotNull())


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the expensive `columns`, leaving the rows unchanged.

    Spark inlines a column's expression into every filter that references it, unless a generator produced the column.
    """
    return df.select(
        *(name for name in df.columns if name not in columns),
        inline(array(struct(*columns))),
    )


def deduplicate_requests(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate orders by request id, returning the id and `columns` of the first to arrive."""
    return first_per_group(orders, ["request_id"], ARRIVAL_ORDER, columns)


def hash_text(column: str) -> Column:
    """Return the 32-byte SHA-256 digest of a text column, to group or join on without shuffling the full text."""
    return unhex(sha2(column, 256))


def _may_contain(text: str) -> Column:
    """Build a cheap pre-parse filter that rejects only payloads that cannot contain `text` in any case or escaping."""
    payload = col("payload")
    case_insensitive_match = (
        lit(False) if text.isdigit() else lower(payload).contains(text.lower())
    )
    # Lowercasing a payload costs a quarter as much as parsing it, so try the case-sensitive match first.
    return payload.contains(text) | case_insensitive_match | payload.contains("\\u")


@lru_cache(maxsize=1)
def _build_parsing_steps(context: SparkContext) -> list[list[Column]]:
    """Build the projections that `parse` applies in order. Cached per context to avoid a rebuild per micro-batch."""
    payload = col("payload")
    request_id = col("request_id")
    is_notification = lower("service_name").eqNullSafe(NOTIFY_SERVICE.lower())
    interface_ok = col("interface_result").eqNullSafe(SUCCESS_CODE)
    has_minute = request_id.isNotNull() & request_id.rlike(r"\A[0-9]{12}")
    is_success = col("business_result").eqNullSafe(SUCCESS_CODE)
    return [
        # Unlike from_json, a generator is not inlined into downstream filters, so each payload is parsed once.
        [json_tuple(payload, *FIELDS.values()).alias(*FIELDS)],
        [
            (
                col("service_name").isNotNull() | json_object_keys(payload).isNotNull()
            ).alias("is_record"),
            is_notification.alias("is_notification"),
            (is_notification & interface_ok).alias("is_accepted"),
            (is_notification & interface_ok & has_minute).alias("is_order"),
            (
                col("service_name").eqNullSafe(SUBMIT_SERVICE)
                & interface_ok
                & has_minute
            ).alias("is_submit"),
            is_success.alias("is_success"),
            _parse_amount().alias("amount"),
            request_id.substr(1, 8).alias("day"),
            request_id.substr(1, 10).alias("hour"),
            request_id.substr(1, 12).alias("minute"),
            parse_epoch_ms(request_id, allow_suffix=True).alias("start_ms"),
            parse_epoch_ms(col("receive_time")).alias("end_ms"),
        ],
        [
            coalesce(when(is_success, col("amount")), lit(0).cast(AMOUNT_TYPE)).alias(
                "fee"
            ),
            coalesce(when(is_success, col("end_ms") - col("start_ms")), lit(0)).alias(
                "cost_ms"
            ),
        ],
        [(col("fee") != 0).alias("is_paid")],
    ]


def _parse_amount() -> Column:
    """Parse the amount, re-reading all but short decimals since json_tuple reads unquoted fractions as doubles."""
    text = col("amount_text")
    exact = try_variant_get(
        try_parse_json("payload"), f"$.{FIELDS['amount_text']}", "string"
    )
    is_short_decimal = text.rlike(r"\A[0-9]{1,7}(?:\.[0-9]{1,2})?\z")
    return when(is_short_decimal, text.try_cast(AMOUNT_TYPE)).when(
        text.isNotNull(), parse_amount(coalesce(exact, text))
    )
