"""Quarantine invalid messages with their reasons instead of failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    nullif,
    split,
    when,
)

from airtally.functions.clock import sent_day
from airtally.sources.tables import POSITION
from airtally.storage.table import Table

QUARANTINE = Table(
    "quarantine",
    "topic string, partition_no int, msg_offset bigint, reason string, still_counted boolean, payload string,"
    " sent_day string",
    key=(*POSITION, "reason"),
    partition_by="sent_day",
)
QUARANTINE_COUNTS = Table(
    "quarantine_counts",
    "reason string, still_counted boolean, messages bigint",
    key=("reason",),
)


def with_quarantine_reasons(parsed: DataFrame) -> DataFrame:
    """Add a space-separated `reasons` column to the parsed messages, which is null for valid messages.

    A non-order message has at most one reason. An order may fail several checks but is still counted.
    """
    is_success = col("is_success")
    order_errors = concat_ws(
        " ",
        when(col("business_result").isNull(), "no_business_result"),
        when(col("start_ms").isNull(), "bad_start"),
        when(is_success & col("amount").isNull(), "bad_amount"),
        when(is_success & col("end_ms").isNull(), "bad_end"),
    )
    reasons = (
        when(col("is_order"), nullif(order_errors, lit("")))
        .when(~col("is_record"), "not_record")
        .when(col("service_name").isNull(), "no_service")
        .when(
            col("interface_result").isNull() & col("is_notification"),
            "no_interface_result",
        )
        .when(col("is_accepted"), "bad_request_id")
    )
    return parsed.withColumn("reasons", reasons)


def explode_quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Explode `reasons` into one row per message and reason; `still_counted` flags orders kept in the indicators."""
    reason = explode(split("reasons", " ")).alias("reason")
    return messages.select(
        *POSITION, reason, col("is_order").alias("still_counted"), "payload", sent_day()
    )


def find_invalid_messages(parsed: DataFrame) -> DataFrame:
    """Return one row per invalid message and quarantine reason."""
    return explode_quarantine_reasons(with_quarantine_reasons(parsed))


def count_by_reason(invalid_messages: DataFrame) -> DataFrame:
    """Count invalid messages by quarantine reason."""
    return invalid_messages.groupBy("reason", "still_counted").agg(
        count("*").alias("messages")
    )
