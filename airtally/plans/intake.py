"""Jobs that parse and validate the message feed and the province lookup table."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.amounts import cast_decimal_columns
from airtally.plans.inputs import (
    read_messages,
    read_province_names,
    read_orders,
    read_province_orders,
)
from airtally.records import faults, notifications, order_table, provinces
from airtally.reports import quality
from airtally.sources.tables import POSITION, read_table
from airtally.sources.text_files import read_numbered_lines
from airtally.storage.folder import Output, open_store

_CORE_FIELDS = (
    "service_name",
    "interface_result",
    "business_result",
    "amount",
    "request_id",
    "receive_time",
    "province_code",
)


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into the seven notification fields, which are null if the payload is not a valid record."""
    parsed = notifications.parse(read_messages(spark, data_dir))
    return cast_decimal_columns(parsed.select(*POSITION, "is_record", *_CORE_FIELDS))


def accepted_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List top-up notifications with a successful interface result, flagging those that count as orders."""
    accepted = notifications.extract_accepted_notifications(
        read_messages(spark, data_dir)
    )
    return cast_decimal_columns(accepted.select(*POSITION, "is_order", *_CORE_FIELDS))


def time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's day, hour and minute grouping keys, and its start timestamp if valid."""
    return read_orders(spark, data_dir).select(
        *POSITION, "request_id", "day", "hour", "minute", "start_ms"
    )


def duration_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the start, end and processing time of every successful top-up with valid timestamps."""
    timed_orders = notifications.measured(read_orders(spark, data_dir))
    return timed_orders.select(*POSITION, "request_id", "start_ms", "end_ms", "cost_ms")


def province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order's province code to a province name."""
    return read_province_orders(spark, data_dir).select(
        *POSITION, "request_id", "province_code", "province"
    )


def base_measures(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Publish the order table, partitioned by day, and return each order's time keys, province and measures.

    If `output` is the data directory, later reports read this table and parse only the messages it does not cover.
    """
    orders = order_table.publish(
        open_store(spark, output),
        read_messages(spark, data_dir),
        read_province_names(spark, data_dir),
    )
    return cast_decimal_columns(orders.select(*order_table.BASE_COLUMNS))


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Publish invalid messages with their quarantine reasons, along with a table of counts by reason."""
    store = open_store(spark, output)
    parsed = notifications.parse(read_messages(spark, data_dir))
    invalid_messages = store.publish(
        faults.QUARANTINE, faults.find_invalid_messages(parsed)
    )
    store.replace(faults.QUARANTINE_COUNTS, faults.count_by_reason(invalid_messages))
    return invalid_messages.drop("sent_day")


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid messages by reason without storing them."""
    return faults.count_by_reason(
        faults.find_invalid_messages(
            notifications.parse(read_messages(spark, data_dir))
        )
    )


def acceptance_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that pass each filter, by topic and arrival day."""
    return quality.compute_acceptance_funnel(
        notifications.parse(read_messages(spark, data_dir))
    )


def service_result_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize interface results by service and day, including traffic excluded from the indicators."""
    return quality.summarize_service_results(
        notifications.parse(read_messages(spark, data_dir))
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields, their value types and when they were first seen, to detect schema drift."""
    return quality.profile_fields(read_messages(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between order start and arrival, to help choose the allowed lateness."""
    return cast_decimal_columns(
        quality.summarize_arrival_delays(
            notifications.filter_valid_start_time(read_orders(spark, data_dir))
        )
    )


def province_dictionary(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    text_file: str | None = None,
) -> DataFrame:
    """Build the province lookup table with one name per code, and publish the invalid input lines.

    Pass `text_file` to read that file instead of the data directory's lines, e.g. to validate a new version.
    """
    lines = (
        read_numbered_lines(spark, text_file)
        if text_file
        else read_table(spark, data_dir, "province_lines")
    )
    open_store(spark, output).replace(
        provinces.INVALID_LINES, provinces.find_invalid_lines(lines)
    )
    return provinces.dictionary(lines)


def province_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find province codes in orders that are missing from the lookup table, and lookup codes with no orders."""
    return cast_decimal_columns(
        quality.compute_province_code_coverage(
            read_orders(spark, data_dir), read_province_names(spark, data_dir)
        )
    )
