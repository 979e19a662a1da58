"""Jobs that reconcile requests, logs and charges, and analyze subscriber activity."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.amounts import cast_decimal_columns
from airtally.functions.clock import MINUTE_MS
from airtally.plans.inputs import (
    parse_orders,
    read_messages,
    read_orders,
    read_province_orders,
)
from airtally.records.notifications import extract_orders_and_submits
from airtally.reports import estimates, logs, requests
from airtally.sources.tables import read_table
from airtally.storage.folder import Output, open_store
from airtally.storage.scratch import materialize_with_cleanup


def log_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each log file with the topics, reporting delivered lines, duplicates and where to resume ingestion."""
    return logs.summarize_delivery_by_file(
        read_table(spark, data_dir, "topup_log_lines"), read_messages(spark, data_dir)
    )


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate notifications inflate daily order counts and amounts."""
    return cast_decimal_columns(
        requests.summarize_duplicates(parse_orders(spark, data_dir))
    )


def conflicting_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests whose notifications have conflicting outcomes or fees, for manual settlement."""
    return cast_decimal_columns(
        requests.find_conflicting_requests(read_orders(spark, data_dir))
    )


def submit_notify_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's submitted top-ups with their notifications, reporting unmatched submissions."""
    return cast_decimal_columns(
        requests.summarize_submit_outcomes(
            extract_orders_and_submits(read_messages(spark, data_dir))
        )
    )


def retry_recovery(
    spark: SparkSession, data_dir: str, within_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Measure how many failed top-ups were followed by a success for the same subscriber within `within_ms`."""
    return requests.retry_recovery(read_province_orders(spark, data_dir), within_ms)


def double_charges(
    spark: SparkSession, data_dir: str, within_ms: int = MINUTE_MS
) -> DataFrame:
    """List likely double charges: a subscriber paying the same fee under two request IDs within `within_ms`."""
    return cast_decimal_columns(
        requests.find_double_charges(read_orders(spark, data_dir), within_ms)
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a weighted random sample of orders, stratified by day and province, to audit against billing."""
    return materialize_with_cleanup(
        spark,
        lambda: estimates.stratified_sample(
            read_province_orders(spark, data_dir), size, seed
        ),
    )


def approx_distinct_subscribers(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Store a subscriber sketch per day and province, and estimate distinct subscribers from the sketches alone."""
    sketches = estimates.build_subscriber_sketches(
        read_province_orders(spark, data_dir)
    )
    return estimates.estimate_distinct_subscribers(
        open_store(spark, output).publish(estimates.SUBSCRIBER_SKETCHES, sketches)
    )


def approx_heavy_subscribers(
    spark: SparkSession, data_dir: str, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters: subscribers, such as test lines and resellers, that account for a large share of orders."""
    return estimates.find_heavy_hitters(read_orders(spark, data_dir), share, tolerance)
