"""Jobs that report on service quality: failures, outages and processing times."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.amounts import cast_decimal_columns
from airtally.functions.clock import HOUR_MS
from airtally.plans.inputs import read_province_orders
from airtally.records.notifications import measured, filter_valid_start_time
from airtally.reports import durations, estimates, outages
from airtally.storage.scratch import materialize_with_cleanup

_PERCENTS = (50, 95, 99)


def hourly_failure_leaders(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each hour's top provinces by failure count, with their failure rates and most frequent result codes."""
    return outages.find_hourly_top_failures(
        read_province_orders(spark, data_dir), count
    )


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures and uncollected amounts by province and result code."""
    return cast_decimal_columns(
        outages.summarize_failures_by_code(read_province_orders(spark, data_dir))
    )


def failure_spikes(
    spark: SparkSession, data_dir: str, min_orders: int = 10, min_z: float = 4.0
) -> DataFrame:
    """Flag hours in which a province's failure rate is significantly above its baseline."""
    return outages.find_failure_spikes(
        read_province_orders(spark, data_dir), min_orders, min_z
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, min_length: int = 5
) -> DataFrame:
    """Detect outages as consecutive failures in a province, and report when service recovered."""
    return materialize_with_cleanup(
        spark,
        lambda: outages.find_failure_streaks(
            filter_valid_start_time(read_province_orders(spark, data_dir)), min_length
        ),
    )


def silent_periods(
    spark: SparkSession, data_dir: str, min_ms: int = HOUR_MS
) -> DataFrame:
    """Find periods in which a province had no orders, with the other provinces' order volume over the same period."""
    return materialize_with_cleanup(
        spark,
        lambda: outages.find_inactivity_gaps(
            filter_valid_start_time(read_province_orders(spark, data_dir)), min_ms
        ),
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact processing time percentiles by day and province."""
    return durations.compute_exact_percentiles(
        measured(read_province_orders(spark, data_dir)), _PERCENTS
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate processing time percentiles per province and nationwide, by day and overall."""
    return estimates.estimate_duration_quantiles(
        measured(read_province_orders(spark, data_dir)), _PERCENTS
    )


def slowest_orders(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List the slowest successful top-ups for each day and province."""
    return cast_decimal_columns(
        durations.find_slowest_requests(
            measured(read_province_orders(spark, data_dir)), count
        )
    )


def orders_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent top-ups by province and hour."""
    return durations.compute_peak_concurrency(read_province_orders(spark, data_dir))
