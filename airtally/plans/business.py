"""Jobs that compute business indicators and trends."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.amounts import cast_decimal_columns
from airtally.plans.inputs import read_messages, read_orders, read_province_orders
from airtally.records import legacy
from airtally.records.notifications import filter_valid_start_time
from airtally.reports import indicators, settlement, trends
from airtally.reports.indicators import with_measures, sum_measures
from airtally.storage.folder import Output, open_store


def day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, success count, amount and processing time by day."""
    return cast_decimal_columns(
        indicators.day_totals(with_measures(read_orders(spark, data_dir)))
    )


def export_day_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily totals as hash fields for legacy dashboards that read from a key-value store."""
    return legacy.as_day_hashes(
        indicators.day_totals(with_measures(read_orders(spark, data_dir)))
    )


def day_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the five measures by day and hour."""
    return cast_decimal_columns(
        sum_measures(with_measures(read_orders(spark, data_dir)), "day", "hour")
    )


def minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the five measures by order start minute."""
    return cast_decimal_columns(
        sum_measures(with_measures(read_orders(spark, data_dir)), "minute")
    )


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map per-minute payments to their hour bucket, which is null if the minute is not a valid time of day."""
    return cast_decimal_columns(
        indicators.compute_minute_payments(with_measures(read_orders(spark, data_dir)))
    )


def province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the five measures by province."""
    return cast_decimal_columns(
        sum_measures(with_measures(read_province_orders(spark, data_dir)), "province")
    )


def hour_province_failures(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Publish failed top-up counts by hour and province."""
    failures = indicators.hour_province_failures(
        with_measures(read_province_orders(spark, data_dir))
    )
    return (
        open_store(spark, output)
        .publish(indicators.HOUR_PROVINCE_FAILURES, failures)
        .drop("day")
    )


def province_success_rate(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Publish each province's success rate and rank by order volume."""
    success_rates = indicators.province_success_rate(
        with_measures(read_province_orders(spark, data_dir))
    )
    return (
        open_store(spark, output)
        .publish(indicators.PROVINCE_SUCCESS_RATE, success_rates)
        .drop("success")
    )


def hour_paid(spark: SparkSession, data_dir: str, output: Output = None) -> DataFrame:
    """Publish paid order counts and amounts by hour."""
    payments = indicators.hour_paid(
        with_measures(
            read_orders(spark, data_dir).filter(indicators.is_valid_time_of_day())
        )
    )
    return cast_decimal_columns(
        open_store(spark, output).publish(indicators.HOUR_PAID, payments).drop("day")
    )


def province_failures(
    spark: SparkSession, data_dir: str, output: Output = None, day: str = "20170412"
) -> DataFrame:
    """Publish one day's province ranking by failure count, overwriting only that day's partition."""
    ranking = indicators.province_failures(
        with_measures(read_province_orders(spark, data_dir, day))
    )
    store = open_store(spark, output)
    store.replace_one(indicators.PROVINCE_FAILURES, ranking, day)
    return store.read_one(indicators.PROVINCE_FAILURES, day)


def indicator_rollup(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Publish the five measures at every time grain, per province and nationwide, partitioned by grain."""
    rollup = indicators.roll_up_all_grains(
        with_measures(read_province_orders(spark, data_dir))
    )
    return cast_decimal_columns(
        open_store(spark, output).publish(indicators.ROLLUP, rollup)
    )


def daily_settlement(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Post each request's amount to the journal once, post corrections for revised outcomes, and return balances."""
    store = open_store(spark, output)
    settlement.settle(store, read_messages(spark, data_dir))
    return cast_decimal_columns(
        settlement.compute_balances(store.read(settlement.JOURNAL))
    )


def province_top_n(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Rank each day's top provinces by order volume, with their success rates and shares of the daily total."""
    return indicators.find_busiest_provinces(
        with_measures(read_province_orders(spark, data_dir)), count
    )


def day_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order volume, amount, success rate, averages and day-over-day change."""
    return cast_decimal_columns(
        trends.compute_daily_overview(read_orders(spark, data_dir))
    )


def intraday_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and amounts for every minute of each day, with running totals since midnight."""
    return cast_decimal_columns(
        trends.compute_intraday_curve(
            filter_valid_start_time(read_orders(spark, data_dir))
        )
    )


def hour_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's hourly order count and amount with the same hour a week earlier."""
    return cast_decimal_columns(
        trends.compare_week_over_week(
            filter_valid_start_time(read_province_orders(spark, data_dir))
        )
    )


def fee_denominations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's distribution of top-up amounts with the nationwide distribution."""
    return cast_decimal_columns(
        trends.compute_fee_distribution(read_province_orders(spark, data_dir))
    )
