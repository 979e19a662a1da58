"""Outage reports on top-up failures and traffic gaps. All functions expect orders with a `province` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from airtally.functions.clock import floor_to
from airtally.functions.ratios import binomial_z_score, smoothed_rate
from airtally.operators.lookup import lookup
from airtally.operators.ordered import OrderedGroups
from airtally.operators.ranges import with_count_in_range
from airtally.operators.ranking import top_per_group
from airtally.reports.indicators import with_measures, fail_pct, failures, sum_measures
from airtally.sources.tables import ARRIVAL_ORDER
from airtally.storage.scratch import materialize


def find_hourly_top_failures(orders: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` provinces by failure count per hour, each with its most frequent failure result code."""
    result_code = col("business_result")
    frequency_order = when(
        result_code.isNotNull() & (col("success") == 0),
        struct(-col("total"), result_code),
    )
    province_failures = (
        sum_measures(with_measures(orders), "hour", "province", result_code)
        .groupBy("hour", "province")
        .agg(
            F.sum("total").alias("total"),
            F.sum("success").alias("success"),
            min_by(result_code, frequency_order).alias("top_result"),
        )
        .select("hour", "province", failures(), fail_pct(), "top_result")
        .filter(col("failures") > 0)
    )
    top_provinces = top_per_group(
        province_failures, ["hour"], [desc("failures"), "province"], top_n
    )
    return top_provinces.select(
        "hour", "place", "province", "failures", "fail_pct", "top_result"
    )


def summarize_failures_by_code(orders: DataFrame) -> DataFrame:
    """Aggregate failures and lost revenue by province and result code. Codes with equal failure counts share a rank."""
    failures_by_code = materialize(
        orders.filter(~col("is_success"))
        .groupBy("province", "business_result")
        .agg(
            count("*").alias("failures"),
            coalesce(F.sum("amount"), lit(0)).alias("lost_money"),
        )
    )
    # Rank distinct counts: a faulty gateway can emit any number of codes, but n failures yield at most ~sqrt(2n) counts.
    province_window = Window.partitionBy("province")
    tie_count = col("count")
    ranks = materialize(
        failures_by_code.groupBy("province", "failures")
        .count()
        .select(
            "province",
            "failures",
            (
                col("failures")
                / F.sum(col("failures") * tie_count).over(province_window)
            ).alias("share"),
            (
                F.sum(tie_count).over(province_window.orderBy(desc("failures")))
                - tie_count
                + 1
            )
            .cast("int")
            .alias("place"),
        )
    )
    ranked_codes = lookup(
        failures_by_code, ranks, ["province", "failures"], spread_by="business_result"
    )
    return ranked_codes.select(*failures_by_code.columns, "share", "place")


def find_failure_spikes(orders: DataFrame, min_orders: int, min_z: float) -> DataFrame:
    """Find hours where a province's failure z-score is at least `min_z`, using its other hours as the baseline."""
    total, failed = col("total"), col("failures")
    hourly = sum_measures(with_measures(orders), "province", "hour").select(
        "province", "hour", total, failures()
    )
    province_window = Window.partitionBy("province")
    baseline = smoothed_rate(
        F.sum(failed).over(province_window) - failed,
        F.sum(total).over(province_window) - total,
    )
    return (
        hourly.withColumn("baseline", baseline)
        .withColumn("z_score", binomial_z_score(failed, total, col("baseline")))
        .filter((total >= min_orders) & (col("z_score") >= min_z))
    )


def find_failure_streaks(timed_orders: DataFrame, min_length: int) -> DataFrame:
    """Find streaks of at least `min_length` consecutive failures per province, with the next success's start time.

    Uses gaps-and-islands grouping: failures with the same running success count form a streak, which the next success
    ends. Successes that follow another success make up most orders and are filtered out before the aggregation.
    """
    order_by = ["start_ms", *ARRIVAL_ORDER]
    start = col("start_ms")
    is_success = col("is_success")
    outcomes = materialize(timed_orders.select("province", *order_by, is_success))
    streaks = (
        OrderedGroups.by_range(outcomes, ["province"], order_by)
        .looking_back("follows_success", is_success)
        .with_running_total("successes", is_success.cast("int"))
        .filter(~(is_success & col("follows_success").eqNullSafe(True)))
        .groupBy("province", (col("successes") - is_success.cast("int")).alias("run"))
        .agg(
            count_if(~is_success).alias("failures"),
            F.min(start).alias("first_start_ms"),
            F.max(when(~is_success, start)).alias("last_start_ms"),
            F.max(when(is_success, start)).alias("recovered_ms"),
        )
        .filter(col("failures") >= min_length)
    )
    return (
        OrderedGroups.by_position(streaks, ["province"], "run")
        .with_running_total("streak_no", lit(1))
        .select(
            "province",
            "streak_no",
            "failures",
            "first_start_ms",
            "last_start_ms",
            "recovered_ms",
        )
    )


def find_inactivity_gaps(timed_orders: DataFrame, min_gap_ms: int) -> DataFrame:
    """Find gaps of at least `min_gap_ms` between a province's orders, and count other provinces' orders in each gap.

    Such a gap cannot fit inside a time bucket of `min_gap_ms`, so only each bucket's min and max start time are needed.
    """
    start_times = materialize(timed_orders.select("province", "start_ms"))
    gaps = (
        start_times.groupBy(
            "province", floor_to(col("start_ms"), min_gap_ms).alias("slot")
        )
        .agg(F.min("start_ms").alias("first_ms"), F.max("start_ms").alias("last_ms"))
        .select(
            "province",
            lag("last_ms")
            .over(Window.partitionBy("province").orderBy("slot"))
            .alias("from_ms"),
            col("first_ms").alias("until_ms"),
        )
        .withColumn("silence_ms", col("until_ms") - col("from_ms"))
        .filter(col("silence_ms") >= min_gap_ms)
    )
    return with_count_in_range(
        gaps,
        start_times,
        [],
        "start_ms",
        col("from_ms") + 1,
        col("until_ms"),
        "orders_elsewhere",
    )
