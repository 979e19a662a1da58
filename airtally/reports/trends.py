"""Trend reports: intraday, day-over-day and week-over-week metrics, and the fee distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    date_add,
    inline,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
)

from airtally.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    date_key,
    day_key,
    floor_to,
    hour_key,
    minute_key,
    parse_day,
)
from airtally.operators.lookup import lookup
from airtally.operators.shifts import with_prior_period
from airtally.reports.indicators import (
    MEASURES,
    with_measures,
    sum_measures,
    success_pct,
)
from airtally.storage.scratch import materialize


def compute_daily_overview(orders: DataFrame) -> DataFrame:
    """Return daily measures, success rate, averages and the change in order count from the previous calendar day."""
    next_day = date_key(date_add(parse_day(col("day")), 1))
    daily_totals = with_prior_period(
        sum_measures(with_measures(orders), "day"), [], "day", next_day, MEASURES
    )
    return daily_totals.filter(col("total").isNotNull()).select(
        "day",
        *MEASURES,
        success_pct(),
        try_divide(col("time_ms").cast("double"), "success").alias("mean_cost_ms"),
        try_divide(col("money").cast("double"), "paid").alias("mean_fee"),
        (col("total") - col("prior_total")).alias("total_change"),
    )


def compute_intraday_curve(timed_orders: DataFrame) -> DataFrame:
    """Return order count, revenue and running totals since midnight for all 1,440 minutes of each day with orders."""
    day_ms = floor_to(col("start_ms"), DAY_MS).alias("day_ms")
    per_minute = sum_measures(
        with_measures(timed_orders),
        day_ms,
        floor_to(col("start_ms"), MINUTE_MS).alias("minute_ms"),
    )
    zero_rows = transform(
        sequence("day_ms", col("day_ms") + DAY_MS - 1, lit(MINUTE_MS)),
        lambda minute: struct(
            minute.alias("minute_ms"), lit(0).alias("total"), lit(0).alias("money")
        ),
    )
    zero_filled = (
        per_minute.groupBy("day_ms")
        .agg(collect_list(struct("minute_ms", "total", "money")).alias("busy"))
        .select("day_ms", inline(concat("busy", zero_rows)))
    )
    running_window = (
        Window.partitionBy("day_ms")
        .orderBy("minute_ms")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sum_measures(zero_filled, "day_ms", "minute_ms").select(
        minute_key(col("minute_ms")).alias("minute"),
        "total",
        "money",
        F.sum("total").over(running_window).alias("running_total"),
        F.sum("money").over(running_window).alias("running_money"),
    )


def compare_week_over_week(timed_orders: DataFrame) -> DataFrame:
    """Compare each province's hourly totals with the same hour a week earlier, for days with orders in any province."""
    hourly = sum_measures(
        with_measures(timed_orders),
        "province",
        floor_to(col("start_ms"), HOUR_MS).alias("hour_ms"),
    )
    comparison = with_prior_period(
        hourly, ["province"], "hour_ms", col("hour_ms") + 7 * DAY_MS, ["total", "money"]
    )
    return (
        comparison.withColumn(
            "busy_hours",
            count("total").over(Window.partitionBy(day_key(col("hour_ms")))),
        )
        .filter(col("busy_hours") > 0)
        .fillna(0)
        .select(
            "province",
            hour_key(col("hour_ms")).alias("hour"),
            "total",
            "money",
            "prior_total",
            "prior_money",
            try_divide("total", "prior_total").alias("total_ratio"),
        )
    )


def compute_fee_distribution(orders: DataFrame) -> DataFrame:
    """Aggregate paid orders by province and fee, with each fee's provincial and national share."""
    fee_counts = materialize(
        orders.filter("is_paid")
        .groupBy("province", "fee")
        .agg(count("*").alias("paid"), F.sum("fee").alias("money"))
    )
    per_province = materialize(
        fee_counts.groupBy("province").agg(F.sum("paid").alias("province_paid"))
    )
    total_paid = fee_counts.agg(F.sum("paid")).scalar()
    # A window by fee holds at most one row per province. Fees per province are unbounded, so those totals use a join.
    per_fee = fee_counts.withColumn(
        "fee_paid", F.sum("paid").over(Window.partitionBy("fee"))
    )
    return lookup(per_fee, per_province, ["province"], spread_by="fee").select(
        "province",
        (col("fee") * 100).cast("bigint").alias("fee_cents"),
        "paid",
        "money",
        (col("paid") / col("province_paid")).alias("share"),
        (col("fee_paid") / total_paid).alias("national_share"),
    )
