"""Business indicators, computed as roll-ups of five additive measures.

`total` counts orders, `success` the successful ones and `paid` those with a fee; `money` sums fees and
`time_ms` processing times. Each function takes *measures*: order-level rows from `with_measures`, or aggregates at any
finer grain. Table scans and pre-aggregated micro-batches therefore share the same code, and partial aggregation
before the shuffle prevents skew from a high-volume province or minute.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from airtally.functions.clock import has_valid_time_of_day
from airtally.functions.ratios import percentage
from airtally.operators.ranking import top_per_group
from airtally.storage.table import Table

MEASURES = ("total", "success", "money", "time_ms", "paid")
# Durations are summed as decimals, since about 37,000 orders with an end time in the year 9999 would overflow a long.
MEASURE_COLUMNS = "total bigint, success bigint, money decimal(30,2), time_ms decimal(30,0), paid bigint"

DAY_TOTALS = Table(
    "day_totals",
    "day string, total bigint, success bigint, money decimal(30,2), time_ms decimal(30,0)",
    key=("day",),
    partition_by="day",
)
HOUR_PROVINCE_FAILURES = Table(
    "hour_province_failures",
    "day string, hour string, province string, failures bigint",
    key=("hour", "province"),
    partition_by="day",
)
PROVINCE_SUCCESS_RATE = Table(
    "province_success_rate",
    "province string, total bigint, success bigint, success_pct double, place int",
    key=("province",),
)
HOUR_PAID = Table(
    "hour_paid",
    "day string, hour string, paid_count bigint, money decimal(30,2)",
    key=("hour",),
    partition_by="day",
)
PROVINCE_FAILURES = Table(
    "province_failures",
    "day string, province string, failures bigint, fail_pct double, place int",
    key=("day", "province"),
    partition_by="day",
)
ROLLUP = Table(
    "indicator_rollup",
    f"grain string, period string, province string, {MEASURE_COLUMNS}",
    key=("grain", "period", "province"),
    partition_by="grain",
    own_partition="minute|hour|day|all",
)


def with_measures(orders: DataFrame) -> DataFrame:
    """Add each order's contribution to the five measures."""
    return orders.withColumns(
        {
            "total": lit(1),
            "success": col("is_success").cast("int"),
            "money": col("fee"),
            "time_ms": col("cost_ms").cast("decimal(18,0)"),
            "paid": col("is_paid").cast("int"),
        }
    )


def sum_measures(measures: DataFrame, *keys: str | Column) -> DataFrame:
    """Group by `keys` and sum the measure columns that are present."""
    return measures.groupBy(*keys).agg(*_build_sum_exprs(measures))


def failures() -> Column:
    """Return a group's failed order count as the column `failures`."""
    return (col("total") - col("success")).alias("failures")


def success_pct() -> Column:
    """Return a group's success percentage, to one decimal place, as the column `success_pct`."""
    return percentage(col("success"), col("total"), 1).alias("success_pct")


def fail_pct() -> Column:
    """Return a group's failure percentage, to two decimal places, as the column `fail_pct`."""
    return percentage(failures(), col("total"), 2).alias("fail_pct")


def day_totals(measures: DataFrame) -> DataFrame:
    """Sum orders, successes, fees and processing time per day."""
    return sum_measures(measures, "day").drop("paid")


def hour_province_failures(measures: DataFrame) -> DataFrame:
    """Count failures for each hour and province with orders, including those with zero failures."""
    return sum_measures(measures, "day", "hour", "province").select(
        "day", "hour", "province", failures()
    )


def province_success_rate(measures: DataFrame) -> DataFrame:
    """Compute each province's success rate and rank by volume. The global window sees only one row per province."""
    rank = row_number().over(Window.orderBy(desc("total"), "province"))
    return sum_measures(measures, "province").select(
        "province", "total", "success", success_pct(), rank.alias("place")
    )


def is_valid_time_of_day() -> Column:
    """Check whether an order's minute is a valid time of day. Only such orders count towards hourly payments."""
    return has_valid_time_of_day(col("minute"))


def compute_minute_payments(measures: DataFrame) -> DataFrame:
    """Sum paid orders and fees per minute. `hour` is the hourly payments key, or null for an invalid time of day."""
    hour = when(is_valid_time_of_day(), col("hour")).alias("hour")
    return sum_measures(measures, "minute", "hour").select(
        "minute", hour, "paid", "money"
    )


def hour_paid(valid_time_measures: DataFrame) -> DataFrame:
    """Sum paid orders and fees per hour."""
    return sum_measures(valid_time_measures, "day", "hour").select(
        "day", "hour", col("paid").alias("paid_count"), "money"
    )


def province_failures(measures: DataFrame) -> DataFrame:
    """Rank provinces by failure count within each day, and include their failure rates."""
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("failures"), "province")
    )
    daily_failures = sum_measures(measures, "day", "province").select(
        "day", "province", failures(), fail_pct()
    )
    return daily_failures.withColumn("place", rank)


def find_busiest_provinces(measures: DataFrame, top_n: int) -> DataFrame:
    """Return each day's `top_n` provinces by order count, with their success rate and share of the day's orders."""
    share = col("total") / F.sum("total").over(Window.partitionBy("day"))
    province_totals = sum_measures(measures, "day", "province").withColumn(
        "share", share
    )
    top_provinces = top_per_group(
        province_totals, ["day"], [desc("total"), "province"], top_n
    )
    return top_provinces.select(
        "day", "place", "province", "total", success_pct(), "share"
    )


def roll_up_all_grains(measures: DataFrame) -> DataFrame:
    """Roll up the measures by minute, hour, day and overall, each per province and nationwide (`province` null).

    The eight grouping sets are expanded from minute-level aggregates rather than from individual orders.
    """
    periods = ("minute", "hour", "day")
    minute_totals = sum_measures(measures, *periods, "province")
    groupings = [
        [*period, *area]
        for period in (*([name] for name in periods), [])
        for area in (["province"], [])
    ]
    grain = coalesce(
        *(when(col(name).isNotNull(), name) for name in periods), lit("all")
    )
    return (
        minute_totals.groupingSets(groupings, *periods, "province")
        .agg(*_build_sum_exprs(minute_totals))
        .select(
            grain.alias("grain"),
            coalesce(*periods).alias("period"),
            "province",
            *MEASURES,
        )
    )


def reconcile_totals(stored: DataFrame, measures: DataFrame, *keys: str) -> DataFrame:
    """Return stored totals minus the totals of `measures` for mismatched keys. A missing side counts as 0."""
    measure_names = [name for name in MEASURES if name in stored.columns]
    negated = sum_measures(measures, *keys).select(
        *keys, *((-col(name)).alias(name) for name in measure_names)
    )
    has_mismatch = reduce(operator.or_, (col(name) != 0 for name in measure_names))
    return sum_measures(
        stored.select(*keys, *measure_names).unionByName(negated), *keys
    ).filter(has_mismatch)


def _build_sum_exprs(measures: DataFrame) -> list[Column]:
    columns = measures.columns
    return [F.sum(name).alias(name) for name in MEASURES if name in columns]
