"""Decompose failure rates into province and hour-of-day effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from airtally.functions.clock import hour_of_day
from airtally.reports.indicators import with_measures, failures, sum_measures


def fit_failure_factors(timed_orders: DataFrame, iterations: int) -> DataFrame:
    """Model `failures` as `total * province_factor * hour_factor` using iterative proportional fitting.

    Orders are scanned once, and each iteration processes at most 24 rows per province.
    """
    hour = hour_of_day(col("start_ms")).alias("hour_of_day")
    hourly_stats = (
        sum_measures(with_measures(timed_orders), "province", hour)
        .select("province", "hour_of_day", "total", failures())
        .withColumns({"province_factor": lit(1.0), "hour_factor": lit(1.0)})
    )
    province_factor = _estimate_factor("province", given="hour_factor")
    hour_factor = _estimate_factor("hour_of_day", given="province_factor")
    for _ in range(iterations):
        hourly_stats = hourly_stats.withColumn(
            "province_factor", province_factor
        ).withColumn("hour_factor", hour_factor)
    return hourly_stats.withColumn(
        "expected", col("total") * col("province_factor") * col("hour_factor")
    )


def _estimate_factor(key: str, given: str) -> Column:
    """Estimate the factor that matches expected to observed failures per `key`, holding the `given` factor fixed."""
    key_window = Window.partitionBy(key)
    exposure = F.sum(col("total") * col(given)).over(key_window)
    return coalesce(try_divide(F.sum("failures").over(key_window), exposure), lit(0.0))
