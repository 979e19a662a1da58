"""Forecast a day's order volume per province and hour."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from airtally.functions.clock import hour_of_day
from airtally.storage.scratch import materialize

_HALF_LIFE_DAYS = 28
# Approximate order count at which a province's own hourly seasonality gets the same weight as the national prior.
_SEASONALITY_PRIOR_ORDERS = 100


def hourly_forecast(
    timed_orders: DataFrame,
    target_date: date,
    history_days: int,
    spike_factor: float = 1.5,
) -> DataFrame:
    """Return forecast and actual order counts per province for all 24 hours of `target_date`.

    Only provinces with orders in the preceding `history_days` are included. The hourly mean is the province's daily
    volume times that hour's seasonal share. Both are estimated from history with spikes capped, giving more weight
    to similar and recent days. The forecast is the Poisson median for that mean, which minimizes absolute error.

    A spike is a count that significantly exceeds `spike_factor` times the mean for the same hour on other days.
    A factor of 0 disables capping.
    """
    target_day = _format_day_key(target_date)
    day_weights = {
        _format_day_key(target_date - timedelta(age_days)): _day_weight(
            target_date, age_days
        )
        for age_days in range(1, history_days + 1)
    }
    hourly_counts = materialize(
        timed_orders.filter(col("day").between(min(day_weights), target_day))
        .groupBy("province", "day", hour_of_day(col("start_ms")).alias("hour_of_day"))
        .agg(count("*").alias("orders"))
    )
    weight = create_map(
        *(lit(item) for entry in day_weights.items() for item in entry)
    )[col("day")]
    weighted_history = (
        _cap_spikes(
            hourly_counts.filter(col("day") < target_day), history_days, spike_factor
        )
        .groupBy("province", "hour_of_day")
        .agg(F.sum(weight * col("orders")).alias("weighted"))
    )
    hour_spine = (
        hourly_counts.filter(col("day") < target_day)
        .select("province")
        .distinct()
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
    )
    actuals = hourly_counts.filter(col("day") == target_day).select(
        "province", "hour_of_day", col("orders").alias("actual")
    )

    province_window = Window.partitionBy("province")
    volume = F.sum("weighted").over(province_window)
    national_share = col("nationwide") / F.sum("nationwide").over(province_window)
    hourly_share = (col("weighted") + _SEASONALITY_PRIOR_ORDERS * national_share) / (
        volume + _SEASONALITY_PRIOR_ORDERS
    )
    return (
        hour_spine.join(weighted_history, hour_spine.columns, "left")
        .join(actuals, hour_spine.columns, "left")
        .fillna(0)
        .withColumn(
            "nationwide", F.sum("weighted").over(Window.partitionBy("hour_of_day"))
        )
        .withColumn("mean", hourly_share * volume / sum(day_weights.values()))
        .select(
            "province",
            format_string(f"{target_day}%02d", "hour_of_day").alias("hour"),
            "actual",
            _poisson_median(col("mean")).alias("forecast"),
        )
    )


def _format_day_key(day: date) -> str:
    return day.isoformat().replace("-", "")


def _day_weight(target_date: date, age_days: int) -> float:
    """Weight a past day by recency, favoring the same day of the week, then the same day type (workday or weekend)."""
    is_same_day_type = ((target_date - timedelta(age_days)).weekday() < 5) == (
        target_date.weekday() < 5
    )
    similarity = 2.0 if age_days % 7 == 0 else 1.0 if is_same_day_type else 0.3
    return similarity * 0.5 ** (age_days / _HALF_LIFE_DAYS)


def _cap_spikes(
    hourly_counts: DataFrame, history_days: int, spike_factor: float
) -> DataFrame:
    """Cap each count relative to the mean for the same hour on other days, since outages cause retry spikes."""
    if history_days == 1 or not spike_factor:
        return hourly_counts
    baseline = (
        F.sum("orders").over(Window.partitionBy("province", "hour_of_day"))
        - col("orders")
    ) / (history_days - 1)
    return hourly_counts.withColumn(
        "orders", least("orders", spike_factor * baseline + 3 * sqrt(baseline + 1))
    )


def _poisson_median(mean: Column) -> Column:
    return greatest(floor(mean + 1 / 3 - try_divide(lit(0.02), mean)), lit(0)).cast(
        "double"
    )
