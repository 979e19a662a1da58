"""Iterative model fitting for each province's processing durations.

Orders are aggregated once into a lossless histogram of millisecond durations. Each iteration joins the current
per-province parameters to the histogram and aggregates updated ones, so all provinces are fitted together and
a large province is distributed across many tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
)

from airtally.operators.lookup import is_broadcastable, lookup
from airtally.reports.durations import compute_histogram
from airtally.storage.scratch import truncate_lineage, materialize

_COMPONENTS = ("fast", "slow")
_MIN_STDDEV = 0.1
_EXACT_INTEGER_TYPE = "decimal(38,0)"
# Retain values exactly on the clipping threshold, regardless of rounding error in the square root.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-13


def fit_sigma_clipped_baseline(
    measured_orders: DataFrame, num_stddevs: float, max_iterations: int
) -> DataFrame:
    """Compute each province's mean and standard deviation, iteratively dropping outliers beyond `num_stddevs`."""
    histogram = materialize(compute_histogram(measured_orders, "province"))
    cost_ms = col("cost_ms")
    # Clipped values are never reincluded, so the retained values always form a contiguous range.
    is_inlier = cost_ms.between(col("lowest"), col("highest")) & (
        F.abs(cost_ms - col("centre") - col("offcentre"))
        <= col("stddev_ms") * num_stddevs * _ROUNDING_TOLERANCE_FACTOR
    )

    def clip_outliers(df: DataFrame) -> DataFrame:
        inliers = df.filter(is_inlier).withColumnRenamed("kept", "kept_before")
        return (
            _compute_moments(inliers, "province", "measured", "rounds", "kept_before")
            .withColumn("changed", col("kept") < col("kept_before"))
            .withColumn("rounds", col("rounds") + col("changed").cast("int"))
            .drop("kept_before")
        )

    initial_params = _compute_moments(histogram, "province").withColumns(
        {"measured": col("kept"), "rounds": lit(0)}
    )
    fitted_params = _iterate(
        histogram, initial_params, clip_outliers, max_iterations, while_any="changed"
    )
    mean = (col("centre") + col("offcentre")).alias("mean_ms")
    return fitted_params.select(
        "province", "measured", "kept", "rounds", mean, "stddev_ms"
    )


def fit_gaussian_mixture(measured_orders: DataFrame, iterations: int) -> DataFrame:
    """Fit a fast and a slow Gaussian component to each province's log durations by expectation-maximization.

    Log durations are centered on the province mean (`centre`) to keep the sums of squares numerically stable.
    """
    log_ms = col("log_ms")
    order_count = col("orders")
    histogram = materialize(
        compute_histogram(
            measured_orders.filter(col("cost_ms") > 0), "province"
        ).withColumn("log_ms", log("cost_ms"))
    )
    province_means = materialize(
        histogram.groupBy("province")
        .agg(
            (F.min(log_ms) < F.max(log_ms)).alias("varies"),
            F.sum(order_count).alias("measured"),
            (F.sum(order_count * log_ms) / F.sum(order_count)).alias("centre"),
        )
        .filter("varies")
    )

    def group_by_province(df: DataFrame) -> GroupedData:
        return df.filter(col("measured").isNotNull()).groupBy(
            "province", "measured", "centre"
        )

    x = log_ms - col("centre")
    mean = F.sum(order_count * x) / F.sum(order_count)
    stddev = sqrt(F.sum(order_count * x * x) / F.sum(order_count) - mean * mean)
    initial_params = group_by_province(
        lookup(histogram, province_means, ["province"], "cost_ms")
    ).agg(
        *_component_columns("fast", lit(0.5), mean - stddev, stddev),
        *_component_columns("slow", lit(0.5), mean + stddev, stddev),
    )
    log_fast, log_slow = (_log_density(component, x) for component in _COMPONENTS)
    soft_counts = {
        "fast_claim": order_count / (1 + exp(log_slow - log_fast)),
        "slow_claim": order_count / (1 + exp(log_fast - log_slow)),
    }
    param_updates = [
        param for component in _COMPONENTS for param in _update_component(component, x)
    ]

    fitted_params = _iterate(
        histogram,
        initial_params,
        lambda df: group_by_province(df.withColumns(soft_counts)).agg(*param_updates),
        iterations,
    )
    uncentered_means = {
        f"{component}_mean": col(f"{component}_mean") + col("centre")
        for component in _COMPONENTS
    }
    return fitted_params.withColumns(uncentered_means).select(
        "province",
        "measured",
        "slow_weight",
        "fast_mean",
        "fast_stddev",
        "slow_mean",
        "slow_stddev",
    )


def _iterate(
    histogram: DataFrame,
    initial_params: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
    max_iterations: int,
    while_any: str | None = None,
) -> DataFrame:
    """Repeatedly join the parameters to the histogram and apply `update_fn`; stop early if no row matches `while_any`."""
    params = materialize(initial_params)
    # Updates never add provinces, so a single size check covers every iteration.
    can_broadcast = is_broadcastable(params)
    for _ in range(max_iterations):
        params = truncate_lineage(
            update_fn(lookup(histogram, params, ["province"], "cost_ms", can_broadcast))
        )
        if while_any and params.filter(while_any).isEmpty():
            break
    return params


def _compute_moments(histogram: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, range, standard deviation and mean (integer `centre` plus fractional `offcentre`) per group.

    Sums use exact integers: with doubles, one duration from a clock that is years off would destroy their precision.
    """
    cost_ms = col("cost_ms").cast(_EXACT_INTEGER_TYPE)
    order_count = col("orders")
    count = col("kept")
    total = col("total")
    integer_mean = col("centre")
    remainder = total - integer_mean.cast(_EXACT_INTEGER_TYPE) * count
    centered_sum_squares = col("squares") - integer_mean * (total + remainder)
    return (
        histogram.groupBy(*keys)
        .agg(
            F.sum(order_count).alias("kept"),
            F.min("cost_ms").alias("lowest"),
            F.max("cost_ms").alias("highest"),
            F.sum(cost_ms * order_count).alias("total"),
            F.sum(cost_ms * cost_ms * order_count).alias("squares"),
        )
        .withColumn("centre", call_function("div", total, count))
        .withColumn("offcentre", remainder.cast("double") / count)
        .withColumn(
            "stddev_ms",
            sqrt(centered_sum_squares.cast("double") / count - col("offcentre") ** 2),
        )
        .drop("total", "squares")
    )


def _component_columns(
    component: str, weight: Column, mean: Column, stddev: Column
) -> list[Column]:
    return [
        weight.alias(f"{component}_weight"),
        mean.alias(f"{component}_mean"),
        stddev.alias(f"{component}_stddev"),
    ]


def _log_density(component: str, x: Column) -> Column:
    stddev = col(f"{component}_stddev")
    z = (x - col(f"{component}_mean")) / stddev
    return log(greatest(f"{component}_weight", lit(1e-300)) / stddev) - z * z / 2


def _update_component(component: str, x: Column) -> list[Column]:
    """Re-estimate a component from its soft counts (M-step), centering sums on its previous mean for precision."""
    soft_count = col(f"{component}_claim")
    previous_mean = col(f"{component}_mean")
    residual = x - previous_mean
    effective_count = F.sum(soft_count)
    mean_shift = coalesce(
        try_divide(F.sum(soft_count * residual), effective_count), lit(0.0)
    )
    variance = (
        try_divide(F.sum(soft_count * residual * residual), effective_count)
        - mean_shift * mean_shift
    )
    stddev = greatest(sqrt(greatest(variance, lit(0.0))), lit(_MIN_STDDEV))
    return _component_columns(
        component,
        effective_count / col("measured"),
        F.max(previous_mean) + mean_shift,
        stddev,
    )
