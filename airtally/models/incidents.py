"""Detect nationwide drops in the success rate and identify their root causes."""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lit,
    median,
    struct,
    when,
)

from airtally.functions.clock import HOUR_MS, floor_to, hour_key, hour_of_day
from airtally.functions.ratios import (
    poisson_log_likelihood_ratio,
    shrink_rate,
    smoothed_rate,
)
from airtally.operators.lookup import lookup
from airtally.operators.ranking import top_per_group
from airtally.reports.indicators import (
    with_measures,
    failures,
    sum_measures,
    success_pct,
)
from airtally.storage.scratch import materialize

MISSING = "(none)"
_DIMENSIONS = ("province", "channel_code", "business_result")
# Pseudocount that keeps expected failures above zero for result codes never seen outside incidents.
_MIN_EXPECTED_FAILURES = 0.5
_MIN_DAYS_FOR_MEDIAN = 3


@dataclass(frozen=True)
class IncidentRules:
    """Thresholds for incident detection and root cause attribution.

    An incident is a run of consecutive hours with a success rate at least `min_drop` below baseline and a
    log-likelihood ratio of at least `min_surprise`. Up to `max_causes` causes are selected, stopping once they
    explain the `coverage` fraction of its excess failures.
    """

    min_drop: float = 0.03
    min_surprise: float = 8.0
    coverage: float = 0.8
    max_causes: int = 4


def find_root_causes(timed_orders: DataFrame, rules: IncidentRules) -> DataFrame:
    """Return one row per incident and root cause, with the most significant cause at `place` 1.

    A cause is a combination of province, channel and result code, where null is a wildcard and `(none)` is a
    missing value. `expected_failures` is the baseline for the cause's traffic, and `explained_share` is its share
    of the incident's excess failures. Each failure is attributed to the first matching cause.
    """
    orders = with_measures(timed_orders).fillna(MISSING, subset=list(_DIMENSIONS))
    hour = floor_to(col("start_ms"), HOUR_MS).alias("hour_ms")
    segment_counts = materialize(
        sum_measures(
            orders.select(hour, *_DIMENSIONS, "total", "success"),
            "hour_ms",
            *_DIMENSIONS,
        )
    )
    incident_hours = materialize(
        _find_incident_hours(sum_measures(segment_counts, "hour_ms"), rules)
    )
    incidents = incident_hours.groupBy("incident_ms").agg(
        F.max("hour_ms").alias("last_ms"),
        F.sum("total").alias("total"),
        F.sum("success").alias("success"),
        F.max("calm_rate").alias("calm_rate"),
        (F.sum(col("total") * col("usual_rate")) / F.sum("total")).alias("usual_rate"),
        F.sum(failures() - col("total") * col("usual_rate")).alias("excess"),
    )
    tagged_counts = segment_counts.join(
        incident_hours.select("hour_ms", "incident_ms"), "hour_ms", "left"
    )
    failure_stats = (
        _compare_to_baseline(
            materialize(sum_measures(tagged_counts, "incident_ms", *_DIMENSIONS))
        )
        .join(incidents, "incident_ms")
        .select(
            "incident_ms",
            *_DIMENSIONS,
            "observed",
            (col("expected") * col("usual_rate") / col("calm_rate")).alias("expected"),
            (col("excess") * rules.coverage).alias("to_explain"),
        )
    )
    causes = _choose_causes(materialize(failure_stats), rules)
    cause_excess = col("observed") - col("expected")
    # Outage failures displace baseline failures, so the causes may sum to more than the net excess.
    total_excess = greatest(
        "excess", F.sum(cause_excess).over(Window.partitionBy("incident_ms"))
    )
    return causes.join(incidents, "incident_ms").select(
        hour_key(col("incident_ms")).alias("first_hour"),
        hour_key(col("last_ms")).alias("last_hour"),
        "total",
        success_pct(),
        F.round(100 * (1 - col("usual_rate")), 1).alias("usual_success_pct"),
        "place",
        *_DIMENSIONS,
        col("observed").alias("failures"),
        col("expected").alias("expected_failures"),
        (cause_excess / total_excess).alias("explained_share"),
    )


def _find_incident_hours(hourly_counts: DataFrame, rules: IncidentRules) -> DataFrame:
    """Return all incident hours, each tagged with its incident's first hour as `incident_ms`.

    `calm_rate` is the failure rate outside incidents. `usual_rate` is based on the median counts for the same hour
    of day, so recurring nightly increases in failures are not flagged as incidents.
    """

    def is_anomalous(rate_col: str) -> Column:
        expected = col("total") * col(rate_col)
        meets_min_drop = failures() - expected >= col("total") * rules.min_drop
        return meets_min_drop & (
            poisson_log_likelihood_ratio(failures(), expected) >= rules.min_surprise
        )

    def with_baseline_rate(baseline_hours: DataFrame) -> DataFrame:
        return hourly_counts.withColumn(
            "calm_rate",
            baseline_hours.agg(
                smoothed_rate(F.sum(failures()), F.sum("total"))
            ).scalar(),
        )

    hour_window = Window.partitionBy(hour_of_day(col("hour_ms")))
    median_rate = shrink_rate(
        median(failures()).over(hour_window),
        median("total").over(hour_window),
        col("calm_rate"),
    )
    seasonal_rate = when(
        count("*").over(hour_window) >= _MIN_DAYS_FOR_MEDIAN, median_rate
    ).otherwise(col("calm_rate"))
    # Large incidents inflate the overall rate enough to mask small ones, so recompute the baseline without them.
    hourly_rates = with_baseline_rate(
        with_baseline_rate(hourly_counts).filter(~is_anomalous("calm_rate"))
    ).withColumn("usual_rate", seasonal_rate)
    anomalous_hours = hourly_rates.filter(is_anomalous("usual_rate"))
    time_window = Window.orderBy("hour_ms")
    is_consecutive = (
        lag("hour_ms").over(time_window).eqNullSafe(col("hour_ms") - HOUR_MS)
    )
    return anomalous_hours.withColumn(
        "incident_ms", F.max(when(~is_consecutive, col("hour_ms"))).over(time_window)
    )


def _compare_to_baseline(period_counts: DataFrame) -> DataFrame:
    """Return `observed` failures and those `expected` at baseline rates, per incident, province, channel and result."""
    route_keys = ["province", "channel_code"]
    is_baseline = col("incident_ms").isNull()
    has_failures = col("success") == 0
    baseline_traffic = (
        period_counts.filter(is_baseline)
        .groupBy(*route_keys)
        .agg(F.sum("total").alias("traffic"))
    )
    baseline_failures = lookup(
        period_counts.filter(is_baseline & has_failures),
        baseline_traffic,
        route_keys,
        "business_result",
    )
    baseline_rates = materialize(
        baseline_failures.select(
            *_DIMENSIONS, (col("total") / col("traffic")).alias("rate")
        )
    )
    expected = (
        lookup(
            sum_measures(
                period_counts.filter(~is_baseline), "incident_ms", *route_keys
            ),
            baseline_rates,
            route_keys,
            "incident_ms",
        )
        .filter(col("rate").isNotNull())
        .select(
            "incident_ms", *_DIMENSIONS, (col("total") * col("rate")).alias("expected")
        )
    )
    observed = period_counts.filter(~is_baseline & has_failures).select(
        "incident_ms", *_DIMENSIONS, col("total").alias("observed")
    )
    return observed.unionByName(expected, allowMissingColumns=True).fillna(0)


def _choose_causes(failure_stats: DataFrame, rules: IncidentRules) -> DataFrame:
    """Greedily select each incident's most significant causes, excluding matched failures after each selection."""
    matches_cause = reduce(
        Column.__and__,
        (coalesce(col(dim) == col(f"cause.{dim}"), lit(True)) for dim in _DIMENSIONS),
    )
    selected_causes = []
    for rank in range(1, rules.max_causes + 1):
        top_causes = _select_top_cause(failure_stats).withColumn("place", lit(rank))
        top_causes = materialize(
            top_causes
            if rank == 1
            else top_causes.filter(col("surprise") >= rules.min_surprise)
        )
        selected_causes.append(top_causes)
        if top_causes.isEmpty():
            break
        failure_stats = (
            failure_stats.join(
                top_causes.select("incident_ms", struct("*").alias("cause")),
                "incident_ms",
            )
            .withColumn(
                "to_explain",
                col("to_explain") - col("cause.observed") + col("cause.expected"),
            )
            .filter(~matches_cause & (col("to_explain") > 0))
            .drop("cause")
        )
    return reduce(DataFrame.unionByName, selected_causes)


def _select_top_cause(failure_stats: DataFrame) -> DataFrame:
    """Return each incident's highest-scoring dimension combination, preferring the most specific on ties."""
    grouping_sets = [
        ["incident_ms", *dims]
        for size in range(4)
        for dims in combinations(_DIMENSIONS, size)
    ]
    # Round so that combinations matching the same failures tie regardless of floating-point summation order.
    score = F.round(
        poisson_log_likelihood_ratio(
            col("observed"), col("expected") + _MIN_EXPECTED_FAILURES
        ),
        4,
    )
    candidates = (
        failure_stats.groupingSets(grouping_sets, "incident_ms", *_DIMENSIONS)
        .agg(F.sum("observed").alias("observed"), F.sum("expected").alias("expected"))
        .withColumn("surprise", score)
    )
    wildcard_count = sum(col(dim).isNull().cast("int") for dim in _DIMENSIONS)
    order_by = [desc("surprise"), desc("observed"), wildcard_count, *_DIMENSIONS]
    return top_per_group(candidates, ["incident_ms"], order_by, 1)
