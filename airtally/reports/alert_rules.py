"""Alert rules that detect failure rate spikes and silent feeds per province.

The input, `pulse`, holds counts per `province` and `tick_ms`: `total` and `success` count orders by event time,
including late arrivals, and `arrived` counts them by arrival time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    median,
    sequence,
    struct,
    try_divide,
    when,
)

from airtally.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, day_key, floor_to
from airtally.functions.ratios import (
    poisson_log_likelihood_ratio,
    shrink_rate,
    smoothed_rate,
)

_COUNTERS = ("total", "success", "arrived")


@dataclass(frozen=True)
class AlertRules:
    """Thresholds for raising and clearing alerts. Baselines use the same hour of the previous `baseline_days` days.

    The rules are evaluated at the end of every tick of `tick_ms`, which must divide an hour evenly.

    `failure_rate` is raised when failures in the last `recent_ms` reach `raise_ratio` times the expected count and
    their log-likelihood ratio reaches `min_surprise`. It is cleared when they fall to `clear_ratio` times that count.

    `silence` is raised after `recent_ms` in which no order started or arrived, if at least `min_missed` were expected.
    The expectation is based on the other provinces' traffic or, if they are also idle, on the province's own history.
    After `max_quiet_ms` (at most a day) it is raised for any province with at least `min_missed` orders in the
    baseline period. The next order clears it.
    """

    tick_ms: int = 5 * MINUTE_MS
    recent_ms: int = 30 * MINUTE_MS
    baseline_days: int = 7
    raise_ratio: float = 2.0
    clear_ratio: float = 1.5
    min_surprise: float = 8.0
    min_missed: float = 20.0
    max_quiet_ms: int = DAY_MS


def compute_baselines(pulse: DataFrame, baseline_days: int) -> DataFrame:
    """Compute baselines per province and `hour_ms` for the `baseline_days` days following each day in `pulse`.

    Returns the failure rate (`usual_rate`), the traffic relative to all other provinces (`usual_weight`), the hourly
    order count (`usual_orders`) and the order count of the whole baseline period (`known_orders`). Baselines are hourly
    because failures are more common at night and each province has its own daily seasonality. Using the median across
    days keeps past outages from skewing the baseline; low-volume hours are shrunk towards the daily rate.
    """
    total = col("total")
    success = col("success")
    live = col("live")
    hour = floor_to(col("tick_ms"), HOUR_MS).alias("hour_ms")
    hourly = pulse.groupBy("province", hour).agg(
        *(F.sum(name).alias(name) for name in _COUNTERS)
    )
    # Orders from a replayed log arrive in one hour but started in others, and must not count as live traffic in any.
    hourly = hourly.withColumn("live", least(success, "arrived"))
    day = floor_to(col("hour_ms"), DAY_MS).alias("day_ms")
    daily = hourly.groupBy("province", day).agg(
        *(F.sum(name).alias(name) for name in ("total", "success", "live"))
    )

    def group_by_lookback(totals: DataFrame, period: str) -> GroupedData:
        target_periods = sequence(
            col(period) + DAY_MS, col(period) + baseline_days * DAY_MS, lit(DAY_MS)
        )
        return totals.withColumn(period, explode(target_periods)).groupBy(
            "province", period
        )

    daily_baselines = group_by_lookback(daily, "day_ms").agg(
        smoothed_rate(F.sum(total - success), F.sum(total)).alias("day_rate"),
        F.sum(live).alias("known_orders"),
        count_if(live > 0).alias("live_days"),
    )
    hourly_baselines = group_by_lookback(hourly, "hour_ms").agg(
        median(total - success).alias("median_failures"),
        median(total).alias("median_total"),
        (median(live) * count("*")).alias("live"),
    )
    hour_rate = shrink_rate(
        col("median_failures"), col("median_total"), towards=col("day_rate")
    )
    return (
        daily_baselines.filter(col("live_days") > 0)
        .withColumn(
            "hour_ms",
            explode(sequence("day_ms", col("day_ms") + DAY_MS - 1, lit(HOUR_MS))),
        )
        .join(hourly_baselines, ["province", "hour_ms"], "left")
        .select(
            day_key(col("day_ms")).alias("day"),
            "province",
            "hour_ms",
            coalesce(hour_rate, "day_rate").alias("usual_rate"),
            try_divide(
                live, F.sum(live).over(Window.partitionBy("hour_ms")) - live
            ).alias("usual_weight"),
            (live / col("live_days")).alias("usual_orders"),
            "known_orders",
        )
    )


def verdicts(
    pulse: DataFrame, usual: DataFrame, open_tick_ms: int, rules: AlertRules
) -> DataFrame:
    """Evaluate the rules and return the resulting `event`, if any, per province, alert and closed tick."""
    province_window = Window.partitionBy("province").orderBy("tick_ms")
    recent_window = province_window.rangeBetween(rules.tick_ms - rules.recent_ms, 0)
    idle_window = Window.partitionBy("province", "active_ms").orderBy("tick_ms")
    total = col("total")
    idle_ms = col("tick_ms") - col("active_ms")
    other_traffic = col("elsewhere")
    failed = col("failed")
    expected = col("usual_failed")
    missed = col("missed")

    failure_event = when(
        (failed >= expected * rules.raise_ratio)
        & (poisson_log_likelihood_ratio(failed, expected) >= rules.min_surprise),
        "raised",
    ).when((total > 0) & (failed <= expected * rules.clear_ratio), "cleared")
    is_missing_orders = (idle_ms >= rules.recent_ms) & (missed >= rules.min_missed)
    is_timed_out = (idle_ms >= rules.max_quiet_ms) & (
        col("known_orders") >= rules.min_missed
    )
    silence_event = when(idle_ms == 0, "cleared").when(
        is_missing_orders | is_timed_out, "raised"
    )
    alerts = array(
        _build_alert_struct("failure_rate", failure_event, failed, expected),
        _build_alert_struct("silence", silence_event, col("success"), missed),
    )
    baseline_per_tick = col("usual_orders") * rules.tick_ms / HOUR_MS
    expected_orders = coalesce(
        when(other_traffic > 0, other_traffic * col("usual_weight")), baseline_per_tick
    )
    return (
        _fill_empty_ticks(pulse, open_tick_ms, rules)
        .withColumn("hour_ms", floor_to(col("tick_ms"), HOUR_MS))
        .join(usual, ["province", "hour_ms"], "left")
        .withColumn(
            "elsewhere",
            F.sum("success").over(Window.partitionBy("tick_ms")) - col("success"),
        )
        .withColumns(
            {
                "failed": F.sum(
                    when(col("usual_rate").isNotNull(), total - col("success"))
                ).over(recent_window),
                "usual_failed": F.sum(total * col("usual_rate")).over(recent_window),
                "missed": F.sum(when(idle_ms > 0, expected_orders)).over(idle_window),
                "at_ms": col("tick_ms") + rules.tick_ms,
            }
        )
        .select(
            day_key(col("tick_ms")).alias("day"), "province", "at_ms", inline(alerts)
        )
        .filter(col("event").isNotNull())
    )


def filter_state_transitions(events: DataFrame) -> DataFrame:
    """Keep only the events that change an alert's state. The initial state is cleared."""
    previous_event = lag("event", default="cleared").over(
        Window.partitionBy("province", "alert").orderBy("at_ms")
    )
    return (
        events.withColumn("before", previous_event)
        .filter(col("event") != col("before"))
        .drop("before")
    )


def _build_alert_struct(
    alert: str, event: Column, observed: Column, expected: Column
) -> Column:
    return struct(
        lit(alert).alias("alert"),
        event.alias("event"),
        observed.alias("observed"),
        coalesce(expected, lit(0.0)).alias("expected"),
    )


def _fill_empty_ticks(
    pulse: DataFrame, open_tick_ms: int, rules: AlertRules
) -> DataFrame:
    """Fill the gap after each active tick (`active_ms`) with zero-count ticks, stopping before the open tick."""
    active_ms = col("active_ms")
    is_active = col("tick_ms") == active_ms
    next_active_ms = lead(active_ms).over(
        Window.partitionBy("province").orderBy(active_ms)
    )
    return (
        pulse.withColumnRenamed("tick_ms", "active_ms")
        .withColumn(
            "last_ms",
            least(next_active_ms - rules.tick_ms, active_ms + rules.max_quiet_ms),
        )
        .withColumn(
            "tick_ms", explode(sequence(active_ms, "last_ms", lit(rules.tick_ms)))
        )
        .filter(col("tick_ms") < open_tick_ms)
        .withColumns(
            {name: when(is_active, col(name)).otherwise(0) for name in _COUNTERS}
        )
    )
