"""Streaming alerts for failure-rate spikes and feed outages by province."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, least, lit, posexplode

from airtally.functions.clock import day_key, floor_to, sent_ms
from airtally.operators.ranking import top_per_group
from airtally.reports.alert_rules import (
    AlertRules,
    compute_baselines,
    filter_state_transitions,
    verdicts,
)
from airtally.session import run_concurrently
from airtally.sources.tables import PARTITION, POSITION, create_literal_df
from airtally.storage.scratch import materialize, scratch_scope
from airtally.storage.store import Change, Store
from airtally.storage.table import FALLBACK_PARTITION, Table
from airtally.streaming.job import ProvinceStreamJob, Subscription, cached

PROVINCE_TICK_COUNTS = Table(
    "province_pulse",
    "day string, tick_ms bigint, province string, total bigint, success bigint, arrived bigint",
    key=("tick_ms", "province"),
    partition_by="day",
)
BASELINES = Table(
    "alert_baselines",
    "day string, province string, hour_ms bigint, usual_rate double, usual_weight double, usual_orders double,"
    " known_orders bigint",
    key=("province", "hour_ms"),
    partition_by="day",
)
ALERT_EVENTS = Table(
    "alert_events",
    "day string, province string, alert string, at_ms bigint, event string, observed bigint, expected double",
    key=("province", "alert", "at_ms"),
    partition_by="day",
)
LATEST_MESSAGES = Table(
    "alert_clock",
    "topic string, partition_no int, msg_offset bigint, tick_ms bigint, batch_no bigint",
    key=POSITION,
)
# The earliest tick per day that changed since the last rule evaluation, plus the tick open at that time (`was_open`).
PENDING_TICKS = Table(
    "alert_backlog",
    "day string, was_open boolean, tick_ms bigint",
    key=("day", "was_open"),
)

_CLOCK_SAMPLES_PER_PARTITION = 9
_MAX_IDLE_BATCHES = 100


class LiveAlerts(ProvinceStreamJob):
    """Maintains a table of `raised` and `cleared` events, evaluated at the end of each event-time window (tick).

    Each order is counted in the tick of its start time, and as an arrival in the tick of its send time. When a tick
    closes, the rules are re-evaluated for the changed days and the days that depend on them, so a late order can add
    or retract an earlier event. Days outside this century are counted but not evaluated.

    The current event time is the median send time of the latest messages, of any type, across all active partitions.
    Heartbeats advance it when no orders arrive, and clock skew in a minority of senders cannot shift it.
    """

    name = "live-alerts"

    def __init__(
        self,
        subscription: Subscription,
        store: Store,
        province_names: DataFrame,
        rules: AlertRules | None = None,
    ):
        super().__init__(subscription, store, province_names)
        self._rules = rules or AlertRules()

    def events(self) -> DataFrame:
        """Return all alert events. `observed` and `expected` count failures, or successful orders for feed outages."""
        return self.store.read(ALERT_EVENTS).drop("day")

    def catch_up(self) -> Self:
        super().catch_up()._judge(wait_for_tick=False)
        return self

    def _process(self, batch_df: DataFrame, change: Change) -> None:
        clock_cols = {
            "tick_ms": floor_to(sent_ms(), self._rules.tick_ms),
            "batch_no": lit(change.number),
        }
        merge_latest = partial(_merge_latest_messages, change.number)
        with cached(self._pulse(batch_df)) as counts_df:
            days = PROVINCE_TICK_COUNTS.partitions_in(counts_df)
            changed_df = counts_df.filter(
                ~PROVINCE_TICK_COUNTS.falls_in([FALLBACK_PARTITION])
            ).withColumn("was_open", lit(False))
            writes = [
                partial(
                    self.store.increment, PROVINCE_TICK_COUNTS, counts_df, change, days
                ),
                partial(
                    self.store.merge,
                    PENDING_TICKS,
                    changed_df,
                    _merge_earliest_ticks,
                    change,
                ),
                partial(
                    self.store.merge,
                    LATEST_MESSAGES,
                    batch_df.withColumns(clock_cols),
                    merge_latest,
                    change,
                ),
            ]
            run_concurrently(self.spark, writes)
        self._judge(wait_for_tick=True)

    def _pulse(self, batch_df: DataFrame) -> DataFrame:
        # Fall back to the send time if the start time is invalid or later than the send time.
        event_times = array(least("start_ms", sent_ms()), sent_ms())
        is_start = col("as_arrival") == 0
        return (
            self._orders(batch_df)
            .select(
                "province",
                "is_success",
                posexplode(event_times).alias("as_arrival", "at_ms"),
            )
            .groupBy(
                "province", floor_to(col("at_ms"), self._rules.tick_ms).alias("tick_ms")
            )
            .agg(
                count_if(is_start).alias("total"),
                count_if(is_start & col("is_success")).alias("success"),
                count_if(~is_start).alias("arrived"),
            )
            .withColumn("day", day_key(col("tick_ms")))
        )

    def _judge(self, wait_for_tick: bool) -> None:
        """Evaluate the rules if the open tick has changed, or if late orders arrived and `wait_for_tick` is false."""
        clock_samples = sorted(
            self.store.read(LATEST_MESSAGES)
            .select("tick_ms", day_key(col("tick_ms")))
            .collect()
        )
        if not clock_samples:
            return
        open_tick, today = clock_samples[len(clock_samples) // 2]
        pending_ticks = self.store.read(PENDING_TICKS).collect()
        tick_changed = not any(
            row.was_open and row.tick_ms == open_tick for row in pending_ticks
        )
        has_late_orders = any(row.tick_ms < open_tick for row in pending_ticks)
        if PROVINCE_TICK_COUNTS.partitions_of([today]) == [FALLBACK_PARTITION] or not (
            tick_changed or (has_late_orders and not wait_for_tick)
        ):
            return
        changed_days = {today, *(row.day for row in pending_ticks)}
        unevaluated_days = changed_days - {
            row.day for row in pending_ticks if row.was_open
        }
        dependent_days = _shifted(changed_days, range(1, self._rules.baseline_days + 1))
        with scratch_scope(self.spark):
            self._renew_baselines(
                {day for day in dependent_days | unevaluated_days if day <= today}
            )
            self._revise_events(
                {
                    day
                    for day in _shifted(changed_days | dependent_days, (0, 1))
                    if day <= today
                },
                open_tick,
            )
        future_ticks = [
            tuple(row) for row in pending_ticks if row.day > today and not row.was_open
        ]
        self.store.replace(
            PENDING_TICKS,
            create_literal_df(
                self.spark,
                [(today, True, open_tick), *future_ticks],
                PENDING_TICKS.columns,
            ),
        )

    def _renew_baselines(self, days: set[str]) -> None:
        if days:
            history_df = self.store.read(
                PROVINCE_TICK_COUNTS,
                list(_shifted(days, range(-self._rules.baseline_days, 0))),
            )
            baselines_df = materialize(
                compute_baselines(history_df, self._rules.baseline_days).filter(
                    BASELINES.falls_in(days)
                )
            )
            self.store.replace(
                BASELINES, baselines_df, BASELINES.partitions_in(baselines_df)
            )

    def _revise_events(self, days: set[str], open_tick: int) -> None:
        input_days = list(_shifted(days, (-1, 0)))
        evaluated_df = verdicts(
            self.store.read(PROVINCE_TICK_COUNTS, input_days),
            self.store.read(BASELINES, input_days),
            open_tick,
            self._rules,
        )
        is_revised = ALERT_EVENTS.falls_in(days)
        retained_df = self.store.read(ALERT_EVENTS).filter(
            ~is_revised & (col("at_ms") <= open_tick)
        )
        self.store.synchronize(
            ALERT_EVENTS,
            materialize(
                filter_state_transitions(
                    retained_df.unionByName(evaluated_df.filter(is_revised))
                )
            ),
        )


def _merge_latest_messages(
    batch_no: int, stored: DataFrame, new: DataFrame
) -> DataFrame:
    """Return the latest messages per partition, dropping long-idle partitions so they cannot stall event time."""
    recent_df = stored.filter(
        col("batch_no") > batch_no - _MAX_IDLE_BATCHES
    ).unionByName(new)
    return top_per_group(
        recent_df, PARTITION, [desc("msg_offset")], _CLOCK_SAMPLES_PER_PARTITION
    )


def _merge_earliest_ticks(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy(*PENDING_TICKS.key)
        .agg(F.min("tick_ms").alias("tick_ms"))
    )


def _shifted(days: Iterable[str], day_offsets: Sequence[int]) -> set[str]:
    return {
        f"{date.fromisoformat(day) + timedelta(offset):%Y%m%d}"
        for day in days
        for offset in day_offsets
    }
