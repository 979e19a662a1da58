"""Monitoring job that incrementally updates the indicator tables from the topics."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from airtally.records import faults, legacy, notifications, offsets, provinces
from airtally.reports import indicators
from airtally.reports.indicators import MEASURES, with_measures
from airtally.reports.partitions import batch_range
from airtally.session import run_concurrently
from airtally.sources.tables import PARTITION
from airtally.storage.scratch import materialize
from airtally.storage.store import SEED, Change, Store
from airtally.storage.table import Table
from airtally.streaming.consumer import DEFAULT_GROUP, GroupConsumer
from airtally.streaming.job import Subscription, cached

BATCH_LOG = Table(
    "batch_log",
    "batch_range string, batch_no bigint, topic string, partition_no int, messages bigint, total bigint,"
    " first_offset bigint, until_offset bigint",
    key=("batch_no", *PARTITION),
    partition_by="batch_range",
    own_partition="[0-9]+",
)


def take_over(store: Store, offset_hashes: DataFrame, day_hashes: DataFrame) -> None:
    """Seed a new store with a legacy deployment's offsets and daily counters. A store already in use is unchanged."""
    run_concurrently(
        day_hashes.sparkSession,
        [
            partial(store.seed, offsets.OFFSETS, offset_hashes),
            partial(store.seed, indicators.DAY_TOTALS, legacy.day_counters(day_hashes)),
        ],
    )


def filter_counted_messages(
    store: Store, group: str, messages_df: DataFrame
) -> DataFrame:
    """Return the messages included in the daily totals: those `group` has committed, or all if no offsets exist."""
    committed_batches = store.settle(offsets.OFFSETS)
    for writer, batch_no in store.settle(indicators.DAY_TOTALS).items():
        if writer != SEED.writer and batch_no > committed_batches.get(writer, -1):
            raise RuntimeError(
                f"batch {batch_no} is counted but not committed; let the consumer finish it first"
            )
    offsets_df = store.read(offsets.OFFSETS)
    if offsets_df.isEmpty():
        return messages_df
    group_offsets_df = offsets.get_committed_offsets(offsets_df, group)
    if group_offsets_df.isEmpty():
        raise ValueError(
            f"the output holds no offsets of {group}; name the group that feeds it"
        )
    return offsets.filter_consumed(messages_df, group_offsets_df)


class DayCounter(GroupConsumer):
    """A consumer group that maintains the daily totals.

    Each batch is read and parsed once. Offsets are committed only after invalid messages are quarantined and orders
    are written to the tables. `before_commit` is called with the batch number between the writes and the commit.
    """

    appends_to = (faults.QUARANTINE,)

    def __init__(
        self,
        subscription: Subscription,
        store: Store,
        group: str = DEFAULT_GROUP,
        before_commit: Callable[[int], None] | None = None,
    ):
        super().__init__(subscription, store, group)
        self._before_commit = before_commit

    def day_totals(self) -> DataFrame:
        """Return the order count, success count, amount and processing time per day."""
        return self.store.read(indicators.DAY_TOTALS)

    def _summary(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch to the finest grain that any output table needs."""
        return _summarize_batch(batch_df, day=col("day"))

    def _updates(
        self, summary_df: DataFrame, change: Change, days: Sequence[str]
    ) -> list[Callable[[], None]]:
        """Return the independent writes that update the output tables."""
        quarantine_df = faults.explode_quarantine_reasons(
            summary_df.select(*PARTITION, "is_order", "fault.*")
        )
        return [
            partial(self.store.append, faults.QUARANTINE, quarantine_df, change),
            partial(
                self.store.increment,
                indicators.DAY_TOTALS,
                summary_df.filter("is_order"),
                change,
                days,
            ),
        ]

    def _process(self, batch_df: DataFrame, change: Change) -> None:
        with cached(self._summary(batch_df)) as summary_df:
            days = indicators.DAY_TOTALS.partitions_in(summary_df.filter("is_order"))
            run_concurrently(self.spark, self._updates(summary_df, change, days))
            if self._before_commit:
                self._before_commit(change.number)
            offsets.commit(self.store, self.group, summary_df, change)


class Monitor(DayCounter):
    """A consumer group that maintains all four indicator tables, using a startup snapshot of `province_names`.

    The tables hold daily totals, failures per hour and province, success rates per province, and paid orders per hour.
    A batch rewrites only the day partitions it has orders for.
    """

    def __init__(
        self,
        subscription: Subscription,
        store: Store,
        province_names: DataFrame,
        group: str = DEFAULT_GROUP,
        before_commit: Callable[[int], None] | None = None,
    ):
        super().__init__(subscription, store, group, before_commit)
        self._names = materialize(province_names)

    def _summary(self, batch_df: DataFrame) -> DataFrame:
        hourly_df = _summarize_batch(
            batch_df,
            hour=col("hour"),
            on_clock=indicators.is_valid_time_of_day(),
            province_code=col("province_code"),
        )
        return provinces.with_province(hourly_df, self._names).withColumn(
            "day", col("hour").substr(1, 8)
        )

    def _updates(
        self, summary_df: DataFrame, change: Change, days: Sequence[str]
    ) -> list[Callable[[], None]]:
        totals_df = summary_df.filter("is_order")
        increment = partial(self.store.increment, change=change, partitions=days)
        return [
            *super()._updates(summary_df, change, days),
            lambda: increment(
                indicators.HOUR_PROVINCE_FAILURES,
                indicators.hour_province_failures(totals_df),
            ),
            lambda: increment(
                indicators.HOUR_PAID, indicators.hour_paid(totals_df.filter("on_clock"))
            ),
            lambda: self.store.merge(
                indicators.PROVINCE_SUCCESS_RATE,
                totals_df,
                _merge_success_rates,
                change,
            ),
        ]


class LoggingMonitor(Monitor):
    """A monitor that also records each batch's per-partition counts and offset ranges in `BATCH_LOG`."""

    appends_to = (*Monitor.appends_to, BATCH_LOG)

    def _updates(
        self, summary_df: DataFrame, change: Change, days: Sequence[str]
    ) -> list[Callable[[], None]]:
        batch_stats_df = summary_df.groupBy(*PARTITION).agg(
            lit(change.number).alias("batch_no"),
            F.sum("total").alias("messages"),
            F.sum(col("total") * col("is_order").cast("int")).alias("total"),
            F.min("first_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("until_offset"),
        )
        write_batch_log = partial(
            self.store.append,
            BATCH_LOG,
            batch_stats_df.select("*", batch_range()),
            change,
        )
        return [*super()._updates(summary_df, change, days), write_batch_log]


def _summarize_batch(batch_df: DataFrame, **grain: Column) -> DataFrame:
    """Compute a single batch aggregate that feeds all outputs.

    Orders are aggregated by partition and `grain`, and other messages by partition only. Each row includes its minimum
    and maximum offset. Only invalid messages remain as individual rows, with their payload in the `fault` struct.
    """
    is_order = col("is_order")
    group_keys = [when(is_order, key).alias(name) for name, key in grain.items()]
    fault = when(
        col("reasons").isNotNull(),
        struct("msg_offset", "sent_at", "payload", "reasons"),
    )
    offset_bounds = F.min("msg_offset").alias("first_offset"), F.max(
        "msg_offset"
    ).alias("msg_offset")
    return (
        with_measures(faults.with_quarantine_reasons(notifications.parse(batch_df)))
        .groupBy(*PARTITION, is_order, *group_keys, fault.alias("fault"))
        .agg(*offset_bounds, *(F.sum(name).alias(name) for name in MEASURES))
    )


def _merge_success_rates(stored: DataFrame, new: DataFrame) -> DataFrame:
    return indicators.province_success_rate(stored.unionByName(new))
