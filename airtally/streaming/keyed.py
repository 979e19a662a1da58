"""Streaming upserts into per-request and per-session tables, which grow with traffic."""

from abc import abstractmethod
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, struct, when

from airtally.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    day_key,
    day_keys_between,
    floor_to,
)
from airtally.records import notifications
from airtally.reports.indicators import with_measures
from airtally.sources.tables import ARRIVAL_ORDER, create_literal_df
from airtally.storage.store import Change, Store
from airtally.storage.table import FALLBACK_PARTITION, Table
from airtally.streaming.job import ProvinceStreamJob, StreamJob, Subscription, cached

ORDER_STATE = Table(
    "order_state",
    "day string, request_id string, province string, business_result string, fee decimal(18,2), end_ms bigint,"
    " sent_at timestamp, topic string, partition_no int, msg_offset bigint, notifications bigint",
    key=("request_id",),
    partition_by="day",
)
SESSIONS = Table(
    "subscriber_sessions",
    "day string, subscriber_no string, first_start_ms bigint, last_start_ms bigint,"
    " total bigint, success bigint, money decimal(30,2)",
    key=("subscriber_no", "first_start_ms"),
    partition_by="day",
)

# Merging only after the partitions grow by this fraction limits average write amplification to five rewrites per row.
_MERGE_GROWTH_THRESHOLD = 0.25
_LONG_SESSION_MS = 6 * HOUR_MS


class KeyedUpsert(StreamJob):
    """Upserts each batch into the affected day partitions without reading any others.

    Once those partitions exceed `rewrite_up_to` rows, rewriting them for every batch is too expensive, so the job
    switches to merge-on-read. Batches are appended, then merged when the partitions have grown by 25% or the stream has
    caught up. Until then, the partitions are tracked in `<table>_unmerged` and `current` merges them at read time.
    """

    table: Table
    rewrite_up_to = 1_000_000
    _unmerged_days: set[str]
    _settled_rows: int
    _appended_rows: int

    @abstractmethod
    def _contributions(self, batch_df: DataFrame) -> DataFrame:
        """Map each message in the batch to an update for its key, using the table's columns."""

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Reduce to one row per key. The merge must be commutative and associative."""

    def current(self) -> DataFrame:
        """Return the current table with one row per key."""
        days = self._listed_days()
        merged_df = self.store.read(self.table).filter(~self.table.falls_in(days))
        return merged_df.union(
            self.table.conform(self._merge(self.store.read(self.table, days)))
        )

    def catch_up(self) -> Self:
        super().catch_up()._merge_appended()
        return self

    def upkeep(self) -> None:
        self.store.tidy(self.table)

    def _days_in_reach(self, df: DataFrame) -> list[str]:
        """Return the partitions whose rows may merge with those in `df`."""
        return self.table.partitions_in(df)

    def _prepare(self) -> None:
        self._unmerged_days = set(self._listed_days())
        self._settled_rows, self._appended_rows = self._rows_in(self._unmerged_days), 0

    def _process(self, batch_df: DataFrame, change: Change) -> None:
        with cached(self._merge(self._contributions(batch_df))) as updates_df:
            days = self._days_in_reach(updates_df)
            additional_days = set(days) - self._unmerged_days
            additional_row_count = self._rows_in(additional_days)
            if not self._unmerged_days and additional_row_count <= self.rewrite_up_to:
                self.store.merge(
                    self.table,
                    updates_df,
                    lambda stored, new: self._merge(stored.union(new)),
                    change,
                    days,
                )
                return
            if additional_days:
                self._list_days(self._unmerged_days | additional_days)
            self.store.append(self.table, updates_df, change)
            self._settled_rows += additional_row_count
            self._appended_rows += updates_df.count()
        if self._appended_rows >= _MERGE_GROWTH_THRESHOLD * self._settled_rows:
            self._merge_appended()

    def _merge_appended(self) -> None:
        if days := sorted(self._unmerged_days):
            self.store.settle(self.table)
            self.store.replace(
                self.table, self._merge(self.store.read(self.table, days)), days
            )
            self._list_days(set())
            self._settled_rows = self._appended_rows = 0

    def _rows_in(self, days: set[str]) -> int:
        return self.store.read(self.table, list(days)).count() if days else 0

    @property
    def _day_list(self) -> Table:
        return Table(f"{self.table.name}_unmerged", "day string")

    def _listed_days(self) -> list[str]:
        return [row.day for row in self.store.read(self._day_list).collect()]

    def _list_days(self, days: set[str]) -> None:
        self.store.replace(
            self._day_list,
            create_literal_df(
                self.spark, [(day,) for day in days], self._day_list.columns
            ),
        )
        self._unmerged_days = days


class OrderState(KeyedUpsert, ProvinceStreamJob):
    """Tracks the latest order outcome per request by end time, breaking ties by the most recently sent."""

    name = "order-state"
    table = ORDER_STATE

    def _contributions(self, batch_df: DataFrame) -> DataFrame:
        return self._orders(batch_df).withColumn("notifications", lit(1))

    def _merge(self, df: DataFrame) -> DataFrame:
        latest = F.max(
            struct("end_ms", *ARRIVAL_ORDER, "province", "business_result", "fee")
        )
        return (
            df.groupBy("request_id", "day")
            .agg(latest.alias("latest"), F.sum("notifications").alias("notifications"))
            .select("request_id", "day", "latest.*", "notifications")
        )


class SubscriberSessions(KeyedUpsert):
    """Sessionizes each subscriber's orders, ending a session after an inactivity gap of more than `gap_ms`.

    Each order starts as its own session and merges with any within the gap, so a late order may bridge two sessions.
    Sessions are partitioned by start day. The rare sessions longer than six hours go to the fallback partition, so an
    order only needs to be compared with those and with sessions that start within hours of it.
    """

    name = "subscriber-sessions"
    table = SESSIONS

    def __init__(
        self, subscription: Subscription, store: Store, gap_ms: int = 30 * MINUTE_MS
    ):
        if gap_ms <= 0:
            raise ValueError("the pause that ends a session must be above zero")
        super().__init__(subscription, store)
        self._gap_ms = gap_ms

    def sessions(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.current().drop("day")

    def _contributions(self, batch_df: DataFrame) -> DataFrame:
        orders_df = notifications.filter_valid_start_time(
            notifications.extract_orders(batch_df)
        ).filter(col("subscriber_no").isNotNull())
        return with_measures(orders_df).withColumns(
            dict.fromkeys(("first_start_ms", "last_start_ms"), col("start_ms"))
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        first_start = col("first_start_ms")
        last_start = col("last_start_ms")
        # Rows starting in the same `gap_ms` bucket share a session; pre-aggregate to bound a hot key's row count.
        buckets_df = _aggregate_sessions(
            df, "subscriber_no", floor_to(first_start, self._gap_ms)
        )
        window = Window.partitionBy("subscriber_no").orderBy(first_start)
        gap = first_start - F.max(last_start).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        numbered_df = buckets_df.withColumn(
            "session_no", count_if(gap > self._gap_ms).over(window)
        )
        sessions_df = _aggregate_sessions(
            numbered_df, "subscriber_no", "session_no"
        ).drop("session_no")
        return sessions_df.withColumn(
            "day",
            when(last_start - first_start <= _LONG_SESSION_MS, day_key(first_start)),
        )

    def _days_in_reach(self, df: DataFrame) -> list[str]:
        earliest_start = col("first_start_ms") - self._gap_ms - _LONG_SESSION_MS
        days = day_keys_between(earliest_start, col("last_start_ms") + self._gap_ms)
        partitions = self.table.partitions_in(df.select(explode(days).alias("day")))
        return sorted({*partitions, FALLBACK_PARTITION}) if partitions else []


def _aggregate_sessions(sessions_df: DataFrame, *keys: str | Column) -> DataFrame:
    return sessions_df.groupBy(*keys).agg(
        F.min("first_start_ms").alias("first_start_ms"),
        F.max("last_start_ms").alias("last_start_ms"),
        *(F.sum(name).alias(name) for name in ("total", "success", "money")),
    )
