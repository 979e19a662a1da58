"""Base classes for streaming jobs: subscriptions, triggers and batch identifiers."""

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally.records import notifications, provinces
from airtally.session import default_settings
from airtally.sources.brokers import BATCH_SECONDS, INTAKE_LIMIT, Broker
from airtally.storage.paths import HadoopPath
from airtally.storage.scratch import scratch_scope
from airtally.storage.store import Change, Store
from airtally.storage.table import Table
from airtally.streaming.throttle import Throttle

_log = logging.getLogger(__name__)

# State never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = Lock()


@dataclass(frozen=True)
class Subscription:
    """The topics a job reads (None for all) and its rate limit.

    `intake_limit` is in messages per second per partition; set it to None to process a backlog without a limit. If
    `paced` is false, batches are still capped in size but run back to back without waiting for the batch interval.
    """

    broker: Broker
    topics: Sequence[str] | None = None
    batch_seconds: int = BATCH_SECONDS
    intake_limit: int | None = INTAKE_LIMIT
    paced: bool = True

    @classmethod
    def backlog(cls, broker: Broker) -> Self:
        """Create a subscription to all topics with no rate limit."""
        return cls(broker, intake_limit=None)

    @property
    def allowance(self) -> int | None:
        """The maximum number of messages per partition in a batch."""
        return (
            None
            if self.intake_limit is None
            else self.intake_limit * self.batch_seconds
        )

    def messages(self, skip_to: DataFrame | None = None) -> DataFrame:
        """Return a streaming DataFrame of messages."""
        return self.broker.subscribe(self.topics, self.allowance, skip_to)


class StreamJob(ABC):
    """A streaming job that updates a store's tables batch by batch and resumes from its checkpoint on restart.

    Each Spark micro-batch is processed as one batch, or split into several if any partition exceeds the subscription's
    `allowance`. After a failure, Spark replays the last micro-batch. Writes are idempotent: a replay carries the same
    `Change`, so tables that have already applied it skip it.

    Every `upkeep_every` batches, the job compacts the tables in `appends_to`.
    """

    name: str
    appends_to: Sequence[Table] = ()
    upkeep_every = 200
    _output_mode = "append"

    def __init__(self, subscription: Subscription, store: Store):
        self.spark = subscription.broker.spark
        self.subscription = subscription
        self.store = store

    def start(self) -> StreamingQuery:
        """Process a batch at every trigger interval until the returned query is stopped."""
        return self._launch(processingTime=f"{self.subscription.batch_seconds} seconds")

    def catch_up(self) -> Self:
        """Process all available messages, then stop."""
        query = self._launch(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def upkeep(self) -> None:
        """Compact the small files that a long-running stream accumulates."""
        for table in self.appends_to:
            self.store.tidy(table)

    def _prepare(self) -> None:
        """Run setup on every start, before the first batch."""

    def _rows(self) -> DataFrame:
        """Return the streaming DataFrame whose batches are passed to `_process`."""
        return self.subscription.messages()

    @abstractmethod
    def _process(self, batch_df: DataFrame, change: Change) -> None:
        """Write the results of one batch, tagging each write with `change`."""

    def _launch(self, **trigger: object) -> StreamingQuery:
        self._prepare()
        checkpoint = HadoopPath.of(self.spark, self.store.checkpoint_folder(self.name))
        throttle = Throttle(checkpoint / "cuts", self.subscription.allowance)

        def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
            # Batch numbers reset with a new checkpoint, so they are unique only in combination with its query ID.
            query_id = json.loads((checkpoint / "metadata").read_text())["id"]
            next_batch_time = None
            with scratch_scope(self.spark):
                for batch_no, batch_df in throttle.cut(
                    micro_batch_df, micro_batch_id
                ).apply(micro_batch_df):
                    if next_batch_time is not None:
                        self._wait_for_turn(query_id, next_batch_time)
                    next_batch_time = time.monotonic() + self.subscription.batch_seconds
                    self._take(batch_df, Change(query_id, batch_no))

        writer = (
            self._rows().writeStream.outputMode(self._output_mode).trigger(**trigger)
        )
        with _START_LOCK, default_settings(self.spark, _STATE_SETTINGS):
            return (
                writer.foreachBatch(process_micro_batch)
                .option("checkpointLocation", str(checkpoint))
                .start()
            )

    def _take(self, batch_df: DataFrame, change: Change) -> None:
        start_time = time.monotonic()
        self._process(batch_df, change)
        _log.info(
            "%s: batch %d took %.1f s",
            self.name,
            change.number,
            time.monotonic() - start_time,
        )
        if (change.number + 1) % self.upkeep_every == 0:
            self.upkeep()

    def _wait_for_turn(self, query_id: str, next_batch_time: float) -> None:
        """Wait for the next batch if paced. Raise if the query has stopped, leaving remaining batches for a restart."""
        if self.subscription.paced:
            time.sleep(max(next_batch_time - time.monotonic(), 0))
        query = self.spark.streams.get(query_id)
        if query is None or not query.isActive:
            raise InterruptedError(f"{self.name} was stopped between two batches")


class ProvinceStreamJob(StreamJob):
    """A streaming job that enriches orders with their province from the `province_names` lookup table."""

    def __init__(
        self, subscription: Subscription, store: Store, province_names: DataFrame
    ):
        super().__init__(subscription, store)
        self._names = province_names

    def _orders(self, batch_df: DataFrame) -> DataFrame:
        return provinces.with_province(
            notifications.extract_orders(batch_df), self._names
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
