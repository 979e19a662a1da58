"""Consumer groups that resume from stored offsets and commit their progress."""

import hashlib
import re
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, octet_length, when

from airtally.records import offsets
from airtally.sources.tables import PARTITION, SCHEMAS
from airtally.storage.folder import FolderStore
from airtally.storage.store import Change, Store
from airtally.storage.table import Table
from airtally.streaming.job import StreamJob, Subscription, cached

DEFAULT_GROUP = "monitor-main"

DELIVERIES = Table(
    "deliveries",
    "group_name string, topic string, partition_no int, lowest bigint, highest bigint, messages bigint,"
    " payload_bytes bigint",
    key=("group_name", *PARTITION),
)
PARTITION_STATES = Table(
    "partition_states",
    "group_name string, topic string, partition_no int, origin string, from_offset bigint, messages bigint,"
    " payload_bytes bigint, until_offset bigint",
    key=("group_name", *PARTITION),
)
UNUSED_OFFSETS = Table(
    "unused_offsets",
    f"{SCHEMAS['offset_hashes']}, reason string",
    key=offsets.OFFSETS.key,
)

DeliveryCallback = Callable[[str, DataFrame, Change], None]


class GroupConsumer(StreamJob):
    """Resumes from a checkpoint, falling back to the group's stored offsets, then to a partition's earliest offset."""

    def __init__(
        self, subscription: Subscription, store: Store, group: str = DEFAULT_GROUP
    ):
        super().__init__(subscription, store)
        is_path_safe = re.fullmatch(r"[A-Za-z0-9_.-]{1,100}", group)
        self.name = f"consumer-{group if is_path_safe else hashlib.sha256(group.encode()).hexdigest()}"
        self.group = group

    @cached_property
    def origin(self) -> DataFrame:
        """The stream's initial starting offsets.

        Stored offsets advance with every commit, but a replayed batch must see the same messages, so the stream keeps
        a snapshot of them alongside its checkpoint.
        """
        snapshot_store = FolderStore(
            self.spark, f"{self.store.checkpoint_folder(self.name)}/origin"
        )
        snapshot_store.seed(offsets.OFFSETS, self.store.read(offsets.OFFSETS))
        return offsets.get_committed_offsets(
            snapshot_store.read(offsets.OFFSETS), self.group
        )

    def _rows(self) -> DataFrame:
        if self.origin.isEmpty():
            return self.subscription.messages()
        return offsets.unread(
            self.subscription.messages(skip_to=self.origin), self.origin
        )


class StoredOffsetConsumer(GroupConsumer):
    """Delivers a group's unread messages from the topics in its stored offsets and records delivery metrics.

    A group with no valid offsets reads the subscription's topics. `on_batch` is called with the group name, the batch
    and its `Change`, which is stable across replays.
    """

    def __init__(
        self,
        subscription: Subscription,
        store: Store,
        group: str,
        on_batch: DeliveryCallback | None = None,
    ):
        super().__init__(subscription, store, group)
        self._deliver = on_batch
        stored_topics = self.origin.agg(collect_set("topic")).first()[0]
        self.subscription = replace(
            subscription, topics=sorted(stored_topics) or subscription.topics
        )

    def states(self) -> DataFrame:
        """Return the group's offset range and delivery totals per partition that exists or has a stored offset."""
        partitions_df = self.subscription.broker.partitions(
            self.subscription.topics
        ).withColumn("exists", lit(True))
        deliveries_df = self.store.read(DELIVERIES).filter(
            col("group_name") == self.group
        )
        stored_offset = col("until_offset")
        origin = (
            when(stored_offset.isNull(), "new")
            .when(col("exists"), "stored")
            .otherwise("absent")
        )
        return PARTITION_STATES.conform(
            partitions_df.join(self.origin, list(PARTITION), "full")
            .join(deliveries_df, list(PARTITION), "left")
            .fillna(0, ["messages", "payload_bytes"])
            .withColumns(
                {"origin": origin, "from_offset": coalesce(stored_offset, "lowest")}
            )
            .withColumns(
                {
                    "group_name": lit(self.group),
                    "until_offset": coalesce(col("highest") + 1, stored_offset),
                }
            )
        )

    def _process(self, batch_df: DataFrame, change: Change) -> None:
        if self._deliver:
            self._deliver(self.group, batch_df, change)
        delivery_cols = {
            "group_name": lit(self.group),
            "lowest": col("msg_offset"),
            "highest": col("msg_offset"),
            "messages": lit(1),
            "payload_bytes": coalesce(octet_length("payload"), lit(0)),
        }
        with cached(
            _aggregate_deliveries(batch_df.withColumns(delivery_cols))
        ) as metrics_df:
            self.store.merge(
                DELIVERIES,
                metrics_df,
                lambda stored, new: _aggregate_deliveries(stored.unionByName(new)),
                change,
            )
            offsets.commit(
                self.store,
                self.group,
                metrics_df.withColumnRenamed("highest", "msg_offset"),
                change,
            )


def resume_groups(
    subscription: Subscription, store: Store, on_batch: DeliveryCallback | None = None
) -> DataFrame:
    """Run every group with stored offsets until it catches up, then publish and return the partition states.

    Offset entries that are invalid or refer to a missing partition are recorded in `UNUSED_OFFSETS` and do not fail
    the run.
    """
    store.settle(offsets.OFFSETS)
    offsets_df = offsets.unpack(store.read(offsets.OFFSETS))
    groups = sorted(offsets_df.agg(collect_set("group_name")).first()[0])
    store.upsert(
        UNUSED_OFFSETS,
        offsets_df.filter(~col("is_valid")).withColumn("reason", lit("invalid")),
    )
    consumers = [
        StoredOffsetConsumer(subscription, store, group, on_batch).catch_up()
        for group in groups
    ]
    state_dfs = [consumer.states() for consumer in consumers] or [
        PARTITION_STATES.empty(offsets_df.sparkSession)
    ]
    published_df = store.publish(PARTITION_STATES, reduce(DataFrame.union, state_dfs))
    absent_df = offsets.pack(published_df.filter(col("origin") == "absent"))
    store.upsert(UNUSED_OFFSETS, absent_df.withColumn("reason", lit("absent")))
    return published_df


def _aggregate_deliveries(df: DataFrame) -> DataFrame:
    return df.groupBy(*DELIVERIES.key).agg(
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        *(F.sum(name).alias(name) for name in ("messages", "payload_bytes")),
    )
