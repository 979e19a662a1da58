"""Streaming join of submits with their notifications."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_millis,
    when,
)

from airtally.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    day_key,
    floor_to,
    sent_day,
    sent_ms,
)
from airtally.operators.lookup import lookup
from airtally.records import notifications
from airtally.session import run_concurrently
from airtally.storage.scratch import materialize, scratch_scope
from airtally.storage.store import Change, Store
from airtally.storage.table import Table
from airtally.streaming.job import StreamJob, Subscription, cached

REQUEST_EVENTS = Table(
    "request_events",
    "sent_day string, tick_ms bigint, request_id string, sent_at timestamp, msg_offset bigint, is_submit boolean,"
    " is_success boolean",
    partition_by="sent_day",
)
ANSWERED_SUBMITS = Table(
    "answered_submits",
    "sent_day string, request_id string, submit_sent timestamp, notify_sent timestamp, wait_ms bigint,"
    " is_success boolean",
    partition_by="sent_day",
)
UNANSWERED_SUBMITS = Table(
    "unanswered_submits",
    "sent_day string, request_id string, submit_sent timestamp",
    partition_by="sent_day",
)

_TICK_MS = 10 * MINUTE_MS
_REQUEST_SLOT = ("request_id", "slot")
# Time slot width as a multiple of `within_ms`. At this width, only one order in three overlaps a second slot.
_WAITS_PER_SLOT = 6
_PAIRS_PER_SALT = 2048
# An order overlaps at most two slots, so it is replicated at most 256 times.
_MAX_SALTS_PER_SLOT = 128


class SubmitPairing(StreamJob):
    """Joins each submit to the orders with the same request ID sent at most `within_ms` before or after it.

    Spark's stream-stream outer join requires watermarks, which would drop late-arriving events. Instead, both
    sides are persisted, and each batch is joined with itself and with the stored events sent around the same time.
    A submit stays in `UNANSWERED_SUBMITS` until its first match.
    """

    name = "submit-pairing"
    appends_to = (ANSWERED_SUBMITS, REQUEST_EVENTS)

    def __init__(
        self, subscription: Subscription, store: Store, within_ms: int = 10 * MINUTE_MS
    ):
        if not 0 < within_ms <= DAY_MS // 2:
            raise ValueError(
                "the time allowed for an answer must be above zero and at most twelve hours"
            )
        super().__init__(subscription, store)
        self._within_ms = within_ms

    def pairs(self) -> DataFrame:
        """Return all matches so far, plus unmatched submits with null notification columns."""
        answered, unanswered = map(
            self.store.read, (ANSWERED_SUBMITS, UNANSWERED_SUBMITS)
        )
        return answered.unionByName(unanswered, allowMissingColumns=True).drop(
            "sent_day"
        )

    def _process(self, batch: DataFrame, change: Change) -> None:
        tick = floor_to(sent_ms(), _TICK_MS).alias("tick_ms")
        events = notifications.extract_orders_and_submits(batch).select(
            "*", sent_day(), tick
        )
        with scratch_scope(self.spark), cached(
            REQUEST_EVENTS.conform(events)
        ) as new_events:
            days, ticks = self._reach(new_events)
            stored_in_range = self.store.read(REQUEST_EVENTS, days).filter(
                col("tick_ms").isin(ticks)
            )
            history = stored_in_range.join(
                new_events.select("request_id").distinct(), "request_id", "left_semi"
            )
            candidates = new_events.withColumn("is_new", lit(True)).unionByName(
                history.withColumn("is_new", lit(False))
            )
            with cached(self._new_matches(candidates)) as joined:
                is_match = col("notify_sent").isNotNull()
                is_new_submit = col("is_new_submit")
                matches = joined.filter(is_match)
                unanswered = joined.filter(is_new_submit & ~is_match)
                merge_unanswered = partial(
                    _merge_unanswered_submits, matches.filter(~is_new_submit)
                )
                writes = [
                    partial(self.store.append, ANSWERED_SUBMITS, matches, change),
                    partial(
                        self.store.merge,
                        UNANSWERED_SUBMITS,
                        unanswered,
                        merge_unanswered,
                        change,
                        days,
                    ),
                ]
                run_concurrently(self.spark, writes)
            # Append the events last, so the table never includes a batch whose matches have not been written.
            self.store.append(REQUEST_EVENTS, new_events, change)

    def _reach(self, events: DataFrame) -> tuple[list[str], list[int]]:
        """Return the days and ticks that may contain matches for `events`. Filtering by tick skips most files."""
        first, last = (
            floor_to(sent_ms() + shift_ms, _TICK_MS)
            for shift_ms in (-self._within_ms, self._within_ms)
        )
        ticks = events.select(
            explode(sequence(first, last, lit(_TICK_MS))).alias("tick_ms")
        ).distinct()
        return tuple(
            ticks.agg(
                collect_set(day_key(col("tick_ms"))), collect_list("tick_ms")
            ).first()
        )

    def _new_matches(self, events: DataFrame) -> DataFrame:
        """Return pairs with at least one new event, plus submits without such a pair, whose `notify_sent` is null.

        Including the time slot in the join key compares a frequently repeated request only with repeats close in
        time. Skewed slots are salted to spread the work across tasks: each submit gets one salt, and orders are
        replicated to every salt. Submits are never replicated, so a single outer join also finds the unmatched ones.
        """
        slot_ms = _WAITS_PER_SLOT * self._within_ms
        margin = when(col("is_submit"), 0).otherwise(self._within_ms)
        slots = array_distinct(
            array(
                floor_to(sent_ms() - margin, slot_ms),
                floor_to(sent_ms() + margin, slot_ms),
            )
        )
        slotted_events = _with_salts(events.withColumn("slot", explode(slots)))
        num_salts = col("salts")
        submits = _filter_submits(slotted_events).select(
            *UNANSWERED_SUBMITS.schema.names,
            col("is_new").alias("is_new_submit"),
            "slot",
            pmod(F.hash("msg_offset"), num_salts).alias("salt"),
        )
        salted_orders = slotted_events.filter(
            ~col("is_submit") & (num_salts > 0)
        ).select(
            *_REQUEST_SLOT,
            explode(sequence(lit(0), num_salts - 1)).alias("salt"),
            "sent_at",
            "is_success",
            "is_new",
        )
        join_keys = [*_REQUEST_SLOT, "salt"]
        wait_ms = sent_ms() - unix_millis("submit_sent")
        keys_match = [
            col(f"submits.{key}") == col(f"copies.{key}") for key in join_keys
        ]
        is_new_pair = (F.abs(wait_ms) <= self._within_ms) & (
            col("is_new_submit") | col("is_new")
        )
        # A small input can produce many pairs, so partitions must not be coalesced based on input size.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            submits.repartition(num_partitions, *join_keys)
            .alias("submits")
            .join(
                salted_orders.repartition(num_partitions, *join_keys).alias("copies"),
                [*keys_match, is_new_pair],
                "left",
            )
            .select(
                "submits.*",
                col("sent_at").alias("notify_sent"),
                wait_ms.alias("wait_ms"),
                "is_success",
            )
            .drop("slot", "salt")
        )


def _with_salts(events: DataFrame) -> DataFrame:
    """Add `salts`, the salt count per request and slot: 1 unless skewed, 0 for a skewed slot with only orders.

    Only skewed slots are materialized and looked up.
    """
    num_submits = count_if("is_submit")
    num_orders = count_if(~col("is_submit"))
    num_pairs = greatest(num_submits, lit(1)) * greatest(num_orders, lit(1))
    num_salts = least(
        ceil(num_pairs / _PAIRS_PER_SALT), num_submits, lit(_MAX_SALTS_PER_SLOT)
    ).cast("int")
    slot_sizes = events.groupBy(*_REQUEST_SLOT).agg(
        num_pairs.alias("pairs"), num_salts.alias("salts")
    )
    skewed_slots = materialize(
        slot_sizes.filter(col("pairs") > _PAIRS_PER_SALT).drop("pairs")
    )
    return lookup(events, skewed_slots, _REQUEST_SLOT, spread_by="msg_offset").fillna(
        {"salts": 1}
    )


def _filter_submits(events: DataFrame) -> DataFrame:
    return events.filter("is_submit").withColumnRenamed("sent_at", "submit_sent")


def _merge_unanswered_submits(
    matches: DataFrame, stored: DataFrame, unanswered: DataFrame
) -> DataFrame:
    join_keys = ["request_id", "submit_sent"]
    return stored.join(
        matches.select(*join_keys).distinct(), join_keys, "left_anti"
    ).unionByName(unanswered)
