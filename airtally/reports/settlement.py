"""Settlement journal: each request is booked once, and revised outcomes are posted on their arrival day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from airtally.functions.clock import sent_day
from airtally.records import notifications
from airtally.sources.tables import ARRIVAL_ORDER
from airtally.storage.scratch import materialize, scratch_scope
from airtally.storage.store import Store
from airtally.storage.table import Table

JOURNAL = Table(
    "settlement_journal",
    "sent_day string, day string, request_id string, posting string, amount decimal(19,2), standing_fee decimal(18,2)",
    key=("sent_day", "request_id"),
    partition_by="sent_day",
)
# The latest order per request and arrival day.
DAILY_OUTCOMES = Table(
    "settlement_outcomes",
    "day string, sent_day string, request_id string, end_ms bigint, sent_at timestamp, topic string,"
    " partition_no int, msg_offset bigint, fee decimal(18,2)",
    key=JOURNAL.key,
    partition_by="day",
)
SETTLED_DAYS = Table(
    "settled_days",
    "sent_day string, messages bigint, first_sent_us bigint",
    key=("sent_day",),
)

_OUTCOME_ORDERING = ("end_ms", *ARRIVAL_ORDER, "fee")


def settle(store: Store, messages: DataFrame) -> None:
    """Incrementally post new messages to the journal. Idempotent, so it is safe to rerun after any interruption.

    Only arrival days whose message count has changed are parsed, and only their requests are reprocessed.
    """
    with scratch_scope(messages.sparkSession):
        agg_exprs = count("*").alias("messages"), unix_micros(F.min("sent_at")).alias(
            "first_sent_us"
        )
        daily_stats = materialize(messages.groupBy(sent_day()).agg(*agg_exprs))
        unsettled = daily_stats.exceptAll(store.read(SETTLED_DAYS))
        changed_days, min_sent_us = unsettled.agg(
            collect_list("sent_day"), F.min("first_sent_us")
        ).first()
        if not changed_days:
            return
        recent = messages.filter(
            col("sent_at") >= timestamp_micros(lit(min_sent_us))
        ).select("*", sent_day())
        updates = materialize(
            _get_latest_daily_outcomes(
                notifications.extract_orders(
                    recent.filter(col("sent_day").isin(changed_days))
                )
            )
        )
        business_days = DAILY_OUTCOMES.partitions_in(updates)
        store.merge(
            DAILY_OUTCOMES,
            updates,
            lambda existing, new: _get_latest_daily_outcomes(existing.union(new)),
            partitions=business_days,
        )

        history = store.read(DAILY_OUTCOMES, business_days).join(
            updates, "request_id", "left_semi"
        )
        is_affected = col("sent_day") >= min(changed_days)
        affected_outcomes = history.filter(is_affected)
        store.merge(
            JOURNAL,
            build_postings(history).filter(is_affected),
            lambda existing, new: existing.join(
                affected_outcomes, list(JOURNAL.key), "left_anti"
            ).unionByName(new),
            partitions=JOURNAL.partitions_in(affected_outcomes),
        )
        store.replace(SETTLED_DAYS, daily_stats)


def build_postings(daily_outcomes: DataFrame) -> DataFrame:
    """Build a `booking` for each request's first day and a `correction` for each later day its effective fee changes.

    The effective fee comes from the order with the latest end time so far. Each request has at most one row per day.
    """
    request_window = Window.partitionBy("request_id").orderBy("sent_day")
    effective_fee = col("standing_fee")
    previous_fee = col("before")
    return (
        daily_outcomes.withColumn(
            "standing_fee",
            F.max(struct(*_OUTCOME_ORDERING)).over(request_window)["fee"],
        )
        .withColumn("before", lag(effective_fee).over(request_window))
        .filter(~effective_fee.eqNullSafe(previous_fee))
        .withColumn(
            "posting", when(previous_fee.isNull(), "booking").otherwise("correction")
        )
        .withColumn("amount", effective_fee - coalesce(previous_fee, lit(0)))
    )


def compute_balances(journal: DataFrame) -> DataFrame:
    """Aggregate bookings and corrections by arrival day and business day, with a running balance per business day."""
    is_booking = col("posting") == "booking"
    daily_totals = journal.groupBy("sent_day", "day").agg(
        count_if(is_booking).alias("booked"),
        F.sum(when(is_booking, col("amount")).otherwise(0)).alias("booked_money"),
        count_if(~is_booking).alias("corrections"),
        F.sum(when(~is_booking, col("amount")).otherwise(0)).alias("corrected_money"),
    )
    day_window = Window.partitionBy("day").orderBy("sent_day")
    return daily_totals.withColumn(
        "balance", F.sum(col("booked_money") + col("corrected_money")).over(day_window)
    )


def _get_latest_daily_outcomes(orders: DataFrame) -> DataFrame:
    latest = orders.groupBy("day", *JOURNAL.key).agg(
        F.max(struct(*_OUTCOME_ORDERING)).alias("deciding")
    )
    return latest.select("day", *JOURNAL.key, "deciding.*")
