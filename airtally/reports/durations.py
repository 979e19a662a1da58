"""Processing time and concurrency reports. All functions expect orders with a `province` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    max_by,
    posexplode,
    struct,
    when,
)

from airtally.functions.clock import hour_key
from airtally.operators.lookup import lookup
from airtally.operators.ordered import OrderedGroups
from airtally.operators.ranking import top_per_group
from airtally.records.notifications import with_pushdown_barrier, deduplicate_requests
from airtally.storage.scratch import materialize


def compute_histogram(measured_orders: DataFrame, *keys: str) -> DataFrame:
    """Count `orders` by `keys` and `cost_ms`, preserving the exact duration distribution in far fewer rows."""
    return measured_orders.groupBy(*keys, "cost_ms").agg(count("*").alias("orders"))


def compute_exact_percentiles(
    measured_orders: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the minimum, maximum and nearest-rank percentiles of processing time per day and province."""
    keys = ["day", "province"]
    durations = OrderedGroups.by_position(
        compute_histogram(measured_orders, *keys), keys, "cost_ms"
    )
    group_sizes = materialize(
        durations.chunked.groupBy(*keys).agg(F.sum("orders").alias("measured"))
    )

    def build_percentile(percent: int) -> Column:
        reaches_rank = col("so_far") * 100 >= col("measured") * percent
        return F.min(when(reaches_rank, col("cost_ms"))).alias(f"p{percent}_ms")

    return (
        lookup(
            durations.with_running_total("so_far", col("orders")),
            group_sizes,
            keys,
            spread_by="cost_ms",
        )
        .groupBy(*keys, "measured")
        .agg(
            F.min("cost_ms").alias("min_ms"),
            *map(build_percentile, percentiles),
            F.max("cost_ms").alias("max_ms"),
        )
    )


def find_slowest_requests(measured_orders: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` slowest requests per day and province, using each request's first measured order."""
    requests = deduplicate_requests(
        measured_orders, ["day", "province", "cost_ms", "fee"]
    )
    ranked = top_per_group(
        requests, ["day", "province"], [desc("cost_ms"), "request_id"], top_n
    )
    return ranked.select("day", "province", "place", "request_id", "cost_ms", "fee")


def compute_peak_concurrency(orders: DataFrame) -> DataFrame:
    """Compute the peak in-flight order count at any order start, and when it first occurred, per province and hour.

    Uses a sweep line (+1 at each start, -1 at each end), so the cost is independent of order duration.
    """
    at_ms = col("at_ms")
    concurrency = col("in_flight")
    deltas = (
        with_pushdown_barrier(orders, "start_ms", "end_ms")
        .filter(col("end_ms") > col("start_ms"))
        .select(
            "province", posexplode(array("start_ms", "end_ms")).alias("is_end", "at_ms")
        )
        .groupBy("province", at_ms)
        .agg(F.sum(1 - col("is_end")).alias("started"), F.sum("is_end").alias("ended"))
    )
    return (
        OrderedGroups.by_position(deltas, ["province"], "at_ms")
        .with_running_total("in_flight", col("started") - col("ended"))
        .filter(col("started") > 0)
        .groupBy("province", hour_key(at_ms).alias("hour"))
        .agg(
            F.sum("started").alias("started"),
            F.max(concurrency).alias("peak"),
            max_by(at_ms, struct(concurrency, -at_ms)).alias("peak_at_ms"),
        )
    )
