"""Sketches and samples: single-pass approximations over the orders, with bounded size and known error."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from airtally.operators.ranking import top_per_group
from airtally.sources.tables import POSITION
from airtally.storage.scratch import materialize
from airtally.storage.table import Table

SUBSCRIBER_SKETCHES = Table(
    "subscriber_sketches",
    "day string, province string, total bigint, sketch binary",
    key=("day", "province"),
    partition_by="day",
)

# A KLL sketch of this size has a rank error of about 0.07%.
_QUANTILE_SKETCH_SIZE = 4096
# A theta sketch of 2^14 hashes is exact up to that many subscribers, with about 0.8% relative error beyond that.
_DISTINCT_SKETCH_BITS = 14
_FREQUENT_SKETCH_GROUPS = 256


def estimate_duration_quantiles(
    measured_orders: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate duration percentiles over the cube of day and province. Rolled-up dimensions are null.

    Orders are sketched once; the coarser groups merge those sketches.
    """
    sketch_size = _QUANTILE_SKETCH_SIZE
    return (
        measured_orders.groupBy("day", "province")
        .agg(
            count("*").alias("measured"),
            kll_sketch_agg_bigint("cost_ms", sketch_size).alias("sketch"),
        )
        .cube("day", "province")
        .agg(
            F.sum("measured").alias("measured"),
            kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
        )
        .select(
            "day",
            "province",
            "measured",
            *(
                kll_sketch_get_quantile_bigint("sketch", lit(p / 100)).alias(f"p{p}_ms")
                for p in percentiles
            ),
        )
    )


def build_subscriber_sketches(orders: DataFrame) -> DataFrame:
    """Count the orders with a subscriber and build a mergeable sketch of those subscribers, per day and province."""
    # Hash first so that an empty subscriber number is counted; the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("subscriber_no"), _DISTINCT_SKETCH_BITS)
    return (
        orders.filter(col("subscriber_no").isNotNull())
        .groupBy("day", "province")
        .agg(count("*").alias("total"), sketch.alias("sketch"))
    )


def estimate_distinct_subscribers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct subscribers over the cube of day and province. Rolled-up dimensions are null.

    A merged theta sketch depends only on the set of subscribers, not on duplicates or merge order.
    """
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _DISTINCT_SKETCH_BITS))
    return sketches.cube("day", "province").agg(
        F.sum("total").alias("total"), estimate.alias("subscribers")
    )


def find_heavy_hitters(orders: DataFrame, share: float, tolerance: float) -> DataFrame:
    """Return every subscriber with at least `share` of the orders, and none with less than `share - tolerance`.

    A frequent-items sketch that tracks m items has an error of at most 3.5 / m of all orders, regardless of row order.
    Per-task sketches are merged in two stages, so that no single task has to merge them all.
    """
    max_tracked = math.ceil(3.5 / (tolerance / 2))
    threshold = share - tolerance / 2
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(1 / (share - tolerance)))
    )
    return (
        orders.filter(col("subscriber_no").isNotNull())
        .groupBy(spark_partition_id() % _FREQUENT_SKETCH_GROUPS)
        .agg(
            count("*").alias("all_orders"),
            call_function(
                "approx_top_k_accumulate", col("subscriber_no"), lit(max_tracked)
            ).alias("sketch"),
        )
        # Without a grouping key, a task with no input would emit an empty sketch, which Spark cannot serialize.
        .groupBy(lit("all"))
        .agg(
            F.sum("all_orders").alias("all_orders"),
            call_function(
                "approx_top_k_combine", col("sketch"), lit(max_tracked)
            ).alias("sketch"),
        )
        .select(inline(candidates).alias("subscriber_no", "estimate"), "all_orders")
        .filter(col("estimate") >= col("all_orders") * threshold)
    )


def stratified_sample(orders: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Uniformly sample up to `sample_size` orders per day and province; `weight` is the inverse sampling fraction.

    Orders are ranked by a hash of the seed and their position, so the sample is stable across task retries and reruns.
    """
    keys = ["day", "province"]
    population = materialize(orders.select(*keys, *POSITION))
    group_sizes = population.groupBy(*keys).agg(count("*").alias("group_total"))
    hashed = population.withColumn("lot", xxhash64(lit(seed), *POSITION))
    weight = col("group_total") / least("group_total", lit(sample_size))
    return (
        top_per_group(hashed, keys, ["lot", *POSITION], sample_size, place="draw_no")
        .join(group_sizes, keys)
        .select(*keys, "draw_no", *POSITION, "group_total", weight.alias("weight"))
    )
