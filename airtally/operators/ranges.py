"""Count points in overlapping ranges without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from airtally.functions.clock import floor_to
from airtally.operators.lookup import lookup
from airtally.operators.ordered import OrderedGroups
from airtally.storage.scratch import materialize

_BLOCK_SIZE = 4096


def with_count_in_range(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    position_col: str,
    lower: Column,
    upper: Column,
    output_col: str,
) -> DataFrame:
    """Add to each of the distinct `ranges` the count of `points` with matching keys and a position in `[lower, upper)`.

    The count is the difference between the prefix sums at the two bounds, so one running total serves all
    ranges. Exact positions are needed only in blocks that contain a bound; all other points are pre-aggregated
    per block before the shuffle.
    """
    signed_bounds = array(
        struct(lower.alias("_at"), lit(-1).alias("_sign")),
        struct(upper.alias("_at"), lit(1).alias("_sign")),
    )
    bounds = materialize(ranges.select("*", inline(signed_bounds)))

    boundary_blocks = bounds.select(
        *keys,
        floor_to(col("_at"), _BLOCK_SIZE).alias("_block"),
        lit(True).alias("_exact")
    )
    bucketed_points = lookup(
        points.select(
            *keys,
            position_col,
            floor_to(col(position_col), _BLOCK_SIZE).alias("_block")
        ),
        boundary_blocks.distinct(),
        [*keys, "_block"],
        spread_by=position_col,
    ).select(
        *keys,
        when(col("_exact"), col(position_col)).otherwise(col("_block")).alias("_at")
    )
    position_counts = (
        bucketed_points.withColumn("_is_bound", lit(False))
        .unionByName(bounds.select(*keys, "_at", lit(True).alias("_is_bound")))
        .groupBy(*keys, "_at")
        .agg(
            count_if(~col("_is_bound")).alias("_points"),
            bool_or("_is_bound").alias("_is_bound"),
        )
    )
    prefix_sums = (
        OrderedGroups.by_position(position_counts, keys, "_at")
        .with_running_total("_through", col("_points"))
        .filter("_is_bound")
        .select(*keys, "_at", (col("_through") - col("_points")).alias("_below"))
    )
    return (
        bounds.join(prefix_sums, [*keys, "_at"])
        .groupBy(*ranges.columns)
        .agg(F.sum(col("_sign") * col("_below")).alias(output_col))
    )
