"""Skew-resistant operators match their naive equivalents and distribute hot keys across partitions."""

import random
from itertools import accumulate, groupby

import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from airtally.operators.lookup import is_broadcastable, lookup, salted_join
from airtally.operators.ordered import OrderedGroups
from airtally.operators.ranges import with_count_in_range
from airtally.operators.ranking import first_per_group, top_per_group
from airtally.operators.shifts import with_prior_period
from airtally.session import default_settings
from tests.support.compare import collect_sorted_rows

LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _generate_points() -> list[tuple[str, int, int]]:
    rng = random.Random(3)
    boundary_positions = [
        boundary + delta
        for boundary in (-(2**20), 0, 4096, 2**20, 2**40)
        for delta in range(-40, 40)
    ]
    return sorted(
        (rng.choice(["hot", "hot", "hot", "a", ""]), position, rng.randint(-5, 9))
        for position in boundary_positions
    )


POINTS = _generate_points()
GROUPS = [list(group) for _, group in groupby(POINTS, key=lambda point: point[0])]


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(
        pd.DataFrame(POINTS, columns=["key", "at", "amount"]).sample(
            frac=1, random_state=1
        )
    )


@pytest.fixture(autouse=True)
def large_input_plans(spark):
    with default_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["position", "range"])
def ordered(request, points):
    if request.param == "position":
        return OrderedGroups.by_position(points, ["key"], "at")
    return OrderedGroups.by_range(points, ["key"], ["at"])


def test_running_totals_accumulate_across_chunks(ordered):
    expected = [
        (*point, total)
        for group in GROUPS
        for point, total in zip(
            group, accumulate(amount for _, _, amount in group), strict=True
        )
    ]
    assert (
        collect_sorted_rows(
            ordered.with_running_total("total", col("amount")),
            "key",
            "at",
            "amount",
            "total",
        )
        == expected
    )
    assert ordered.chunked.where("key = 'hot'").select("_chunk").distinct().count() > 2


def test_previous_row_is_found_across_chunks(ordered):
    expected = [
        (*point[:2], group[i - 1][1] if i else None)
        for group in GROUPS
        for i, point in enumerate(group)
    ]
    assert (
        collect_sorted_rows(ordered.with_previous("before"), "key", "at", "before.at")
        == expected
    )


def test_points_are_counted_in_overlapping_ranges(spark, points):
    bounds = [-(2**21), -1, 0, 4095, 4096, 4097, 2**30, 2**40 + 7]
    ranges = [
        (key, low, high)
        for key in ("hot", "", "absent")
        for low in bounds
        for high in bounds
        if low <= high
    ]
    ranges_df = spark.createDataFrame(ranges, "key string, low bigint, high bigint")
    counts_df = with_count_in_range(
        ranges_df, points, ["key"], "at", col("low"), col("high"), "inside"
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (
            key,
            low,
            high,
            sum(
                point_key == key and low <= position < high
                for point_key, position, _ in POINTS
            ),
        )
        for key, low, high in ranges
    )


@pytest.mark.parametrize("pushed_down_limit", ["1000", "2"])
def test_top_per_group_matches_with_and_without_salting(
    spark, points, pushed_down_limit
):
    with default_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": pushed_down_limit}
    ):
        top_rows = collect_sorted_rows(top_per_group(points, ["key"], ["at"], 3))
    assert top_rows == [
        (*point, rank) for group in GROUPS for rank, point in enumerate(group[:3], 1)
    ]


def test_first_per_group_returns_earliest_row(points):
    assert collect_sorted_rows(
        first_per_group(points, ["key"], ["at"], ["at", "amount"])
    ) == [group[0] for group in GROUPS]


def test_non_broadcast_lookup_distributes_hot_key(spark, points):
    names_df = spark.createDataFrame(
        [("hot", "H"), ("", "E"), ("unused", "U")], "key string, name string"
    )
    expected = [(*point, {"hot": "H", "": "E"}.get(point[0])) for point in POINTS]
    shuffled_df = lookup(points, names_df, ["key"], spread_by="at", small=False)
    assert (
        collect_sorted_rows(shuffled_df)
        == collect_sorted_rows(
            lookup(points, names_df, ["key"], spread_by="at", small=True)
        )
        == expected
    )
    partition_sizes = collect_sorted_rows(
        shuffled_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert partition_sizes[-1][0] < len(POINTS) / 2


def test_salted_join_matches_left_join(spark):
    left_df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, 0).when(col("id") < 2990, col("id"))
    )
    right_df = spark.range(2500).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert collect_sorted_rows(
        salted_join(left_df, right_df, ["key"], "id")
    ) == collect_sorted_rows(left_df.join(right_df, "key", "left"))


def test_only_tables_of_known_small_size_are_broadcastable(spark):
    assert is_broadcastable(spark.range(1000))
    assert not is_broadcastable(spark.range(10**9))
    assert not is_broadcastable(spark.sparkContext.parallelize([(1,)]).toDF("id int"))


def test_each_period_is_joined_to_prior_period(spark):
    weeks_df = spark.createDataFrame([(1, 10), (2, 20), (4, 40)], "week int, sold int")
    result_df = with_prior_period(weeks_df, [], "week", col("week") + 1, ["sold"])
    assert collect_sorted_rows(result_df) == [
        (1, 10, None),
        (2, 20, 10),
        (3, None, 20),
        (4, 40, None),
        (5, None, 40),
    ]
