"""Test that sketches and samples match exact results within their documented error bounds."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from airtally.plans import audits, service
from airtally.reports import estimates
from airtally.session import default_settings
from airtally.sources.tables import POSITION
from airtally.storage.folder import FolderStore
from tests.support.compare import collect_sorted_rows, select


def cube(pdf: pd.DataFrame, column: str) -> dict[tuple, list]:
    """Group a column's values as in `CUBE(day, province)`, with None marking a rolled-up dimension."""
    groups = {}
    for day, province, value in zip(pdf.day, pdf.province, pdf[column], strict=True):
        for key in ((day, province), (day, None), (None, province), (None, None)):
            groups.setdefault(key, []).append(value)
    return groups


def assert_ranks_within_half_a_percent(result_df, groups):
    rows = result_df.collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[row.day, row.province])
        group_size = len(values)
        assert row.measured == group_size
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for percentile in (50, 95, 99):
            min_rank = max(1, math.floor((percentile - 0.5) * group_size / 100))
            max_rank = min(group_size, math.ceil((percentile + 0.5) * group_size / 100))
            assert (
                values[min_rank - 1] <= row[f"p{percentile}_ms"] <= values[max_rank - 1]
            )


@pytest.fixture
def many_orders(spark):
    """Generate enough orders to saturate every sketch, skewed so that one province has half of them."""
    return spark.range(0, 300_000, 1, 7).selectExpr(
        "cast(id % 3 as string) as day",
        "if(id % 2 = 0, 'hot', cast(id % 7 as string)) as province",
        "pmod(xxhash64(id), 1000000) - 500 as cost_ms",
        "concat('S', id div 2) as subscriber_no",
    )


def test_quantiles_are_within_rank_error(spark, data_dir):
    durations = cube(
        select(data_dir, "SELECT day, province, cost_ms FROM measured_topups"),
        "cost_ms",
    )
    assert_ranks_within_half_a_percent(
        service.approx_duration_quantiles(spark, data_dir), durations
    )


def test_quantiles_are_within_rank_error_with_saturated_sketches(many_orders):
    result_df = estimates.estimate_duration_quantiles(many_orders, (50, 95, 99))
    assert_ranks_within_half_a_percent(
        result_df, cube(many_orders.toArrow().to_pandas(), "cost_ms")
    )


def test_distinct_subscribers_are_estimated_from_stored_sketches(
    spark, data_dir, tmp_path
):
    orders_pdf = select(
        data_dir,
        "SELECT day, province, subscriber_no FROM topups WHERE subscriber_no IS NOT NULL",
    )
    groups = cube(orders_pdf, "subscriber_no")
    rows = collect_sorted_rows(
        audits.approx_distinct_subscribers(spark, data_dir, str(tmp_path))
    )
    assert len(rows) == len(groups)
    for day, province, total, subscribers in rows:
        assert total == len(groups[day, province])
        assert subscribers == pytest.approx(len(set(groups[day, province])), rel=0.05)
    sketches_df = FolderStore(spark, str(tmp_path)).read(estimates.SUBSCRIBER_SKETCHES)
    assert (
        collect_sorted_rows(estimates.estimate_distinct_subscribers(sketches_df))
        == rows
    )


def test_saturated_subscriber_sketches_bound_size_and_error_and_ignore_duplicates(
    many_orders,
):
    def collect_estimates(orders_df):
        result_df = estimates.estimate_distinct_subscribers(
            estimates.build_subscriber_sketches(orders_df)
        )
        return collect_sorted_rows(result_df, "day", "province", "subscribers")

    groups = cube(many_orders.toArrow().to_pandas(), "subscriber_no")
    baseline_rows = collect_estimates(many_orders)
    for day, province, subscribers in baseline_rows:
        assert subscribers == pytest.approx(len(set(groups[day, province])), rel=0.05)
    assert (
        collect_estimates(many_orders.union(many_orders).repartition(5))
        == baseline_rows
    )
    assert (
        estimates.build_subscriber_sketches(many_orders)
        .agg(F.max(length("sketch")))
        .first()[0]
        < 140_000
    )


def assert_heavy_hitters_within_bounds(result_df, exact_counts: Counter):
    total_orders = exact_counts.total()
    heavy_hitters = {row.subscriber_no: row for row in result_df.collect()}
    assert {
        subscriber
        for subscriber, count in exact_counts.items()
        if count >= 0.005 * total_orders
    } <= set(heavy_hitters)
    for subscriber, row in heavy_hitters.items():
        assert row.all_orders == total_orders
        assert exact_counts[subscriber] >= 0.004 * total_orders
        assert abs(row.estimate - exact_counts[subscriber]) <= 0.001 * total_orders


def test_finds_heavy_hitters(spark, data_dir):
    orders_pdf = select(
        data_dir, "SELECT subscriber_no FROM topups WHERE subscriber_no IS NOT NULL"
    )
    assert_heavy_hitters_within_bounds(
        audits.approx_heavy_subscribers(spark, data_dir),
        Counter(orders_pdf.subscriber_no),
    )


@pytest.mark.parametrize("place", ["id", "199999 - id", "id * 7 % 200000"])
def test_finds_heavy_hitters_in_long_tailed_data_regardless_of_row_order(spark, place):
    subscriber_expr = "case when n < 1000 then 'just heavy' when n < 1799 then 'just light' when n < 66000 then 'hot' end"
    orders_df = (
        spark.range(0, 200_000, 1, 3)
        .selectExpr(f"{place} as n")
        .selectExpr(f"coalesce({subscriber_expr}, cast(n as string)) as subscriber_no")
    )
    exact_counts = Counter(orders_df.toArrow()["subscriber_no"].to_pylist())
    assert_heavy_hitters_within_bounds(
        estimates.find_heavy_hitters(orders_df, 0.005, 0.001), exact_counts
    )


def test_finds_heavy_hitters_with_empty_partitions(spark):
    orders_df = spark.range(0, 10, 1, 1).selectExpr("'only' as subscriber_no")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_heavy_hitters_within_bounds(
            estimates.find_heavy_hitters(orders_df.repartition(2), 0.005, 0.001),
            Counter(only=10),
        )


def test_sample_is_uniform_within_each_stratum(spark, data_dir):
    orders_pdf = select(
        data_dir,
        """SELECT day, province, topic, partition_no, msg_offset, count(*) OVER (PARTITION BY day, province) AS n,
            row_number() OVER (PARTITION BY day, province ORDER BY arrival) AS arrival_rank FROM topups""",
    )
    sample_pdf = audits.audit_sample(spark, data_dir).toPandas()
    joined_pdf = sample_pdf.merge(
        orders_pdf, on=["day", "province", *POSITION], validate="one_to_one"
    )
    assert (
        len(joined_pdf)
        == len(sample_pdf)
        == orders_pdf.groupby(["day", "province"]).size().clip(upper=20).sum()
    )
    assert (joined_pdf.group_total == joined_pdf.n).all()
    for _, stratum in joined_pdf.groupby(["day", "province"]):
        assert sorted(stratum.draw_no) == list(range(1, len(stratum) + 1))
        assert stratum.weight.sum() == pytest.approx(stratum.n.iloc[0])
    downsampled_pdf = joined_pdf[joined_pdf.n > 20]
    standard_error = math.sqrt(1 / 12 / len(downsampled_pdf))
    assert (
        (downsampled_pdf.arrival_rank - 0.5) / downsampled_pdf.n
    ).mean() == pytest.approx(0.5, abs=4 * standard_error)


def test_sample_is_deterministic_per_seed(spark, awkward_dir):
    sample, same_seed_sample, other_seed_sample = (
        collect_sorted_rows(audits.audit_sample(spark, awkward_dir, seed=seed))
        for seed in (1, 1, 2)
    )
    assert sample == same_seed_sample != other_seed_sample
