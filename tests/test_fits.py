"""Test the iterative model fits against single-node reference implementations."""

import math
import statistics

import numpy as np
import pytest

from airtally.models import clusters, duration_fits
from airtally.plans import modelling
from tests.support.compare import collect_sorted_rows, select


def clip(values: list[int]) -> tuple:
    inliers, clip_iterations = values, 0
    for _ in range(10):
        count, total, sum_squares = (
            len(inliers),
            sum(inliers),
            sum(value * value for value in inliers),
        )
        next_inliers = [
            value
            for value in inliers
            if (count * value - total) ** 2 <= 9 * (count * sum_squares - total * total)
        ]
        if len(next_inliers) == count:
            break
        inliers, clip_iterations = next_inliers, clip_iterations + 1
    return (
        len(values),
        len(inliers),
        clip_iterations,
        statistics.mean(inliers),
        statistics.pstdev(inliers),
    )


def fit_reference_mixture(values: list[int]) -> tuple:
    log_min = np.log(values).min()
    x = np.log(values)[:, None] - log_min
    weight = np.full(2, 0.5)
    mean = x.mean() + x.std() * np.array([-1, 1])
    stddev = np.full(2, x.std())
    for _ in range(20):
        log_density = np.log(weight / stddev) - ((x - mean) / stddev) ** 2 / 2
        posterior = np.exp(
            log_density - np.logaddexp.reduce(log_density, axis=1, keepdims=True)
        )
        weight = posterior.mean(axis=0)
        mean = (posterior * x).sum(axis=0) / posterior.sum(axis=0)
        stddev = np.maximum(
            np.sqrt((posterior * (x - mean) ** 2).sum(axis=0) / posterior.sum(axis=0)),
            0.1,
        )
    return (
        len(values),
        weight[1],
        log_min + mean[0],
        stddev[0],
        log_min + mean[1],
        stddev[1],
    )


def durations_per_province(
    data_dir: str, condition: str = "true"
) -> dict[str, list[int]]:
    durations_pdf = select(
        data_dir, f"SELECT province, cost_ms FROM measured_topups WHERE {condition}"
    )
    return {
        province: group.cost_ms.tolist()
        for province, group in durations_pdf.groupby("province")
    }


def assert_fits_match(result_df, expected: dict[str, tuple]):
    rows = collect_sorted_rows(result_df)
    assert [row[0] for row in rows] == sorted(expected)
    for province, *fitted_params in rows:
        assert fitted_params == pytest.approx(expected[province], rel=1e-9), province


def make_orders_df(spark, durations: dict[str, list[int]]):
    rows = [
        (province, value) for province, values in durations.items() for value in values
    ]
    return spark.createDataFrame(rows, "province string, cost_ms bigint")


def test_sigma_clipped_baseline_matches_reference(spark, data_dir):
    expected = {
        province: clip(values)
        for province, values in durations_per_province(data_dir).items()
    }
    assert_fits_match(modelling.clipped_duration_baseline(spark, data_dir), expected)


def test_sigma_clipping_handles_edge_cases(spark):
    durations = {
        "single": [7],
        "constant": [5] * 40,
        "exactly three deviations off": [1] * 9 + [8],
        "millennia off": [1000, 1001, 1003] * 10 + [250_000_000_000_000],
        "never settles": [0] * 30 + [5**power for power in range(1, 15)],
    }
    result_df = duration_fits.fit_sigma_clipped_baseline(
        make_orders_df(spark, durations), 3.0, 10
    )
    assert_fits_match(
        result_df, {province: clip(values) for province, values in durations.items()}
    )
    assert clip(durations["never settles"])[2] == 10


def test_gaussian_mixture_matches_reference(spark, data_dir):
    durations = durations_per_province(data_dir, "cost_ms > 0")
    expected = {
        province: fit_reference_mixture(values)
        for province, values in durations.items()
        if len(set(values)) > 1
    }
    assert_fits_match(modelling.duration_mixture(spark, data_dir), expected)


def test_gaussian_mixture_handles_edge_cases(spark):
    durations = {
        "two": [1, 2],
        "nearly equal": [10**9, 10**9 + 1, 10**9 + 1],
        "far apart": [1] * 500 + [2, 10**14],
    }
    result_df = duration_fits.fit_gaussian_mixture(
        make_orders_df(spark, {**durations, "one positive": [0, -4, 9, 9]}), 20
    )
    assert_fits_match(
        result_df,
        {
            province: fit_reference_mixture(values)
            for province, values in durations.items()
        },
    )


def test_failure_factors_match_reference(spark, data_dir):
    counts_pdf = select(
        data_dir,
        """SELECT province, hour[9:10]::INTEGER AS hour_of_day, count(*) AS total,
            count(*) FILTER (NOT is_success) AS failures FROM timed_topups GROUP BY ALL ORDER BY ALL""",
    )

    def fit_factor(group_key, fixed_factor):
        exposure = (
            (counts_pdf.total * fixed_factor)
            .groupby(counts_pdf[group_key])
            .transform("sum")
        )
        return (
            counts_pdf.groupby(group_key).failures.transform("sum") / exposure
        ).where(exposure > 0, 0.0)

    hour_factor = 1.0
    for _ in range(10):
        province_factor = fit_factor("province", hour_factor)
        hour_factor = fit_factor("hour_of_day", province_factor)
    expected_pdf = counts_pdf.assign(
        by_province=province_factor,
        by_hour=hour_factor,
        expected=counts_pdf.total * province_factor * hour_factor,
    )
    rows = collect_sorted_rows(modelling.failure_factor_fit(spark, data_dir))
    for row, expected in zip(rows, expected_pdf.itertuples(index=False), strict=True):
        assert row[:4] == expected[:4]
        assert row[4:] == pytest.approx(expected[4:], rel=1e-9)


def min_clustering_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 300
) -> float:
    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(num_restarts):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < num_clusters:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_cost = min(best_cost, sq_distances.min(axis=1).sum())
    return best_cost


def test_load_profile_clusters_converge_with_near_optimal_cost(spark, data_dir):
    orders_pdf = select(
        data_dir, "SELECT province, day, hour[9:10] AS hour FROM timed_topups"
    )
    counts_pdf = (
        orders_pdf.groupby(["province", "day", "hour"]).size().unstack(fill_value=0)
    )
    counts_pdf = counts_pdf[counts_pdf.sum(axis=1) >= 5]
    result_pdf = (
        modelling.load_shape_clusters(spark, data_dir)
        .toPandas()
        .set_index(["province", "day"])
    )
    assert len(result_pdf) == len(counts_pdf)
    result_pdf = result_pdf.loc[counts_pdf.index]
    assert result_pdf.total.tolist() == counts_pdf.sum(axis=1).tolist()
    assert set(result_pdf.cluster_no) == {0, 1, 2, 3}

    points = counts_pdf.div(result_pdf.total, axis=0).to_numpy()
    labels = result_pdf.cluster_no.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels]
    )
    assert (
        result_pdf.distance.to_numpy() <= distances.min(axis=1) + 1e-12
    ).mean() >= 0.98
    assert (result_pdf.distance**2).sum() <= 1.25 * min_clustering_cost(points, 4)


@pytest.mark.parametrize("distinct", [0, 1, 3, 4, 5])
def test_cluster_count_is_min_of_k_and_distinct_profiles(spark, distinct):
    peak_hours = list(range(distinct)) + [0] * 30 * bool(distinct)
    rows = [
        ("North", f"{day}", 5, [float(hour == peak) for hour in range(24)])
        for day, peak in enumerate(peak_hours)
    ]
    profiles_df = spark.createDataFrame(
        rows, "province string, day string, total bigint, shape array<double>"
    )
    result_df = clusters.cluster_load_profiles(profiles_df, 4, seed=1)
    assert result_df.columns == ["province", "day", "total", "cluster_no", "distance"]
    assert {row.cluster_no for row in result_df.collect()} == set(
        range(min(distinct, 4))
    )
