"""Trained models outperform their baselines on held-out days without leaking future data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from airtally.models import predictors
from airtally.models.registry import ModelRegistry
from airtally.plans import modelling
from airtally.plans.inputs import read_province_orders
from airtally.records.notifications import measured, filter_valid_start_time
from airtally.sources.tables import POSITION
from tests.support.compare import collect_sorted_rows, select
from tests.support.tables import (
    NOON,
    failure,
    notification,
    make_partition_messages,
    write_data,
)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def test_risk_model_beats_training_failure_rate_baseline(spark, sample_dir, tmp_path):
    orders_pdf = select(
        sample_dir, "SELECT *, NOT is_success AS is_failure FROM timed_topups"
    )
    train_pdf = orders_pdf[orders_pdf.day < "20170410"]
    holdout_pdf = orders_pdf[orders_pdf.day >= "20170410"]
    result_pdf = modelling.failure_risk_model(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert (
        len(result_pdf.merge(holdout_pdf, on=[*POSITION, "is_failure"]))
        == len(result_pdf)
        == len(holdout_pdf)
    )

    auc = roc_auc(result_pdf.is_failure, result_pdf.risk)
    brier_score = ((result_pdf.risk - result_pdf.is_failure) ** 2).mean()
    baseline_brier_score = (
        (train_pdf.is_failure.mean() - result_pdf.is_failure) ** 2
    ).mean()
    assert auc >= 0.75
    assert brier_score < baseline_brier_score
    reported_metrics = (
        ModelRegistry(spark, f"{tmp_path}/failure_risk").quality().first()
    )
    assert tuple(reported_metrics) == pytest.approx(
        (len(result_pdf), auc, brier_score, baseline_brier_score), abs=1e-3
    )


def test_duration_model_beats_training_median_baseline(spark, sample_dir, tmp_path):
    orders_pdf = select(sample_dir, "SELECT * FROM measured_topups WHERE cost_ms > 0")
    train_pdf = orders_pdf[orders_pdf.day < "20170410"]
    holdout_pdf = orders_pdf[orders_pdf.day >= "20170410"]
    result_pdf = modelling.duration_model(spark, sample_dir, str(tmp_path)).toPandas()
    assert (
        len(result_pdf.merge(holdout_pdf, on=[*POSITION, "cost_ms"]))
        == len(result_pdf)
        == len(holdout_pdf)
    )

    log_mae = np.log(result_pdf.predicted_ms / result_pdf.cost_ms).abs().mean()
    baseline_log_mae = (
        np.log(train_pdf.cost_ms.median() / result_pdf.cost_ms).abs().mean()
    )
    assert log_mae <= 0.9 * baseline_log_mae
    registry = ModelRegistry(spark, f"{tmp_path}/duration")
    assert tuple(registry.quality().first()) == pytest.approx(
        (len(result_pdf), log_mae, baseline_log_mae), abs=1e-3
    )

    features_df = predictors.build_duration_features(
        measured(read_province_orders(spark, sample_dir))
    )
    rescored_pdf = predictors.predict_duration(registry.load(), features_df).toPandas()
    assert len(result_pdf.merge(rescored_pdf)) == len(result_pdf)


def test_models_handle_missing_and_unseen_values(spark, awkward_dir):
    risks = modelling.failure_risk_model(spark, awkward_dir).toPandas().risk
    assert len(risks) == len(
        select(awkward_dir, "SELECT 1 FROM timed_topups WHERE day >= '20170410'")
    )
    assert risks.between(0, 1).all()
    durations = modelling.duration_model(spark, awkward_dir).toPandas().predicted_ms
    assert len(durations) > 0
    assert (np.isfinite(durations) & (durations > 0)).all()


def test_risk_features_use_only_other_requests_sent_before_start_time(spark, tmp_path):
    def collect_features(scenario, other_messages):
        data_dir = write_data(
            tmp_path / scenario,
            topup_messages=make_partition_messages([notification(), *other_messages]),
        )
        return collect_sorted_rows(
            predictors.build_risk_features(
                filter_valid_start_time(read_province_orders(spark, data_dir))
            ).where("msg_offset = 0")
        )

    before_start = NOON - timedelta(minutes=3)
    baseline_features = collect_features("alone", [])
    same_request_early = (before_start, failure())
    other_request_late = (NOON, failure(before_start, 1))
    assert (
        collect_features("unknown", [same_request_early, other_request_late])
        == baseline_features
    )
    assert (
        collect_features("known", [(before_start, failure(before_start, 1))])
        != baseline_features
    )
    assert (
        collect_features(
            "slow", [(before_start, failure(before_start - timedelta(hours=5), 1))]
        )
        != baseline_features
    )


def test_models_fall_back_to_priors_without_history(spark, tmp_path):
    data_dir = write_data(
        tmp_path, topup_messages=make_partition_messages([notification()])
    )
    assert modelling.duration_model(
        spark, data_dir
    ).first().predicted_ms == pytest.approx(1000, rel=0.05)
    assert modelling.failure_risk_model(spark, data_dir).first().risk == pytest.approx(
        0.08, rel=0.05
    )


def test_forecast_covers_every_hour_for_provinces_in_training_data(spark, data_dir):
    orders_pdf = select(data_dir, "SELECT province, day, hour FROM timed_topups")
    train_provinces = set(
        orders_pdf[orders_pdf.day.between("20170331", "20170412")].province
    )
    counts = orders_pdf.groupby(["province", "hour"]).size()
    hours = [f"20170413{hour:02d}" for hour in range(24)]
    forecast_rows = collect_sorted_rows(
        modelling.hourly_volume_forecast(spark, data_dir)
    )
    expected = [
        (province, hour, counts.get((province, hour), 0))
        for province in sorted(train_provinces)
        for hour in hours
    ]
    assert [row[:3] for row in forecast_rows] == expected
    assert all(np.isfinite(row[3]) and row[3] >= 0 for row in forecast_rows)


def test_forecast_beats_hourly_mean_baseline(spark, sample_dir):
    train_pdf = select(
        sample_dir,
        "SELECT province FROM timed_topups WHERE day BETWEEN '20170331' AND '20170412'",
    )
    result_pdf = modelling.hourly_volume_forecast(spark, sample_dir).toPandas()
    hourly_mean = result_pdf.province.map(train_pdf.province.value_counts() / (13 * 24))
    assert 0.5 <= result_pdf.forecast.sum() / result_pdf.actual.sum() <= 1.5
    assert (result_pdf.forecast - result_pdf.actual).abs().sum() <= 0.9 * (
        hourly_mean - result_pdf.actual
    ).abs().sum()


def test_forecast_ignores_traffic_spikes_and_target_day_data(spark, tmp_path):
    normal_payloads = [
        notification(NOON - timedelta(days=days_ago), serial)
        for days_ago in range(13)
        for serial in range(10)
    ]
    spike_payloads = [
        notification(NOON + timedelta(days=days_ahead), serial)
        for days_ahead in (0, 1)
        for serial in range(10, 500)
    ]
    data_dir = write_data(
        tmp_path,
        topup_messages=make_partition_messages(normal_payloads + spike_payloads),
    )
    nonzero_forecasts = collect_sorted_rows(
        modelling.hourly_volume_forecast(spark, data_dir).where("forecast > 0")
    )
    assert [row[:3] for row in nonzero_forecasts] == [("North", "2017041312", 490)]
    assert 10 <= nonzero_forecasts[0][3] <= 12
