"""Jobs that fit statistical and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.functions.clock import midnight_ms
from airtally.models import (
    clusters,
    duration_fits,
    factors,
    forecast,
    incidents,
    predictors,
)
from airtally.models.registry import ModelRegistry
from airtally.plans.inputs import read_province_orders
from airtally.records.notifications import measured, filter_valid_start_time
from airtally.storage.scratch import materialize_with_cleanup, create_scratch_folder


def clipped_duration_baseline(
    spark: SparkSession,
    data_dir: str,
    deviations: float = 3.0,
    max_iterations: int = 10,
) -> DataFrame:
    """Estimate each province's baseline processing time, removing outliers by iterative sigma clipping."""
    return duration_fits.fit_sigma_clipped_baseline(
        measured(read_province_orders(spark, data_dir)), deviations, max_iterations
    )


def duration_mixture(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Fit a fast/slow Gaussian mixture to each province's processing times to estimate how many orders were queued."""
    return duration_fits.fit_gaussian_mixture(
        measured(read_province_orders(spark, data_dir)), iterations
    )


def failure_factor_fit(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Decompose failure rates into province and time-of-day effects so that provinces can be compared fairly."""
    return factors.fit_failure_factors(
        filter_valid_start_time(read_province_orders(spark, data_dir)), iterations
    )


def incident_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each nationwide drop in success rate to a few combinations of province, channel and result."""
    return incidents.find_root_causes(
        filter_valid_start_time(read_province_orders(spark, data_dir)),
        incidents.IncidentRules(),
    )


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    day: str = "20170413",
    history_days: int = 13,
    rush_factor: float = 1.5,
) -> DataFrame:
    """Forecast a day's order volume by province and hour from the preceding days, and return it with the actuals.

    Hourly volumes well above `rush_factor` times their baseline are clipped before fitting; 0 disables clipping.
    """
    orders = filter_valid_start_time(read_province_orders(spark, data_dir))
    return forecast.hourly_forecast(
        orders, date.fromisoformat(day), history_days, rush_factor
    )


def load_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    count: int = 4,
    min_orders: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster province-days by hourly load profile; a large distance from the centroid indicates an anomalous day."""
    load_profiles = clusters.build_load_profiles(
        filter_valid_start_time(read_province_orders(spark, data_dir)), min_orders
    )
    return clusters.cluster_load_profiles(load_profiles, count, seed)


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    held_out_from: str = "20170410",
    roc_steps: int = 10_000,
) -> DataFrame:
    """Train a model to predict top-up failure probability, save it with its metrics, and score the holdout set.

    The reported ROC AUC is computed using `roc_steps` thresholds.
    """

    def train_and_score() -> DataFrame:
        orders = filter_valid_start_time(read_province_orders(spark, data_dir))
        training, holdout = _split(
            materialize_with_cleanup(
                spark, lambda: predictors.build_risk_features(orders)
            ),
            held_out_from,
        )
        model = predictors.fit_risk(training)
        predictions = predictors.predict_risk(model, holdout)
        _get_model_folder(spark, model_dir, "failure_risk").save(
            model, predictors.evaluate_risk(predictions, training, roc_steps)
        )
        return predictions

    return materialize_with_cleanup(spark, train_and_score)


def duration_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    held_out_from: str = "20170410",
    label_step: float = 0.01,
) -> DataFrame:
    """Train a model to predict top-up duration, save it with its metrics, and score the holdout set.

    Log durations are rounded to multiples of `label_step` for training; 0 disables rounding.
    """

    def train_and_score() -> DataFrame:
        features = predictors.build_duration_features(
            measured(read_province_orders(spark, data_dir))
        )
        training, holdout = _split(features, held_out_from)
        model = predictors.fit_duration(training, label_step)
        predictions = predictors.predict_duration(model, holdout)
        _get_model_folder(spark, model_dir, "duration").save(
            model, predictors.evaluate_duration(predictions, training)
        )
        return predictions

    return materialize_with_cleanup(spark, train_and_score)


def _split(features: DataFrame, held_out_from: str) -> tuple[DataFrame, DataFrame]:
    is_training = col("start_ms") < midnight_ms(date.fromisoformat(held_out_from))
    return features.filter(is_training), features.filter(~is_training)


def _get_model_folder(
    spark: SparkSession, model_dir: str | None, name: str
) -> ModelRegistry:
    return ModelRegistry(
        spark, f"{model_dir or create_scratch_folder(spark, 'models')}/{name}"
    )
