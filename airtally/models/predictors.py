"""Models that predict a top-up's failure risk and duration from the data available at its start time.

Categorical features are encoded as tokens such as `channel=web`, so missing and unseen values need no special
handling and every coefficient has a readable name. The fitted models are standard MLlib pipelines.
"""

import math
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    percentile_approx,
    posexplode,
    rint,
    try_divide,
    when,
)

from airtally.functions.clock import MINUTE_MS, floor_to, hour_of_day, sent_ms
from airtally.operators.lookup import lookup, salted_join
from airtally.session import run_concurrently
from airtally.sources.tables import POSITION
from airtally.storage.scratch import materialize

# Rolling outcome features, as {grouping key: {feature name: lookback in minutes}}.
_RECENT_OUTCOME_WINDOWS = {
    "province": {"province_now": 10, "province_lately": 45},
    "channel": {"channel_lately": 45},
}
_RECENT_FEATURES = [
    name for lookbacks in _RECENT_OUTCOME_WINDOWS.values() for name in lookbacks
]
_RETRY_WINDOW_MS = 30 * MINUTE_MS
# A notification sent this long after its order started gets half weight; longer delays get less.
_HALF_WEIGHT_MS = 10 * MINUTE_MS
# Prior for smoothing recent failure rates, and its strength as an equivalent number of orders.
_PRIOR_RATE, _PRIOR_ORDERS = 0.08, 4
_PRIOR_DURATIONS_MS = (500, 1000, 2000)
_RIDGE_ORDERS = 50
_HASH_SPACE_SIZE = 2**31 - 1


def build_risk_features(timed_orders: DataFrame) -> DataFrame:
    """Return each order's position, `start_ms`, `is_failure` and point-in-time features as of its start.

    Features cover the order's attributes, recent failure rates in its province and channel, and whether its
    subscriber had a recent failure. Notifications sent before their own order's start are ignored, which prevents
    an order's label from leaking into its features.
    """
    order_columns = (
        "start_ms",
        "sent_at",
        "subscriber_no",
        "province",
        _channel(),
        "amount",
    )
    orders = materialize(
        timed_orders.select(
            *POSITION, *order_columns, (~col("is_success")).alias("is_failure")
        )
    )
    features = _with_retry_flag(orders).withColumn(
        "minute_ms", floor_to(col("start_ms"), MINUTE_MS)
    )
    log_odds_tables = run_concurrently(
        orders.sparkSession,
        [partial(_recent_log_odds, orders, key) for key in _RECENT_OUTCOME_WINDOWS],
    )
    for key, log_odds in zip(_RECENT_OUTCOME_WINDOWS, log_odds_tables, strict=True):
        features = lookup(
            features, log_odds, [key, "minute_ms"], spread_by="msg_offset"
        )
    return features.select(
        *POSITION,
        "start_ms",
        "is_failure",
        "is_retry",
        *_RECENT_FEATURES,
        _categorical_tokens(),
    )


def fit_risk(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts `is_failure` from the output of `build_risk_features`."""
    labeled_df = features.withColumn("label", col("is_failure").cast("double"))
    prior = {1.0: _PRIOR_RATE, 0.0: 1 - _PRIOR_RATE}
    return _fit_weighted_pipeline(
        LogisticRegression(family="binomial"),
        labeled_df,
        [*_RECENT_FEATURES, "is_retry"],
        prior,
    )


def predict_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each order's position, `is_failure` and predicted `risk`."""
    return model.transform(features).select(
        *POSITION, "is_failure", vector_to_array("probability")[1].alias("risk")
    )


def evaluate_risk(
    predictions: DataFrame, train_df: DataFrame, num_bins: int = 10_000
) -> DataFrame:
    """Compute ROC AUC and mean squared error, plus the baseline error of always predicting the training failure rate.

    The ROC curve uses all orders at `num_bins` evenly spaced thresholds, which avoids sorting them.
    """
    label = col("is_failure").cast("int")
    risk = col("risk")
    bins = (
        predictions.withColumn("baseline", train_df.agg(avg(label)).scalar())
        .groupBy(floor(risk * num_bins).alias("step"))
        .agg(
            F.sum(label).alias("failed"),
            F.sum(1 - label).alias("passed"),
            F.sum((risk - label) ** 2).alias("error"),
            F.sum((col("baseline") - label) ** 2).alias("baseline_error"),
        )
        .withColumn(
            "passed_below",
            F.sum("passed").over(Window.orderBy("step")) - col("passed") / 2,
        )
    )
    holdout_count = F.sum("failed") + F.sum("passed")
    pair_count = F.sum("failed").cast("double") * F.sum("passed")
    return bins.agg(
        coalesce(holdout_count, lit(0)).alias("held_out"),
        try_divide(F.sum(col("failed") * col("passed_below")), pair_count).alias(
            "roc_area"
        ),
        (F.sum("error") / holdout_count).alias("squared_error"),
        (F.sum("baseline_error") / holdout_count).alias("baseline_squared_error"),
    )


def build_duration_features(measured_orders: DataFrame) -> DataFrame:
    """Return the position, `start_ms`, `cost_ms` and categorical tokens of each order with a positive duration."""
    valid_orders = measured_orders.filter(col("cost_ms") > 0).select("*", _channel())
    return materialize(
        valid_orders.select(*POSITION, "start_ms", "cost_ms", _categorical_tokens())
    )


def fit_duration(features: DataFrame, label_step: float = 0.01) -> PipelineModel:
    """Fit a regression on log `cost_ms` with Huber loss, which is robust to outliers from the few queued top-ups.

    Labels are rounded to multiples of `label_step` (about 1% of the duration by default), so similar orders
    aggregate into one weighted example. A step of 0 disables rounding.
    """
    label = (
        rint(log("cost_ms") / label_step) * label_step if label_step else log("cost_ms")
    )
    prior = {
        math.log(duration): 1 / len(_PRIOR_DURATIONS_MS)
        for duration in _PRIOR_DURATIONS_MS
    }
    return _fit_weighted_pipeline(
        LinearRegression(loss="huber", epsilon=1.1),
        features.withColumn("label", label),
        [],
        prior,
    )


def predict_duration(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each order's position, actual `cost_ms` and `predicted_ms`."""
    return model.transform(features).select(
        *POSITION, "cost_ms", exp("prediction").alias("predicted_ms")
    )


def evaluate_duration(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute log error, plus the baseline error of always predicting the training median."""
    return predictions.withColumn(
        "baseline", train_df.agg(percentile_approx("cost_ms", 0.5)).scalar()
    ).agg(
        count("*").alias("held_out"),
        avg(F.abs(log(col("predicted_ms") / col("cost_ms")))).alias("log_error"),
        avg(F.abs(log(col("baseline") / col("cost_ms")))).alias("baseline_log_error"),
    )


def _channel() -> Column:
    return coalesce("channel_code", lit("")).alias("channel")


def _age_ms() -> Column:
    return sent_ms() - col("start_ms")


def _is_sent_at_or_after_start() -> Column:
    return _age_ms() >= 0


def _categorical_tokens() -> Column:
    """Encode an order's categorical attributes as an array of `name=value` tokens."""
    attributes = {
        "province": col("province"),
        "channel": col("channel"),
        "hour": hour_of_day(col("start_ms")),
        "amount_doublings": floor(
            log2(greatest(col("amount").cast("double"), lit(1.0)))
        ),
    }
    return array(
        *(concat_ws("=", lit(name), value) for name, value in attributes.items())
    ).alias("traits")


def _recent_log_odds(orders: DataFrame, key: str) -> DataFrame:
    """Compute rolling failure log odds relative to the prior, per `key` and minute, from earlier notifications.

    Each order emits two rows: a placeholder at its start minute for the feature join, and its outcome at its sent minute.
    """
    event_minutes = array(
        floor_to(col("start_ms"), MINUTE_MS), floor_to(sent_ms(), MINUTE_MS)
    )
    weight = when(
        (col("as_sent") == 1) & _is_sent_at_or_after_start(),
        _HALF_WEIGHT_MS / (_HALF_WEIGHT_MS + _age_ms()),
    )

    def compute_log_odds(name: str, lookback_minutes: int) -> Column:
        lookback_window = (
            Window.partitionBy(key)
            .orderBy("minute_ms")
            .rangeBetween(-lookback_minutes * MINUTE_MS, -1)
        )
        failures, successes = (
            coalesce(F.sum(outcome).over(lookback_window), lit(0))
            for outcome in ("failed", "passed")
        )
        return log(
            (failures / _PRIOR_RATE + _PRIOR_ORDERS)
            / (successes / (1 - _PRIOR_RATE) + _PRIOR_ORDERS)
        ).alias(name)

    return materialize(
        orders.select("*", posexplode(event_minutes).alias("as_sent", "minute_ms"))
        .groupBy(key, "minute_ms")
        .agg(
            F.sum(when(col("is_failure"), weight)).alias("failed"),
            F.sum(when(~col("is_failure"), weight)).alias("passed"),
        )
        .select(
            key,
            "minute_ms",
            *(
                compute_log_odds(name, lookback_minutes)
                for name, lookback_minutes in _RECENT_OUTCOME_WINDOWS[key].items()
            ),
        )
    )


def _with_retry_flag(orders: DataFrame) -> DataFrame:
    """Add `is_retry`: 1 if a failure for the same subscriber was sent within `_RETRY_WINDOW_MS` before the order's start.

    Time is bucketed by that interval, so only the first failure in the order's bucket and the last failure in
    the previous bucket are needed. Orders without a subscriber bypass the join, which is salted to handle skew.
    """
    sent_time = sent_ms()
    start_time = col("start_ms")
    sent_bucket = floor_to(sent_time, _RETRY_WINDOW_MS)
    has_subscriber = col("subscriber_no").isNotNull()
    failures_by_bucket = (
        orders.filter(_is_sent_at_or_after_start() & col("is_failure") & has_subscriber)
        .withColumn("slot", explode(array(sent_bucket, sent_bucket + _RETRY_WINDOW_MS)))
        .groupBy("subscriber_no", "slot")
        .agg(
            F.min(when(sent_time >= col("slot"), sent_time)).alias("first_within"),
            F.max(when(sent_time < col("slot"), sent_time)).alias("last_before"),
        )
    )
    is_retry = (col("first_within") < start_time) | (
        col("last_before") >= start_time - _RETRY_WINDOW_MS
    )
    bucketed_orders = orders.filter(has_subscriber).withColumn(
        "slot", floor_to(start_time, _RETRY_WINDOW_MS)
    )
    return (
        salted_join(
            bucketed_orders,
            failures_by_bucket,
            ["subscriber_no", "slot"],
            spread_by="msg_offset",
        )
        .unionByName(orders.filter(~has_subscriber), allowMissingColumns=True)
        .select(*orders.columns, when(is_retry, 1.0).otherwise(0.0).alias("is_retry"))
    )


def _fit_weighted_pipeline(
    estimator: Estimator,
    labeled_df: DataFrame,
    numeric_cols: list[str],
    prior: dict[float, float],
) -> PipelineModel:
    """Train on one weighted row per distinct example, making each iteration much cheaper than a scan of all orders.

    `prior` maps labels to weights that add up to one pseudo-observation, which keeps predictions finite when the
    training data is empty or constant. The ridge penalty matters for a few thousand orders and decays beyond that.
    """
    prior_weights = create_map(
        *(lit(item) for entry in prior.items() for item in entry)
    )
    prior_examples = labeled_df.sparkSession.range(0, 1, 1, 1).select(
        lit(["prior"]).alias("traits"), explode(prior_weights).alias("label", "orders")
    )
    observed_examples = labeled_df.groupBy("traits", *numeric_cols, "label").agg(
        count("*").alias("orders")
    )
    examples = materialize(
        observed_examples.unionByName(prior_examples, allowMissingColumns=True).fillna(
            0.0
        )
    )
    reg_param = _RIDGE_ORDERS / examples.agg(F.sum("orders")).first()[0]
    estimator.setParams(weightCol="orders", regParam=reg_param, maxIter=40, tol=1e-4)
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="flags", vocabSize=_HASH_SPACE_SIZE
    )
    assembler = VectorAssembler(
        inputCols=["flags", *numeric_cols], outputCol="features"
    )
    return Pipeline(stages=[vectorizer, assembler, estimator]).fit(examples)
