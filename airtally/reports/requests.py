"""Request-level reports: duplicates, conflicting outcomes, missing responses, retries and double charges.

Per-request logic uses aggregates, so partial aggregation reduces heavily skewed request IDs before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from airtally.functions.clock import day_key, floor_to
from airtally.operators.ordered import OrderedGroups
from airtally.records.notifications import (
    hash_text,
    deduplicate_requests,
    filter_valid_start_time,
)
from airtally.sources.tables import ARRIVAL_ORDER


def summarize_duplicates(orders: DataFrame) -> DataFrame:
    """Count each day's first notifications (`requests`), exact duplicates (`resent`) and revisions (`revised`)."""
    distinct_payloads = orders.groupBy(
        "day", "request_id", "fee", hash_text("payload")
    ).agg(
        count("*").alias("copies"),
        F.sum("fee").alias("money"),
        F.min(struct(*ARRIVAL_ORDER)).alias("arrival"),
    )
    requests = distinct_payloads.groupBy("day", "request_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("texts"),
        F.sum("money").alias("money"),
        min_by("fee", "arrival").alias("first_fee"),
    )
    return requests.groupBy("day").agg(
        F.sum("copies").alias("total"),
        F.sum("money").alias("money"),
        count("*").alias("requests"),
        F.sum("first_fee").alias("request_money"),
        F.sum(col("copies") - col("texts")).alias("resent"),
        F.sum(col("texts") - 1).alias("revised"),
    )


def find_conflicting_requests(orders: DataFrame) -> DataFrame:
    """Find requests whose orders have conflicting success flags or fees."""
    arrival_order = struct(*ARRIVAL_ORDER)
    requests = orders.groupBy("request_id").agg(
        count("*").alias("notifications"),
        count_if("is_success").alias("successes"),
        F.min("fee").alias("min_fee"),
        F.max("fee").alias("max_fee"),
        min_by("business_result", arrival_order).alias("first_result"),
        max_by("business_result", arrival_order).alias("last_result"),
    )
    has_mixed_outcomes = col("successes").between(1, col("notifications") - 1)
    return requests.filter(has_mixed_outcomes | (col("min_fee") != col("max_fee")))


def summarize_submit_outcomes(orders_and_submits: DataFrame) -> DataFrame:
    """Count requests per day that succeeded, failed, got no response, or got a response with no matching submit."""
    requests = orders_and_submits.groupBy("day", "request_id").agg(
        bool_or("is_submit").alias("asked"),
        bool_or("is_order").alias("answered"),
        bool_or(col("is_order") & col("is_success")).alias("granted"),
        min_by("amount", when(col("is_submit"), struct(*ARRIVAL_ORDER))).alias(
            "amount"
        ),
    )
    has_submit = col("asked")
    has_response = col("answered")
    has_success = col("granted")
    return requests.groupBy("day").agg(
        count_if(has_submit & has_success).alias("succeeded"),
        count_if(has_submit & has_response & ~has_success).alias("failed"),
        count_if(~has_response).alias("unanswered"),
        count_if(~has_submit).alias("unsolicited"),
        coalesce(F.sum(when(~has_response, col("amount"))), lit(0)).alias(
            "unanswered_money"
        ),
    )


def retry_recovery(orders: DataFrame, within_ms: int) -> DataFrame:
    """Count failed requests per day and province, and those whose subscriber retried successfully within `within_ms`.

    Attempts are bucketed by start time into intervals of `within_ms`, and each success is replicated to the previous
    bucket. A failure can then be matched within its own bucket, which holds at most a few rows per millisecond.
    """
    start = col("start_ms")
    is_success = col("is_success")
    attempts = (
        _get_first_attempts(orders, "province", "is_success")
        .groupBy(
            "subscriber_no",
            start,
            is_success,
            when(~is_success, col("province")).alias("province"),
        )
        .agg(count("*").alias("requests"))
    )
    bucket = floor_to(start, within_ms)
    # Sort by start time descending, with failures before successes that start in the same millisecond.
    lookahead_window = (
        Window.partitionBy("subscriber_no", "slot")
        .orderBy(start.desc(), is_success)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    recovered_count = when(col("wait_ms") <= within_ms, col("requests"))
    return (
        attempts.withColumn(
            "slot", explode(array(bucket, when(is_success, bucket - within_ms)))
        )
        .filter(col("slot").isNotNull())
        .withColumn(
            "wait_ms", F.min(when(is_success, start)).over(lookahead_window) - start
        )
        .filter(~is_success)
        .groupBy(day_key(start).alias("day"), "province")
        .agg(
            F.sum("requests").alias("failures"),
            coalesce(F.sum(recovered_count), lit(0)).alias("recovered"),
            (F.sum(recovered_count * col("wait_ms")) / F.sum(recovered_count)).alias(
                "mean_wait_ms"
            ),
        )
    )


def find_double_charges(orders: DataFrame, within_ms: int) -> DataFrame:
    """Find requests that charged a subscriber within `within_ms` of a previous charge for the same fee."""
    charges = _get_first_attempts(orders, "fee").filter(col("fee") > 0)
    return (
        OrderedGroups.by_range(
            charges, ["subscriber_no", "fee"], ["start_ms", "request_id"]
        )
        .with_previous("previous")
        .select(
            "request_id",
            col("previous.request_id").alias("previous_request_id"),
            "subscriber_no",
            "fee",
            (col("start_ms") - col("previous.start_ms")).alias("gap_ms"),
        )
        .filter(col("gap_ms") <= within_ms)
    )


def _get_first_attempts(orders: DataFrame, *columns: str) -> DataFrame:
    """Return each request's first order with a valid start time, dropping those with a null subscriber."""
    first_attempts = deduplicate_requests(
        filter_valid_start_time(orders), ["subscriber_no", "start_ms", *columns]
    )
    return first_attempts.filter(col("subscriber_no").isNotNull())
