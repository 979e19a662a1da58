"""Data quality reports: feed profiling, acceptance counts, arrival delays and province lookup coverage."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    schema_of_variant,
    struct,
    translate,
    try_parse_json,
    when,
)

from airtally.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    day_key,
    sent_day,
    sent_ms,
)
from airtally.operators.lookup import lookup
from airtally.records.provinces import coalesce_unknown
from airtally.reports.indicators import with_measures, sum_measures
from airtally.storage.scratch import materialize

# Lower bounds of delay buckets 1 to 6. Bucket 0 holds negative delays, where an order arrives before its start time.
DELAY_BUCKETS_MS = (0, 10 * SECOND_MS, MINUTE_MS, 10 * MINUTE_MS, HOUR_MS, DAY_MS)

# Maps variant type name prefixes to JSON types. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def compute_acceptance_funnel(parsed: DataFrame) -> DataFrame:
    """Count the messages at each funnel stage, from raw message to paid order, per topic and arrival day."""
    return parsed.groupBy("topic", sent_day()).agg(
        count("*").alias("messages"),
        count_if("is_record").alias("records"),
        count_if("is_notification").alias("notifications"),
        count_if("is_accepted").alias("accepted"),
        count_if("is_order").alias("total"),
        count_if(col("is_order") & col("is_success")).alias("success"),
        count_if(col("is_order") & col("is_paid")).alias("paid"),
    )


def summarize_service_results(parsed: DataFrame) -> DataFrame:
    """Count records per arrival day, service and interface result, with their share of the service's daily total."""
    service = translate("service_name", string.ascii_uppercase, string.ascii_lowercase)
    raw_counts = (
        parsed.filter("is_record")
        .groupBy(sent_day(), "service_name", "interface_result")
        .count()
    )
    # A struct join key is null-safe, so rows with a null service still match.
    service_day = struct("sent_day", service.alias("service")).alias("service_day")
    counts = materialize(
        raw_counts.groupBy(service_day, "interface_result").agg(
            F.sum("count").alias("records")
        )
    )
    totals = materialize(
        counts.groupBy("service_day").agg(F.sum("records").alias("all_records"))
    )
    return lookup(counts, totals, ["service_day"], spread_by="interface_result").select(
        "service_day.*",
        "interface_result",
        "records",
        (col("records") / col("all_records")).alias("share"),
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the record count, share, and first and last arrival day for each top-level field and JSON type."""
    records = messages.filter(col("payload").rlike(r"\A[ \t\r\n]*\{")).select(
        sent_ms().alias("sent_ms"),
        explode(array(try_parse_json("payload"))).alias("record"),
    )
    fields = records.filter(col("record").isNotNull()).lateralJoin(
        messages.sparkSession.tvf.variant_explode_outer(col("record").outer())
    )
    # Each record explodes to exactly one row at position 0, or to a single row with a null position if it is empty.
    field_stats = materialize(
        fields.groupBy(
            col("key").alias("field_name"),
            schema_of_variant("value").substr(1, 7).alias("type"),
        ).agg(
            count("*").alias("records"),
            count_if(coalesce("pos", lit(0)) == 0).alias("first_members"),
            F.min("sent_ms").alias("first_ms"),
            F.max("sent_ms").alias("last_ms"),
        )
    )
    json_type = coalesce(
        *(
            when(col("type").startswith(prefix), name)
            for prefix, name in _JSON_TYPES.items()
        ),
        lit("number")
    )
    return (
        field_stats.filter(col("field_name").isNotNull())
        .groupBy("field_name", json_type.alias("kind"))
        .agg(
            F.sum("records").alias("records"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
        .select(
            "field_name",
            "kind",
            "records",
            (col("records") / field_stats.agg(F.sum("first_members")).scalar()).alias(
                "share"
            ),
            day_key(col("first_ms")).alias("first_sent_day"),
            day_key(col("last_ms")).alias("last_sent_day"),
        )
    )


def summarize_arrival_delays(timed_orders: DataFrame) -> DataFrame:
    """Return order count, revenue and cumulative share of orders per topic and start-to-send delay bucket."""
    delay = sent_ms() - col("start_ms")
    bucket = sum((delay >= lower_bound).cast("int") for lower_bound in DELAY_BUCKETS_MS)
    topic_window = Window.partitionBy("topic")
    cumulative_share = F.sum("total").over(topic_window.orderBy("band")) / F.sum(
        "total"
    ).over(topic_window)
    bucket_totals = sum_measures(
        with_measures(timed_orders), "topic", bucket.alias("band")
    )
    return bucket_totals.select(
        "topic", "band", "total", "money", cumulative_share.alias("cumulative_share")
    )


def compute_province_code_coverage(
    orders: DataFrame, province_lookup: DataFrame
) -> DataFrame:
    """Classify each province code as `matched`, `unknown` (missing from the lookup table) or `unused` (no orders)."""
    status = (
        when(col("province").isNull(), "unknown")
        .when(col("total").isNull(), "unused")
        .otherwise("matched")
    )
    return (
        sum_measures(with_measures(orders), "province_code")
        .join(
            province_lookup.select("province_code", "province"), "province_code", "full"
        )
        .select(
            "province_code",
            coalesce_unknown(col("province")).alias("province"),
            status.alias("status"),
            "total",
            "money",
        )
        .fillna(0)
    )
