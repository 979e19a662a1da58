"""Streaming jobs that process all available data in a data directory and return the stored results.

Most run without a rate limit because they process a backlog. When rerun with the same `output`, a stream reads only
the files added since the previous run. Use a separate output for each job.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from airtally.functions.amounts import cast_decimal_columns
from airtally.plans.inputs import (
    create_backlog_subscription,
    read_messages,
    read_province_names,
)
from airtally.records import legacy, order_table, provinces
from airtally.reports.indicators import (
    DAY_TOTALS,
    HOUR_PAID,
    HOUR_PROVINCE_FAILURES,
    PROVINCE_SUCCESS_RATE,
    roll_up_all_grains,
)
from airtally.sources.brokers import BATCH_SECONDS, INTAKE_LIMIT
from airtally.sources.tables import read_table
from airtally.sources.text_files import read_numbered_lines
from airtally.storage.folder import Output, open_store
from airtally.storage.store import Store
from airtally.streaming.alerts import LiveAlerts
from airtally.streaming.consumer import DEFAULT_GROUP
from airtally.streaming.job import Subscription
from airtally.streaming.keyed import OrderState, SubscriberSessions
from airtally.streaming.monitor import (
    BATCH_LOG,
    DayCounter,
    LoggingMonitor,
    Monitor,
    take_over,
)
from airtally.streaming.order_feed import OrderFeed
from airtally.streaming.pairing import SubmitPairing
from airtally.streaming.throttle import get_max_partition_size
from airtally.streaming.totals import (
    ClosedHours,
    CorrectedProvinceTotals,
    DistinctMinuteTotals,
    ProvinceMinuteTotals,
    SlidingFailureRate,
)


def topup_monitor(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    group: str = DEFAULT_GROUP,
    topics: list[str] | None = None,
    dictionary: str | None = None,
    batch_seconds: int = BATCH_SECONDS,
    intake_limit: int | None = None,
    until_stopped: bool = False,
) -> DataFrame:
    """Run the monitoring job over the topics and return the union of its four indicator tables.

    `dictionary` is a province lookup file that overrides the data directory's. `intake_limit` caps messages per second
    per partition; 0 disables the limit. It defaults to 100 with `until_stopped`, and to unlimited for a backlog.
    """
    if intake_limit is None:
        intake_limit = INTAKE_LIMIT if until_stopped else 0
    subscription = Subscription(
        create_backlog_subscription(spark, data_dir).broker,
        topics,
        batch_seconds,
        intake_limit or None,
    )
    province_names = (
        provinces.dictionary(read_numbered_lines(spark, dictionary))
        if dictionary
        else read_province_names(spark, data_dir)
    )
    monitor = Monitor(subscription, open_store(spark, output), province_names, group)
    if until_stopped:
        monitor.start().awaitTermination()
    else:
        monitor.catch_up()
    return cast_decimal_columns(_union_indicators(monitor.store))


def throttled_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    allowance: int = BATCH_SECONDS * INTAKE_LIMIT,
    max_batches: int = 10,
) -> DataFrame:
    """Run the monitor on a backlog with up to `allowance` messages per partition per batch, and return the batch log.

    The limit is raised as needed to finish within `max_batches`; set `max_batches` to 0 to leave it unchanged.
    """
    if max_batches:
        allowance = max(
            allowance,
            -(-get_max_partition_size(read_messages(spark, data_dir)) // max_batches),
        )
    subscription = replace(
        create_backlog_subscription(spark, data_dir),
        batch_seconds=1,
        intake_limit=allowance,
        paced=False,
    )
    monitor = LoggingMonitor(
        subscription, open_store(spark, output), read_province_names(spark, data_dir)
    ).catch_up()
    return monitor.store.read(BATCH_LOG).drop("batch_range")


def topup_monitor_resume(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Migrate an existing deployment by resuming from its stored offsets and incrementing its daily counters."""
    store = open_store(spark, output)
    day_hashes = read_table(spark, data_dir, "day_hashes")
    take_over(store, read_table(spark, data_dir, "offset_hashes"), day_hashes)
    DayCounter(create_backlog_subscription(spark, data_dir), store, group).catch_up()

    legacy_counters = legacy.day_counters(day_hashes)
    previous = col("total_before")
    action = (
        when(previous.isNull(), "inserted")
        .when(previous == col("total"), "kept")
        .otherwise("updated")
    )
    return cast_decimal_columns(
        store.read(DAY_TOTALS)
        .join(
            legacy_counters.select("day", col("total").alias("total_before")),
            "day",
            "left",
        )
        .withColumn("merge_action", action)
        .drop("total_before")
    )


def stream_day_totals(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Maintain running daily totals of order count, success count, amount and processing time."""
    return cast_decimal_columns(
        DayCounter(*_open_source_and_store(spark, data_dir, output))
        .catch_up()
        .day_totals()
    )


def stream_all_indicators(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Maintain the five measures by minute and province, and roll them up to every coarser grain."""
    job = ProvinceMinuteTotals(
        *_open_source_and_store(spark, data_dir, output),
        read_province_names(spark, data_dir),
    ).catch_up()
    return cast_decimal_columns(roll_up_all_grains(job.measures()))


def stream_order_table(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Update the order table incrementally, parsing only messages added since the last run."""
    job = OrderFeed(
        *_open_source_and_store(spark, data_dir, output),
        read_province_names(spark, data_dir),
    ).catch_up()
    return cast_decimal_columns(
        order_table.read_topic_orders(job.store).select(*order_table.BASE_COLUMNS)
    )


def stream_order_state(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Maintain each request's latest outcome; out-of-order notifications never overwrite a newer one."""
    job = OrderState(
        *_open_source_and_store(spark, data_dir, output),
        read_province_names(spark, data_dir),
    ).catch_up()
    state = job.store.read(job.table)
    return cast_decimal_columns(
        state.select(
            "request_id",
            "province",
            "business_result",
            "fee",
            "end_ms",
            "notifications",
        )
    )


def stream_distinct_minute_totals(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Maintain per-minute totals, deduplicating resent notifications."""
    return cast_decimal_columns(
        DistinctMinuteTotals(*_open_source_and_store(spark, data_dir, output))
        .catch_up()
        .totals()
    )


def stream_sliding_failure_rate(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Track each province's failure rate over a 15-minute window that slides every 5 minutes."""
    return (
        SlidingFailureRate(
            *_open_source_and_store(spark, data_dir, output),
            read_province_names(spark, data_dir),
        )
        .catch_up()
        .rates()
    )


def stream_closed_hours(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Finalize each hourly window ten minutes after it ends, and route late-arriving orders to a side table."""
    return cast_decimal_columns(
        ClosedHours(
            *_open_source_and_store(spark, data_dir, output),
            read_province_names(spark, data_dir),
        )
        .catch_up()
        .hours()
    )


def stream_submit_notify_join(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Join submit events to their notifications, and flag those with no match within ten minutes."""
    return (
        SubmitPairing(*_open_source_and_store(spark, data_dir, output))
        .catch_up()
        .pairs()
    )


def stream_subscriber_sessions(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Sessionize each subscriber's attempts to measure the number of attempts per top-up."""
    return cast_decimal_columns(
        SubscriberSessions(*_open_source_and_store(spark, data_dir, output))
        .catch_up()
        .sessions()
    )


def stream_dictionary_refresh(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Aggregate orders by province name as of their send time, applying lookup updates as they take effect."""
    job = CorrectedProvinceTotals(
        *_open_source_and_store(spark, data_dir, output),
        read_province_names(spark, data_dir),
        read_updates=lambda: read_table(spark, data_dir, "province_updates"),
    )
    return cast_decimal_columns(job.catch_up().totals())


def stream_live_alerts(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Raise and clear per-province alerts for failure rate spikes and feed inactivity."""
    return (
        LiveAlerts(
            *_open_source_and_store(spark, data_dir, output),
            read_province_names(spark, data_dir),
        )
        .catch_up()
        .events()
    )


def _open_source_and_store(
    spark: SparkSession, data_dir: str, output: Output
) -> tuple[Subscription, Store]:
    return create_backlog_subscription(spark, data_dir), open_store(spark, output)


def _union_indicators(store: Store) -> DataFrame:
    period_columns = {
        DAY_TOTALS: "day",
        HOUR_PROVINCE_FAILURES: "hour",
        PROVINCE_SUCCESS_RATE: None,
        HOUR_PAID: "hour",
    }
    combined = None
    for table, period_column in period_columns.items():
        df = store.read(table).withColumns(
            {
                "indicator": lit(table.name),
                "period": col(period_column) if period_column else lit("ALL"),
            }
        )
        if table is PROVINCE_SUCCESS_RATE:
            df = df.drop("total", "success")
        combined = (
            df
            if combined is None
            else combined.unionByName(df, allowMissingColumns=True)
        )
    measures = (
        "total",
        "success",
        "money",
        "time_ms",
        "failures",
        "success_pct",
        col("paid_count").alias("paid"),
    )
    return combined.fillna({"province": "ALL"}).select(
        "indicator", "period", "province", *measures
    )
