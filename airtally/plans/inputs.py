"""Shared readers that load job inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airtally.records import notifications, order_table, provinces
from airtally.session import tune
from airtally.sources.brokers import FolderBroker
from airtally.sources.tables import read_table, table_path
from airtally.storage.folder import FolderStore
from airtally.storage.paths import HadoopPath
from airtally.streaming.job import Subscription


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages from all topics."""
    return read_table(tune(spark), data_dir, "topup_messages")


def create_backlog_subscription(spark: SparkSession, data_dir: str) -> Subscription:
    """Create a subscription that streams all messages directly from the data directory, with no rate limit."""
    return Subscription.backlog(
        FolderBroker(tune(spark), table_path(data_dir, "topup_messages"))
    )


def read_province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps province codes to names."""
    return provinces.dictionary(read_table(spark, data_dir, "province_lines"))


def parse_orders(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Parse orders from the raw messages, optionally filtered to one day."""
    return notifications.extract_orders(read_messages(spark, data_dir), day)


def read_orders(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Read orders, optionally for one day, parsing only messages not covered by an order table in `data_dir`.

    If the directory has an order table but no messages, orders are read from the table alone.
    """
    store = FolderStore(tune(spark), data_dir)
    if not store.holds(order_table.ORDERS):
        return parse_orders(spark, data_dir, day)
    if HadoopPath.of(spark, table_path(data_dir, "topup_messages")).exists():
        return order_table.read_current_orders(
            store, read_messages(spark, data_dir), day
        )
    return order_table.read_topic_orders(store, day).drop("province")


def read_province_orders(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Read orders enriched with `province` from the current lookup table."""
    return provinces.with_province(
        read_orders(spark, data_dir, day), read_province_names(spark, data_dir)
    )
