"""Load gateway log files into a topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtally.reports.logs import find_unsent_lines
from airtally.sources.brokers import Broker
from airtally.sources.text_files import read_lines
from airtally.storage.scratch import materialize_with_cleanup


def publish_files(
    broker: Broker,
    paths: str | Sequence[str],
    topic: str,
    line_break: str | None = None,
) -> None:
    """Publish each line of the text files as a keyless message, without parsing, trimming or filtering."""
    broker.publish(
        topic,
        read_lines(broker.spark, paths, line_break).withColumnRenamed(
            "line_text", "payload"
        ),
    )


def publish_missing(broker: Broker, lines: DataFrame, topic: str) -> DataFrame:
    """Publish and return the unsent numbered lines, found by comparing occurrence counts in the logs and topics.

    Progress is derived solely from topic contents, so this can resume a load after any interruption.
    """
    unsent_lines = materialize_with_cleanup(
        broker.spark, lambda: find_unsent_lines(lines, broker.read())
    )
    return broker.publish_with_receipts(
        topic, unsent_lines.withColumnRenamed("line_text", "payload")
    )
