"""Reconcile gateway log files against the messages delivered to the topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from airtally.operators.lookup import salted_join
from airtally.operators.ordered import OrderedGroups
from airtally.records import notifications
from airtally.storage.scratch import materialize


def summarize_delivery_by_file(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count, per log file, the lines whose text was never sent, or sent fewer, as many or more times than logged."""
    logged_hashes = lines.select(
        notifications.hash_text("line_text").alias("text"), "file_name", "line_no"
    )
    sent_hashes = messages.filter(col("payload").isNotNull()).select(
        notifications.hash_text("payload").alias("text")
    )
    occurrences = materialize(
        logged_hashes.groupBy("text", "file_name").agg(
            count("*").alias("lines"), F.min("line_no").alias("first_line")
        )
    )
    delivery_counts = (
        occurrences.select("text", "lines")
        .unionByName(sent_hashes, allowMissingColumns=True)
        .groupBy("text")
        .agg(
            F.sum("lines").alias("logged"),
            count_if(col("lines").isNull()).alias("sent"),
        )
        .filter(col("logged").isNotNull())
    )
    logged_count = col("logged")
    sent_count = col("sent")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    return (
        occurrences.join(delivery_counts, "text")
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("line_count"),
            count_lines_where(sent_count == 0).alias("unsent"),
            count_lines_where((sent_count > 0) & (sent_count < logged_count)).alias(
                "undersent"
            ),
            count_lines_where(sent_count == logged_count).alias("matched"),
            count_lines_where(sent_count > logged_count).alias("oversent"),
            F.min(when(sent_count == 0, col("first_line"))).alias("first_unsent_line"),
        )
    )


def find_unsent_lines(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the log lines missing from the topics.

    If a text was sent n times, its first n lines by file name and line number count as sent. Only partially sent
    texts need row numbers, which are computed in chunks to handle groups of any size.
    """
    hashed_lines = lines.select(
        "file_name",
        "line_no",
        "line_text",
        notifications.hash_text("line_text").alias("text"),
    )
    sent_hashes = messages.filter(col("payload").isNotNull()).select(
        notifications.hash_text("payload").alias("text")
    )
    is_sent = col("line_no").isNull()
    undersent_counts = (
        hashed_lines.select("text", "line_no")
        .unionByName(sent_hashes, allowMissingColumns=True)
        .groupBy("text")
        .agg(count_if(is_sent).alias("sent"), count_if(~is_sent).alias("logged"))
        .filter(col("sent") < col("logged"))
    )
    with_counts = salted_join(
        hashed_lines, undersent_counts, ["text"], struct("file_name", "line_no")
    )
    candidates = materialize(with_counts.filter(col("sent").isNotNull()))
    partially_sent = OrderedGroups.by_range(
        candidates.filter(col("sent") > 0), ["text"], ["file_name", "line_no"]
    )
    remainder = (
        partially_sent.with_running_total("place", lit(1))
        .filter(col("place") > col("sent"))
        .drop("place")
    )
    return (
        candidates.filter(col("sent") == 0)
        .unionByName(remainder)
        .select("file_name", "line_no", "line_text")
    )
