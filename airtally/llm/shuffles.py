"""Helpers for checkpointing shuffle-heavy jobs and splitting skewed groups that are too large for one task."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, xxhash64

from airtally.operators.lookup import lookup
from airtally.session import default_settings
from airtally.storage.scratch import Materializer, scratch_tables


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that checkpoints DataFrames to shared scratch storage, which is cleaned up on exit.

    A checkpoint survives executor loss, so its shuffle files are deleted as soon as it is written.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with default_settings(spark, shuffle_cleanup_conf), scratch_tables(
        spark, label
    ) as checkpoint:
        yield checkpoint


def split_groups(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    target_weight: int,
    salt_column: str,
    checkpoint: Materializer,
) -> DataFrame:
    """Salt each group into `parts` buckets of up to roughly `target_weight`, and add each row's bucket as `part`."""
    bucket_counts = df.groupBy(*keys).agg(
        ceil(F.sum(weight) / target_weight).alias("parts")
    )
    joined = lookup(
        df, checkpoint(bucket_counts.filter(col("parts") > 1)), keys, salt_column
    ).fillna(1, "parts")
    # Include the keys in the hash so buckets stay balanced when a group comes from one bucket of an earlier split.
    return joined.withColumn("part", pmod(xxhash64(*keys, salt_column), col("parts")))
