"""Select the first row or top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, struct

_NUM_SALTS = 256


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys and `columns` of each group's first row, using partial aggregation to reduce the shuffle."""
    first_row = min_by(struct(*columns), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based rank in the column named by `place`.

    Spark pushes a row number limit down before the shuffle, so each task emits at most `limit` rows per group.
    This optimization applies only to small limits; for larger ones, salted subgroups are limited first.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(place, row_number).filter(col(place) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *keys, pmod(F.hash(*df.columns), lit(_NUM_SALTS))).drop(
            place
        )
    return take_top_n(df, *keys)
