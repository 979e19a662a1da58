"""Running totals and lags over groups too large for a single task.

A window over an entire province or partition sorts all its rows in one task. These operators instead split each
group into consecutive chunks, apply the window within each chunk, and propagate one summary row per chunk
across chunk boundaries. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from airtally.storage.scratch import materialize

POSITION_BITS = 20


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and split into consecutive chunks by `order`, which must have no ties within a group."""

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_position(
        cls, df: DataFrame, keys: Sequence[str], position_col: str
    ) -> OrderedGroups:
        """Chunk by an integer position that is unique per key. Each chunk spans 2^20 positions, bounding its size."""
        return cls(
            materialize(df).withColumn(
                "_chunk", shiftright(position_col, POSITION_BITS)
            ),
            keys,
            [position_col],
        )

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Chunk by range partitioning on any sort order, giving roughly equal chunk sizes even for skewed data.

        Sampling the range boundaries reads `df` an extra time, so materialize it first if it is expensive to compute.
        """
        partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
            "_chunk", spark_partition_id()
        )
        return cls(materialize(partitioned_df), keys, order_by)

    def looking_back(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the lag of `value` as `output_col`. It needs no extra shuffle, but is null for each chunk's first row."""
        return replace(
            self,
            chunked=self.chunked.withColumn(
                output_col, lag(value).over(self._within_chunk())
            ),
        )

    def with_running_total(self, output_col: str, value: Column) -> DataFrame:
        """Add the group's cumulative sum of `value`, including the current row, as `output_col`."""
        preceding_chunks_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_chunk")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        chunk_offsets = (
            self.chunked.groupBy(*self.keys, "_chunk")
            .agg(F.sum(value).alias("_carried"))
            .withColumn(
                "_carried",
                coalesce(F.sum("_carried").over(preceding_chunks_window), lit(0)),
            )
        )
        cumulative_window = self._within_chunk().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            self.chunked.withColumn(output_col, F.sum(value).over(cumulative_window))
            .join(chunk_offsets, [*self.keys, "_chunk"])
            .withColumn(output_col, col(output_col) + col("_carried"))
            .drop("_chunk", "_carried")
        )

    def with_previous(self, output_col: str) -> DataFrame:
        """Add a struct of the previous row's ordering columns as `output_col`, or null for each group's first row."""
        sort_key = struct(*self.order)
        chunk_boundaries = (
            self.chunked.groupBy(*self.keys, "_chunk")
            .agg(F.max(sort_key).alias("_carried"))
            .withColumn(
                "_carried",
                lag("_carried").over(Window.partitionBy(*self.keys).orderBy("_chunk")),
            )
            .filter(col("_carried").isNotNull())
        )
        return (
            self.chunked.withColumn(
                output_col, lag(sort_key).over(self._within_chunk())
            )
            .join(chunk_boundaries, [*self.keys, "_chunk"], "left")
            .withColumn(output_col, coalesce(output_col, "_carried"))
            .drop("_chunk", "_carried")
        )

    def _within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_chunk").orderBy(*self.order)
