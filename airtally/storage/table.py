"""Output table definitions."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when
from pyspark.sql.types import StringType, StructField, StructType

FALLBACK_PARTITION = "other"
_DAY_PARTITION_PATTERN = "20[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"


@dataclass(frozen=True)
class Table:
    """An output table definition: its DDL schema, key columns and an optional string column to partition by.

    Each `partition_by` value matching the `own_partition` regex gets its own partition; the rest share a fallback
    partition. This prevents a gateway that sends random request IDs from creating millions of day partitions.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    own_partition: str = _DAY_PARTITION_PATTERN

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def partition_column(self) -> str:
        """The derived column, such as `by_day`, that stores each row's partition name."""
        return f"by_{self.partition_by}"

    @property
    def stored_schema(self) -> StructType:
        """The schema produced by `as_stored`, including any partition column."""
        partition_fields = (
            []
            if self.partition_by is None
            else [StructField(self.partition_column, StringType())]
        )
        return StructType([*self.schema, *partition_fields])

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.conform(spark.range(1).select().limit(0))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of `df` to match the table's schema. Missing columns become null."""
        return df.to(self.schema)

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema and add the partition column if the table is partitioned."""
        return (
            self.conform(df)
            if self.partition_by is None
            else self.conform(df).select("*", self._partition())
        )

    def partitions_of(self, values: Iterable[str]) -> list[str]:
        """Return the distinct partition names for `values`. A partition name maps to itself."""
        return sorted(
            {
                value if re.fullmatch(self.own_partition, value) else FALLBACK_PARTITION
                for value in values
            }
        )

    def partitions_in(self, df: DataFrame) -> list[str] | None:
        """Return the names of the partitions present in `df`, or None if the table is unpartitioned."""
        if self.partition_by is None:
            return None
        return sorted(df.agg(collect_set(self._partition())).first()[0])

    def falls_in(self, partitions: Iterable[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self._partition().isin(list(partitions))

    def _partition(self) -> Column:
        value = col(self.partition_by)
        matches_pattern = value.rlike(rf"\A(?:{self.own_partition})\z")
        return (
            when(matches_pattern, value)
            .otherwise(FALLBACK_PARTITION)
            .alias(self.partition_column)
        )
