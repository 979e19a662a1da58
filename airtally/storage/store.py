"""Write operations on output tables, shared by the folder and database backends."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtally.storage.table import Table


def validate_overwrite_partitions(
    written_partitions: Iterable[str], overwrite_partitions: Iterable[str]
) -> None:
    """Raise `ValueError` if any written partition is not among those being overwritten."""
    if unexpected := set(written_partitions) - set(overwrite_partitions):
        raise ValueError(
            f"rows fall outside the partitions being replaced: {sorted(unexpected)}"
        )


@dataclass(frozen=True)
class Change:
    """An idempotency key: a write is skipped unless its number exceeds the writer's last one applied to the table."""

    writer: str
    number: int = 0


SEED = Change("seed")


class WriteMode(StrEnum):
    """How a write affects existing rows."""

    APPEND = "append"
    REPLACE_TABLE = "replace_table"
    REPLACE_PARTITIONS = "replace_partitions"


class Store(ABC):
    """A set of tables, each supporting one writer at a time.

    New rows are fully materialized before a table is modified, so a write can read the table it overwrites
    and a failed job leaves the table unchanged.
    """

    @abstractmethod
    def read(self, table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. Return an empty DataFrame if the table was never written."""

    @abstractmethod
    def checkpoint_folder(self, job: str) -> str:
        """Return the checkpoint location for the streaming query `job` that writes to this store."""

    @abstractmethod
    def tidy(self, table: Table) -> None:
        """Compact a table fragmented by many small appends, without changing its rows."""

    @abstractmethod
    def settle(self, table: Table) -> dict[str, int]:
        """Complete any interrupted write and return the last applied change number for each writer."""

    @abstractmethod
    def _write(
        self,
        table: Table,
        df: DataFrame,
        mode: WriteMode,
        partitions: Sequence[str],
        change: Change | None,
    ) -> None:
        """Atomically write `df` and record `change`."""

    def seed(self, table: Table, df: DataFrame) -> None:
        """Load initial rows into a new table. Skip a table already in use, to avoid overwriting later writes."""
        if not self.settle(table) and self.read(table).isEmpty():
            self._replace(table, df, None, SEED)

    def replace(
        self, table: Table, df: DataFrame, partitions: Sequence[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, which must cover every row of `df`."""
        self.settle(table)
        self._replace(table, df, partitions, None)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, df)
        return self.read(table)

    def read_one(self, table: Table, value: str) -> DataFrame:
        """Read the rows whose `partition_by` column equals `value`, such as a single day."""
        return self.read(table, [value]).filter(col(table.partition_by) == value)

    def replace_one(self, table: Table, df: DataFrame, value: str) -> None:
        """Overwrite only the rows whose `partition_by` column equals `value`."""
        is_retained = ~col(table.partition_by).eqNullSafe(value)
        self.merge(
            table,
            df,
            lambda existing, new: existing.filter(is_retained).unionByName(new),
            partitions=[value],
        )

    def append(self, table: Table, df: DataFrame, change: Change | None = None) -> None:
        """Append `df` without modifying existing rows."""
        if self._is_due(table, change):
            self._write(table, table.as_stored(df), WriteMode.APPEND, (), change)

    def insert_missing(self, table: Table, df: DataFrame, on: Sequence[str]) -> None:
        """Insert the rows of `df` that match no existing row on the join keys `on`.

        If the table is partitioned by one of those keys, only the partitions present in `df` are scanned.
        """
        self.settle(table)
        partitions = table.partitions_in(df) if table.partition_by in on else None
        self.append(
            table,
            df.join(
                self.read(table, partitions).select(*on).distinct(),
                list(on),
                "left_anti",
            ),
        )

    def synchronize(self, table: Table, df: DataFrame) -> None:
        """Update a partitioned table to match `df` with minimal writes.

        Partitions containing stale rows are overwritten, and missing rows are appended to the others. `df` is
        evaluated several times, so materialize or cache it first.
        """
        self.settle(table)
        df = table.conform(df)
        stale_partitions = table.partitions_in(self.read(table).exceptAll(df))
        self.replace(
            table, df.filter(table.falls_in(stale_partitions)), stale_partitions
        )
        self.append(table, df.exceptAll(self.read(table)))

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change: Change | None = None,
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` with `merge_fn(existing rows, df)`.

        Pass `partitions` if they are already known, to avoid an extra scan of `df`.
        """
        if not self._is_due(table, change):
            return
        if partitions is None or table.partition_by is None:
            partitions = table.partitions_in(df)
        self._replace(
            table,
            merge_fn(self.read(table, partitions), table.conform(df)),
            partitions,
            change,
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key."""
        self.merge(
            table,
            df,
            lambda existing, new: existing.join(
                new, list(table.key), "left_anti"
            ).unionByName(new),
        )

    def increment(
        self,
        table: Table,
        df: DataFrame,
        change: Change,
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Add the counters in `df` to the existing counters with the same key, inserting rows for new keys."""
        columns = table.schema.names
        group_cols = [
            name for name in columns if name in (*table.key, table.partition_by)
        ]
        sums = [F.sum(name).alias(name) for name in columns if name not in group_cols]
        self.merge(
            table,
            df,
            lambda existing, new: existing.unionByName(new)
            .groupBy(*group_cols)
            .agg(*sums),
            change,
            partitions,
        )

    def _is_due(self, table: Table, change: Change | None) -> bool:
        last_applied = self.settle(table)
        return change is None or change.number > last_applied.get(change.writer, -1)

    def _replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Sequence[str] | None,
        change: Change | None,
    ) -> None:
        if partitions is None:
            self._write(table, table.as_stored(df), WriteMode.REPLACE_TABLE, (), change)
        elif partitions:
            self._write(
                table,
                table.as_stored(df),
                WriteMode.REPLACE_PARTITIONS,
                table.partitions_of(partitions),
                change,
            )
