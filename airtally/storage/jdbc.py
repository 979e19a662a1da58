"""Tables stored in a relational database such as MySQL or PostgreSQL."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from airtally.storage.store import (
    Change,
    WriteMode,
    Store,
    validate_overwrite_partitions,
)
from airtally.storage.table import Table

_CHANGES = Table(
    "airtally_changes", "table_name string, writer string, last_number bigint"
)
_CHANGES_COLUMN_TYPES = "table_name VARCHAR(128), writer VARCHAR(128)"


class JdbcStore(Store):
    """Loads a staging table in parallel, then copies its rows to the target and records the change in one transaction.

    `properties` are JDBC connection properties such as user and password. `connections` limits the number of
    concurrent write tasks. Streaming queries also require `checkpoints`, a durable shared checkpoint folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 10,
        checkpoints: str | None = None,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections
        self._checkpoints = checkpoints
        self._created: set[str] = set()
        self._creating = Lock()
        self._save(
            _CHANGES.empty(spark), _CHANGES.name, "ignore", _CHANGES_COLUMN_TYPES
        )
        with self._transaction() as connection:
            self._quote_mark = connection.getMetaData().getIdentifierQuoteString()

    def read(self, table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read with one task per partition. Predicate pushdown is disabled as the database may be case-insensitive."""
        self._create(table)
        predicates = None
        if table.partition_by is not None:
            column = self._quoted(table.partition_column)
            selected = (
                self._partitions_of(table, table.name)
                if partitions is None
                else partitions
            )
            predicates = [
                f"{column} = '{name}'" for name in table.partitions_of(selected)
            ]
        reader = self._spark.read.option("pushDownPredicate", False)
        return table.conform(
            reader.jdbc(
                self._url,
                table.name,
                predicates=predicates,
                properties=self._properties,
            )
        )

    def checkpoint_folder(self, job: str) -> str:
        if self._checkpoints is None:
            raise ValueError("a stream into a database needs a checkpoint folder")
        return f"{self._checkpoints}/{job}"

    def tidy(self, table: Table) -> None:
        """No-op: the database manages its own storage."""

    def settle(self, table: Table) -> dict[str, int]:
        query = (
            f"SELECT {self._quoted('writer', 'last_number')} FROM {_CHANGES.name}"
            f" WHERE {self._quoted('table_name')} = ?"
        )
        return {
            writer: int(number) for writer, number in self._select(query, table.name)
        }

    def _write(
        self,
        table: Table,
        df: DataFrame,
        mode: WriteMode,
        partitions: Sequence[str],
        change: Change | None,
    ) -> None:
        self._create(table)
        staging_table = f"airtally_staging_{uuid.uuid4().hex}"
        columns = self._quoted(*table.stored_schema.names)
        self._make(table, staging_table)
        try:
            self._fill(staging_table, df)
            if partitions:
                validate_overwrite_partitions(
                    self._partitions_of(table, staging_table), partitions
                )
            with self._transaction() as connection:
                if mode is WriteMode.REPLACE_TABLE:
                    _execute(connection, f"DELETE FROM {table.name}")
                for partition in partitions:
                    predicate = f"{self._quoted(table.partition_column)} = ?"
                    _execute(
                        connection,
                        f"DELETE FROM {table.name} WHERE {predicate}",
                        partition,
                    )
                _execute(
                    connection,
                    f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging_table}",
                )
                if change:
                    self._record(connection, table, change)
        finally:
            with self._transaction() as connection:
                _execute(connection, f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        """Load the staging table and validate its row count, to catch duplicates from tasks retried after commit."""
        df = df.persist()
        try:
            expected = df.count()
            self._save(df, staging_table, "append")
        finally:
            df.unpersist()
        loaded = int(self._select(f"SELECT COUNT(*) FROM {staging_table}")[0][0])
        if loaded != expected:
            raise RuntimeError(
                f"staged {loaded} rows instead of {expected}; nothing was changed, so run again"
            )

    def _record(self, connection, table: Table, change: Change) -> None:
        update_sql = (
            f"UPDATE {_CHANGES.name} SET {self._quoted('last_number')} = ?"
            f" WHERE {self._quoted('table_name')} = ? AND {self._quoted('writer')} = ?"
        )
        if not _execute(
            connection, update_sql, change.number, table.name, change.writer
        ):
            insert_sql = f"INSERT INTO {_CHANGES.name} VALUES (?, ?, ?)"
            _execute(connection, insert_sql, table.name, change.writer, change.number)

    def _create(self, table: Table) -> None:
        with self._creating:
            if table.name not in self._created:
                if not self._exists(table.name):
                    self._make(table, table.name)
                    self._index(table)
                self._created.add(table.name)

    def _exists(self, table_name: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            pattern = (
                table_name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table_name
            )
            with closing(
                metadata.getTables(
                    connection.getCatalog(), connection.getSchema(), pattern, None
                )
            ) as tables:
                return tables.next()

    def _make(self, table: Table, table_name: str) -> None:
        self._save(
            table.as_stored(table.empty(self._spark)),
            table_name,
            "error",
            _get_varchar_column_types(table),
        )

    def _index(self, table: Table) -> None:
        """Index the partition column to avoid full table scans."""
        if table.partition_by is not None:
            column = table.partition_column
            with self._transaction() as connection:
                _execute(
                    connection,
                    f"CREATE INDEX {table.name}_{column} ON {table.name} ({self._quoted(column)})",
                )

    def _save(
        self, df: DataFrame, table_name: str, mode: str, column_types: str | None = None
    ) -> None:
        writer = df.write.option("numPartitions", self._connections)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self._url, table_name, mode, self._properties)

    def _partitions_of(self, table: Table, table_name: str) -> list[str]:
        query = (
            f"SELECT DISTINCT {self._quoted(table.partition_column)} FROM {table_name}"
        )
        return [name for (name,) in self._select(query)]

    def _select(self, sql: str, *values: object) -> list[tuple[str, ...]]:
        """Run a small metadata query and return its rows as tuples of strings."""
        with self._transaction() as connection, _prepare_statement(
            connection, sql, values
        ) as statement:
            result_set = statement.executeQuery()
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                tuple(map(result_set.getString, column_indexes))
                for _ in iter(result_set.next, False)
            ]

    def _quoted(self, *names: str) -> str:
        return ", ".join(
            f"{self._quote_mark}{name}{self._quote_mark}" for name in names
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _get_varchar_column_types(table: Table) -> str | None:
    """Return a VARCHAR type for the partition column. Strings default to LOBs, which some databases cannot compare."""
    return f"{table.partition_column} VARCHAR(128)" if table.partition_by else None


def _execute(connection, sql: str, *values: object) -> int:
    with _prepare_statement(connection, sql, values) as statement:
        return statement.executeUpdate()


@contextmanager
def _prepare_statement(connection, sql: str, values: Sequence[object]) -> Iterator:
    with closing(connection.prepareStatement(sql)) as statement:
        for index, value in enumerate(values, start=1):
            statement.setObject(index, value)
        yield statement
