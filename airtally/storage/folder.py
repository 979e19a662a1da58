"""Tables stored as plain Parquet folders, updated through staged writes and atomic renames."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from airtally.session import run_concurrently
from airtally.storage.paths import HadoopPath
from airtally.storage.scratch import create_scratch_folder
from airtally.storage.store import (
    Change,
    WriteMode,
    Store,
    validate_overwrite_partitions,
)
from airtally.storage.table import Table

Output = Store | str | None

# Compact a partition once it has at least this many files and their average size is below this limit.
_FILE_COUNT_THRESHOLD = 32
_SMALL_FILE_BYTES = 8 * 1024 * 1024
_MAX_CONCURRENT_RENAMES = 16


class FolderStore(Store):
    """Stores each table in `<root>/<table>`, where any Parquet reader can use it.

    Each write is staged under `<root>/_changes` with metadata recording the changes applied so far. A single rename
    commits both, and the staged folders are then moved into the table. If the job fails during the move, `read`
    uses their current locations and the next write completes the move. The file system must support atomic renames.

    Data from earlier runs is never deleted: when overwritten, it is archived under `<root>/_replaced`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = HadoopPath.of(spark, root)
        self._made_here: dict[str, set[str]] = defaultdict(set)

    def read(self, table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
        commit = self._last_commit(table)
        paths = [
            str(path)
            for path in self._folders(table, commit, partitions)
            if path.exists()
        ]
        reader = self._spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*paths) if paths else table.empty(self._spark)
        # Retry after a concurrent commit, since the file listing may be missing a partition.
        return (
            df
            if str(self._last_commit(table)) == str(commit)
            else self.read(table, partitions)
        )

    def footprint(
        self, table: Table, partitions: Sequence[str] | None = None
    ) -> dict[str, tuple[int, int]]:
        """Return the file count and total bytes of each stored partition, optionally limited to `partitions`."""
        folder = self._root / table.name
        prefix = f"{table.partition_column}="
        existing = [
            name.removeprefix(prefix)
            for name in _list_data_entries(folder)
            if name.startswith(prefix)
        ]
        selected = (
            existing if partitions is None else sorted(set(existing) & set(partitions))
        )
        return {
            name: (folder / f"{prefix}{name}").files_and_bytes() for name in selected
        }

    def repack(self, table: Table, file_counts: Mapping[str, int]) -> None:
        """Compact each partition in `file_counts` into at most the given number of files, preserving its rows.

        Each file is written by a separate task, so a task holds only one file's rows regardless of table size.
        """

        def lookup_by_partition(values: Iterable[int]) -> Column:
            partition_map = create_map(
                *(lit(item) for entry in zip(file_counts, values) for item in entry)
            )
            return partition_map[col(table.partition_column)]

        self.settle(table)
        if file_counts:
            first_file_index = lookup_by_partition(
                accumulate(file_counts.values(), initial=0)
            )
            file_index = first_file_index + pmod(
                xxhash64(*table.key), lookup_by_partition(file_counts.values())
            )
            df = table.as_stored(self.read(table, list(file_counts)))
            repartitioned_df = df.repartitionById(
                sum(file_counts.values()), file_index.cast("int")
            )
            self._commit(
                table,
                repartitioned_df,
                WriteMode.REPLACE_PARTITIONS,
                list(file_counts),
                None,
            )

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return (self._root / table.name).exists()

    def checkpoint_folder(self, job: str) -> str:
        return str(self._root / "_checkpoints" / job)

    def tidy(self, table: Table) -> None:
        """Compact partitions with many small files. Compaction becomes less frequent as a partition grows."""
        self.settle(table)
        fragmented_partitions = [
            name
            for name, (file_count, total_bytes) in self.footprint(table).items()
            if file_count >= _FILE_COUNT_THRESHOLD
            and total_bytes < file_count * _SMALL_FILE_BYTES
        ]
        self.replace(
            table, self.read(table, fragmented_partitions), fragmented_partitions
        )

    def settle(self, table: Table) -> dict[str, int]:
        commit = self._last_commit(table)
        if commit is None:
            return {}
        metadata = _read_commit_metadata(commit)
        self._install(table, commit, WriteMode(metadata["mode"]))
        return metadata["taken"]

    def _write(
        self,
        table: Table,
        df: DataFrame,
        mode: WriteMode,
        partitions: Sequence[str],
        change: Change | None,
    ) -> None:
        # Rebalance so that small partitions produce one file each and large ones are split across tasks.
        rebalanced_df = (
            df.hint("rebalance", table.partition_column) if table.partition_by else df
        )
        self._commit(table, rebalanced_df, mode, partitions, change)

    def _commit(
        self,
        table: Table,
        df: DataFrame,
        mode: WriteMode,
        partitions: Sequence[str],
        change: Change | None,
    ) -> None:
        overwrite_folders = set(_get_partition_folder_names(table, partitions))
        previous_commit = self._last_commit(table)
        last_applied = (
            _read_commit_metadata(previous_commit)["taken"] if previous_commit else {}
        )
        if change:
            last_applied[change.writer] = change.number

        staging = self._changes(table) / f"staging-{uuid.uuid4().hex}"
        commit = (
            self._changes(table)
            / f"{int(previous_commit.name) + 1 if previous_commit else 0:012d}"
        )
        try:
            _stage(table, df, staging / "rows", overwrite_folders)
            (staging / "note.json").write_text(
                json.dumps({"mode": mode, "taken": last_applied})
            )
            staging.move_to(commit)
        except Exception:
            staging.delete()
            raise

        owned_paths = self._made_here[table.name]
        if str(previous_commit) in owned_paths:
            owned_paths.remove(str(previous_commit))
            previous_commit.delete()
        else:
            # Another run committed last, so no path in the table is known to belong to this run any more.
            owned_paths.clear()
        owned_paths.add(str(commit))
        self._install(table, commit, mode)

    def _changes(self, table: Table) -> HadoopPath:
        return self._root / "_changes" / table.name

    def _last_commit(self, table: Table) -> HadoopPath | None:
        versions = [
            name for name in self._changes(table).child_names() if name.isdigit()
        ]
        return self._changes(table) / versions[-1] if versions else None

    def _folders(
        self, table: Table, commit: HadoopPath | None, partitions: Sequence[str] | None
    ) -> list[HadoopPath]:
        """Resolve the folders to read, allowing for a `commit` that is only partially moved into the table."""
        folder = self._root / table.name
        pending = _list_data_entries(commit / "rows") if commit else []
        mode = WriteMode(_read_commit_metadata(commit)["mode"]) if pending else None
        if mode is WriteMode.REPLACE_TABLE:
            folder, pending = commit / "rows", []
        if partitions is None and not pending:
            return [folder]
        selected = (
            {*_list_data_entries(folder), *pending}
            if partitions is None
            else set(_get_partition_folder_names(table, partitions))
        )
        in_table = selected if mode is WriteMode.APPEND else selected - set(pending)
        return [folder / name for name in in_table] + [
            commit / "rows" / name for name in pending if name in selected
        ]

    def _install(self, table: Table, commit: HadoopPath, mode: WriteMode) -> None:
        """Move any data still staged in `commit` into the table. Safe to retry after a failure at any point."""
        staged = commit / "rows"
        folder = self._root / table.name
        if not staged.exists():
            return
        if mode is WriteMode.REPLACE_TABLE:
            self._swap(table, commit, staged, folder)
            return
        folder.make_folder()
        existing = set(folder.child_names()) if mode is WriteMode.APPEND else ()
        for name in _list_data_entries(staged):
            if name in existing:
                self._move_files(staged / name, folder / name)
            else:
                self._swap(table, commit, staged / name, folder / name)

    def _move_files(self, source: HadoopPath, target: HadoopPath) -> None:
        """Move data files between folders. Each rename is a round trip, so large batches run concurrently."""

        def move_batch(names: Sequence[str]) -> None:
            for name in names:
                (source / name).move_to(target / name)

        files = _list_data_entries(source)
        if len(files) <= _MAX_CONCURRENT_RENAMES:
            move_batch(files)
        else:
            batches = [
                files[start::_MAX_CONCURRENT_RENAMES]
                for start in range(_MAX_CONCURRENT_RENAMES)
            ]
            run_concurrently(
                self._spark, [partial(move_batch, batch) for batch in batches]
            )

    def _swap(
        self, table: Table, commit: HadoopPath, staged: HadoopPath, target: HadoopPath
    ) -> None:
        owned_paths = self._made_here[table.name]
        is_own_commit = str(commit) in owned_paths
        if is_own_commit and str(target) in owned_paths:
            target.delete()
        elif target.exists():
            archive_folder = self._root / "_replaced" / table.name / commit.name
            archive_folder.make_folder()
            target.move_to(archive_folder / target.name)
        staged.move_to(target)
        if is_own_commit:
            owned_paths.add(str(target))


def open_store(spark: SparkSession, output: Output) -> Store:
    """Return the given store or open one at the given path, defaulting to a temporary store in scratch space."""
    if isinstance(output, Store):
        return output
    return FolderStore(spark, output or create_scratch_folder(spark, "output"))


def _stage(
    table: Table, df: DataFrame, folder: HadoopPath, overwrite_folders: set[str]
) -> None:
    """Write `df` to staging, creating an empty folder for each overwritten partition that has no new rows."""
    if table.partition_by is None:
        df.write.parquet(str(folder))
        return
    df.write.partitionBy(table.partition_column).parquet(str(folder))
    if overwrite_folders:
        written_folders = set(_list_data_entries(folder))
        validate_overwrite_partitions(written_folders, overwrite_folders)
        for name in overwrite_folders - written_folders:
            (folder / name).make_folder()


def _list_data_entries(folder: HadoopPath) -> list[str]:
    return [name for name in folder.child_names() if not name.startswith(("_", "."))]


def _read_commit_metadata(commit: HadoopPath) -> dict:
    return json.loads((commit / "note.json").read_text())


def _get_partition_folder_names(table: Table, partitions: Sequence[str]) -> list[str]:
    return [
        f"{table.partition_column}={name}" for name in table.partitions_of(partitions)
    ]
