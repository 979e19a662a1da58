"""Streaming test helpers for incremental input, micro-batch replay and fault injection."""

import shutil
from collections.abc import Iterator
from itertools import count
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally.sources.brokers import FolderBroker
from airtally.sources.tables import table_path
from airtally.storage.paths import HadoopPath
from airtally.streaming.job import Subscription


def single_file_subscription(
    spark: SparkSession, data_dir: str, **settings
) -> Subscription:
    return Subscription(
        FolderBroker(spark, table_path(data_dir, "topup_messages"), files_per_fetch=1),
        **settings,
    )


def copy_files_incrementally(data_dir: str, target_dir: Path) -> Iterator[str]:
    """Copy a data directory, yielding the target path after each message file is copied."""
    shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns("topup_messages.parquet")
    )
    (target_dir / "topup_messages.parquet").mkdir()
    for file in sorted(Path(data_dir, "topup_messages.parquet").iterdir()):
        shutil.copyfile(file, target_dir / "topup_messages.parquet" / file.name)
        yield str(target_dir)


def remove_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to force a replay, simulating a crash between write and commit."""
    commit_dirs = list(output_dir.glob("_checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def inject_crash_on_rename(monkeypatch, rename_index: int) -> None:
    """Raise `SystemExit` instead of performing the upcoming rename at the given zero-based index."""
    original_move_to = HadoopPath.move_to
    rename_counter = count()

    def move_or_crash(source: HadoopPath, target: HadoopPath) -> None:
        if next(rename_counter) == rename_index:
            raise SystemExit
        original_move_to(source, target)

    monkeypatch.setattr(HadoopPath, "move_to", move_or_crash)


def wait_until_idle(query: StreamingQuery) -> None:
    """Drain the query twice, since a trigger that listed files just before the last arrived can end the first wait."""
    query.processAllAvailable()
    query.processAllAvailable()
