"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airtally.storage.paths import HadoopPath

Materializer = Callable[[DataFrame], DataFrame]

_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="airtally-")
        HadoopPath.of(spark, folder).delete_at_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    folder = (
        HadoopPath.of(spark, get_shared_folder(spark))
        / f"airtally-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.delete_at_exit()
    return str(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, so downstream steps can reuse it without recomputation.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it is compressed, supports
    column pruning and gives the optimizer accurate size statistics.
    """
    return _materialize_to(_create_scoped_folder(df.sparkSession), df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `materialize` creates in this block when it exits, rather than at application exit."""
    folders: list[str] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            HadoopPath.of(spark, folder).delete()


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its larger intermediate scratch tables."""
    folder = _create_scoped_folder(spark)
    with scratch_scope(spark):
        return _materialize_to(folder, compute())


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the block exits.

    Any DataFrame derived from those tables must be evaluated or written inside the block.
    """
    folder = create_scratch_folder(spark, label)
    try:
        yield lambda df: _materialize_to(folder, df)
    finally:
        HadoopPath.of(spark, folder).delete()


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint the small state of an iterative fit to the shared folder, to keep its query plan from growing."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _create_scoped_folder(spark: SparkSession) -> str:
    folder = create_scratch_folder(spark, "step")
    _scope.get([]).append(folder)
    return folder


def _materialize_to(folder: str, df: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
