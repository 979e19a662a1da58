"""Tests that FolderStore and JdbcStore support the same atomic, exactly-once writes."""

from contextlib import nullcontext
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, raise_error, struct

from airtally.session import default_settings, run_concurrently
from airtally.storage import scratch
from airtally.storage.folder import FolderStore
from airtally.storage.jdbc import JdbcStore
from airtally.storage.store import Change
from airtally.storage.table import Table
from tests.support.compare import collect_sorted_rows
from tests.support.streams import inject_crash_on_rename

COUNTS_TABLE = Table(
    "counts",
    "day string, name string, amount bigint",
    key=("day", "name"),
    partition_by="day",
    own_partition="0[1-9]",
)


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        return FolderStore(spark, str(tmp_path / "a folder"))
    return JdbcStore(spark, request.getfixturevalue("database_url"))


@pytest.fixture
def counts(spark):
    def make_df(*rows: tuple):
        structs = [struct(*map(lit, row)) for row in rows]
        return spark.range(0, 1, 1, 1).select(
            inline(array(*structs)).alias(*COUNTS_TABLE.schema.names)
        )

    return make_df


def test_increment_is_idempotent_per_writer_and_batch_id(store, counts):
    assert store.read(COUNTS_TABLE).isEmpty()
    store.increment(
        COUNTS_TABLE, counts(("01", "a", 1), ("02", "a", 2)), Change("first", 0)
    )
    for change in (
        Change("first", 1),
        Change("first", 1),
        Change("first", 0),
        Change("second", 0),
    ):
        store.increment(COUNTS_TABLE, counts(("02", "a", 10), ("02", "A", 5)), change)
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [
        ("01", "a", 1),
        ("02", "A", 10),
        ("02", "a", 22),
    ]


def test_replace_overwrites_only_specified_partitions(store, counts):
    store.replace(COUNTS_TABLE, counts(("01", "a", 1), ("02", "a", 2), ("03", "a", 3)))
    store.replace(COUNTS_TABLE, counts(("02", "it's 雾", 7)), partitions=["02", "03"])
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [
        ("01", "a", 1),
        ("02", "it's 雾", 7),
    ]
    assert collect_sorted_rows(store.read(COUNTS_TABLE, ["01", "09"])) == [
        ("01", "a", 1)
    ]
    assert store.read(COUNTS_TABLE, []).isEmpty()


def test_upsert_updates_and_insert_missing_skips_existing_keys(store, counts):
    store.append(COUNTS_TABLE, counts(("01", "a", 1), ("01", "b", 2)))
    store.upsert(COUNTS_TABLE, counts(("01", "b", 3), ("01", "c", 4)))
    store.insert_missing(
        COUNTS_TABLE, counts(("02", "c", 5), ("02", "d", 6)), on=["name"]
    )
    assert collect_sorted_rows(store.read(COUNTS_TABLE), "name", "amount") == [
        ("a", 1),
        ("b", 3),
        ("c", 4),
        ("d", 6),
    ]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(store, counts):
    store.replace(COUNTS_TABLE, counts(("01", "a", 1)))
    failing_df = counts(("01", "a", 5)).withColumn(
        "amount", raise_error("broken row").cast("bigint")
    )
    with pytest.raises(Exception, match="broken row"):
        store.increment(COUNTS_TABLE, failing_df, Change("writer"))
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [("01", "a", 1)]
    store.increment(COUNTS_TABLE, counts(("01", "a", 5)), Change("writer"))
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [("01", "a", 6)]


def test_invalid_values_use_fallback_partition_without_path_or_sql_injection(
    store, counts
):
    df = counts(("", "a", 1), ("../01", "a", 2), ("01", "a", 3), ("01' OR '1", "a", 4))
    assert COUNTS_TABLE.partitions_in(df) == ["01", "other"]
    store.replace(COUNTS_TABLE, df)
    store.replace_one(COUNTS_TABLE, counts(("../01", "b", 5)), "../01")
    assert collect_sorted_rows(store.read_one(COUNTS_TABLE, "01' OR '1"), "amount") == [
        (4,)
    ]
    assert collect_sorted_rows(store.read(COUNTS_TABLE), "amount") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_replace_rejects_rows_outside_specified_partitions(store, counts):
    with pytest.raises(ValueError, match="outside the partitions"):
        store.replace(
            COUNTS_TABLE, counts(("01", "a", 1), ("02", "a", 1)), partitions=["01"]
        )
    assert store.read(COUNTS_TABLE).isEmpty()


@pytest.mark.parametrize("fatal_rename", range(5))
def test_folder_increment_is_exactly_once_after_crash_on_any_rename(
    spark, counts, tmp_path, monkeypatch, fatal_rename
):
    def increment(batch_id: int) -> None:
        df = counts(("01", "a", 1), ("02", "a", 1))
        FolderStore(spark, str(tmp_path)).increment(
            COUNTS_TABLE, df, Change("writer", batch_id), ["01", "02"]
        )

    increment(0)
    inject_crash_on_rename(monkeypatch, fatal_rename)
    with pytest.raises(SystemExit):
        increment(1)
    reader = FolderStore(spark, str(tmp_path))
    amount = 2 if fatal_rename else 1
    assert collect_sorted_rows(reader.read(COUNTS_TABLE)) == [
        ("01", "a", amount),
        ("02", "a", amount),
    ]
    assert collect_sorted_rows(reader.read_one(COUNTS_TABLE, "02")) == [
        ("02", "a", amount)
    ]
    increment(1)
    assert collect_sorted_rows(reader.read(COUNTS_TABLE)) == [
        ("01", "a", 2),
        ("02", "a", 2),
    ]


@pytest.mark.parametrize("fatal_rename", [1, 2])
@pytest.mark.parametrize("write", [FolderStore.append, FolderStore.replace])
def test_committed_write_is_fully_visible_before_files_move(
    spark, counts, tmp_path, monkeypatch, write, fatal_rename
):
    old_rows = [("01", "old", 1)]
    new_rows = [("01", "new", 2), ("02", "new", 3)]
    FolderStore(spark, str(tmp_path)).replace(COUNTS_TABLE, counts(*old_rows))
    inject_crash_on_rename(monkeypatch, fatal_rename)
    with pytest.raises(SystemExit):
        write(FolderStore(spark, str(tmp_path)), COUNTS_TABLE, counts(*new_rows))
    expected = sorted(old_rows + new_rows) if write is FolderStore.append else new_rows
    assert (
        collect_sorted_rows(FolderStore(spark, str(tmp_path)).read(COUNTS_TABLE))
        == expected
    )


@pytest.mark.parametrize("dies", [False, True])
def test_multi_file_append_is_atomic(spark, counts, tmp_path, monkeypatch, dies):
    old_rows = [("01", "old", -1)]
    new_rows = [("01", "row", amount) for amount in range(40)]
    store = FolderStore(spark, str(tmp_path))
    store.append(COUNTS_TABLE, counts(*old_rows))
    if dies:
        inject_crash_on_rename(monkeypatch, 20)
    with default_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        with pytest.raises(SystemExit) if dies else nullcontext():
            store.append(COUNTS_TABLE, counts(*new_rows))
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == old_rows + new_rows
    store.settle(COUNTS_TABLE)
    assert store.footprint(COUNTS_TABLE)["01"][0] == len(old_rows + new_rows)


def test_synchronize_deletes_stale_rows_and_inserts_missing_rows(store, counts):
    store.replace(COUNTS_TABLE, counts(("01", "a", 1), ("02", "a", 2), ("03", "a", 3)))
    expected = [("01", "a", 1), ("01", "b", 1), ("02", "a", 5), ("04", "a", 4)]
    store.synchronize(COUNTS_TABLE, counts(*expected))
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == expected


def test_replace_archives_files_from_previous_runs(spark, counts, tmp_path):
    FolderStore(spark, str(tmp_path)).replace(COUNTS_TABLE, counts(("01", "a", 1)))
    (original_file,) = tmp_path.rglob("*.parquet")
    store = FolderStore(spark, str(tmp_path))
    for amount in (2, 3):
        store.replace(COUNTS_TABLE, counts(("01", "a", amount)), partitions=["01"])
    assert [file.name for file in (tmp_path / "_replaced").rglob("*.parquet")] == [
        original_file.name
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "counts")), "amount"
    ) == [(3,)]


def test_compaction_rewrites_only_partitions_with_many_small_files(
    spark, counts, tmp_path
):
    store = FolderStore(spark, str(tmp_path))
    store.append(COUNTS_TABLE, counts(("01", "a", 1)), Change("writer"))
    untouched_files = list((tmp_path / "counts/by_day=01").glob("*.parquet"))
    fragmented_df = spark.range(0, 40, 1, 40).selectExpr(
        "'02' as day", "'b' as name", "id as amount"
    )
    fragmented_df.write.parquet(str(tmp_path / "counts/by_day=02"))
    rows_before = collect_sorted_rows(store.read(COUNTS_TABLE))

    store.tidy(COUNTS_TABLE)
    store.append(COUNTS_TABLE, counts(("01", "a", 1)), Change("writer"))
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == rows_before
    assert list((tmp_path / "counts/by_day=01").glob("*.parquet")) == untouched_files
    assert len(list((tmp_path / "counts/by_day=02").glob("*.parquet"))) == 1


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_tables_are_cleaned_up_after_use(spark):
    def list_scratch_dirs() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("airtally-*"))

    def compute_total():
        (numbers_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(5))]
        )
        return numbers_df.agg(F.sum("id").alias("total"))

    dirs_before = list_scratch_dirs()
    with scratch.scratch_scope(spark):
        assert collect_sorted_rows(
            scratch.materialize_with_cleanup(spark, compute_total)
        ) == [(10,)]
        assert len(list_scratch_dirs() - dirs_before) == 1
    assert list_scratch_dirs() == dirs_before


def test_checkpoint_dir_is_required_except_in_local_mode(spark):
    mock_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = Mock(
        conf={},
        sparkContext=mock_context,
        _jvm=spark._jvm,
        _jsparkSession=spark._jsparkSession,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)

    mock_context.master = "local[2]"
    folder = scratch.get_shared_folder(mock_spark)
    mock_context.setCheckpointDir.assert_called_once_with(folder)
