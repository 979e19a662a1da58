"""End-to-end CLI tests, from log files to tables. The log and province lookup are synthetic, with malformed lines."""

from decimal import Decimal

import pytest

from airtally.cli import main
from airtally.plans.catalog import STREAMS, jobs
from airtally.reports.indicators import DAY_TOTALS, PROVINCE_SUCCESS_RATE
from airtally.storage.folder import FolderStore
from airtally.streaming.archive import read_archive
from tests.support.compare import collect_sorted_rows
from tests.support.tables import failure, notification, write_data


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Create a directory with a province lookup file and a topic loaded from a log file."""
    site_dir = tmp_path_factory.mktemp("site")
    (site_dir / "gateway.log").write_text(
        "\n".join([notification(), "cut off {", failure(), failure(provinceCode="9")])
    )
    (site_dir / "provinces.txt").write_text("1 Old\nnameless\n1 North\n")
    main(
        f"load {site_dir}/gateway.log --topic topup --folder {site_dir}/topics".split()
    )
    return site_dir


def run_consumer(site_dir, command: str, output_dir) -> None:
    main(
        f"{command} --topics topup --folder {site_dir}/topics --until-caught-up --output {output_dir}".split()
    )


def test_monitor_increments_migrated_counters(spark, site, tmp_path):
    legacy_dir = write_data(
        tmp_path / "earlier", day_hashes=[("20170412", "total", "10")]
    )
    run_consumer(
        site,
        f"monitor --dictionary {site}/provinces.txt --take-over {legacy_dir}",
        tmp_path / "output",
    )
    store = FolderStore(spark, str(tmp_path / "output"))
    assert collect_sorted_rows(store.read(DAY_TOTALS)) == [
        ("20170412", 13, 1, Decimal(50), 1000)
    ]
    assert collect_sorted_rows(store.read(PROVINCE_SUCCESS_RATE)) == [
        ("North", 2, 1, 50.0, 1),
        ("UNKNOWN", 1, 0, 0.0, 2),
    ]


def test_validates_province_dictionary_file(spark, site, tmp_path):
    main(
        f"run province_dictionary --data {site} --text-file {site}/provinces.txt --save {tmp_path}/result".split()
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        ("1", "North", 3, 2, True)
    ]


def test_archive_compact_and_rebuild(spark, site, tmp_path):
    run_consumer(site, "archive", tmp_path)
    main(f"compact --archive {tmp_path} --before 99991231".split())
    assert read_archive(spark, str(tmp_path)).count() == 4
    run_consumer(
        site,
        f"stream archive-then-live --archive {tmp_path} --dictionary {site}/provinces.txt",
        tmp_path / "out",
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rebuilt_totals"), "total", "from_archive"
    ) == [(1, 1), (2, 2)]


def test_partial_load_completes_and_consumer_groups_resume(spark, tmp_path):
    folder_option = f"--folder {tmp_path}/topics"
    for content in ("a\n\n", "a\n\n\nb\na\n"):
        (tmp_path / "gateway.log").write_text(content)
        main(
            f"load {tmp_path}/gateway.log --topic topup --partitions 1 --only-missing {folder_option}".split()
        )
    legacy_dir = write_data(
        tmp_path / "earlier", offset_hashes=[("audit", "topup-0", "0")]
    )
    main(
        f"resume {folder_option} --take-over {legacy_dir} --output {tmp_path}/out".split()
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/partition_states"),
        "messages",
        "payload_bytes",
    ) == [(5, 3)]


def test_run_applies_job_options_and_writes_to_jdbc(
    spark, awkward_dir, database_url, tmp_path
):
    command = f"run province_failures --data {awkward_dir} --day 20170405"
    main(f"{command} --output {database_url} --save {tmp_path}/result".split())
    saved_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"))
    assert {row[0] for row in saved_rows} == {"20170405"}
    assert collect_sorted_rows(spark.read.jdbc(database_url, "province_failures")) == [
        (*row, "20170405") for row in saved_rows
    ]


@pytest.mark.parametrize(
    ("command", "names"),
    [("run", list(jobs())), ("stream", [job.name for job in STREAMS])],
)
def test_help_lists_all_jobs(capsys, command, names):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())
