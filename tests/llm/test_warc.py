import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from airtally.llm import queries
from airtally.llm.warc import read_warc, write_warc
from tests.llm.support import (
    assert_query_matches_sql,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def create_pages_df(spark, num_pages: int, words: int = 20):
    boilerplate = " ".join(generate_words(0, 200))
    rows = [
        (
            page_id,
            f"https://site.test/{page_id}",
            f"{boilerplate}<p>{' '.join(generate_words(page_id, words))}",
        )
        for page_id in range(num_pages)
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1)


def test_writes_dictionary_frame_then_one_frame_per_record(spark, tmp_path):
    write_warc(
        create_pages_df(spark, 300),
        str(tmp_path),
        captured_at=datetime(2020, 1, 2, tzinfo=UTC),
    )
    (content,) = [path.read_bytes() for path in tmp_path.glob("*.warc.zst")]
    magic, dict_size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    remaining = content[8 + dict_size :]
    records = []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert magic == 0x184D2A5D and len(records) == 300
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") for record in records
    )
    assert b"\r\nWARC-Date: 2020-01-02T00:00:00Z\r\n" in records[0]
    assert len(content) < 0.5 * sum(
        len(zstandard.compress(record, 6)) for record in records
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    long_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00😀" * 200_000
    rows = [
        (None, None, at_threshold),
        (1, "", at_threshold),
        (2, "a\r\nb: é", at_threshold),
        (2, "a\r\nb: é", at_threshold),
    ]
    rows += [
        (3, "u", below_threshold),
        (4, "u", below_threshold),
        (5, "u", None),
        (6, "u", ""),
        (-7, "u", long_html),
    ]
    output_dir = str(tmp_path / "100% odd")
    write_warc(
        with_conflicting_columns(
            spark.createDataFrame(rows, PAGES_SCHEMA), "payload", "content"
        ),
        output_dir,
    )
    records = read_warc(spark, output_dir)
    assert collect_sorted_rows(
        records, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, "about:blank", "revisit", 2, None),
        (-7, "u", "response", None, long_html.encode()),
        (1, "about:blank", "revisit", 2, None),
        *[(2, "a%0D%0Ab:%20%C3%A9", "response", None, at_threshold.encode())] * 2,
        *[
            (page_id, "u", "response", None, below_threshold.encode())
            for page_id in (3, 4)
        ],
        *[(page_id, "u", "response", None, b"") for page_id in (5, 6)],
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    digests = {
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        for page_id, payload in payloads.items()
    }
    assert (
        set(collect_sorted_rows(records, "page_id", "payload_bytes", "payload_digest"))
        == digests
    )


def test_task_rolls_over_to_new_file_at_size_limit(spark, tmp_path):
    write_warc(
        create_pages_df(spark, 100, words=20_000), str(tmp_path), archive_bytes=1000
    )
    assert len(list(tmp_path.glob("*.warc.zst"))) > 1
    assert collect_sorted_rows(read_warc(spark, str(tmp_path)), "page_id") == [
        (page_id,) for page_id in range(100)
    ]


def test_ignores_orphaned_attempt_files_and_detects_truncation(spark, tmp_path):
    write_warc(create_pages_df(spark, 5), str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.zst")
    (tmp_path / "lost-attempt.warc.zst").write_bytes(archive.read_bytes())
    assert read_warc(spark, str(tmp_path)).count() == 5
    archive.write_bytes(archive.read_bytes()[:-30])
    with pytest.raises(PythonException, match="records instead of|cut off"):
        read_warc(spark, str(tmp_path)).count()


def test_handles_empty_input(spark, tmp_path):
    write_warc(create_pages_df(spark, 0), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, queries.warc_records, sample_dir)
