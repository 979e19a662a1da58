"""Read and write pages as dictionary-compressed WARC files.

Files follow the IIPC's "Zstandard Compression for WARC Files": a skippable frame containing the dictionary, then one
frame per record, so that each record can be decompressed independently.
"""

import base64
import io
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, TypeVar
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha1, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from airtally.llm.columns import to_valid_utf8
from airtally.llm.shuffles import workspace
from airtally.llm.tasks import prepare_workers
from airtally.operators.lookup import lookup
from airtally.storage.paths import HadoopPath

Item = TypeVar("Item")

_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_DICTIONARY_BYTES = 112 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_MIN_SAMPLES = 16
_COMPRESSION_LEVEL = 6
_MANIFEST_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> None:
    """Write every row of `pages` (`page_id`, `url`, `html`) to WARC files in a new `folder` on shared storage.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response
    record and the rest become revisit records that refer to it. Rows tied for that id are all responses, and null ids
    sort first. Null html becomes an empty payload, a null or empty URL is written as `about:blank`, and invalid URL
    characters are percent-encoded. Other columns are ignored, and empty input produces no archives.

    Each task writes files of about `archive_bytes`, each with a dictionary trained on its first records. The
    `manifest` table in the folder lists the files from committed task attempts; orphan files left by a lost executor
    are not listed and never read.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    output_dir = HadoopPath.of(spark, folder)
    output_dir.make_folder()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        to_valid_utf8("url").alias("url"),
        to_valid_utf8("html").cast("binary").alias("payload"),
    ).withColumn(
        "content",
        when(length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256))),
    )
    with workspace(spark, "warc") as checkpoint:
        original = F.max(F.struct("page_id", "url")).alias("original")
        payload_counts = hashed_pages.groupBy("content").agg(
            original, F.count("content").alias("copies")
        )
        duplicates = checkpoint(payload_counts.where(col("copies") > 1).drop("copies"))
        records = lookup(hashed_pages, duplicates, ["content"], "page_id").select(
            "page_id",
            "url",
            "payload",
            sha1("payload").alias("digest"),
            when(
                ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
            ).alias("original"),
        )
        write_partition = partial(_write_archives, str(output_dir), date, archive_bytes)
        records.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.parquet(str(output_dir / "manifest"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archives listed in a `write_warc` manifest into a DataFrame with one row per record.

    `page_id`, `url`, `record_type`, `refers_to` (a revisit's original page), `payload_bytes` and `payload_digest`
    (hex SHA-1) come from the record headers. `payload` is null for revisit records.
    """
    prepare_workers(spark)
    input_dir = HadoopPath.of(spark, folder)
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        str(input_dir / "manifest")
    )
    archives = manifest.repartition(max(manifest.count(), 1))
    return archives.mapInArrow(
        partial(_read_archives, str(input_dir)), from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (_record(date, **page) for batch in batches for page in batch.to_pylist())
    while samples := _take(records, len):
        name = f"{uuid.uuid4().hex}.warc.zst"
        dictionary = _train_dictionary(samples)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dict_data=dictionary, write_checksum=True
        )
        file_system, path = _resolve_path(folder, name)
        with file_system.open_output_stream(
            f"{path}.open", compression=None, buffer_size=2**20
        ) as archive:
            size = archive.write(
                _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(dictionary))
                + dictionary.as_bytes()
            )
            count = 0
            for record in chain(samples, records):
                size += archive.write(compressor.compress(record))
                count += 1
                if size >= archive_bytes and count >= len(samples):
                    break
        file_system.move(f"{path}.open", path)
        yield pa.record_batch([[name], [count], [size]], _MANIFEST_SCHEMA)


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    # The trainer fails on too few samples and gains nothing from the tail of a large one, so repeat and truncate them.
    samples = [record[:_DICTIONARY_BYTES] for record in records]
    size = min(max(sum(map(len, samples)) // 20, 1024), _DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        size,
        samples * -(-_MIN_SAMPLES // len(samples)),
        k=256,
        d=8,
        level=_COMPRESSION_LEVEL,
    )


def _record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (warc_header.encode(), block)


def _record_id(digest: str, page_id: int | None, url: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {page_id} {url}').urn}>"


def _encode_target_uri(url: str) -> str:
    return quote(url, safe=_URL_PUNCTUATION) or "about:blank"


def _read_archives(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file_system, path = _resolve_path(folder, entry["archive"])
        with file_system.open_input_stream(path, compression=None) as archive:
            records, count = _parse_records(_open_decompressed(archive)), 0
            while rows := _take(
                records, lambda row: 256 + len(row["url"]) + len(row["payload"] or b"")
            ):
                count += len(rows)
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
        if count != entry["records"]:
            raise ValueError(
                f"{path} holds {count} records instead of {entry['records']}"
            )


def _open_decompressed(archive: BinaryIO) -> BinaryIO:
    magic, size = _FRAME_HEADER.unpack(archive.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive.read(size))
    )
    return io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True)
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while fields := _parse_header(stream):
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record {fields['WARC-Record-ID']} is cut off")
        http_fields = _parse_header(block)
        page_ids = {
            name: int(value)
            for name, value in fields.items()
            if name.endswith("Page-ID")
        }
        yield {
            "page_id": page_ids.get("Page-ID"),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": page_ids.get("Refers-To-Page-ID"),
            "payload_bytes": int(http_fields["Content-Length"]),
            "payload_digest": base64.b32decode(
                fields["WARC-Payload-Digest"].removeprefix("sha1:")
            ).hex(),
            "payload": block.read() if fields["WARC-Type"] == "response" else None,
        }


def _parse_header(stream: BinaryIO) -> dict[str, str]:
    """Skip the version or status line and parse header fields up to the next blank line."""
    stream.readline()
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return dict(line.split(": ", 1) for line in lines)


def _take(items: Iterator[Item], size_of: Callable[[Item], int]) -> list[Item]:
    """Return the next batch of items, stopping once their total size reaches `_BATCH_BYTES`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= _BATCH_BYTES:
            break
    return batch


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path. Arrow needs percent-encoding and `s3` instead of `s3a`."""
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}/{name}"
    )
