"""Builders for small input tables. All payloads, subscriber numbers and provinces are synthetic."""

import json
import time
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2017, 4, 12, 12, tzinfo=UTC)
ABSENT = object()

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_TABLE_SCHEMAS = {
    "topup_messages": {
        "topic": pa.string(),
        "partition_no": pa.int32(),
        "msg_offset": pa.int64(),
        "sent_at": _TIMESTAMP_TYPE,
        "payload": pa.string(),
    },
    "topup_log_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "province_lines": {"line_no": pa.int64(), "line_text": pa.string()},
    "province_updates": {
        "update_id": pa.int64(),
        "valid_from": _TIMESTAMP_TYPE,
        "line_text": pa.string(),
    },
    "offset_hashes": {
        "group_name": pa.string(),
        "field_name": pa.string(),
        "field_value": pa.string(),
    },
    "day_hashes": {
        "day_key": pa.string(),
        "field_name": pa.string(),
        "field_value": pa.string(),
    },
    "failure_appends": {"protime": pa.string(), "counts": pa.int64()},
}


def format_compact_timestamp(timestamp: datetime) -> str:
    return (
        f"{timestamp.year:04d}{timestamp:%m%d%H%M%S}{timestamp.microsecond // 1000:03d}"
    )


def epoch_ms(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def notification(
    start: datetime = NOON, serial: int = 0, took_ms: int = 1000, **fields: object
) -> str:
    """Build the JSON for a successful top-up of 50 in province 1. `fields` override keys, and `ABSENT` omits one."""
    payload = {
        "serviceName": "reChargeNotifyReq",
        "interFacRst": "0000",
        "bussinessRst": "0000",
        "chargefee": "50",
        "requestId": f"{format_compact_timestamp(start)}{serial:06d}",
        "receiveNotifyTime": format_compact_timestamp(
            start + timedelta(milliseconds=took_ms)
        ),
        "provinceCode": "1",
        "subscriberNo": "S1",
        "channelCode": "app",
        **fields,
    }
    return json.dumps(
        {name: value for name, value in payload.items() if value is not ABSENT},
        ensure_ascii=False,
    )


def failure(start: datetime = NOON, serial: int = 0, **fields: object) -> str:
    return notification(start, serial, **{"bussinessRst": "7002", **fields})


def submit(start: datetime = NOON, serial: int = 0, **fields: object) -> str:
    request_fields = {
        "serviceName": "topUpSubmitReq",
        "bussinessRst": ABSENT,
        "receiveNotifyTime": ABSENT,
    }
    return notification(start, serial, **{**request_fields, **fields})


def make_partition_messages(
    payloads: Iterable,
    first_offset: int = 0,
    partition_no: int = 0,
    topic: str = "topup",
) -> list[tuple]:
    """Build messages at consecutive offsets from `(sent_at, payload)` pairs or bare payloads, sent at `NOON`."""
    records = (item if isinstance(item, tuple) else (NOON, item) for item in payloads)
    return [
        (topic, partition_no, offset, *record)
        for offset, record in enumerate(records, first_offset)
    ]


def arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = _TABLE_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def add_rows(data_dir: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table in the data directory as one new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    temp_path = table_dir / f".{target_path.name}"
    pq.write_table(arrow_table(table_name, rows), temp_path)
    temp_path.rename(target_path)
    # File streams order input by modification time, so each file needs a distinct mtime.
    time.sleep(0.01)


def write_data(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables. Omitted tables are empty, except the province lookup, which defaults to three rows."""
    tables.setdefault("province_lines", [(1, "1 North"), (2, "2 South"), (3, "3 West")])
    for table_name in _TABLE_SCHEMAS:
        add_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
