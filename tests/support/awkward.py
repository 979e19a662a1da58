"""A small edge-case dataset with many ties, boundary values and malformed records.

All data is synthetic, and the malformed payloads are intentionally corrupted.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

from tests.support.tables import (
    ABSENT,
    NOON,
    add_rows,
    format_compact_timestamp,
    failure,
    notification,
    make_partition_messages,
    submit,
    write_data,
)

_PARTITIONS = {
    ("topup", 0): 0,
    ("topup", 7): 2**33 - 200,
    ("a-b-2", 1): 65_400,
    ("a-b", 2): 5,
}
_CODES = ["1", "1", "1", "2", "3", "4", "5", "047", "47", 1, "", " 1", None, ABSENT]
_AMOUNTS = [
    "50",
    50,
    "50.00",
    49.5,
    "0",
    "-50",
    "19.995",
    0.005,
    " 1e2 ",
    "+.5",
    "n/a",
    "1e16",
    None,
    ABSENT,
]
_DELAYS_MS = [
    -1,
    0,
    9_999,
    10_000,
    60_000,
    599_999,
    600_000,
    600_001,
    3_600_000,
    4_200_000,
    86_400_000,
]

_EDGE_CASE_FILE_NAMES = ["", "_hidden", "../a*[b]{c}:", "n" * 400]
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[1,2]",
    '"text"',
    "{}",
    "-- link reset --",
    "\N{BYTE ORDER MARK}marked",
    f"[{notification()}]",
    notification()[:-9],
    notification().replace(", ", ",\n "),
    notification(serviceName="RECHARGENOTIFYREQ"),
    notification(serviceName="reChargeNotifyReq "),
    notification(serviceName="ÉTAT"),
    notification(serviceName=None),
    notification(serviceName=ABSENT, servicename="reChargeNotifyReq"),
    notification(serial=1)
    .replace("reCharge", "re\\u0043harge")
    .replace('"20170412', '"\\u00320170412'),
    notification(
        serviceName="heartbeat",
        alive=True,
        echo={"serviceName": "reChargeNotifyReq"},
        hops=[1, 2],
    ),
    notification(interFacRst=None),
    notification(interFacRst=0),
    notification(requestId=None),
    notification(requestId="20170412120"),
    notification(requestId="201704121200"),
    notification(requestId="20170412240000000001"),
    notification(requestId="20170412126000000001"),
    notification(requestId="20170412120060000001"),
    notification(requestId="20171332120000000001"),
    notification(requestId="20170229120000000001"),
    notification(requestId="00000101000000000001"),
    notification(requestId="20170501250000000001"),
    notification(datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC)),
    notification(
        datetime(1970, 1, 1, tzinfo=UTC),
        receiveNotifyTime=format_compact_timestamp(NOON),
    ),
    notification(datetime(1582, 10, 10, tzinfo=UTC)),
    notification(datetime(2017, 3, 12, 2, 30, tzinfo=UTC)),
    notification(datetime(9999, 12, 31, 23, tzinfo=UTC)),
    notification(serial=2, receiveNotifyTime=format_compact_timestamp(NOON) + "Z"),
    notification(serial=3, receiveNotifyTime=format_compact_timestamp(NOON) + "\n"),
    notification(serial=4, receiveNotifyTime=ABSENT),
    notification(serial=5, bussinessRst="0000 "),
    notification(serial=6, trace="雾" * 50_000),
    *[notification(serial=7, chargefee="9999999999999999.99", provinceCode="3")] * 12,
]


def write_edge_case_data(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables, with the messages shuffled and split across three files."""
    rng = random.Random(seed)
    events = [(NOON, payload) for payload in _EDGE_CASE_PAYLOADS] + _generate_traffic(
        rng
    )
    events += rng.choices(events, k=80)
    rng.shuffle(events)

    next_offsets, messages = dict(_PARTITIONS), []
    for sent_at, payload in events:
        topic_partition = rng.choice(list(_PARTITIONS))
        messages.append(
            (*topic_partition, next_offsets[topic_partition], sent_at, payload)
        )
        next_offsets[topic_partition] += rng.choices(
            [1, 2, 301, 2**20], [300, 10, 4, 1]
        )[0]
    rng.shuffle(messages)

    sent_payloads = [
        payload for _, payload in events if payload is not None and "\n" not in payload
    ]
    unsent_payloads = [
        make_payload(NOON, 900 + serial)
        for serial in range(9)
        for make_payload in (notification, failure, submit)
    ]
    log_lines = [
        "\N{BYTE ORDER MARK}first",
        "carriage\rreturn",
        *rng.choices(sent_payloads + unsent_payloads * 9, k=200),
        "",
    ]
    write_data(
        data_dir,
        topup_messages=messages[0::3],
        topup_log_lines=[
            (rng.choice(["b.log", "B.log", "é 1.log"]), line_no, line)
            for line_no, line in enumerate(log_lines, 1)
        ],
        province_lines=list(
            enumerate(
                [
                    "1 Old",
                    "1 North",
                    "2 South",
                    "3 south x",
                    "4 South",
                    "047 \U0001f600",
                    "5 ｚ",
                    "",
                    "2 ",
                    "6\tTab",
                ]
                + ["7  Gap", " 8 Lead", "9 Unused", "9 Unused"],
                1,
            )
        ),
        province_updates=[
            (1, NOON + timedelta(minutes=10), "1 Later"),
            (2, NOON, "1 Lost"),
            (3, NOON, "1 Noon"),
            (4, NOON - timedelta(days=1), "2 Undone"),
            (5, NOON + timedelta(hours=1), "2 South"),
            (6, NOON, "47 New"),
            (7, NOON, "3"),
        ],
        offset_hashes=[
            ("monitor-main", "topup-0", "150"),
            ("monitor-main", "topup-7", "unset"),
            ("monitor-main", "a-b-2-1", "9000000000000"),
            ("monitor-main", "retired-0", "5"),
            ("monitor-audit", "topup-7", str(2**33)),
            ("monitor-audit", "a-b-2", "002"),
            ("monitor-audit", "topup-00", "90"),
            (
                "monitor-audit",
                "a-b-2-1",
                str(max(m[2] for m in messages if m[0] == "a-b-2") + 1),
            ),
            ("invalid", "-1", "5"),
            ("invalid", "topup-0", "5\n"),
            ("invalid", "topup-7\n", "5"),
            ("invalid", "topup-1234567890", "5"),
        ],
        day_hashes=[
            ("20170412", "total", "7"),
            ("20170412", "money", "10.005000000001"),
            ("20170405", "time", "-5"),
            ("20170405", "success", "+5"),
            ("20170101", "checked", "yes"),
            ("20170102", "money", "n/a"),
            ("20170102", "total", "1" * 19),
            ("../no day", "total", "6"),
        ],
        failure_appends=[
            *[("(2017041212,Some(North))", 2)] * 2,
            ("(2017041212,Some(North))", None),
            ("(2017041212,None)", 0),
            ("(2017041212,Some(UNKNOWN))", 4),
            ("(2017032424,Some(A,(b)))", -1),
            ("(2017032401,Some(None))", 1),
            ("(2017032401,Some(Void))", None),
            ("(2017032401,Some())", 1),
            ("(2017032401,None)\n", 1),
            ("(2017032401,Som", 1),
            (None, 1),
        ],
    )
    add_rows(data_dir, "topup_messages", messages[1::3])
    add_rows(data_dir, "topup_messages", messages[2::3] + _make_clock_skewed_messages())
    add_rows(
        data_dir,
        "topup_log_lines",
        [(name, 1, f"in {name}\r") for name in _EDGE_CASE_FILE_NAMES],
    )
    return str(data_dir)


def _make_clock_skewed_messages() -> list[tuple]:
    """Build messages with extreme producer clock skew on a topic whose name contains special characters."""
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC),
        datetime(9999, 12, 30, tzinfo=UTC),
    ]
    payloads = [submit(serial=50), notification(serial=50), None]
    return make_partition_messages(
        product(timestamps, payloads), 10**17, partition_no=3, topic="a b/é=%"
    )


def _generate_traffic(rng: random.Random) -> list[tuple[datetime, str]]:
    """Generate requests from a small set of timestamps so that many tie or fall exactly on a boundary."""
    events = []
    for serial in range(100, 600):
        request_time = NOON + timedelta(
            hours=rng.choice([-168, -24, 0, 0, 0, 11, 24]),
            minutes=rng.choice([0, 0, 1, 5, 30, 31, 60, 120]),
            milliseconds=rng.choice([0, 0, 0, -1, 1]),
        )
        common_fields = {
            "provinceCode": rng.choice(_CODES),
            "subscriberNo": rng.choice(
                ["S1", "S1", "S2", "s1", "", None, f"S{serial}"]
            ),
            "channelCode": rng.choice(["app", "web", None]),
        }
        for make_payload in rng.choices(
            [submit, notification, notification], k=rng.choice([1, 2, 3])
        ):
            fields = {**common_fields, "chargefee": rng.choice(_AMOUNTS)}
            if make_payload is notification:
                fields["bussinessRst"] = rng.choice(
                    ["0000", "0000", "0000", "7002", "8800", None, ""]
                )
                fields["took_ms"] = rng.choice(
                    [-5, 0, 1, 900, 1_100, 60_000, 1_800_000, 7_200_000]
                )
            delay = timedelta(
                milliseconds=rng.choice(_DELAYS_MS),
                microseconds=rng.choice([0, 0, 999]),
            )
            events.append(
                (request_time + delay, make_payload(request_time, serial, **fields))
            )
    return events
