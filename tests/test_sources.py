"""Tests for text files, file-backed topics and Kafka options. All lines, including malformed ones, are synthetic."""

import gzip
import json
from collections import Counter
from types import SimpleNamespace
from unittest.mock import Mock

from airtally.plans import drills
from airtally.session import default_settings
from airtally.sources.brokers import FolderBroker, KafkaBroker, from_kafka
from airtally.sources.loader import publish_files
from airtally.sources.tables import read_table
from airtally.sources.text_files import read_numbered_lines
from tests.support.compare import collect_sorted_rows

# Placeholder address; the tests never connect to it.
SERVERS = "broker.invalid:9092"
OFFSETS_SCHEMA = "topic string, partition_no int, until_offset bigint"


def test_lines_are_numbered_in_order_across_file_splits(spark, tmp_path):
    lines = [
        f"{number % 7} name-{number}" if number % 10 else ""
        for number in range(1, 3000)
    ]
    (tmp_path / "long.txt").write_bytes("\r\n".join(lines).encode())
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert collect_sorted_rows(numbered_df, "line_no", "line_text") == list(
        enumerate(lines, 1)
    )


def test_publish_files_appends_every_line_unchanged(spark, tmp_path):
    lines = ["{broken", "", " padded ", "雾" * 70_000, "again", "again"]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/plain.log").write_text("\n".join(lines[:3]), encoding="utf-8")
    (tmp_path / "logs/rotated.log.gz").write_bytes(
        gzip.compress("\n".join(lines[3:]).encode())
    )
    broker = FolderBroker(spark, str(tmp_path / "topics"), partitions=2)

    publish_files(broker, str(tmp_path / "logs"), "topup")
    initial_positions = collect_sorted_rows(broker.read(), "msg_offset", "partition_no")
    publish_files(broker, str(tmp_path / "logs"), "topup")
    positions = collect_sorted_rows(broker.read(), "msg_offset", "partition_no")

    assert collect_sorted_rows(broker.read(["topup"]), "payload", "msg_key") == [
        (line, None) for line in sorted(lines * 2)
    ]
    assert len(set(positions)) == 12
    assert positions[:6] == initial_positions
    assert broker.read(["other"]).isEmpty()


def test_published_payloads_match_log_lines(spark, data_dir):
    published_df = drills.publish_log_lines(spark, data_dir)
    lines = collect_sorted_rows(
        read_table(spark, data_dir, "topup_log_lines"), "line_text"
    )
    assert collect_sorted_rows(published_df, "payload") == lines
    assert len(
        set(collect_sorted_rows(published_df, "partition_no", "msg_offset"))
    ) == len(lines)
    assert set(collect_sorted_rows(published_df, "topic", "msg_key")) == {
        ("topup", None)
    }


def test_finish_log_loads_publishes_only_missing_lines_after_existing_offsets(
    spark, data_dir, tmp_path
):
    messages_df = read_table(spark, data_dir, "topup_messages")
    lines = collect_sorted_rows(read_table(spark, data_dir, "topup_log_lines"))
    existing_counts = Counter(
        payload for (payload,) in collect_sorted_rows(messages_df, "payload")
    )
    log_counts = Counter()
    missing_lines = []
    for line in lines:
        log_counts[line[2]] += 1
        if log_counts[line[2]] > existing_counts[line[2]]:
            missing_lines.append(line)

    published_df = drills.finish_log_loads(spark, data_dir, folder=f"{tmp_path}/topics")
    assert (
        collect_sorted_rows(published_df, "file_name", "line_no", "payload")
        == missing_lines
    )
    positions = collect_sorted_rows(published_df, "msg_offset", "partition_no")
    assert len(set(positions)) == len(missing_lines)
    assert (
        positions[0][:1]
        > collect_sorted_rows(messages_df.filter("topic = 'topup'"), "msg_offset")[-1]
    )
    assert drills.finish_log_loads(
        spark, data_dir, folder=f"{tmp_path}/topics"
    ).isEmpty()
    topics_df = FolderBroker(spark, f"{tmp_path}/topics").read()
    assert (
        Counter(payload for (payload,) in collect_sorted_rows(topics_df, "payload"))
        == existing_counts | log_counts
    )


def test_kafka_reads_from_earliest_offsets_with_rate_limit(spark):
    broker = KafkaBroker(
        spark, SERVERS, {"topup": 3, "agent-2": 1}, {"failOnDataLoss": "false"}
    )
    assert broker.reader_options(per_partition=300) == {
        "kafka.bootstrap.servers": SERVERS,
        "maxRecordsPerPartition": "500000",
        "failOnDataLoss": "false",
        "subscribe": "topup,agent-2",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1200",
    }


def test_kafka_resumes_from_stored_offsets_and_reads_new_partitions_from_earliest(
    spark,
):
    offsets_df = spark.createDataFrame(
        [("topup", 1, 2**33), ("topup", 3, 5), ("retired", 0, 5)], OFFSETS_SCHEMA
    )
    options = KafkaBroker(spark, SERVERS, {"topup": 2, "agent-2": 1}).reader_options(
        skip_to=offsets_df
    )
    expected_topup_offsets = {"0": -2, "1": 2**33, "2": -2, "3": 5}
    assert json.loads(options["startingOffsets"]) == {
        "topup": expected_topup_offsets,
        "agent-2": {"0": -2},
    }


def test_kafka_discovers_partition_counts_and_logs_unknown_partition(spark, caplog):
    consumer = Mock(
        listTopics=lambda: {"topup": "abc", "agent-2": "a", "__consumer_offsets": "a"}
    )
    jvm = SimpleNamespace(
        **{"org.apache.kafka.clients.consumer.KafkaConsumer": lambda settings: consumer}
    )
    offsets_df = spark.createDataFrame(
        [("topup", 2, 7), ("agent-2", 4, 5)], OFFSETS_SCHEMA
    )
    options = KafkaBroker(Mock(_jvm=jvm), SERVERS).reader_options(skip_to=offsets_df)
    assert json.loads(options["startingOffsets"]) == {
        "topup": {"0": -2, "1": -2, "2": 7},
        "agent-2": {"0": -2},
    }
    assert "agent-2 has no partition 4" in caplog.text
    consumer.close.assert_called_once()


def test_from_kafka_converts_records_to_message_schema(spark):
    records_df = spark.sql(
        """SELECT CAST(NULL AS BINARY) AS key, encode('雾', 'utf-8') AS value, 'topup' AS topic, 3 AS `partition`,
            7L AS `offset`, timestamp_millis(5) AS timestamp, 0 AS timestampType"""
    )
    messages_df = from_kafka(records_df).selectExpr(
        "* EXCEPT (sent_at)", "unix_millis(sent_at)"
    )
    assert collect_sorted_rows(messages_df) == [("topup", 3, 7, "雾", None, 5)]
