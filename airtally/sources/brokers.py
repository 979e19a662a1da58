"""A common message broker interface for topics backed by Kafka or a directory of Parquet files."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from airtally.sources.tables import MESSAGE_SCHEMA, PARTITION, create_literal_df
from airtally.storage.paths import HadoopPath
from airtally.storage.scratch import materialize

_log = logging.getLogger(__name__)

# Consumer defaults: a 3-second batch interval and a rate limit of 100 messages per second per partition.
BATCH_SECONDS = 3
INTAKE_LIMIT = 100
CENTURY_DAYS = 36_500

# Even without a rate limit, split a backlog into batches that fit the cluster's capacity.
_BACKLOG_BYTES_PER_CORE = 512 * 1024 * 1024
_BACKLOG_MESSAGES_PER_CORE = 10_000_000
# By default, the Kafka connector reads each partition in a single task, regardless of skew.
_MESSAGES_PER_TASK = 500_000


class Broker(ABC):
    """Base class for message brokers. Messages follow `MESSAGE_SCHEMA`; `topics=None` selects all topics."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def publish(self, topic: str, payloads: DataFrame) -> None:
        """Publish each value in the `payload` column as a message without a key."""

    def publish_with_receipts(self, topic: str, payloads: DataFrame) -> DataFrame:
        """Publish the rows and return them with `partition_no` and `msg_offset` (null if not reported by the broker)."""
        self.publish(topic, payloads)
        return payloads.withColumns(
            {
                "partition_no": lit(None).cast("int"),
                "msg_offset": lit(None).cast("long"),
            }
        )

    @abstractmethod
    def partitions(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Return the `topic` and `partition_no` of each existing partition."""

    @abstractmethod
    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the currently available messages as a batch, including `msg_key`."""

    @abstractmethod
    def subscribe(
        self,
        topics: Sequence[str] | None = None,
        per_partition: int | None = None,
        skip_to: DataFrame | None = None,
    ) -> DataFrame:
        """Stream messages from the earliest offset, for a consumer with a per-partition batch size of `per_partition`.

        A fetch may exceed that size. `skip_to` provides an `until_offset` per topic and partition, below which the
        broker may skip messages.
        """


class FolderBroker(Broker):
    """Broker backed by a directory of Parquet files or a single Parquet file.

    Messages are assigned round-robin to `partitions` partitions. Streams read up to `files_per_fetch` whole files per
    trigger. Processed file names are tracked for `forget_files_after` days; new files older than that are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = 8,
        messages_per_file: int = 1_000_000,
        files_per_fetch: int | None = None,
        forget_files_after: int = CENTURY_DAYS,
    ):
        super().__init__(spark)
        self._path = HadoopPath.of(spark, path)
        self._partitions = partitions
        self._messages_per_file = messages_per_file
        self._files_per_fetch = files_per_fetch
        self._forget_files_after = forget_files_after

    def publish(self, topic: str, payloads: DataFrame) -> None:
        self._append(topic, self._placed(topic, payloads))

    def publish_with_receipts(self, topic: str, payloads: DataFrame) -> DataFrame:
        records = materialize(self._placed(topic, payloads))
        if not records.isEmpty():
            self._append(topic, records)
        return records

    def partitions(self, topics: Sequence[str] | None = None) -> DataFrame:
        return self.read(topics).select(*PARTITION).distinct()

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        paths = [str(self._path)] if self._path.exists() else []
        return _filter_topics(
            self.spark.read.schema(f"{MESSAGE_SCHEMA}, msg_key string").parquet(*paths),
            topics,
        )

    def subscribe(
        self,
        topics: Sequence[str] | None = None,
        per_partition: int | None = None,
        skip_to: DataFrame | None = None,
    ) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxFileAge", f"{self._forget_files_after}d"
        )
        # With a rate limit, fetch all pending files so that each partition is consumed in offset order.
        if self._files_per_fetch:
            reader = reader.option("maxFilesPerTrigger", self._files_per_fetch)
        elif per_partition is None:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", cores * _BACKLOG_BYTES_PER_CORE
            )
        # The file stream source only accepts directories and globs, so use a glob to match a single file.
        source = (
            f"{self._path.parent}/{{{self._path.name}}}"
            if self._path.is_file()
            else str(self._path)
        )
        return _filter_topics(reader.parquet(source), topics)

    def _placed(self, topic: str, payloads: DataFrame) -> DataFrame:
        """Assign payloads to partitions round-robin, with offsets above the topic's current maximum.

        Each task generates its own IDs to avoid a shuffle, so offsets are not contiguous across tasks.
        """
        max_offset = (
            self.read([topic]).agg(F.max("msg_offset")).first()[0]
            if self._path.child_names()
            else None
        )
        first_offset = 0 if max_offset is None else max_offset + 1
        row_id = col("serial")
        return payloads.withColumn("serial", monotonically_increasing_id()).select(
            *payloads.columns,
            (row_id % self._partitions).cast("int").alias("partition_no"),
            (call_function("div", row_id, lit(self._partitions)) + first_offset).alias(
                "msg_offset"
            ),
        )

    def _append(self, topic: str, records: DataFrame) -> None:
        sent_at = current_timestamp().alias("sent_at")
        messages = records.select(
            lit(topic).alias("topic"), "partition_no", "msg_offset", sent_at, "payload"
        )
        messages.write.option("maxRecordsPerFile", self._messages_per_file).parquet(
            str(self._path), mode="append"
        )


class KafkaBroker(Broker):
    """Broker backed by Spark's Kafka connector (`spark-sql-kafka-0-10`, added with `--packages`).

    `partition_counts` optionally maps topics to their partition count; other topics are looked up in cluster metadata.
    `options` are passed through to the connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        partition_counts: Mapping[str, int] | None = None,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self._given_sizes = dict(partition_counts or {})
        self._options = {
            "kafka.bootstrap.servers": servers,
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        self._options.update(options or {})

    def partitions(self, topics: Sequence[str] | None = None) -> DataFrame:
        rows = [
            (topic, partition_no)
            for topic, count in self._sizes(topics).items()
            for partition_no in range(count)
        ]
        return create_literal_df(self.spark, rows, "topic string, partition_no int")

    def publish(self, topic: str, payloads: DataFrame) -> None:
        values = payloads.select(col("payload").alias("value"))
        values.write.format("kafka").options(**self._options).option(
            "topic", topic
        ).save()

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.reader_options(topics))
            .load()
        )

    def subscribe(
        self,
        topics: Sequence[str] | None = None,
        per_partition: int | None = None,
        skip_to: DataFrame | None = None,
    ) -> DataFrame:
        options = self.reader_options(topics, per_partition, skip_to)
        cores = self.spark.sparkContext.defaultParallelism
        options.setdefault(
            "maxOffsetsPerTrigger", str(cores * _BACKLOG_MESSAGES_PER_CORE)
        )
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        ).drop("msg_key")

    def reader_options(
        self,
        topics: Sequence[str] | None = None,
        per_partition: int | None = None,
        skip_to: DataFrame | None = None,
    ) -> dict[str, str]:
        """Build the Kafka reader options, collecting `skip_to` (one row per partition) into `startingOffsets`.

        A committed offset for a partition beyond the configured count means partitions were added to the topic.
        Offsets are ignored, with a warning, only for partitions missing from the cluster metadata.
        """
        partition_counts = self._sizes(topics)
        offset_rows = (
            []
            if skip_to is None
            else _filter_topics(skip_to, list(partition_counts)).collect()
        )
        committed = {
            (row.topic, row.partition_no): row.until_offset for row in offset_rows
        }
        for topic, partition_no in committed:
            if topic in self._given_sizes:
                partition_counts[topic] = max(partition_counts[topic], partition_no + 1)
            elif partition_no >= partition_counts[topic]:
                _log.warning(
                    "%s has no partition %d, so its stored offset is not used",
                    topic,
                    partition_no,
                )
        partition_counts = {
            topic: count for topic, count in partition_counts.items() if count
        }
        options = {
            **self._options,
            "subscribe": ",".join(partition_counts),
            "startingOffsets": "earliest",
        }
        if per_partition is not None:
            options["maxOffsetsPerTrigger"] = str(
                per_partition * sum(partition_counts.values())
            )
        if committed:
            # The connector requires an entry for every partition; -2 means the earliest offset.
            starting_offsets = {
                topic: {p: committed.get((topic, p), -2) for p in range(count)}
                for topic, count in partition_counts.items()
            }
            options["startingOffsets"] = json.dumps(starting_offsets)
        return options

    def _sizes(self, topics: Sequence[str] | None) -> dict[str, int]:
        requested_topics = list(topics or self._given_sizes)
        all_configured = requested_topics and all(
            topic in self._given_sizes for topic in requested_topics
        )
        partition_counts = (
            self._given_sizes
            if all_configured
            else self._sizes_in_cluster() | self._given_sizes
        )
        return {
            topic: partition_counts.get(topic, 0)
            for topic in requested_topics or partition_counts
        }

    def _sizes_in_cluster(self) -> dict[str, int]:
        """Fetch partition counts with the connector's bundled Kafka client, excluding internal topics (`__` prefix)."""
        settings = {
            key.removeprefix("kafka."): value
            for key, value in self._options.items()
            if key.startswith("kafka.")
        }
        deserializer = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
        consumer_cls = getattr(
            self.spark._jvm, "org.apache.kafka.clients.consumer.KafkaConsumer"
        )
        with closing(
            consumer_cls(
                {
                    **settings,
                    "key.deserializer": deserializer,
                    "value.deserializer": deserializer,
                }
            )
        ) as consumer:
            return {
                topic: len(partitions)
                for topic, partitions in consumer.listTopics().items()
                if not topic.startswith("__")
            }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema."""
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string").alias("payload"),
        col("key").cast("string").alias("msg_key"),
    )


def _filter_topics(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return df if topics is None else df.filter(col("topic").isin(list(topics)))
