"""Monitor top-up notifications, load gateway logs, and run reports."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from airtally.plans.catalog import STREAMS, jobs
from airtally.records import offsets, provinces
from airtally.session import build_session
from airtally.sources.brokers import (
    CENTURY_DAYS,
    BATCH_SECONDS,
    INTAKE_LIMIT,
    Broker,
    FolderBroker,
    KafkaBroker,
)
from airtally.sources.loader import publish_files, publish_missing
from airtally.sources.tables import SCHEMAS, read_table
from airtally.sources.text_files import read_numbered_lines
from airtally.storage.folder import FolderStore
from airtally.storage.jdbc import JdbcStore
from airtally.storage.scratch import materialize
from airtally.storage.store import Store
from airtally.streaming import archive
from airtally.streaming.consumer import DEFAULT_GROUP, resume_groups
from airtally.streaming.job import StreamJob, Subscription
from airtally.streaming.monitor import Monitor, take_over


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    options.command(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def _run_monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _create_store(spark, options)
    if options.take_over:
        take_over(
            store,
            *(
                read_table(spark, options.take_over, name)
                for name in ("offset_hashes", "day_hashes")
            ),
        )
    provinces_df = _load_province_dictionary(spark, options.dictionary, store)
    _run_streaming_job(
        Monitor(
            _create_subscription(spark, options), store, provinces_df, options.group
        ),
        options,
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _create_store(spark, options)
    kwargs = {}
    if "dictionary" in options:
        kwargs["names"] = _load_province_dictionary(spark, options.dictionary, store)
    if "corrections" in options:
        kwargs["read_updates"] = lambda: spark.read.schema(
            SCHEMAS["province_updates"]
        ).parquet(options.corrections)
    if "archive" in options:
        kwargs["archived"] = archive.read_archive(spark, options.archive)
    _run_streaming_job(
        options.stream(_create_subscription(spark, options), store, **kwargs), options
    )


def _run_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    _run_streaming_job(
        archive.Archiver(
            _create_subscription(spark, options), FolderStore(spark, options.output)
        ),
        options,
    )


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    archive.compact(
        spark, options.archive, options.before, options.target_bytes
    ).orderBy("sent_day").show()


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _create_store(spark, options)
    if options.take_over:
        store.seed(
            offsets.OFFSETS, read_table(spark, options.take_over, "offset_hashes")
        )
    resume_groups(Subscription.backlog(_create_broker(spark, options)), store).show(
        truncate=40
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.only_missing:
        publish_missing(
            _create_broker(spark, options),
            read_numbered_lines(spark, options.files),
            options.topic,
        )
    else:
        publish_files(_create_broker(spark, options), options.files, options.topic)


def _run_batch_job(spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    if kwargs.get("output"):
        kwargs["output"] = _create_store(spark, options)
    result_df = options.job(spark, options.data, **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


def _run_streaming_job(job: StreamJob, options: argparse.Namespace) -> None:
    if options.until_caught_up:
        job.catch_up()
    else:
        job.start().awaitTermination()


def _load_province_dictionary(
    spark: SparkSession, path: str, store: Store
) -> DataFrame:
    lines_df = read_numbered_lines(spark, path)
    store.replace(provinces.INVALID_LINES, provinces.find_invalid_lines(lines_df))
    return materialize(provinces.dictionary(lines_df))


def _create_subscription(
    spark: SparkSession, options: argparse.Namespace
) -> Subscription:
    return Subscription(
        _create_broker(spark, options),
        options.topics,
        options.batch_seconds,
        options.intake_limit or None,
    )


def _create_broker(spark: SparkSession, options: argparse.Namespace) -> Broker:
    if options.kafka:
        return KafkaBroker(
            spark,
            options.kafka,
            dict(options.topic_sizes),
            _read_json(options.kafka_options),
        )
    kwargs = {
        name: getattr(options, name)
        for name in ("partitions", "messages_per_file", "forget_files_after")
    }
    return FolderBroker(spark, options.folder, **kwargs)


def _create_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    if options.output.startswith("jdbc:"):
        return JdbcStore(
            spark,
            options.output,
            _read_json(options.jdbc_properties),
            checkpoints=options.checkpoints,
        )
    return FolderStore(spark, options.output)


def _read_json(path: str | None) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8")) if path else {}


def _parse_topic_size(text: str) -> tuple[str, int]:
    topic, _, num_partitions = text.rpartition("=")
    if not (topic and num_partitions.isdecimal()):
        raise argparse.ArgumentTypeError("expected TOPIC=PARTITIONS")
    return topic, int(num_partitions)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airtally", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    monitor = subparsers.add_parser(
        "monitor", help="keep the indicator tables current from the topics"
    )
    monitor.set_defaults(command=_run_monitor)
    monitor.add_argument(
        "--group", default=DEFAULT_GROUP, help="consumer group (default: %(default)s)"
    )
    monitor.add_argument(
        "--take-over",
        metavar="FOLDER",
        help="data folder with the offsets and day counters to continue from",
    )
    _add_dictionary_option(monitor)
    _add_subscription_options(monitor)
    _add_store_options(monitor, required=True)

    stream = subparsers.add_parser(
        "stream", help="keep another table current from the topics"
    )
    stream_subparsers = stream.add_subparsers(required=True, metavar="stream")
    for job in STREAMS:
        _add_stream_options(_add_subcommand(stream_subparsers, job.name, job), job)

    resume = subparsers.add_parser(
        "resume", help="let every group with stored offsets catch up on its own topics"
    )
    resume.set_defaults(command=_run_resume)
    resume.add_argument(
        "--take-over",
        metavar="FOLDER",
        help="data folder with the offsets to continue from",
    )
    _add_broker_options(resume)
    _add_store_options(resume, required=True)

    archiver = subparsers.add_parser(
        "archive", help="copy the raw topics into folders by arrival day"
    )
    archiver.set_defaults(command=_run_archive)
    archiver.add_argument("--output", required=True, help="folder of the archive")
    _add_subscription_options(archiver, archive.ARCHIVE_BATCH_SECONDS)

    compact = subparsers.add_parser(
        "compact", help="merge the small files of an archive's finished days"
    )
    compact.set_defaults(command=_run_compact)
    compact.add_argument("--archive", required=True, help="folder of the archive")
    compact.add_argument(
        "--before",
        required=True,
        metavar="YYYYMMDD",
        help="the first day that is not finished",
    )
    compact.add_argument(
        "--target-bytes",
        type=int,
        default=archive.TARGET_FILE_BYTES,
        help="default: %(default)s",
    )

    load = subparsers.add_parser(
        "load", help="publish every line of log files to a topic"
    )
    load.set_defaults(command=_load)
    load.add_argument("files", nargs="+", help="files, folders or patterns")
    load.add_argument("--topic", required=True)
    load.add_argument(
        "--only-missing",
        action="store_true",
        help="leave out the lines that the topics already hold",
    )
    _add_broker_options(load)

    run = subparsers.add_parser("run", help="run a job over a data folder")
    job_subparsers = run.add_subparsers(required=True, metavar="job")
    for name, job in jobs().items():
        _add_job_options(_add_subcommand(job_subparsers, name, job), job)
    return parser


def _add_subcommand(subparsers, name: str, job: object) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(command=_run_batch_job, job=job)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    for parameter in _get_job_parameters(job):
        if parameter.name == "output":
            _add_store_options(parser, required=False)
        else:
            arg_type = (
                get_args(parameter.annotation)[0]
                if parameter.default is None
                else type(parameter.default)
            )
            kwargs = {bool: {"action": "store_true"}, list[str]: {"nargs": "+"}}.get(
                arg_type, {"type": arg_type}
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _add_stream_options(parser: argparse.ArgumentParser, job: type[StreamJob]) -> None:
    parser.set_defaults(command=_run_stream, stream=job)
    parameters = inspect.signature(job).parameters
    if "names" in parameters:
        _add_dictionary_option(parser)
    if "read_updates" in parameters:
        parser.add_argument(
            "--corrections",
            required=True,
            help="Parquet table of corrections to the dictionary",
        )
    if "archived" in parameters:
        parser.add_argument("--archive", required=True, help="folder of the archive")
    _add_subscription_options(parser)
    _add_store_options(parser, required=True)


def _add_dictionary_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dictionary",
        required=True,
        help="text file with one 'code name' line per province",
    )


def _add_subscription_options(
    parser: argparse.ArgumentParser, batch_seconds: int = BATCH_SECONDS
) -> None:
    parser.add_argument("--topics", nargs="+", required=True)
    parser.add_argument(
        "--batch-seconds", type=int, default=batch_seconds, help="default: %(default)s"
    )
    parser.add_argument(
        "--intake-limit",
        type=int,
        default=INTAKE_LIMIT,
        help="messages a second per partition, 0 for no limit (default: %(default)s)",
    )
    parser.add_argument(
        "--until-caught-up", action="store_true", help="stop once the backlog is read"
    )
    _add_broker_options(parser)


def _add_broker_options(parser: argparse.ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    broker_group.add_argument(
        "--folder", help="folder of Parquet files that holds the topics"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        default=8,
        help="for loading a --folder (default: %(default)s)",
    )
    parser.add_argument(
        "--messages-per-file",
        type=int,
        default=1_000_000,
        help="for --folder (default: %(default)s)",
    )
    parser.add_argument(
        "--forget-files-after",
        type=int,
        default=CENTURY_DAYS,
        metavar="DAYS",
        help="for --folder",
    )
    parser.add_argument(
        "--topic-sizes",
        nargs="+",
        type=_parse_topic_size,
        default=[],
        metavar="TOPIC=PARTITIONS",
        help="for --kafka; the cluster is asked about topics that are not listed",
    )
    parser.add_argument(
        "--kafka-options",
        metavar="FILE",
        help="JSON file of further options for the connector",
    )


def _add_store_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--output", required=required, help="folder or JDBC URL for the stored tables"
    )
    parser.add_argument(
        "--jdbc-properties",
        metavar="FILE",
        help="JSON file with user, password and the like",
    )
    parser.add_argument(
        "--checkpoints",
        metavar="FOLDER",
        help="where a stream into a database keeps its progress",
    )
