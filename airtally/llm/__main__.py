"""Run one corpus operator over a data folder and save its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airtally.llm.queries import QUERIES
from airtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m airtally.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        query_parser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        query_parser.set_defaults(query=query)
        query_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        query_parser.add_argument(
            "--save", required=True, help="new Parquet folder for the result"
        )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    options.query(spark, options.data).write.parquet(options.save)


if __name__ == "__main__":
    main()
