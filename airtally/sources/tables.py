"""Input tables in a data folder, each stored as a Parquet file or folder named `<table>.parquet`."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

MESSAGE_SCHEMA = "topic string, partition_no int, msg_offset bigint, sent_at timestamp, payload string"

PARTITION = ("topic", "partition_no")
POSITION = (*PARTITION, "msg_offset")
ARRIVAL_ORDER = ("sent_at", *POSITION)

SCHEMAS = {
    "topup_messages": MESSAGE_SCHEMA,
    "topup_log_lines": "file_name string, line_no bigint, line_text string",
    "province_lines": "line_no bigint, line_text string",
    "province_updates": "update_id bigint, valid_from timestamp, line_text string",
    "offset_hashes": "group_name string, field_name string, field_value string",
    "day_hashes": "day_key string, field_name string, field_value string",
    "failure_appends": "protime string, counts bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Unlike `createDataFrame`, this needs no Python on the executors."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )
