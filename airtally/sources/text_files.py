"""Read and write UTF-8 text files: gateway logs and the province dictionary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from airtally.storage.scratch import materialize

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CHUNK_LINE_BITS = 17


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None
) -> DataFrame:
    """Read each line of the given files as `line_text`, searching folders recursively.

    LF, CR and CRLF are all treated as line separators unless `line_sep` specifies one.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(
        paths, lineSep=line_sep, recursiveFileLookup=True
    ).withColumnRenamed("value", "line_text")


def read_numbered_lines(
    spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None
) -> DataFrame:
    """Read each line as `file_name`, `line_no` (1-based within each file) and `line_text`.

    Large files are still read in parallel: lines are numbered within each split, then offset by the
    number of lines in the preceding splits.
    """
    lines_df = materialize(
        read_lines(spark, paths, line_sep).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            "line_text",
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "split",
            (F.sum("lines").over(cumulative_window) - col("last_serial")).alias(
                "shift"
            ),
        )
    )
    return lines_df.join(offsets_df, ["file_name", "split"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def restore_text_files(lines_df: DataFrame, folder: str) -> None:
    """Write numbered lines back to LF-delimited text files, splitting long files into chunks of 131,072 lines.

    Output is partitioned by a hash of the file name, since the name itself may be invalid on this file system.
    """
    partition_cols = {
        "file": xxhash64("file_name"),
        "piece": shiftright("line_no", _CHUNK_LINE_BITS),
    }
    text = col("line_text")
    # Readers strip one byte order mark (BOM) at the start of a file, so add a second if the first line has its own.
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("line_no")) == 1
    )
    with_extra_bom = when(
        is_first & text.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), text),
    )
    (
        lines_df.withColumns(partition_cols)
        .withColumn("line_text", coalesce(with_extra_bom, text))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(folder, lineSep="\n")
    )
