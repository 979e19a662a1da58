"""Run vectorized Python functions in Spark tasks on size-bounded Arrow slices."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from airtally.llm.arrays import lengths_to_offsets, find_run_boundaries
from airtally.llm.columns import with_struct_fields
from airtally.session import tune
from airtally.storage.paths import HadoopPath
from airtally.storage.scratch import create_scratch_folder

_SLICE_LENGTH = 2 * 1024 * 1024
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size."""
    tune(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})
    # If the package is not a directory, it was submitted as an archive and the executors already have it.
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = HadoopPath.of(spark, create_scratch_folder(spark, "code"))
    zip_path = scratch_dir / f"{scratch_dir.name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _prepared_contexts.add(spark.sparkContext)


def add_columns(
    df: DataFrame, func: Callable[..., Sequence], inputs: Sequence[Column], schema: str
) -> DataFrame:
    """Add the columns in `schema` to `df` using an Arrow UDF, replacing existing columns with the same names.

    Only `inputs` are sent to Python. `func` takes one Arrow array per input and returns one array or list per new
    column. Each call receives about two million bytes or elements of the first input; a single value is never split.
    """
    prepare_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_slice(columns: Sequence[pa.Array]) -> pa.StructArray:
        results = zip(func(*columns), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in results], fields=fields
        )

    def compute_batch(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                compute_slice([column[rows] for column in columns])
                for rows in iter_slices(columns[0])
            ]
        )
        # Python workers are reused across stages and would otherwise hold memory the executor needs for other tasks.
        pa.default_memory_pool().release_unused()
        return result

    return with_struct_fields(df, arrow_udf(compute_batch, result_type)(*inputs))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices that split a string or list array into chunks of roughly equal total length."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    start_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(
        find_run_boundaries(start_offsets // _SLICE_LENGTH).tolist()
    ):
        yield slice(start, end)
