"""Join a large, skewed DataFrame to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
_NUM_SALTS = 32
_MAX_DYNAMIC_SALTS = 1024


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for `table` is within the broadcast limit.

    Spark estimates an aggregate to be about as large as its input, so materialize small aggregates first.
    """
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= BROADCAST_LIMIT_BYTES
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    small: bool | None = None,
) -> DataFrame:
    """Left-join `df` to `table` without sending all rows of a hot key to one task.

    A small table is broadcast. A larger one uses a shuffle join salted on the `spread_by` column, which should
    vary within each join key. Pass `small` to skip the size check if it is already known whether the table
    can be broadcast.
    """
    if is_broadcastable(table) if small is None else small:
        return df.join(broadcast(table), list(on), "left")
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), lit(_NUM_SALTS)))
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_table, [*on, "_salt"], "left").drop("_salt")


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Left-join `df` to a `table` that may be equally large, salting the join keys to handle skew.

    Rows are salted on `spread_by`, and rows of `table` are replicated only to the salts that occur for their key,
    so rare keys incur no unnecessary replication. `df` is read twice.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(_MAX_DYNAMIC_SALTS))
    )
    replicated_table = salted_df.select(*on, "_salt").distinct().join(table, list(on))
    return salted_df.join(replicated_table, [*on, "_salt"], "left").drop("_salt")
