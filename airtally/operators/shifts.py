"""Align rows for period-over-period comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when


def with_prior_period(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    next_period: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Full-outer-join each row to the row whose `next_period` matches its period. Expects one row per keys and period.

    Returns the keys, the period, `value_cols`, and the prior row's values prefixed with `prior_`, with nulls for a
    missing side. Each row is exploded into both periods, so `df` is computed once, not twice as in a self-join.
    """
    exploded_df = df.select(
        *keys,
        *value_cols,
        posexplode(array(col(period_col), next_period)).alias("_shifted", period_col),
    )
    is_current_period = col("_shifted") == 0
    return (
        exploded_df.filter(col(period_col).isNotNull())
        .groupBy(*keys, period_col)
        .agg(
            *(
                F.max(when(is_current_period, col(name))).alias(name)
                for name in value_cols
            ),
            *(
                F.max(when(~is_current_period, col(name))).alias(f"prior_{name}")
                for name in value_cols
            ),
        )
    )
