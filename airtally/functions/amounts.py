"""Monetary amount helpers. Jobs compute with exact decimals and cast to double only in final results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = "decimal(18,2)"

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_amount(text: Column) -> Column:
    """Parse a decimal string and round it to cents, with ties rounded away from zero.

    Accepts a sign, fractional part, exponent and surrounding spaces. Returns null for any other format or for
    magnitudes of 10^16 and above.
    """
    # Check the magnitude as a double first: the decimal cast fails on extreme exponents, even with try_cast.
    magnitude = F.abs(text.try_cast("double"))
    amount = when(magnitude < 0.001, lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e17, text.try_cast(AMOUNT_TYPE)
    )
    return when(text.rlike(_DECIMAL_PATTERN), amount)


def cast_decimal_columns(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, or to bigint (null on overflow) if their scale is 0.

    Apply only after all aggregation is complete.
    """
    scales = {
        field.name: field.dataType.scale
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    target_types = {
        name: "double" if scale else "bigint" for name, scale in scales.items()
    }
    return df.withColumns(
        {
            name: col(name).try_cast(target_type)
            for name, target_type in target_types.items()
        }
    )
