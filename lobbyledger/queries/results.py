"""Type conversion for final query results."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from lobbyledger.functions.numbers import as_double


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply after aggregation so sums are computed exactly."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: as_double(name) for name in decimal_cols})
