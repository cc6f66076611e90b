"""Parsing, aggregating and rounding amounts.

Dollar amounts are summed as decimals, so totals do not depend on how rows are partitioned.
Values derived from totals are computed as doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbyledger.functions import ColumnOrName, as_column
from lobbyledger.schemas import MONEY

# ASCII digits with an optional sign, decimal point and exponent. A cast alone would also accept
# non-ASCII digits, and would take minutes on a very long exponent.
_NUMBER = r"\A *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?0*[0-9]{1,4})? *+\z"


def _parse_decimal(text: ColumnOrName, decimal_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(_NUMBER), text.try_cast(decimal_type))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount to the nearest cent, rounding half away from zero; null if not numeric."""
    return _parse_decimal(text, MONEY)


def parse_year(text: ColumnOrName) -> Column:
    """Parse an integer year such as ``2021`` or ``2021.0``; null if not an integer."""
    number = _parse_decimal(text, "decimal(38,28)")
    # Fast path: nearly all years are four digits and do not need the high-precision decimal cast.
    is_four_digits = as_column(text).rlike(r"\A[0-9]{4}\z")
    return F.when(is_four_digits, as_column(text).try_cast("int")).when(
        number == F.floor(number), number.try_cast("int")
    )


def is_bad_amount(text: ColumnOrName) -> Column:
    """Check whether an amount is non-empty but cannot be parsed."""
    return F.coalesce(
        (as_column(text) != "") & parse_amount(text).isNull(), F.lit(False)
    )


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows that satisfy ``where``; 0 if there are no non-null values."""
    return or_zero(F.sum(value if where is None else F.when(where, as_column(value))))


def as_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles; null if ``denominator`` is 0. Adding 0.0 normalizes -0.0 to 0.0."""
    return F.try_divide(as_double(numerator), as_double(denominator)) + 0.0


def scaled_round(value: ColumnOrName, digits: int, unit: float = 1.0) -> Column:
    """Round ``value / unit`` as NumPy does: scale, round half to even, unscale.

    Spark's ``round`` and ``bround`` use a double's decimal string representation instead, and so
    give different results for amounts such as $545,000 expressed in millions.
    """
    scale = 10.0**digits
    return F.rint(as_double(value) / unit * scale) / scale + 0.0


def millions(usd: ColumnOrName, digits: int) -> Column:
    return scaled_round(usd, digits, unit=1e6)


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percent change to one decimal; null if either input is null or ``before`` is 0."""
    return scaled_round(ratio(as_double(after) - as_double(before), before) * 100, 1)


def formatted(pattern: str, value: ColumnOrName, missing: str = "n/a") -> Column:
    """Format ``value`` with a printf-style ``pattern``, or return ``missing`` if it is null."""
    value = as_column(value)
    return F.when(value.isNull(), missing).otherwise(F.format_string(pattern, value))


def portion(usd: ColumnOrName, n_parts: ColumnOrName) -> Column:
    """Return ``usd / n_parts`` as a decimal with scale 16, so that its sums are deterministic."""
    divisor = as_column(n_parts).cast("decimal(13,0)")
    return F.try_divide(as_column(usd).cast("decimal(22,2)"), divisor)
