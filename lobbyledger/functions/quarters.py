"""Reporting quarter helpers. A quarter index counts from year 0, so Q4 + 1 is next year's Q1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbyledger.functions import ColumnOrName, as_column

QUARTERS = ["Q1", "Q2", "Q3", "Q4"]
DUE_DAY = 20


def is_quarter(period: ColumnOrName) -> Column:
    return as_column(period).isin(QUARTERS)


def quarter_number(period: ColumnOrName) -> Column:
    """Return 1 to 4 for ``Q1`` to ``Q4``, or null for any other period."""
    return F.when(is_quarter(period), F.substring(period, 2, 1).try_cast("int"))


def to_quarter_index(year: int, quarter: int) -> int:
    return year * 4 + quarter - 1


def quarter_index(year: ColumnOrName, period: ColumnOrName) -> Column:
    return as_column(year).cast("bigint") * 4 + quarter_number(period) - 1


def year_from_index(index: ColumnOrName) -> Column:
    return F.floor(as_column(index) / 4).cast("int")


def quarter_from_index(index: ColumnOrName) -> Column:
    return (F.pmod(index, 4) + 1).cast("int")


def quarter_label(index: ColumnOrName) -> Column:
    """Format a quarter index as a label such as ``2021Q3``."""
    return F.concat_ws("Q", year_from_index(index), quarter_from_index(index))


def due_date(year: ColumnOrName, period: ColumnOrName) -> Column:
    """Return a quarterly report's due date: the 20th of the month after the quarter ends."""
    return F.add_months(
        F.make_date(year, F.lit(1), F.lit(DUE_DAY)), quarter_number(period) * 3
    )
