"""Urgency signals that classify the change in a company's spend."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions import ColumnOrName, as_column
from lobbyledger.functions.numbers import percent_change

# The signal labels, as they appear in dashboards and briefs.
HIGH_URGENCY = "HIGH URGENCY"
ELEVATED = "ELEVATED"
STABLE = "STABLE/DECLINING"
EMERGING = "EMERGING PRESENCE"
UNKNOWN = "UNKNOWN"


def classify_signal(
    pre: ColumnOrName, post: ColumnOrName, study: Study = DEFAULT_STUDY
) -> Column:
    """Classify the rounded growth in mean spend from before to after the split year; never null.

    Growth from a zero baseline has no defined percentage but is classified as high urgency.
    """
    growth = percent_change(pre, post)
    grew_from_zero = (as_column(pre) == 0) & (as_column(post) > 0)
    return (
        F.when((growth > study.high_growth_pct) | grew_from_zero, HIGH_URGENCY)
        .when(growth > study.elevated_growth_pct, ELEVATED)
        .otherwise(STABLE)
    )


def mark_emerging(
    signal: ColumnOrName, pre: ColumnOrName, post: ColumnOrName
) -> Column:
    """Label companies that first filed after the split as emerging instead of stable, for briefs."""
    is_new_filer = as_column(pre).isNull() & as_column(post).isNotNull()
    return F.when(is_new_filer, EMERGING).otherwise(as_column(signal))
