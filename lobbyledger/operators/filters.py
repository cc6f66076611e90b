"""Filters that select the filings valid for an analysis. Any filing field may be null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions.quarters import is_quarter, quarter_index
from lobbyledger.functions.text import non_empty


def filter_years(filings: DataFrame, years: list[int]) -> DataFrame:
    """Keep filings whose ``filing_year`` is in ``years``."""
    return filings.where(F.col("filing_year").isin(years))


def filter_labelled(filings: DataFrame) -> DataFrame:
    """Keep filings with a non-null company."""
    return filings.where(F.col("company").isNotNull())


def filter_dated(filings: DataFrame) -> DataFrame:
    """Keep filings with a non-null company and year, renaming ``filing_year`` to ``year``."""
    with_year = filter_labelled(filings).where(F.col("filing_year").isNotNull())
    return with_year.withColumnRenamed("filing_year", "year")


def filter_quarterly(filings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Keep labelled quarterly filings within the study years and add ``quarter_index``."""
    df = filter_years(filter_labelled(filings), study.years).where(
        is_quarter("filing_period")
    )
    return df.withColumn("quarter_index", quarter_index("filing_year", "filing_period"))


def filter_with_company_and_firm(filings: DataFrame) -> DataFrame:
    """Keep filings with a non-null company and a non-empty registrant name."""
    return filter_labelled(filings).where(non_empty("registrant_name"))
