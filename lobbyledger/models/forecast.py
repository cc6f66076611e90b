"""Forecast a company's full-year spend from its first two quarters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions.numbers import as_double, ratio
from lobbyledger.operators.filters import filter_quarterly
from lobbyledger.staging import materialize


def _build_company_year_features(filings: DataFrame, study: Study) -> DataFrame:
    """Aggregate first-half spend, full-year spend and mid-year features per company and year.

    ``steady_usd`` sums each firm's minimum first-half amount, so amendments and data entry errors
    do not inflate it. ``pattern`` is a bitmask of which of the first two quarters have filings.
    """
    usd = F.col("lobbying_spend")
    period = F.col("filing_period")
    first_half_usd = F.when(period.isin("Q1", "Q2"), usd)
    quarter_bit = F.when(period == "Q1", 1).when(period == "Q2", 2)
    return (
        filter_quarterly(filings, study)
        .where(usd > 0)
        .groupBy("company", F.col("filing_year").alias("year"), "registrant_name")
        .agg(
            F.sum(first_half_usd).alias("first_half_usd"),
            F.sum(usd).alias("actual_usd"),
            F.min(first_half_usd).alias("steady_usd"),
            F.bit_or(quarter_bit).alias("pattern"),
        )
        .groupBy("company", "year")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("first_half_usd", "actual_usd", "steady_usd")
            ],
            F.bit_or("pattern").alias("pattern"),
        )
        .where(F.col("first_half_usd").isNotNull())
    )


def _fit_multipliers(history: DataFrame, forecast_years: list[int]) -> DataFrame:
    """Fit the ratio of second-half spend to ``steady_usd`` for each forecast year and pattern.

    The multiplier that minimizes relative error over prior years is a weighted median. It is
    estimated from a histogram with logarithmic bins, whose size does not grow with the data.
    """
    multiplier = ratio(F.col("actual_usd") - F.col("first_half_usd"), "steady_usd")
    histogram = (
        history.withColumn("target", F.explode(F.lit(forecast_years)))
        .where(F.col("year") < F.col("target"))
        .groupBy("target", "pattern", F.round(F.log1p(multiplier), 2).alias("bin"))
        .agg(
            F.sum(ratio("steady_usd", "actual_usd").cast("decimal(12,9)")).alias(
                "weight"
            )
        )
    )
    window = Window.partitionBy("target", "pattern")
    reaches_median = F.sum("weight").over(window.orderBy("bin")) * 2 >= F.sum(
        "weight"
    ).over(window)
    return (
        histogram.withColumn("past_half", reaches_median)
        .where("past_half")
        .groupBy(F.col("target").alias("year"), "pattern")
        .agg(F.expm1(F.min("bin")).alias("multiple"))
    )


def forecast_full_year(filings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Forecast the study's last year, plus the prior year as a backtest with ``actual_usd``.

    Each forecast uses only prior years and the first half of the forecast year. If there is no
    comparable history, it falls back to doubling first-half spend.
    """
    years = [study.last_year - 1, study.last_year]
    history = materialize(_build_company_year_features(filings, study))
    first_half = as_double("first_half_usd")
    second_half = F.coalesce(F.col("multiple") * F.col("steady_usd"), first_half)
    return (
        history.where(F.col("year").isin(years))
        .join(_fit_multipliers(history, years), ["year", "pattern"], "left")
        .select(
            "company",
            "year",
            "first_half_usd",
            F.when(F.col("year") < study.last_year, F.col("actual_usd")).alias(
                "actual_usd"
            ),
            (first_half + second_half).alias("forecast_usd"),
        )
    )
