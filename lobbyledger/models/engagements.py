"""Predict churn for engagements between companies and lobbying firms."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions.lists import length
from lobbyledger.functions.numbers import as_double, or_zero
from lobbyledger.functions.quarters import (
    to_quarter_index,
    quarter_from_index,
    year_from_index,
)
from lobbyledger.operators.filters import filter_with_company_and_firm, filter_quarterly
from lobbyledger.operators.registrants import ENGAGEMENT_KEY
from lobbyledger.staging import materialize

# An engagement is considered ended after this many consecutive quarters without a filing.
INACTIVE_QUARTERS = 2


def _build_engagement_features(filings: DataFrame, study: Study) -> DataFrame:
    """Build the ``ended`` label and point-in-time features (``signs``) per engagement quarter."""
    index = F.col("quarter_index")
    quarters = (
        filter_quarterly(filter_with_company_and_firm(filings), study)
        .groupBy(*ENGAGEMENT_KEY, index)
        .agg(
            F.log(F.max("lobbying_spend")).alias("log_fee"),
            F.max(length("agencies")).alias("n_agencies"),
            F.max(length("issue_codes")).alias("n_codes"),
        )
    )
    window = Window.partitionBy(*ENGAGEMENT_KEY).orderBy(index)
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    log_fee = F.col("log_fee")
    features = [
        log_fee.isNull(),
        or_zero(log_fee),
        F.tanh(F.least(log_fee - F.avg(log_fee).over(prior_window), F.lit(0.0))),
        F.tanh(F.least(log_fee - F.lag(log_fee).over(window), F.lit(0.0))),
        F.log(F.row_number().over(window)),
        or_zero(index - F.lag(index).over(window)) > INACTIVE_QUARTERS,
        F.col("n_agencies") == 0,
        F.col("n_codes") == 0,
        F.upper("company") == F.upper("registrant_name"),
    ]
    continues = F.lead(index).over(window) - index <= INACTIVE_QUARTERS
    return quarters.select(
        *ENGAGEMENT_KEY,
        index,
        (~continues.eqNullSafe(True)).alias("ended"),
        F.array(*map(as_double, features)).alias("signs"),
    )


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit a logistic regression and return it as a Column, so scoring needs no model object."""
    examples = training.select(
        array_to_vector("signs").alias("features"), as_double("ended").alias("label")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    terms = [
        F.col("signs")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def predict_engagement_end(
    filings: DataFrame, train_until: int, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict ``end_probability`` for each engagement quarter after the year ``train_until``.

    The model is a logistic regression on fee declines, tenure and filings with no activity. It is
    trained only on quarters whose outcome was known by the end of that year. ``ended`` is null
    where the outcome is not yet known.
    """
    index = F.col("quarter_index")
    train_cutoff = to_quarter_index(train_until, 4)
    last_reported = to_quarter_index(study.last_year, study.quarters_covered)
    quarters = materialize(_build_engagement_features(filings, study))
    training = quarters.where(index <= train_cutoff - INACTIVE_QUARTERS)

    n_quarters, n_ended = training.agg(F.count("*"), F.count_if("ended")).first()
    if 0 < n_ended < n_quarters:
        probability = _fit_logistic_regression(training)
    else:
        # Fall back to a smoothed base rate if the training set is empty or has only one class.
        probability = F.lit((n_ended + 1) / (n_quarters + 2))
    return quarters.where(index > train_cutoff).select(
        *ENGAGEMENT_KEY,
        year_from_index(index).alias("year"),
        quarter_from_index(index).alias("quarter"),
        F.when(index <= last_reported - INACTIVE_QUARTERS, F.col("ended")).alias(
            "ended"
        ),
        probability.alias("end_probability"),
    )
