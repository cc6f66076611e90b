"""Prediction and clustering queries. Those that take ``out_dir`` write holdout metrics there."""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger.config import DEFAULT_STUDY
from lobbyledger.folders import write_report
from lobbyledger.models import (
    agendas,
    engagements,
    forecast,
    labels,
    outreach,
    scoring,
    themes,
)
from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.sources.tables import Tables
from lobbyledger.staging import materialize, new_staging_path

# Last training year. Holds out one complete year plus the year still in progress.
TRAIN_UNTIL = DEFAULT_STUDY.last_year - 2


def predict_sector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each company's sector from its lobbying issues to fill gaps in the sector mapping."""
    tables = Tables(spark, data_dir)
    predictions = materialize(labels.predict_sectors(tables.filings, tables.sectors))
    metrics = scoring.accuracy(predictions, "known_sector", "predicted_sector")
    write_report(spark, out_dir or new_staging_path(spark, "sector-model"), metrics)
    return predictions


def predict_issue_code(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict issue codes from activity text to impute missing codes and validate recent ones."""
    raw_filings = Tables(spark, data_dir).raw_filings
    predictions = materialize(labels.predict_issue_codes(raw_filings, TRAIN_UNTIL))
    metrics = scoring.accuracy(predictions, "given_code", "predicted_code")
    write_report(spark, out_dir or new_staging_path(spark, "code-model"), metrics)
    return predictions


def forecast_full_year_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each company's annual spend from H1 spend, aiming to beat a 2 * H1 baseline."""
    forecasts = materialize(
        forecast.forecast_full_year(Tables(spark, data_dir).filings)
    )
    metrics = scoring.compute_forecast_errors(forecasts)
    write_report(spark, out_dir or new_staging_path(spark, "forecast"), metrics)
    return cast_decimals_to_double(forecasts)


def predict_engagement_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score engagements by churn risk to identify leads for competing firms."""
    return engagements.predict_engagement_end(
        Tables(spark, data_dir).filings, TRAIN_UNTIL
    )


def recommend_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the five agencies that each company is most likely to lobby next."""
    tables = Tables(spark, data_dir)
    return outreach.recommend_agencies(
        tables.filings, tables.agency_directory, TRAIN_UNTIL
    )


def company_strategy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into eight clusters by policy agenda, regardless of sector or size."""
    return agendas.cluster_by_agenda(Tables(spark, data_dir).filings)


def discover_issue_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the issue text and compute yearly spend per theme."""
    return themes.discover_themes(Tables(spark, data_dir).filings)
