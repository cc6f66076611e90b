"""Approximate queries that scale to large numbers of companies and firms."""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger.models.agendas import find_company_peers
from lobbyledger.operators import estimates
from lobbyledger.sinks.files import write_parquet
from lobbyledger.sources.tables import Tables
from lobbyledger.staging import new_staging_path


def approx_agency_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct company and firm counts per agency from stored yearly sketches."""
    sketches = estimates.agency_reach_sketches(Tables(spark, data_dir).filings)
    path = f"{out_dir or new_staging_path(spark, 'agency-reach')}/sketches"
    return estimates.estimate_agency_reach(write_parquet(sketches, path))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of spend per filing for each sector and year."""
    tables = Tables(spark, data_dir)
    return estimates.spend_quantiles(tables.filings, tables.sectors)


def approx_top_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten most frequent registrants per issue code without counting every one."""
    return estimates.top_registrants(Tables(spark, data_dir).filings)


def approx_company_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five approximate nearest neighbors by policy agenda."""
    return find_company_peers(Tables(spark, data_dir).filings)
