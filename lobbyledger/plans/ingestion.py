"""Ingest raw data: archives of nested filings and CSV pulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.folders import write_report
from lobbyledger.functions.numbers import is_bad_amount, parse_year
from lobbyledger.operators.audit import count_ingest_errors, with_validation_errors
from lobbyledger.operators.entities import attach_sector
from lobbyledger.operators.ingest import build_filing_table, delivered_once
from lobbyledger.session import run_concurrently
from lobbyledger.sinks.files import (
    join_array_columns,
    write_filing_table,
    write_parquet,
)
from lobbyledger.sources import pulls
from lobbyledger.sources.tables import read_filing_table


def ingest_archive(
    raw: DataFrame, aliases: DataFrame, out_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write an archive's clean filings to ``filings``, partitioned by year, and report errors."""
    spark = raw.sparkSession
    path = f"{out_dir}/filings"
    error_counts, _ = run_concurrently(
        spark,
        count_ingest_errors(raw, aliases).first,
        lambda: write_filing_table(build_filing_table(raw, aliases, study), path),
    )
    write_report(spark, out_dir, error_counts.asDict())
    return read_filing_table(spark, path)


def validate_archive(raw: DataFrame, out_dir: str) -> DataFrame:
    """Split an archive into clean and quarantined filings, and return one row per validation error.

    A single pass writes both ``checked/status=clean`` and ``checked/status=quarantined``. Filings
    keep all their fields and gain a ``faults`` array. The report counts the errors by reason.
    """
    status = F.when(F.size("faults") == 0, "clean").otherwise("quarantined")
    validated = with_validation_errors(delivered_once(raw)).withColumn("status", status)
    errors = (
        write_parquet(validated, f"{out_dir}/checked", partition_by="status")
        .where(F.col("status") == "quarantined")
        .select("ingest_seq", "filing_uuid", F.inline("faults"))
    )
    counts_by_reason = errors.groupBy("reason").count().collect()
    write_report(raw.sparkSession, out_dir, dict(sorted(counts_by_reason)))
    return errors.select("ingest_seq", "reason", "filing_uuid", "bad_value")


def load_pull(
    spark: SparkSession, pull: DataFrame | str, out_dir: str, require_year: bool = False
) -> DataFrame:
    """Load the filing table from ``pull``, a DataFrame of CSV records or a path to CSV files.

    Malformed records go to ``quarantine`` with a ``reason``, as do records without a valid year
    if ``require_year`` is set. The report counts records, invalid years and invalid amounts.
    """
    records = pulls.read_pull(spark, pull)
    is_filing = pulls.is_filing_record()
    bad_year = is_filing & parse_year("filing_year").isNull()
    reason = F.when(pulls.is_malformed(), "malformed").when(
        bad_year & require_year, "bad_year"
    )
    rejected = records.withColumn("reason", reason).where(reason.isNotNull())
    quality_metrics = records.agg(
        F.count("*").alias("records"),
        F.count_if(pulls.is_malformed()).alias("malformed_records"),
        F.count_if(bad_year).alias("bad_years"),
        F.count_if(is_filing & is_bad_amount("lobbying_spend")).alias("bad_amounts"),
    )
    counts, _ = run_concurrently(
        spark,
        quality_metrics.first,
        lambda: write_parquet(rejected, f"{out_dir}/quarantine"),
    )
    write_report(spark, out_dir, counts.asDict())
    return pulls.load_filings(records.where(reason.isNull()))


def load_with_sectors(
    pull: DataFrame | str, sectors: DataFrame, out_dir: str
) -> DataFrame:
    """Run `load_pull` and return one flat row per record, with ``year`` and company ``sector``."""
    filings = load_pull(sectors.sparkSession, pull, out_dir)
    return attach_sector(join_array_columns(filings), sectors).select(
        F.col("ingest_seq").alias("record_no"),
        "filing_uuid",
        F.col("filing_year").alias("year"),
        "filing_period",
        "company",
        "sector",
        "client_name_raw",
        "registrant_name",
        "lobbying_spend",
        "issue_codes",
        "specific_issues",
        "agencies",
    )
