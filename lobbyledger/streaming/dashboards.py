"""Dashboard and summary tables maintained incrementally from a stream of flat filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger.functions.numbers import millions, or_zero, total
from lobbyledger.functions.signals import UNKNOWN
from lobbyledger.operators.agencies import agency_contacts
from lobbyledger.operators.entities import attach_sector, require_sector
from lobbyledger.operators.filters import filter_dated, filter_labelled
from lobbyledger.schemas import MONEY, MONEY_SUM
from lobbyledger.sinks.batches import UpsertTable
from lobbyledger.streaming.runner import (
    LiveTable,
    merge_aggregates,
    deduplicate_across_batches,
    for_each_batch,
    for_each_batch_in_order,
    upsert_stream,
)

_ANNUAL_SPEND_SCHEMA = (
    f"company string, year int, n_filings bigint, annual_spend_usd {MONEY_SUM}"
)
_POSTING_WINDOWS_SCHEMA = f"""
    window_start date, sector string,
    n_filings bigint, spend_usd {MONEY_SUM}, largest_usd {MONEY}"""


def annual_spend(filings: DataFrame, sectors: DataFrame, output_dir: str) -> LiveTable:
    """Aggregate spend per company and year, counting only the first occurrence of each UUID.

    Sectors are joined on read, so a company assigned a sector later appears with its full history.
    """
    spark = filings.sparkSession
    keys = ["company", "year"]
    table = UpsertTable(
        spark, f"{output_dir}/table", StructType.fromDDL(_ANNUAL_SPEND_SCHEMA), keys
    )
    projected = filings.select(
        "ingest_seq", "filing_uuid", "company", "filing_year", "lobbying_spend"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skip the Bloom filter: sorting these narrow rows uses less memory than counting their keys.
        batch_totals = (
            filter_dated(
                deduplicate_across_batches(
                    batch_df,
                    "filing_uuid",
                    "ingest_seq",
                    output_dir,
                    batch_id,
                    sifted=False,
                )
            )
            .groupBy(keys)
            .agg(
                F.count("*").alias("n_filings"),
                total("lobbying_spend").alias("annual_spend_usd"),
            )
        )
        merge_aggregates(table, batch_totals, batch_id)

    def read() -> DataFrame:
        spend_millions = millions("annual_spend_usd", 2).alias("annual_spend_m")
        return require_sector(table.read(), sectors).select(
            *keys, "sector", "n_filings", "annual_spend_usd", spend_millions
        )

    return LiveTable(
        spark,
        [for_each_batch_in_order(projected, "ingest_seq", output_dir, process_batch)],
        read,
    )


def posting_windows(
    filings: DataFrame, sectors: DataFrame, output_dir: str, window_days: int = 7
) -> LiveTable:
    """Aggregate filings and spend per sector over posting-time windows that slide daily at midnight.

    Each batch is pre-aggregated by company and day before the sector join to mitigate skew, then
    by sector and day before it is exploded into the overlapping windows.
    """
    spark = filings.sparkSession
    keys = ["window_start", "sector"]
    table = UpsertTable(
        spark, f"{output_dir}/table", StructType.fromDDL(_POSTING_WINDOWS_SCHEMA), keys
    )

    def aggregate_by(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.sum("n_filings").alias("n_filings"),
            F.sum("spend_usd").alias("spend_usd"),
            F.max("largest_usd").alias("largest_usd"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_company = attach_sector(aggregate_by(batch_df, "company", "day"), sectors)
        by_sector = aggregate_by(
            by_company.fillna({"sector": UNKNOWN}), "sector", "day"
        )
        window_start = F.explode(F.sequence(F.date_sub("day", window_days - 1), "day"))
        windows = aggregate_by(
            by_sector.withColumn("window_start", window_start), *keys
        )
        merge_aggregates(table, windows, batch_id, combine={"largest_usd": F.max})

    postings = filings.where(F.col("posted_at").isNotNull()).select(
        "company",
        F.col("posted_at").cast("date").alias("day"),
        F.lit(1).alias("n_filings"),
        or_zero("lobbying_spend").alias("spend_usd"),
        or_zero("lobbying_spend").alias("largest_usd"),
    )
    return LiveTable(
        spark, [for_each_batch(postings, output_dir, process_batch)], table.read
    )


def track_agency_contacts(filings: DataFrame, output_dir: str) -> LiveTable:
    """Track the first and last disclosed contact and the filing count per company and agency."""
    keys = ["company", "agency"]
    earliest = F.min(F.struct("posted_at", "ingest_seq"))
    contact_summary = (
        agency_contacts(filter_labelled(filings).where(F.col("posted_at").isNotNull()))
        .groupBy(keys)
        .agg(
            earliest["posted_at"].alias("first_posted_at"),
            earliest["ingest_seq"].alias("first_seq"),
            F.max("posted_at").alias("last_posted_at"),
            F.count("*").alias("n_filings"),
        )
    )
    return upsert_stream(contact_summary, keys, output_dir)
