"""Amendment tracking over a stream of nested filings. Results are independent of arrival order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger.operators.ingest import delivered_once, parse_filings
from lobbyledger.operators.joins import pair_join
from lobbyledger.operators.reliability import (
    AMENDMENT,
    REPORT_KEY,
    REPORT_TYPES,
    report_versions,
    version_order,
)
from lobbyledger.schemas import MONEY, MONEY_SUM
from lobbyledger.sinks.batches import AppendTable, UpsertTable
from lobbyledger.staging import materialize
from lobbyledger.streaming.runner import LiveTable, for_each_batch, upsert_stream

_MATCHES_SCHEMA = f"""
    amendment_seq bigint, report_seq bigint, client_id bigint, year int, filing_period string,
    amended_usd {MONEY}, reported_usd {MONEY}, change_usd {MONEY_SUM}"""


def current_reports(raw_filings: DataFrame, output_dir: str) -> LiveTable:
    """Maintain the latest posted version of each client's quarterly report, even with zero spend."""
    version = F.struct(
        "ingest_seq", "filing_uuid", "filing_type", "posted_at", "lobbying_spend"
    )
    latest = (
        report_versions(parse_filings(raw_filings))
        .groupBy(REPORT_KEY)
        .agg(F.max_by(version, version_order()).alias("version"))
    )
    return upsert_stream(
        latest.select(*REPORT_KEY, "version.*"), REPORT_KEY, output_dir
    )


def _match_amendments(
    amendments: DataFrame, reports: DataFrame, within_days: int
) -> DataFrame:
    """Range-join amendments to reports, bucketing by posting time to avoid comparing distant rows."""

    def prepare_join_side(df: DataFrame, prefix: str, amount_col: str) -> DataFrame:
        renames = {
            "ingest_seq": f"{prefix}_seq",
            "posted_at": f"{prefix}_at",
            "lobbying_spend": amount_col,
        }
        return df.select(*REPORT_KEY, *renames).withColumnsRenamed(renames)

    def to_time_bucket(timestamp_col: str, days_back: int = 0) -> Column:
        day = F.unix_date(F.col(timestamp_col).cast("date")) - days_back
        return F.floor(day / (2 * within_days + 1))

    buckets = F.sequence(
        to_time_bucket("amendment_at", within_days), to_time_bucket("amendment_at")
    )
    pairs = pair_join(
        prepare_join_side(amendments, "amendment", "amended_usd").withColumn(
            "stretch", F.explode(buckets)
        ),
        prepare_join_side(reports, "report", "reported_usd").withColumn(
            "stretch", to_time_bucket("report_at")
        ),
        [*REPORT_KEY, "stretch"],
    )
    delay = F.col("amendment_at") - F.col("report_at")
    matches = pairs.where(
        delay.between(F.lit(timedelta(0)), F.lit(timedelta(days=within_days)))
    )
    return matches.withColumn(
        "change_usd", F.col("amended_usd") - F.col("reported_usd")
    )


def amendment_matches(
    raw_filings: DataFrame, output_dir: str, within_days: int = 90
) -> LiveTable:
    """Match amendments to reports for the same client and quarter up to ``within_days`` earlier.

    Each report and amendment is stored once in ``versions``. A batch is matched against itself and
    against the stored versions for the same clients and quarters.
    """
    spark = raw_filings.sparkSession
    is_amendment = F.col("filing_type") == AMENDMENT
    filings = (
        parse_filings(raw_filings)
        .withColumnRenamed("filing_year", "year")
        .where(F.col("filing_type").isin(AMENDMENT, *REPORT_TYPES))
        .select(*REPORT_KEY, "ingest_seq", "filing_type", "posted_at", "lobbying_spend")
        .dropna()
    )
    keys = [*REPORT_KEY, "ingest_seq"]
    versions = UpsertTable(spark, f"{output_dir}/versions", filings.schema, keys)
    match_log = AppendTable(
        spark, f"{output_dir}/table", StructType.fromDDL(_MATCHES_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(delivered_once(batch_df))
        stored_df = versions.read(before=batch_id, matching=new_df.select(REPORT_KEY))
        if batch_id:
            stored_df = materialize(stored_df)
            new_df = materialize(new_df.join(stored_df, "ingest_seq", "left_anti"))
        reports = new_df.unionByName(stored_df).where(~is_amendment)
        matches = _match_amendments(new_df.where(is_amendment), reports, within_days)
        if batch_id:
            late_matches = _match_amendments(
                stored_df.where(is_amendment), new_df.where(~is_amendment), within_days
            )
            matches = matches.unionByName(late_matches)
        match_log.write(matches, batch_id)
        versions.upsert(new_df, batch_id)

    return LiveTable(
        spark, [for_each_batch(filings, output_dir, process_batch)], match_log.read
    )
