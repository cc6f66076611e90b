"""Queries that build and maintain the filing table."""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger import schemas
from lobbyledger.config import DEFAULT_STUDY
from lobbyledger.operators import ingest
from lobbyledger.operators.audit import stored_totals
from lobbyledger.plans import ingestion, maintenance
from lobbyledger.plans.refresh import refresh
from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.queries.shared_sql import (
    ARCHIVE_SQL,
    FLAT_COLUMNS_SQL,
    INGESTED_SQL,
    OWNERS_SQL,
    PULL_SQL,
)
from lobbyledger.sinks import files
from lobbyledger.sources import pulls
from lobbyledger.sources.tables import Tables
from lobbyledger.staging import new_staging_path


def ingest_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the raw archive into the cleaned filing table, partitioned by year."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "ingest")
    filings = ingestion.ingest_archive(tables.raw_filings, tables.aliases, out_dir)
    return cast_decimals_to_double(
        files.join_array_columns(filings.select("ingest_seq", *schemas.FILING_COLUMNS))
    )


def flatten_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw filings with nonzero spend, without truncating issue text or agency lists."""
    paid_filings = ingest.drop_zero_spend(
        ingest.resolve_spend(Tables(spark, data_dir).raw_filings)
    )
    flat_filings = ingest.flatten_filings(
        paid_filings, max_issue_chars=None, max_agencies=None
    ).select(
        "ingest_seq",
        "filing_uuid",
        "client_name_raw",
        "registrant_name",
        "lobbying_spend",
        "spend_source",
        "issue_codes",
        "specific_issues",
        "agencies",
    )
    return cast_decimals_to_double(
        ingest.delivered_once(files.join_array_columns(flat_filings))
    )


def load_filings_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the records of a CSV extract into typed filings enriched with their sector."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "pull")
    return cast_decimals_to_double(
        ingestion.load_with_sectors(tables.pull_records, tables.sectors, out_dir)
    )


def write_filings_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the filing table as ten-column CSV and return the rows read back from the files."""
    path = f"{out_dir or new_staging_path(spark, 'handover')}/pull"
    files.write_filings_csv(Tables(spark, data_dir).filings, path)
    return cast_decimals_to_double(
        pulls.read_exported_csv(spark, path, schemas.CSV_FILING_SCHEMA)
    )


def dedup_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate appended extracts to the first row per UUID and flag conflicting duplicates."""
    path = f"{out_dir or new_staging_path(spark, 'compaction')}/filings"
    deduplicated = files.write_parquet(
        ingest.compact_pulls(Tables(spark, data_dir).filings), path
    )
    output_cols = [
        "ingest_seq",
        "filing_uuid",
        "company",
        "filing_year",
        "lobbying_spend",
    ]
    return cast_decimals_to_double(
        deduplicated.select(*output_cols, "n_copies", "conflicting")
    )


def _merge_archive(
    tables: Tables, out_dir: str | None
) -> tuple[maintenance.FilingStore, maintenance.MergeResult]:
    store = maintenance.FilingStore(
        tables.spark, out_dir or new_staging_path(tables.spark, "store")
    )
    if store.is_new():
        store.merge(tables.filings)
    return store, store.merge_archive(tables.raw_filings, tables.aliases)


def upsert_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archive by UUID into a store seeded from the filing table; return row actions."""
    store, merge_result = _merge_archive(Tables(spark, data_dir), out_dir)
    return cast_decimals_to_double(store.outcome(merge_result))


def filing_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archive into the store and return the old and new value of each changed field."""
    store, merge_result = _merge_archive(Tables(spark, data_dir), out_dir)
    return store.corrections(merge_result)


def relabel_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the alias mapping to the stored filings and summarize company reassignments."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "relabelled")
    return cast_decimals_to_double(
        maintenance.relabel(tables.filings, tables.aliases, out_dir)
    )


def reload_filing_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the last study year's partition from the archive and return the table's totals."""
    tables = Tables(spark, data_dir)
    path = f"{out_dir or new_staging_path(spark, 'reload')}/filings"
    maintenance.init_year_partitioned_table(tables.filings, path)
    year = DEFAULT_STUDY.last_year
    filings = maintenance.reload_year(tables.raw_filings, tables.aliases, path, year)
    return cast_decimals_to_double(stored_totals(filings))


def refresh_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all exports from the archive and return row counts and total spend per stage."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "refresh")
    return cast_decimals_to_double(
        refresh(tables.raw_filings, tables.aliases, tables.sectors, out_dir)
    )


INGEST_ARCHIVE_SQL = f"""
WITH {ARCHIVE_SQL}, {INGESTED_SQL}
SELECT ingest_seq, filing_uuid, year AS filing_year, filing_period, company,
       client.name AS client_name_raw, coalesce(registrant.name, '') AS registrant_name,
       usd::DOUBLE AS lobbying_spend, coalesce(array_to_string(code_list, '|'), '') AS issue_codes,
       substr(whole_text, 1, 600) AS specific_issues,
       coalesce(array_to_string(agency_list[1:6], '|'), '') AS agencies
FROM (SELECT *, {FLAT_COLUMNS_SQL} FROM ingested)
"""

FLATTEN_FILINGS_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT ingest_seq, filing_uuid, coalesce(client.name, '') AS client_name_raw,
       coalesce(registrant.name, '') AS registrant_name, usd::DOUBLE AS lobbying_spend,
       CASE WHEN from_income THEN 'income' ELSE 'expenses' END AS spend_source,
       coalesce(array_to_string(code_list, '|'), '') AS issue_codes, whole_text AS specific_issues,
       coalesce(array_to_string(agency_list, '|'), '') AS agencies
FROM (SELECT *, {FLAT_COLUMNS_SQL} FROM delivered WHERE usd <> 0)
"""

LOAD_FILINGS_CSV_SQL = f"""
WITH {PULL_SQL}
SELECT record_no, filing_uuid, year, filing_period, company, sector, client_name_raw,
       registrant_name, usd::DOUBLE AS lobbying_spend, issue_codes, specific_issues, agencies
FROM spent
"""

WRITE_FILINGS_CSV_SQL = """
SELECT nullif(filing_uuid, '') AS filing_uuid, filing_year,
       nullif(filing_period, '') AS filing_period, nullif(company, '') AS company,
       nullif(client_name_raw, '') AS client_name_raw,
       nullif(registrant_name, '') AS registrant_name, lobbying_spend::DOUBLE AS lobbying_spend,
       nullif(array_to_string(issue_codes, '|'), '') AS issue_codes,
       nullif(specific_issues, '') AS specific_issues,
       nullif(array_to_string(agencies, '|'), '') AS agencies
FROM filings
"""

DEDUP_FILINGS_SQL = """
SELECT ingest_seq, filing_uuid, company, filing_year, lobbying_spend::DOUBLE AS lobbying_spend,
       n_copies, conflicting
FROM filings JOIN (
    SELECT min(ingest_seq) AS ingest_seq, count(*) AS n_copies,
           count(DISTINCT (company, lobbying_spend)) > 1 AS conflicting
    FROM filings GROUP BY filing_uuid
) USING (ingest_seq)
"""

UPSERT_FILINGS_SQL = f"""
WITH {ARCHIVE_SQL}, {INGESTED_SQL},
earlier AS (
    SELECT filing_uuid, company, filing_year, filing_period, lobbying_spend
    FROM filings WHERE filing_uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY ingest_seq) = 1
),
incoming AS (
    SELECT filing_uuid, company, year AS filing_year, filing_period, usd AS lobbying_spend
    FROM ingested WHERE filing_uuid IS NOT NULL
)
SELECT * REPLACE (lobbying_spend::DOUBLE AS lobbying_spend) FROM (
    SELECT *, 'kept' AS action FROM earlier ANTI JOIN incoming USING (filing_uuid)
    UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN earlier USING (filing_uuid)
    UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM earlier)
    UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM earlier)
              SEMI JOIN earlier USING (filing_uuid)
)
"""

FILING_CORRECTIONS_SQL = f"""
WITH {ARCHIVE_SQL}, {INGESTED_SQL},
earlier AS (
    SELECT filing_uuid, [
        filing_year::VARCHAR, filing_period, company, client_name_raw, registrant_name,
        lobbying_spend::VARCHAR, coalesce(array_to_string(list_sort(issue_codes), '|'), ''),
        specific_issues, coalesce(array_to_string(list_sort(agencies), '|'), '')] AS old_values
    FROM filings QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY ingest_seq) = 1
),
incoming AS (
    SELECT filing_uuid, [
        year::VARCHAR, filing_period, company, client.name, coalesce(registrant.name, ''),
        usd::VARCHAR, coalesce(array_to_string(code_list, '|'), ''), substr(whole_text, 1, 600),
        coalesce(array_to_string(agency_list[1:6], '|'), '')] AS new_values
    FROM (SELECT *, {FLAT_COLUMNS_SQL} FROM ingested)
)
SELECT * FROM (
    SELECT filing_uuid, unnest({schemas.FILING_COLUMNS[1:]}) AS field,
           unnest(old_values) AS old_value, unnest(new_values) AS new_value
    FROM earlier JOIN incoming USING (filing_uuid)
)
WHERE old_value IS DISTINCT FROM new_value
"""

RELABEL_FILINGS_SQL = f"""
WITH {OWNERS_SQL}
SELECT f.company AS old_company, coalesce(o.company, f.company) AS new_company, filing_year,
       CASE WHEN alias IS NULL THEN 'unlisted' WHEN o.company = f.company THEN 'confirmed'
            ELSE 'relabelled' END AS outcome,
       count(*) AS n_filings, coalesce(sum(lobbying_spend), 0)::DOUBLE AS spend_usd
FROM filings f LEFT JOIN owners o ON client_name_raw = alias GROUP BY ALL
"""

RELOAD_FILING_YEAR_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT company, filing_year, count(*) AS n_filings,
       coalesce(sum(lobbying_spend), 0)::DOUBLE AS spend_usd
FROM (
    SELECT company, filing_year, lobbying_spend FROM filings WHERE filing_year IS DISTINCT FROM 2025
    UNION ALL
    SELECT company, year, usd FROM delivered WHERE company IS NOT NULL AND year = 2025 AND usd <> 0
    QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY ingest_seq) = 1
)
GROUP BY ALL
"""

REFRESH_END_TO_END_SQL = f"""
WITH {ARCHIVE_SQL}, {INGESTED_SQL},
matched AS (SELECT * FROM delivered WHERE company IS NOT NULL),
in_years AS (SELECT * FROM matched WHERE year BETWEEN 2020 AND 2025),
stages AS (
    SELECT 1 AS stage_no, 'landed' AS stage, count(*) AS n_rows, sum(usd) AS usd FROM landed
    UNION ALL SELECT 2, 'delivered_once', count(*), sum(usd) FROM delivered
    UNION ALL SELECT 3, 'matched', count(*), sum(usd) FROM matched
    UNION ALL SELECT 4, 'in_years', count(*), sum(usd) FROM in_years
    UNION ALL SELECT 5, 'paid', count(*), sum(usd) FROM in_years WHERE usd <> 0
    UNION ALL SELECT 6, 'deduplicated', count(*), sum(usd) FROM ingested
    UNION ALL SELECT 7, 'with_sector', count(*), sum(usd)
              FROM ingested JOIN company_sectors USING (company) WHERE sector IS NOT NULL
)
SELECT stage_no, stage, n_rows, coalesce(usd, 0)::DOUBLE AS spend_usd,
       coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS rows_dropped
FROM stages
"""
