"""Data quality checks for ingested filings and company aliases."""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger.config import DEFAULT_STUDY
from lobbyledger.operators import audit, entities, reliability
from lobbyledger.plans.ingestion import validate_archive
from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.queries.shared_sql import (
    AMOUNT_SQL,
    ARCHIVE_SQL,
    CORRIDOR_WORDS_SQL,
    FLAT_COLUMNS_SQL,
    UPPER_SQL,
)
from lobbyledger.sinks.files import write_parquet
from lobbyledger.sources.tables import Tables
from lobbyledger.staging import new_staging_path


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the filings table: filing count, company count, year range and total spend."""
    return cast_decimals_to_double(
        audit.dataset_summary(Tables(spark, data_dir).filings)
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate UUIDs in the filings table, the raw archive and their union."""
    tables = Tables(spark, data_dir)
    return audit.duplicate_audit(
        {"filings": tables.filings, "raw_filings": tables.raw_filings}
    )


def validate_raw_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid raw filings and return one row per validation rule violation."""
    raw_df = Tables(spark, data_dir).raw_filings
    return validate_archive(raw_df, out_dir or new_staging_path(spark, "validation"))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate filings by alias and year before deduplication, with company subtotals."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        audit.ingest_audit(tables.raw_filings, tables.aliases)
    )


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve client names to companies by alias, flagging unmatched and ambiguous names."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        audit.alias_coverage(tables.raw_filings, tables.aliases)
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a company for each unmatched client name within edit distance 1 of an alias."""
    tables = Tables(spark, data_dir)
    return entities.suggest_aliases(tables.raw_filings, tables.aliases)


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the text, agencies and topic matches lost to truncation in the filings table."""
    return audit.truncation_loss(
        Tables(spark, data_dir).raw_filings, DEFAULT_STUDY.topic
    )


def amendment_adjusted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much annual spend is overstated by including superseded reports."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        reliability.amendment_adjusted_spend(tables.raw_filings, tables.aliases)
    )


def spend_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the report version history and return point-in-time annual spend by month end."""
    tables = Tables(spark, data_dir)
    path = f"{out_dir or new_staging_path(spark, 'revisions')}/versions"
    versions_df = write_parquet(
        reliability.build_version_history(tables.raw_filings, tables.aliases), path
    )
    return cast_decimals_to_double(reliability.point_in_time_spend(versions_df))


def late_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize filing delays per registrant to show how long quarterly data stays incomplete."""
    return reliability.late_filers(Tables(spark, data_dir).raw_filings)


def spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spend outliers relative to the median for each company and registrant."""
    return cast_decimals_to_double(
        reliability.find_spend_outliers(Tables(spark, data_dir).filings)
    )


DATASET_SUMMARY_SQL = """
SELECT count(*) AS n_filings, count(DISTINCT company) AS n_companies,
       min(filing_year) AS first_year, max(filing_year) AS last_year,
       coalesce(sum(lobbying_spend), 0)::DOUBLE AS total_spend_usd,
       round_even(total_spend_usd / 1e6 * 10, 0) / 10 + 0.0 AS total_spend_m
FROM filings
"""

DUPLICATE_AUDIT_SQL = """
WITH copies AS (
    SELECT source, filing_uuid, count(*) AS n FROM (
        SELECT unnest(['filings', 'combined']) AS source, filing_uuid FROM filings
        UNION ALL SELECT unnest(['raw_filings', 'combined']), filing_uuid FROM raw_filings
    ) GROUP BY ALL
)
SELECT source, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (filing_uuid IS NULL), 0)::BIGINT AS null_uuids,
       count(filing_uuid) AS distinct_uuids, n_rows - null_uuids - distinct_uuids AS duplicate_rows,
       count(filing_uuid) FILTER (n > 1) AS repeated_uuids,
       coalesce(max(n) FILTER (filing_uuid IS NOT NULL), 0) AS max_copies
FROM (SELECT unnest(['filings', 'raw_filings', 'combined']) AS source)
LEFT JOIN copies USING (source)
GROUP BY source
"""

VALIDATE_RAW_FILINGS_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT ingest_seq, 'missing_uuid' AS reason, filing_uuid, filing_uuid AS bad_value
FROM delivered WHERE coalesce(filing_uuid, '') = ''
UNION ALL SELECT ingest_seq, 'bad_year', filing_uuid, filing_year FROM delivered WHERE year IS NULL
UNION ALL SELECT ingest_seq, 'bad_period', filing_uuid, filing_period
FROM delivered WHERE coalesce(filing_period, '') NOT IN ('Q1', 'Q2', 'Q3', 'Q4')
UNION ALL SELECT ingest_seq, 'bad_income', filing_uuid, income
FROM delivered WHERE income <> '' AND ({AMOUNT_SQL.format("income")}) IS NULL
UNION ALL SELECT ingest_seq, 'bad_expenses', filing_uuid, expenses
FROM delivered WHERE expenses <> '' AND ({AMOUNT_SQL.format("expenses")}) IS NULL
UNION ALL SELECT ingest_seq, 'missing_client', filing_uuid, client.name
FROM delivered WHERE coalesce(client.name, '') = ''
UNION ALL SELECT ingest_seq, 'missing_registrant', filing_uuid, registrant.name
FROM delivered WHERE coalesce(registrant.name, '') = ''
"""

INGEST_AUDIT_SQL = f"""
WITH {ARCHIVE_SQL},
found AS (
    SELECT a.company, a.alias, d.year, d.usd FROM company_aliases a
    LEFT JOIN (SELECT * FROM delivered WHERE year BETWEEN 2020 AND 2025 AND usd <> 0) d
      ON d.client.name = a.alias
)
SELECT *, round_even(spend_usd / 1e6 * 10, 0) / 10 + 0.0 AS spend_m FROM (
    SELECT 'request' AS level, company, alias, year AS filing_year, count(*) AS n_filings,
           sum(usd)::DOUBLE AS spend_usd
    FROM found WHERE year IS NOT NULL GROUP BY company, alias, year
    UNION ALL
    SELECT 'company', company, NULL, NULL, count(year), coalesce(sum(usd), 0)::DOUBLE
    FROM found GROUP BY company
)
"""

RESOLVE_ENTITIES_SQL = f"""
WITH {ARCHIVE_SQL},
claims AS (SELECT alias, count(DISTINCT company) AS n FROM company_aliases GROUP BY alias)
SELECT client.name AS client_name, company,
       CASE WHEN n IS NULL THEN 'unlisted' WHEN n > 1 THEN 'ambiguous'
            ELSE 'resolved' END AS status,
       count(*) AS n_filings, sum(usd)::DOUBLE AS spend_usd
FROM delivered LEFT JOIN claims ON client.name = alias
WHERE client.name <> ''
GROUP BY ALL
"""

ALIAS_SUGGESTIONS_SQL = rf"""
WITH unlisted AS (
    SELECT client.name AS name FROM raw_filings EXCEPT SELECT alias FROM company_aliases
),
cores AS (
    SELECT name, array_to_string([
        word FOR word IN regexp_extract_all({UPPER_SQL.format("name")}, '[\pL\p{{Nd}}]+')
        IF word NOT IN ('THE', 'INC', 'CORP', 'CORPORATION', 'CO', 'COMPANY', 'LLC', 'LTD')
    ], '') AS core
    FROM (SELECT name FROM unlisted UNION SELECT alias FROM company_aliases)
    WHERE core <> ''
),
shortened AS (
    SELECT name, place, core[:place - 1] || core[place + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(core) + 1)) AS place FROM cores)
),
near AS (
    SELECT a.name, b.name AS alias, 0 AS distance FROM cores a JOIN cores b USING (core)
    UNION SELECT a.name, b.name, 1 FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT a.name, b.name, 1 FROM shortened a JOIN cores b ON a.rest = b.core
    UNION SELECT a.name, b.name, 1 FROM cores a JOIN shortened b ON a.core = b.rest
)
SELECT name AS client_name, alias, company, distance
FROM near JOIN unlisted USING (name) JOIN company_aliases USING (alias)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance, alias_rank) = 1
"""

TRUNCATION_LOSS_SQL = f"""
WITH {ARCHIVE_SQL},
measured AS (
    SELECT year, greatest(length(whole_text) - 600, 0) AS chars,
           greatest(len(agency_list) - 6, 0) AS names,
           {CORRIDOR_WORDS_SQL.format("whole_text")} AS matches_whole,
           {CORRIDOR_WORDS_SQL.format("substr(whole_text, 1, 600)")} AS matches_cut
    FROM (SELECT year, {FLAT_COLUMNS_SQL} FROM delivered WHERE year IS NOT NULL)
)
SELECT year, count(*) AS n_filings, count(*) FILTER (chars > 0) AS texts_cut,
       sum(chars)::BIGINT AS chars_lost, count(*) FILTER (names > 0) AS lists_cut,
       sum(names)::BIGINT AS agencies_lost, count(*) FILTER (matches_whole) AS topic_filings,
       count(*) FILTER (matches_whole AND NOT matches_cut) AS topic_filings_lost
FROM measured GROUP BY year
"""

IDENTIFIED_SQL = """
identified AS (
    SELECT * FROM delivered WHERE filing_uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY ingest_seq) = 1
)"""

AMENDMENT_ADJUSTED_SPEND_SQL = f"""
WITH {ARCHIVE_SQL}, {IDENTIFIED_SQL},
versions AS (
    SELECT company, year, usd,
           row_number() OVER (PARTITION BY client_id, year, filing_period
                              ORDER BY posted_at DESC NULLS LAST, ingest_seq DESC) = 1 AS is_current
    FROM identified
    WHERE filing_type IN ('report', 'termination', 'amendment') AND client_id IS NOT NULL
      AND year IS NOT NULL AND filing_period IN ('Q1', 'Q2', 'Q3', 'Q4') AND company IS NOT NULL
)
SELECT company, year, count(*) AS n_filings, count(*) FILTER (NOT is_current) AS n_superseded,
       sum(usd)::DOUBLE AS reported_usd,
       coalesce(sum(usd) FILTER (is_current), 0)::DOUBLE AS current_usd,
       coalesce(sum(usd) FILTER (NOT is_current), 0)::DOUBLE AS overstated_usd
FROM versions GROUP BY company, year
"""

SPEND_REVISION_HISTORY_SQL = f"""
WITH {ARCHIVE_SQL},
versions AS (
    SELECT *, last_day(posted_at::DATE) AS month FROM (
        SELECT * FROM delivered WHERE filing_uuid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY ingest_seq) = 1
    )
    WHERE filing_type IN ('report', 'termination', 'amendment') AND company IS NOT NULL
      AND filing_period IN ('Q1', 'Q2', 'Q3', 'Q4')
      AND posted_at IS NOT NULL AND client_id IS NOT NULL AND year IS NOT NULL
),
months AS (SELECT DISTINCT year, month AS as_of FROM versions),
in_force AS (
    SELECT company, year, as_of, usd FROM versions JOIN months USING (year) WHERE month <= as_of
    QUALIFY row_number() OVER (PARTITION BY client_id, year, filing_period, as_of
                               ORDER BY posted_at DESC, ingest_seq DESC) = 1
),
known AS (
    SELECT company, year, as_of, coalesce(sum(usd), 0) AS usd
    FROM (SELECT DISTINCT company, year FROM versions) JOIN months USING (year)
    LEFT JOIN in_force USING (company, year, as_of) GROUP BY ALL
)
SELECT company, year, as_of, usd::DOUBLE AS known_usd,
       (usd - lag(usd, 1, 0) OVER (PARTITION BY company, year ORDER BY as_of))::DOUBLE AS change_usd
FROM known QUALIFY change_usd <> 0
"""

LATE_FILERS_SQL = f"""
WITH {ARCHIVE_SQL}, {IDENTIFIED_SQL},
reports AS (
    SELECT registrant.name AS registrant_name, posted_at::DATE - CASE filing_period
               WHEN 'Q1' THEN make_date(year, 4, 20) WHEN 'Q2' THEN make_date(year, 7, 20)
               WHEN 'Q3' THEN make_date(year, 10, 20) ELSE make_date(year + 1, 1, 20) END AS delay
    FROM identified
    WHERE filing_type IN ('report', 'termination') AND registrant.name <> ''
      AND posted_at IS NOT NULL AND year BETWEEN 2020 AND 2025
      AND filing_period IN ('Q1', 'Q2', 'Q3', 'Q4')
)
SELECT registrant_name, count(*) AS n_reports, count(*) FILTER (delay > 0) AS n_late,
       greatest(max(delay), 0)::INTEGER AS max_days_late,
       avg(delay) FILTER (delay > 0) AS mean_days_late
FROM reports GROUP BY registrant_name
"""

SPEND_OUTLIERS_SQL = """
WITH paid AS (
    SELECT ingest_seq, company, registrant_name,
           (lobbying_spend::DECIMAL(38, 2) * 100)::BIGINT AS c,
           median(c) OVER pair AS middle, count(*) OVER pair AS n
    FROM filings WHERE company IS NOT NULL AND registrant_name <> '' AND lobbying_spend > 0
    WINDOW pair AS (PARTITION BY company, registrant_name)
)
SELECT ingest_seq, company, registrant_name,
       c / 100 AS lobbying_spend, middle / 100 AS median_spend,
       lobbying_spend / median_spend AS ratio,
       CASE WHEN c > middle THEN 'high' ELSE 'low' END AS direction
FROM paid WHERE n >= 6 AND (c >= middle * 8 OR c <= middle / 8)
"""
