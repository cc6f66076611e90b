"""Queries on registrants, the firms that lobby on behalf of companies."""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger.operators import registrants
from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.queries.shared_sql import ARCHIVE_SQL, INGESTED_SQL, SPENT_SQL
from lobbyledger.sources.tables import Tables


def registrant_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's registrants and measure spend concentration across them."""
    return registrants.registrant_breadth(Tables(spark, data_dir).filings)


def inhouse_outside_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each company's annual spend into in-house expenses and fees to outside firms."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        registrants.inhouse_outside_spend(tables.raw_filings, tables.aliases)
    )


def registrant_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, new, returning and dropped registrants per company and year."""
    return registrants.registrant_turnover(Tables(spark, data_dir).filings)


def engagement_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive filing quarters into engagement periods per company and registrant."""
    return cast_decimals_to_double(
        registrants.engagement_spells(Tables(spark, data_dir).filings)
    )


def rivals_sharing_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of companies in the same sector that share at least three registrants."""
    tables = Tables(spark, data_dir)
    return registrants.find_competitors_sharing_firms(tables.filings, tables.sectors)


REGISTRANT_BREADTH_SQL = """
WITH fees AS (
    SELECT company, nullif(registrant_name, '') AS firm, sum(lobbying_spend) AS usd
    FROM filings WHERE company IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, usd::DOUBLE / (sum(usd) OVER (PARTITION BY company))::DOUBLE AS share
    FROM fees WHERE firm IS NOT NULL AND usd > 0
)
SELECT * FROM (SELECT company, count(firm) AS n_registrants FROM fees GROUP BY company)
LEFT JOIN (
    SELECT company, first(firm ORDER BY usd DESC, firm) AS top_registrant, max(share) AS top_share,
           fsum(share * share) AS concentration
    FROM shares GROUP BY company
) USING (company)
"""

INHOUSE_OUTSIDE_SPEND_SQL = f"""
WITH {ARCHIVE_SQL}, {INGESTED_SQL}
SELECT company, year, coalesce(sum(usd) FILTER (from_income), 0)::DOUBLE AS outside_usd,
       coalesce(sum(usd) FILTER (NOT from_income), 0)::DOUBLE AS inhouse_usd,
       count(DISTINCT nullif(registrant.name, '')) FILTER (from_income) AS outside_firms,
       CASE count(*) FILTER (from_income) WHEN 0 THEN 'in_house' WHEN count(*) THEN 'outside'
            ELSE 'mixed' END AS lobbying_model
FROM ingested WHERE filing_uuid IS NOT NULL GROUP BY company, year
"""

REGISTRANT_TURNOVER_SQL = """
WITH rosters AS (
    SELECT DISTINCT company, registrant_name, filing_year AS year,
           min(filing_year) OVER (PARTITION BY company, registrant_name) AS since
    FROM filings
    WHERE company IS NOT NULL AND registrant_name <> '' AND filing_year BETWEEN 2020 AND 2025
)
SELECT company, year, count(since) AS n_firms, count(since + held) AS n_kept,
       count(*) FILTER (since = year) AS n_new,
       count(*) FILTER (since < year AND held IS NULL) AS n_returned,
       count(*) FILTER (since IS NULL) AS n_dropped
FROM rosters
FULL JOIN (SELECT company, registrant_name, year + 1 AS year, 1 AS held FROM rosters)
     USING (company, registrant_name, year)
WHERE year BETWEEN 2021 AND 2025 GROUP BY ALL
"""

ENGAGEMENT_SPELLS_SQL = """
SELECT company, registrant_name, min(label) AS first_quarter, max(label) AS last_quarter,
       count(DISTINCT label)::INTEGER AS n_quarters, count(*) AS n_filings,
       coalesce(sum(lobbying_spend), 0)::DOUBLE AS spend_usd, max(label) >= '2025Q2' AS ongoing
FROM (
    SELECT *, filing_year || filing_period AS label,
           filing_year * 4 + filing_period[2]::INTEGER - dense_rank() OVER (
               PARTITION BY company, registrant_name ORDER BY filing_year, filing_period) AS run
    FROM filings
    WHERE company IS NOT NULL AND registrant_name <> '' AND filing_year BETWEEN 2020 AND 2025
      AND filing_period IN ('Q1', 'Q2', 'Q3', 'Q4')
)
GROUP BY company, registrant_name, run
"""

RIVALS_SHARING_FIRMS_SQL = f"""
WITH {SPENT_SQL},
hires AS (
    SELECT *, count(*) OVER (PARTITION BY company) AS n_firms FROM (
        SELECT DISTINCT company, sector, registrant_name
        FROM spent WHERE sector IS NOT NULL AND registrant_name <> ''
    )
)
SELECT a.company AS company_a, b.company AS company_b, sector, count(*) AS shared_firms,
       count(*) / (a.n_firms + b.n_firms - count(*)) AS overlap
FROM hires a JOIN hires b USING (sector, registrant_name)
WHERE a.company < b.company
GROUP BY a.company, b.company, sector, a.n_firms, b.n_firms HAVING count(*) >= 3
"""
