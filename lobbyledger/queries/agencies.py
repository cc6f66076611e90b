"""Queries on the agencies that companies lobby."""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger.operators import agencies
from lobbyledger.operators.entities import attach_sector
from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.queries.shared_sql import CONTACTS_SQL, LISTINGS_SQL, SPENT_SQL
from lobbyledger.sources.tables import Tables


def agency_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table for agency analyses, with one row per agency listed in a filing."""
    tables = Tables(spark, data_dir)
    listings = agencies.explode_agencies(attach_sector(tables.filings, tables.sectors))
    return cast_decimals_to_double(
        listings.select(
            "ingest_seq", "position", "company", "sector", "agency", "spend"
        )
    )


def agency_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by company and agency, and rank the agencies within each company."""
    listings = agencies.explode_agencies(Tables(spark, data_dir).filings)
    return cast_decimals_to_double(
        agencies.rank_agencies(agencies.agency_spend(listings))
    )


def top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top three agencies as a comma-separated string, highest spend first."""
    listings = agencies.explode_agencies(Tables(spark, data_dir).filings)
    return agencies.top_agencies(agencies.agency_spend(listings))


def agency_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by spend for each agency and year."""
    return cast_decimals_to_double(
        agencies.agency_top_companies(Tables(spark, data_dir).filings)
    )


def agency_focus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's spend by agency focus category."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        agencies.agency_focus_mix(tables.filings, tables.agency_directory)
    )


def agency_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare companies and spend per sector and agency before 2022 and from 2022 onward."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        agencies.agency_shift(tables.filings, tables.sectors)
    )


AGENCY_BRIDGE_SQL = f"""
WITH {SPENT_SQL}, {LISTINGS_SQL}
SELECT ingest_seq, place::INTEGER AS position, company, sector, agency, usd::DOUBLE AS spend
FROM listings
"""

AGENCY_SPEND_SQL = f"""
WITH {SPENT_SQL}, {LISTINGS_SQL}
SELECT company, agency, sum(usd)::DOUBLE AS spend, count(*) AS n_listings,
       (row_number() OVER (PARTITION BY company ORDER BY sum(usd) DESC, agency))::INTEGER
           AS agency_rank
FROM listings WHERE company IS NOT NULL GROUP BY company, agency
"""

TOP_AGENCIES_SQL = f"""
SELECT company, string_agg(agency, ', ' ORDER BY agency_rank) AS top_agencies
FROM ({AGENCY_SPEND_SQL}) WHERE agency_rank <= 3 GROUP BY company
"""

AGENCY_TOP_COMPANIES_SQL = f"""
WITH {SPENT_SQL}, {LISTINGS_SQL}, {CONTACTS_SQL}
SELECT agency, year,
       (row_number() OVER (PARTITION BY agency, year ORDER BY usd DESC, company))::INTEGER
           AS company_rank,
       company, usd::DOUBLE AS spend_usd,
       (sum(usd) OVER (PARTITION BY agency, year))::DOUBLE AS agency_usd,
       count(*) OVER (PARTITION BY agency, year) AS n_companies
FROM (
    SELECT agency, year, company, sum(usd) AS usd
    FROM contacts WHERE company IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
QUALIFY company_rank <= 5
"""

AGENCY_FOCUS_MIX_SQL = f"""
WITH {SPENT_SQL}, {LISTINGS_SQL}, {CONTACTS_SQL},
portions AS (
    SELECT ingest_seq, company, agency, coalesce(focus, 'unlisted') AS focus,
           usd::DOUBLE / count(*) OVER (PARTITION BY ingest_seq) AS portion
    FROM contacts LEFT JOIN agency_directory USING (agency) WHERE company IS NOT NULL AND usd > 0
)
SELECT *, split_usd / fsum(split_usd) OVER (PARTITION BY company) AS focus_share FROM (
    SELECT company, focus, count(DISTINCT agency) AS n_agencies,
           count(DISTINCT ingest_seq) AS n_filings, fsum(portion) AS split_usd
    FROM portions GROUP BY company, focus
)
"""

AGENCY_SHIFT_SQL = f"""
WITH {SPENT_SQL}, {LISTINGS_SQL}, {CONTACTS_SQL}
SELECT sector, agency, count(*) FILTER (pre IS NULL) AS companies_gained,
       count(*) FILTER (post IS NULL) AS companies_lost, count(pre + post) AS companies_kept,
       coalesce(sum(pre), 0)::DOUBLE AS pre_usd, coalesce(sum(post), 0)::DOUBLE AS post_usd
FROM (
    SELECT sector, agency, company, sum(usd) FILTER (year < 2022) AS pre,
           sum(usd) FILTER (year >= 2022) AS post
    FROM contacts WHERE year IS NOT NULL AND sector IS NOT NULL GROUP BY ALL
)
GROUP BY sector, agency
"""
