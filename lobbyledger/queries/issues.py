"""Queries on issue codes, bill citations and frequent issue-agency combinations."""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger.operators import issues
from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.queries.shared_sql import LISTINGS_SQL, SPENT_SQL
from lobbyledger.sources.tables import Tables


def issue_code_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly issue code trends per sector, splitting spend so it sums across codes."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        issues.issue_code_trend(tables.filings, tables.sectors)
    )


def growth_by_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's change in spend from 2022 onward by issue code."""
    return issues.growth_by_issue(Tables(spark, data_dir).filings)


def bill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bill citations from filings and find the top-spending company per bill and year."""
    return cast_decimals_to_double(
        issues.bill_mentions(Tables(spark, data_dir).filings)
    )


def issue_agency_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four issue codes and agencies across filings."""
    return issues.issue_agency_bundles(Tables(spark, data_dir).filings)


ISSUE_CODE_TREND_SQL = f"""
WITH {SPENT_SQL},
coded AS (
    SELECT *, coalesce(nullif(list_distinct([c FOR c IN issue_codes IF c <> '']), []), ['(none)'])
               AS codes
    FROM spent WHERE year IS NOT NULL AND sector IS NOT NULL AND usd > 0
)
SELECT sector, year, issue_code, count(*) AS n_filings, count(DISTINCT company) AS n_companies,
       sum(usd)::DOUBLE AS full_usd, fsum(usd::DOUBLE / len(codes)) AS split_usd
FROM (SELECT *, unnest(codes) AS issue_code FROM coded) GROUP BY ALL
"""

BILL_MENTIONS_SQL = rf"""
WITH {SPENT_SQL},
citations AS (
    SELECT ingest_seq, company, year, usd, unnest(regexp_extract_all(
        specific_issues, '(?:^|[^\pL0-9.''])((?:[Hh][.][Rr][.]|[Hh][Rr]|[Ss][.]?) ?[0-9]+)', 1
    )) AS citation
    FROM spent WHERE company IS NOT NULL AND year IS NOT NULL
),
per_company AS (
    SELECT year, bill, company, count(*) AS n, sum(usd) AS usd FROM (
        SELECT DISTINCT ingest_seq, company, year, usd,
               CASE WHEN citation ILIKE 'h%' THEN 'HR ' ELSE 'S ' END
                   || regexp_extract(citation, '[0-9]+')::INTEGER AS bill
        FROM citations WHERE length(regexp_extract(citation, '[0-9]+')) <= 5
    ) GROUP BY ALL
)
SELECT year, bill, sum(n)::BIGINT AS n_filings, count(*) AS n_companies,
       sum(usd)::DOUBLE AS spend_usd, first(company ORDER BY usd DESC, company) AS top_company
FROM per_company GROUP BY year, bill
"""

ISSUE_AGENCY_BUNDLES_SQL = f"""
WITH RECURSIVE {SPENT_SQL}, {LISTINGS_SQL},
items AS (
    SELECT ingest_seq, 'agency:' || agency AS item FROM listings
    UNION
    SELECT ingest_seq, 'code:' || code
    FROM (SELECT ingest_seq, unnest(issue_codes) AS code FROM filings) WHERE code <> ''
),
subsets AS (
    SELECT ingest_seq, [item] AS members FROM items
    UNION ALL
    SELECT ingest_seq, list_append(members, item) FROM subsets JOIN items USING (ingest_seq)
    WHERE item > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, '|') AS bundle, len(members)::INTEGER AS n_items, n_filings, support
FROM (
    SELECT members, count(*) AS n_filings, count(*) / (SELECT count(*) FROM filings) AS support
    FROM subsets WHERE len(members) > 1 AND members[-1] LIKE 'code:%' GROUP BY members
)
WHERE n_filings >= 5 AND support >= 0.005
"""
