"""Queries for spend trends and the signals derived from them."""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger.config import DEFAULT_STUDY
from lobbyledger.operators import spend
from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.queries.shared_sql import (
    GROWTH_PCT_SQL,
    GROWTH_SQL,
    SIGNAL_SQL,
    SPENT_SQL,
    YEARLY_SQL,
)
from lobbyledger.sources.tables import Tables


def _load_annual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return spend.annual_spend(tables.filings, tables.sectors)


def annual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend by company and year, including each company's sector."""
    return cast_decimals_to_double(_load_annual_spend(spark, data_dir))


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's spend growth and urgency signal against its pre-2022 baseline."""
    return spend.growth_rates(_load_annual_spend(spark, data_dir))


def signal_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare urgency signals with the partial final year as filed, annualized and excluded."""
    return spend.signal_sensitivity(_load_annual_spend(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year spend growth for each company."""
    return cast_decimals_to_double(
        spend.yoy_growth(_load_annual_spend(spark, data_dir))
    )


def annualize_partial_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualize the partial final year and compare first-half spend year over year."""
    tables = Tables(spark, data_dir)
    column_renames = {
        "covered_usd": "first_half_usd",
        "previous_covered_usd": "previous_first_half_usd",
    }
    run_rates_df = spend.annualize_partial_year(tables.filings, tables.sectors)
    return cast_decimals_to_double(run_rates_df.withColumnsRenamed(column_renames))


def spend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot spend in millions into a company-by-year table for a heatmap."""
    return spend.spend_pivot(_load_annual_spend(spark, data_dir), DEFAULT_STUDY.years)


def company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by total spend, with cumulative share as a measure of concentration."""
    totals_df = spend.company_totals(Tables(spark, data_dir).filings)
    return cast_decimals_to_double(spend.spend_concentration(totals_df))


def lobbying_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend per filing to distinguish a few large engagements from many small ones."""
    return cast_decimals_to_double(
        spend.lobbying_intensity(Tables(spark, data_dir).filings)
    )


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five spenders per sector and year, with sector share and prior-year rank."""
    return cast_decimals_to_double(
        spend.sector_leaders(_load_annual_spend(spark, data_dir))
    )


def quarterly_trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's rolling four-quarter spend and flag surges."""
    return cast_decimals_to_double(
        spend.quarterly_trailing_spend(Tables(spark, data_dir).filings)
    )


def inflection_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's highest-growth split year, to test 2022 as the common change point."""
    return spend.inflection_year(_load_annual_spend(spark, data_dir))


ANNUAL_SPEND_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL}
SELECT company, year, sector, usd::DOUBLE AS annual_spend_usd,
       round_even(annual_spend_usd / 1e6 * 100, 0) / 100 + 0.0 AS annual_spend_m
FROM yearly
"""

GROWTH_RATES_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL}, {GROWTH_SQL}
SELECT company, pre AS pre_2022_avg, post AS post_2022_avg, growth_pct, signal, brief_signal
FROM growth
"""

SIGNAL_SENSITIVITY_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL},
treated AS (
    SELECT company, year, factor, usd * CASE year WHEN 2025 THEN nullif(factor, 0) ELSE 1 END AS usd
    FROM (SELECT *, unnest([0, 1, 2]) AS factor FROM yearly)
),
judged AS (
    SELECT *, {GROWTH_PCT_SQL} AS growth_pct, {SIGNAL_SQL} AS signal FROM (
        SELECT company, factor,
               (sum(usd) FILTER (year < 2022))::DOUBLE / count(usd) FILTER (year < 2022) AS pre,
               (sum(usd) FILTER (year >= 2022))::DOUBLE / count(usd) FILTER (year >= 2022) AS post
        FROM treated GROUP BY ALL
    )
)
SELECT company, f.growth_pct AS as_filed_pct, f.signal AS as_filed_signal,
       a.growth_pct AS annualized_pct, a.signal AS annualized_signal,
       c.growth_pct AS closed_years_pct, c.signal AS closed_years_signal,
       f.signal = a.signal AND f.signal = c.signal AS robust
FROM judged f JOIN judged a USING (company) JOIN judged c USING (company)
WHERE f.factor = 1 AND a.factor = 2 AND c.factor = 0
"""

YOY_GROWTH_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL}
SELECT company, year, post AS annual_spend_usd, pre AS previous_usd, {GROWTH_PCT_SQL} AS yoy_pct
FROM (
    SELECT b.company, b.year, b.usd::DOUBLE AS post, a.usd::DOUBLE AS pre
    FROM yearly b LEFT JOIN yearly a ON a.company = b.company AND a.year = b.year::BIGINT - 1
)
"""

ANNUALIZE_PARTIAL_YEAR_SQL = f"""
WITH {SPENT_SQL}
SELECT company, reported_m, reported_m * 4 / 2 AS run_rate_m, post AS first_half_usd,
       pre AS previous_first_half_usd, {GROWTH_PCT_SQL} AS like_for_like_pct
FROM (
    SELECT company,
           round_even((sum(usd) FILTER (year = 2025))::DOUBLE / 1e6 * 10, 0) / 10 + 0.0
               AS reported_m,
           (sum(usd) FILTER (year = 2025 AND filing_period IN ('Q1', 'Q2')))::DOUBLE AS post,
           (sum(usd) FILTER (year = 2024 AND filing_period IN ('Q1', 'Q2')))::DOUBLE AS pre
    FROM spent WHERE sector IS NOT NULL GROUP BY company HAVING bool_or(year = 2025)
)
"""

SPEND_PIVOT_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL}
SELECT company, max(m) FILTER (year = 2020) AS y2020, max(m) FILTER (year = 2021) AS y2021,
       max(m) FILTER (year = 2022) AS y2022, max(m) FILTER (year = 2023) AS y2023,
       max(m) FILTER (year = 2024) AS y2024, max(m) FILTER (year = 2025) AS y2025
FROM (
    SELECT *, round_even(round_even(usd::DOUBLE / 1e6 * 100, 0) / 100 * 10, 0) / 10 + 0.0 AS m
    FROM yearly WHERE year BETWEEN 2020 AND 2025
)
GROUP BY company
"""

COMPANY_TOTALS_SQL = """
SELECT company, usd::DOUBLE AS total_spend_usd,
       round_even(total_spend_usd / 1e6 * 10, 0) / 10 + 0.0 AS total_spend_m,
       row_number() OVER ranking AS spend_rank,
       (sum(usd) OVER ranking)::DOUBLE / nullif(sum(usd) OVER (), 0)::DOUBLE + 0.0
           AS cumulative_share
FROM (
    SELECT company, coalesce(sum(lobbying_spend), 0) AS usd
    FROM filings WHERE company IS NOT NULL GROUP BY company
)
WINDOW ranking AS (ORDER BY usd DESC, company)
"""

LOBBYING_INTENSITY_SQL = """
SELECT company, count(filing_uuid) AS total_filings,
       coalesce(sum(lobbying_spend), 0)::DOUBLE AS total_spend,
       round_even(total_spend / nullif(total_filings, 0) / 1000 * 10, 0) / 10 + 0.0
           AS spend_per_filing_k
FROM filings WHERE company IS NOT NULL GROUP BY company
"""

SECTOR_LEADERS_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sector, year ORDER BY usd DESC, company) AS place,
           sum(usd) OVER (PARTITION BY sector, year) AS sector_usd
    FROM yearly
)
SELECT b.sector, b.year, b.place AS spend_rank, b.company, b.usd::DOUBLE AS annual_spend_usd,
       b.usd::DOUBLE / nullif(b.sector_usd, 0)::DOUBLE + 0.0 AS sector_share,
       a.place AS previous_rank
FROM ranked b LEFT JOIN ranked a ON a.company = b.company AND a.year = b.year::BIGINT - 1
WHERE b.place <= 5
"""

QUARTERLY_TRAILING_SPEND_SQL = """
WITH sums AS (
    SELECT company, filing_year * 4 + filing_period[2]::INTEGER - 1 AS q, sum(lobbying_spend) AS usd
    FROM filings
    WHERE company IS NOT NULL AND filing_year BETWEEN 2020 AND 2025
      AND filing_period IN ('Q1', 'Q2', 'Q3', 'Q4')
    GROUP BY ALL
),
series AS (
    SELECT company, q, coalesce(usd, 0) AS spend,
           spend + lag(spend, 1) OVER w + lag(spend, 2) OVER w + lag(spend, 3) OVER w AS recent
    FROM (SELECT company, unnest(range(min(q), max(q) + 1)) AS q FROM sums GROUP BY company)
    LEFT JOIN sums USING (company, q)
    WINDOW w AS (PARTITION BY company ORDER BY q)
)
SELECT company, (q // 4)::INTEGER AS year, (q % 4 + 1)::INTEGER AS quarter,
       spend::DOUBLE AS spend_usd, recent::DOUBLE AS trailing_usd,
       earlier::DOUBLE AS previous_trailing_usd,
       coalesce(earlier > 0 AND recent * 10 > earlier * 13, false) AS surge
FROM (SELECT *, lag(recent, 4) OVER (PARTITION BY company ORDER BY q) AS earlier FROM series)
"""

INFLECTION_YEAR_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL},
splits AS (
    SELECT company, s.year AS split_year,
           (sum(y.usd) FILTER (y.year < s.year))::DOUBLE / count_if(y.year < s.year) AS pre,
           (sum(y.usd) FILTER (y.year >= s.year))::DOUBLE / count_if(y.year >= s.year) AS post
    FROM yearly s JOIN yearly y USING (company) GROUP BY ALL
)
SELECT company, split_year, pre AS pre_avg, post AS post_avg, {GROWTH_PCT_SQL} AS growth_pct
FROM splits WHERE pre > 0
QUALIFY row_number() OVER (PARTITION BY company ORDER BY growth_pct DESC, split_year) = 1
"""
