"""Queries for dashboards, profiles, prompts and the company report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.operators import profiles
from lobbyledger.operators.entities import attach_sector
from lobbyledger.operators.filters import filter_labelled
from lobbyledger.operators.findings import summarize
from lobbyledger.operators.spend import annual_spend
from lobbyledger.plans import prose, publishing, release, review
from lobbyledger.plans.analysis import analyse_pull
from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.queries.shared_sql import (
    CORRIDOR_CODES_SQL,
    CORRIDOR_TEXT_SQL,
    GROWTH_PCT_SQL,
    GROWTH_SQL,
    LISTINGS_SQL,
    PULL_SQL,
    SPENT_SQL,
    TERM_HITS_SQL,
    UPPER_SQL,
    YEARLY_SQL,
)
from lobbyledger.sinks.files import export_profiles
from lobbyledger.sources.tables import Tables
from lobbyledger.staging import materialize, new_staging_path


def _build_company_profiles(tables: Tables) -> DataFrame:
    return profiles.company_profiles(summarize(tables.filings, tables.sectors))


def analyse_csv_pull(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run and export the full analysis of a CSV extract, returning key metrics per company."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "analysis")
    return analyse_pull(tables.pull_records, tables.sectors, out_dir)


def export_dashboards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the four dashboard tables as CSV and return the exported amounts."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "dashboards")
    dashboards = publishing.export_dashboards(tables.filings, tables.sectors, out_dir)
    return publishing.dashboard_amounts(dashboards)


def export_corridor_dashboards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the trade corridor's dashboards and return its share of each company's spend."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "corridor")
    return publishing.export_topic_dashboards(tables.filings, tables.sectors, out_dir)


def publish_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Publish pre-cutoff and current releases, one file per output, and return their diff."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "released")
    pre_cutoff_df = tables.filings.where(
        F.col("posted_at") < F.lit(cutoff).cast("timestamp_ntz")
    )
    old_release = release.publish_release(pre_cutoff_df, tables.sectors, out_dir)
    new_release = release.publish_release(tables.filings, tables.sectors, out_dir)
    return release.compare_releases(spark, old_release, new_release)


def company_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one profile per company and export the profiles as JSON."""
    profiles_df = materialize(_build_company_profiles(Tables(spark, data_dir)))
    export_profiles(
        profiles_df,
        f"{out_dir or new_staging_path(spark, 'profiles')}/{publishing.PROFILES}",
    )
    return profiles_df


def brief_prompts(
    spark: SparkSession, data_dir: str, template: str = profiles.DEFAULT_PROMPT
) -> DataFrame:
    """Render a brief-generation prompt for each profile and flag one as the sample."""
    tables = Tables(spark, data_dir)
    findings = summarize(tables.filings, tables.sectors)
    prompts_df = profiles.brief_prompts(
        profiles.company_profiles(findings), template=template
    )
    flagged_df = profiles.mark_sample(prompts_df, findings)
    return flagged_df.select(
        "company", "total_text", "growth_text", "is_sample", "prompt"
    )


def generate_brief_prose(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    writer: prose.BriefWriter = prose.FACT_DRAFT_WRITER,
    batch_size: int = prose.BATCH_SIZE,
    num_tasks: int | None = None,
) -> DataFrame:
    """Generate and save each company's brief; the default ``writer`` drafts facts only."""
    prompts_df = profiles.brief_prompts(
        _build_company_profiles(Tables(spark, data_dir))
    )
    briefs_dir = f"{out_dir or new_staging_path(spark, 'prose')}/briefs"
    return prose.generate_briefs(prompts_df, writer, briefs_dir, batch_size, num_tasks)


def audit_brief_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each brief's topics against the filings and quarantine unsupported briefs."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "review")
    claims_df = review.review_briefs(
        tables.briefs, tables.filings, tables.topic_terms, out_dir
    )
    return cast_decimals_to_double(claims_df)


def brief_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a report with a title, metrics line and supplied brief text for each company."""
    tables = Tables(spark, data_dir)
    companies_df = attach_sector(
        filter_labelled(tables.filings).select("company").distinct(), tables.sectors
    )
    annual_df = annual_spend(tables.filings, tables.sectors)
    report_df = materialize(
        profiles.build_brief_report(companies_df, annual_df, tables.briefs)
    )
    publishing.write_brief_report(
        report_df, f"{out_dir or new_staging_path(spark, 'briefs')}/report"
    )
    return report_df


ANALYSE_CSV_PULL_SQL = f"""
WITH {PULL_SQL}, {YEARLY_SQL}, {GROWTH_SQL}
SELECT company, growth_pct, signal, count(*) FILTER ({CORRIDOR_TEXT_SQL}) AS india_filings,
       count(filing_uuid) AS total_filings,
       round_even(sum(usd)::DOUBLE / nullif(total_filings, 0) / 1000 * 10, 0) / 10 + 0.0
           AS spend_per_filing_k
FROM spent LEFT JOIN growth USING (company)
WHERE company IS NOT NULL AND year IS NOT NULL GROUP BY company, growth_pct, signal
"""

EXPORT_DASHBOARDS_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL}, {GROWTH_SQL}, {LISTINGS_SQL}
SELECT * FROM (
    SELECT 'annual_spend' AS dashboard, company, year::VARCHAR AS item, usd::DOUBLE AS amount_usd
    FROM yearly
    UNION ALL SELECT 'growth', company, 'pre_2022_avg', pre FROM growth
    UNION ALL SELECT 'growth', company, 'post_2022_avg', post FROM growth
    UNION ALL SELECT 'india', company, 'india_spend_usd', sum(usd)::DOUBLE
              FROM spent WHERE {CORRIDOR_TEXT_SQL} GROUP BY company
    UNION ALL SELECT 'agencies', company, agency, sum(usd)::DOUBLE
              FROM listings GROUP BY company, agency
)
WHERE company IS NOT NULL AND amount_usd IS NOT NULL
"""

EXPORT_CORRIDOR_DASHBOARDS_SQL = f"""
WITH {SPENT_SQL}
SELECT company, round_even(all_usd / 1e6 * 10, 0) / 10 + 0.0 AS total_spend_m,
       round_even(topic_usd / 1e6 * 10, 0) / 10 + 0.0 AS india_spend_m,
       round_even(india_spend_m / nullif(total_spend_m, 0) * 100 * 10, 0) / 10 + 0.0
           AS india_share_pct,
       round_even((total_spend_m - india_spend_m) * 10, 0) / 10 + 0.0 AS non_india_m
FROM (
    SELECT company, sum(usd)::DOUBLE AS all_usd,
           coalesce(sum(usd) FILTER ({CORRIDOR_CODES_SQL}), 0)::DOUBLE AS topic_usd
    FROM spent WHERE year IS NOT NULL AND sector IS NOT NULL GROUP BY company
)
"""

PUBLISH_RELEASE_SQL = f"""
WITH {SPENT_SQL},
released AS (
    SELECT *, unnest(if(posted_at < TIMESTAMP '2025-01-01', [1, 2], [2])) AS number
    FROM spent WHERE company IS NOT NULL
),
unrounded AS (
    SELECT number, 'heatmap' AS output, company, year::VARCHAR AS item,
           round_even(sum(usd)::DOUBLE / 1e6 * 100, 0) / 100 AS value
    FROM released WHERE sector IS NOT NULL AND year BETWEEN 2020 AND 2025 GROUP BY ALL
    UNION ALL
    SELECT number, 'intensity', company, 'spend_per_filing_k',
           sum(usd)::DOUBLE / nullif(count(filing_uuid), 0) / 1000
    FROM released GROUP BY number, company
    UNION ALL
    SELECT number, 'profiles', company, 'total_spend_m',
           coalesce(sum(usd) FILTER (year IS NOT NULL AND sector IS NOT NULL), 0)::DOUBLE / 1e6
    FROM released GROUP BY number, company
),
figures AS (SELECT * REPLACE (round_even(value * 10, 0) / 10 + 0.0 AS value) FROM unrounded)
SELECT output, company, item, max(value) FILTER (number = 1) AS old_value,
       max(value) FILTER (number = 2) AS new_value,
       CASE WHEN min(number) = 2 THEN 'added'
            WHEN old_value IS NOT DISTINCT FROM new_value THEN 'unchanged'
            ELSE 'changed' END AS change
FROM figures GROUP BY output, company, item
"""

COMPANY_PROFILES_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL}, {GROWTH_SQL}, {LISTINGS_SQL},
companies AS (
    SELECT company, sector, count(*) FILTER (on_topic) AS india_filings,
           coalesce(sum(usd) FILTER (on_topic), 0)::DOUBLE AS topic_usd,
           arg_min(nullif(specific_issues, ''), ingest_seq) AS first_text
    FROM (SELECT *, {CORRIDOR_TEXT_SQL} AS on_topic FROM spent WHERE company IS NOT NULL)
    GROUP BY company, sector
),
targets AS (
    SELECT company, list(agency ORDER BY usd DESC, agency)[1:3] AS best
    FROM (SELECT company, agency, sum(usd) AS usd FROM listings GROUP BY ALL) GROUP BY company
)
SELECT company, sector, coalesce(total_m, 0) AS total_spend_m,
       CASE WHEN total_m IS NULL THEN 0 ELSE growth_pct END AS growth_pct,
       coalesce(signal, 'UNKNOWN') AS signal,
       coalesce(array_to_string(best, ', '), 'N/A') AS top_agencies, india_filings,
       round_even(topic_usd / 1e6 * 100, 0) / 100 + 0.0 AS india_spend_m,
       coalesce(substr(first_text, 1, 250), '') AS sample_issue
FROM companies LEFT JOIN growth USING (company) LEFT JOIN targets USING (company)
"""

AUDIT_BRIEF_CLAIMS_SQL = f"""
WITH {SPENT_SQL}, {TERM_HITS_SQL},
named AS (
    SELECT DISTINCT company, topic, true AS is_named FROM brief_texts, terms
    WHERE kind = 'keyword' AND contains(lower(brief), term)
),
evidence AS (
    SELECT company, topic, count(*) AS n, sum(usd) AS total,
           first(ingest_seq ORDER BY usd DESC, ingest_seq) AS evidence_seq
    FROM (SELECT DISTINCT ingest_seq, topic FROM hits) JOIN spent USING (ingest_seq)
    WHERE company IN (SELECT company FROM brief_texts WHERE brief <> '') GROUP BY company, topic
)
SELECT company, topic, coalesce(n, 0) AS n_filings, coalesce(total, 0)::DOUBLE AS spend_usd,
       evidence_seq,
       CASE WHEN n IS NULL THEN 'unsupported' WHEN is_named THEN 'supported'
            ELSE 'omitted' END AS verdict,
       bool_or(n IS NULL) OVER (PARTITION BY company) AS held
FROM named FULL JOIN evidence USING (company, topic)
"""

BRIEF_REPORT_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL}, {GROWTH_SQL},
latest AS (
    SELECT company, {GROWTH_PCT_SQL} AS yoy FROM (
        SELECT company, (sum(usd) FILTER (year = 2024))::DOUBLE AS pre,
               (sum(usd) FILTER (year = 2025))::DOUBLE AS post
        FROM yearly GROUP BY company
    )
)
SELECT company, {UPPER_SQL.format("company")} AS title,
       printf('Sector: %s  |  6yr Total: $%.1fM  |  Signal: %s  |  2025 YoY: %s',
              coalesce(sector, 'n/a'), coalesce(total_m, 0), coalesce(brief_signal, 'UNKNOWN'),
              coalesce(printf('%.1f%%', yoy), 'n/a')) AS metrics_line,
       coalesce(brief, '') AS brief
FROM (SELECT DISTINCT company, sector FROM spent WHERE company IS NOT NULL)
LEFT JOIN growth USING (company) LEFT JOIN latest USING (company)
LEFT JOIN brief_texts USING (company)
"""
