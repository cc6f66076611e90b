"""Queries that crawl the filings API, using the recorded ``api_responses`` as the source."""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger import schemas
from lobbyledger.config import DEFAULT_STUDY
from lobbyledger.operators import crawl
from lobbyledger.plans import acquisition, analysis
from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.queries.shared_sql import (
    AMOUNT_SQL,
    CORRIDOR_CODES_SQL,
    FLAT_COLUMNS_SQL,
    GROWTH_SQL,
    OWNERS_SQL,
    RESPONSES_SQL,
    RESULTS_SQL,
    YEARLY_SQL,
)
from lobbyledger.sinks.files import join_array_columns
from lobbyledger.sources.pacing import compute_hourly_pacing
from lobbyledger.sources.service import RecordedPageSource, ReplayPageSource
from lobbyledger.sources.tables import Tables
from lobbyledger.staging import new_staging_path

EXAMPLE_SERVICE_URL = "https://filings.example/api/v1/filings/"


def request_grid(
    spark: SparkSession, data_dir: str, base_url: str = EXAMPLE_SERVICE_URL
) -> DataFrame:
    """Build the first-page request URL for each alias entry and year."""
    return crawl.build_request_grid(
        Tables(spark, data_dir).aliases, DEFAULT_STUDY.years, base_url
    )


def crawl_filing_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Crawl all pagination chains, store valid pages, and return each visited page's outcome."""
    tables = Tables(spark, data_dir)
    requests = crawl.build_seed_requests(tables.aliases, DEFAULT_STUDY.years)
    out_dir = out_dir or new_staging_path(spark, "crawl")
    return acquisition.crawl_pages(
        requests, RecordedPageSource(tables.responses), out_dir
    ).walk


def crawl_resume_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the resume page for each incomplete pagination chain and write the resume plan."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "resume")
    plan = acquisition.plan_resume(
        tables.aliases, DEFAULT_STUDY.years, tables.responses, out_dir
    )
    return plan.withColumnRenamed("page_no", "resume_page")


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each pagination chain's fetched filing count with the API-reported total."""
    tables = Tables(spark, data_dir)
    requests = crawl.build_seed_requests(tables.aliases, DEFAULT_STUDY.years)
    return crawl.crawl_coverage(requests, tables.responses)


def crawl_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request and rate-limit counts and the recommended delay between requests."""
    return compute_hourly_pacing(Tables(spark, data_dir).responses)


def scan_filing_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract all filings from the fetched pages and quarantine pages that fail to parse."""
    responses = Tables(spark, data_dir).responses
    return cast_decimals_to_double(
        acquisition.scan_pages(responses, out_dir or new_staging_path(spark, "scan"))
    )


def acquire_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the acquisition pipeline, from the alias list to the deduplicated filing table."""
    tables = Tables(spark, data_dir)
    source = RecordedPageSource(tables.responses)
    out_dir = out_dir or new_staging_path(spark, "acquisition")
    filings = acquisition.acquire_filings(
        tables.aliases, DEFAULT_STUDY.years, source, out_dir
    )
    return cast_decimals_to_double(
        join_array_columns(filings.select(schemas.FILING_COLUMNS))
    )


def recover_failed_chains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retry a failed crawl until it makes no progress, and report which run fetched each filing."""
    tables = Tables(spark, data_dir)
    source = ReplayPageSource(tables.responses)
    out_dir = out_dir or new_staging_path(spark, "recovery")
    filings = acquisition.recover_chains(
        tables.aliases, DEFAULT_STUDY.years, source, out_dir, None
    )
    output_cols = [
        "filing_uuid",
        "company",
        "filing_year",
        "lobbying_spend",
        "response_id",
        "run_no",
    ]
    return cast_decimals_to_double(filings.select(output_cols))


def publish_from_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Crawl the paginated API, publish all outputs, and return summary metrics per company."""
    tables = Tables(spark, data_dir)
    source = RecordedPageSource(tables.responses)
    out_dir = out_dir or new_staging_path(spark, "published")
    return analysis.publish_from_pages(
        tables.aliases, source, tables.sectors, tables.briefs, out_dir
    )


REQUEST_GRID_SQL = """
SELECT alias_rank, y::INTEGER AS filing_year, company, alias,
       'https://filings.example/api/v1/filings/?client_name='
           || replace(url_encode(alias), '%20', '+')
           || '&filing_year=' || y || '&format=json&limit=25' AS url
FROM (SELECT *, unnest(range(2020, 2026)) AS y FROM company_aliases)
"""

CHAINS_SQL = """
chains AS (
    SELECT alias AS client_name, unnest(range(2020, 2026))::INTEGER AS filing_year
    FROM (SELECT DISTINCT alias FROM company_aliases)
)"""

# Follows pagination links. The enclosing query must define `answers` with one response per page.
WALK_SQL = """
walk AS (
    SELECT client_name, filing_year, 1 AS page_no FROM chains
    UNION ALL
    SELECT client_name, filing_year, page_no + 1
    FROM walk JOIN answers USING (client_name, filing_year, page_no)
    WHERE (page ->> 'next') <> ''
)"""

FIRST_ANSWERS_SQL = """
answers AS (
    SELECT * FROM responses WHERE http_status IS DISTINCT FROM 429
    QUALIFY row_number() OVER (
        PARTITION BY client_name, filing_year, page_no ORDER BY response_id) = 1
)"""

CRAWL_FILING_PAGES_SQL = f"""
WITH RECURSIVE {RESPONSES_SQL}, {CHAINS_SQL}, {FIRST_ANSWERS_SQL}, {WALK_SQL},
reached AS (
    SELECT w.*, a.response_id, a.http_status, a.page,
           (SELECT count(*) FROM api_responses r
            WHERE r.client_name = w.client_name AND r.filing_year = w.filing_year
              AND r.page_no = w.page_no AND r.http_status = 429
              AND coalesce(r.response_id < a.response_id, true)) AS retries
    FROM walk w LEFT JOIN answers a USING (client_name, filing_year, page_no)
)
SELECT client_name, filing_year, page_no, response_id, retries,
       CASE WHEN response_id IS NULL AND retries = 0 THEN 'missing'
            WHEN response_id IS NULL THEN 'rate_limited'
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN page IS NULL THEN 'bad_body' ELSE 'ok' END AS outcome,
       CASE WHEN page IS NOT NULL
            THEN coalesce(json_array_length(page, '$.results'), 0)::BIGINT END AS n_results
FROM reached
"""

LANDED_ANSWERS_SQL = """
answers AS (
    SELECT * FROM responses WHERE page IS NOT NULL AND page_no >= 1
    QUALIFY row_number() OVER (
        PARTITION BY client_name, filing_year, page_no ORDER BY response_id) = 1
)"""

CRAWL_COVERAGE_SQL = f"""
WITH {RESPONSES_SQL}, {RESULTS_SQL}, {CHAINS_SQL}, {LANDED_ANSWERS_SQL},
repeats AS (
    SELECT client_name, requested_year AS filing_year,
           count(filing_uuid) - count(DISTINCT filing_uuid) AS n
    FROM results SEMI JOIN answers USING (response_id) GROUP BY ALL
)
SELECT client_name, filing_year, count(page) AS n_pages,
       coalesce(sum(json_array_length(page, '$.results')) - max(n), 0)::BIGINT AS n_landed,
       coalesce(max(n), 0) AS n_repeats, max(TRY_CAST(page ->> 'count' AS BIGINT)) AS n_announced,
       coalesce(['short', 'complete', 'surplus'][sign(n_landed - n_announced) + 2], 'unknown')
           AS status
FROM chains LEFT JOIN answers USING (client_name, filing_year)
LEFT JOIN repeats USING (client_name, filing_year) GROUP BY client_name, filing_year
"""

CRAWL_RESUME_PLAN_SQL = f"""
WITH RECURSIVE {RESPONSES_SQL}, {CHAINS_SQL}, {LANDED_ANSWERS_SQL}, {WALK_SQL}
SELECT client_name, filing_year, page_no AS resume_page, count(response_id) AS attempts,
       arg_max_null(http_status, response_id) AS last_status,
       arg_max(fetched_at, response_id) AS last_attempt_at
FROM (SELECT * FROM walk ANTI JOIN answers USING (client_name, filing_year, page_no))
LEFT JOIN api_responses USING (client_name, filing_year, page_no)
GROUP BY ALL
"""

CRAWL_PACING_SQL = """
SELECT *, least(60, greatest(1.2, pause_s * CASE
           WHEN n_refused = 0 THEN 0.8
           ELSE least(4, 1.25 * n_requests / nullif(n_requests - n_refused, 0)) END
       )) AS next_pause_s
FROM (
    SELECT date_trunc('hour', fetched_at) AS hour, count(*) AS n_requests,
           count(*) FILTER (http_status = 429) AS n_refused,
           epoch(max(fetched_at) - min(fetched_at)) / nullif(count(*) - 1, 0) AS pause_s
    FROM api_responses GROUP BY hour
)
"""

SCAN_FILING_PAGES_SQL = f"""
WITH {RESPONSES_SQL}, {RESULTS_SQL}
SELECT response_id, place::INTEGER AS position, filing_uuid, year AS filing_year, filing_period,
       client.name AS client_name_raw, registrant.name AS registrant_name,
       ({AMOUNT_SQL.format("income")})::DOUBLE AS income,
       ({AMOUNT_SQL.format("expenses")})::DOUBLE AS expenses,
       coalesce(len(lobbying_activities), 0) AS n_activities,
       coalesce(list_sum([len(a.government_entities) FOR a IN lobbying_activities]), 0)::BIGINT
           AS n_entities
FROM results
"""

FOUND_SQL = f"""
found AS (
    SELECT *, {FLAT_COLUMNS_SQL} FROM results JOIN owners ON client_name = alias
    WHERE usd <> 0 AND response_id IN (
        SELECT response_id FROM walk JOIN answers USING (client_name, filing_year, page_no))
    QUALIFY row_number() OVER (
        PARTITION BY filing_uuid ORDER BY alias_rank, requested_year, page_no, place) = 1
)"""

ACQUIRE_FILINGS_SQL = f"""
WITH RECURSIVE {RESPONSES_SQL}, {RESULTS_SQL}, {OWNERS_SQL}, {CHAINS_SQL}, {FIRST_ANSWERS_SQL},
{WALK_SQL}, {FOUND_SQL}
SELECT filing_uuid, year AS filing_year, filing_period, company,
       coalesce(client.name, '') AS client_name_raw,
       coalesce(registrant.name, '') AS registrant_name, usd::DOUBLE AS lobbying_spend,
       coalesce(array_to_string(code_list, '|'), '') AS issue_codes,
       substr(whole_text, 1, 600) AS specific_issues,
       coalesce(array_to_string(agency_list[1:6], '|'), '') AS agencies
FROM found
"""

# Each failure before a page is fetched delays that page, and the rest of its chain, by one run.
RECOVER_FAILED_CHAINS_SQL = f"""
WITH RECURSIVE {RESPONSES_SQL}, {RESULTS_SQL}, {OWNERS_SQL}, {CHAINS_SQL}, {LANDED_ANSWERS_SQL},
{WALK_SQL}, {FOUND_SQL},
failures AS (
    SELECT r.* FROM responses r JOIN answers a USING (client_name, filing_year, page_no)
    WHERE r.response_id < a.response_id AND r.http_status IS DISTINCT FROM 429
)
SELECT filing_uuid, company, year AS filing_year, usd::DOUBLE AS lobbying_spend, response_id,
       (SELECT 1 + count(*) FROM failures f
        WHERE f.client_name = found.client_name AND f.filing_year = found.requested_year
          AND f.page_no <= found.page_no)::INTEGER AS run_no
FROM found
"""

PUBLISH_FROM_PAGES_SQL = f"""
WITH RECURSIVE {RESPONSES_SQL}, {RESULTS_SQL}, {OWNERS_SQL}, {CHAINS_SQL}, {FIRST_ANSWERS_SQL},
{WALK_SQL}, {FOUND_SQL},
spent AS (
    SELECT company, sector, year, usd, code_list AS issue_codes
    FROM found LEFT JOIN company_sectors USING (company)
),
{YEARLY_SQL}, {GROWTH_SQL}
SELECT company, n_filings, coalesce(total_m, 0) AS total_spend_m,
       round_even(coalesce(topic_usd, 0)::DOUBLE / 1e6 * 10, 0) / 10 + 0.0 AS india_spend_m,
       growth_pct, coalesce(brief, '') AS brief
FROM (
    SELECT company, count(*) AS n_filings,
           sum(usd) FILTER (sector IS NOT NULL AND year IS NOT NULL AND {CORRIDOR_CODES_SQL})
               AS topic_usd
    FROM spent GROUP BY company
)
LEFT JOIN growth USING (company) LEFT JOIN brief_texts USING (company)
"""
