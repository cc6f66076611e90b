"""Streaming queries that process all available input and return the resulting table. Rerunning
with the same ``out_dir`` processes only the files that have arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.queries.shared_sql import (
    ARCHIVE_SQL,
    CONTACTS_SQL,
    GROWTH_PCT_SQL,
    LISTINGS_SQL,
    OWNERS_SQL,
    RESPONSES_SQL,
    RESULTS_SQL,
    SIGNAL_SQL,
    SPENT_SQL,
    TERM_HITS_SQL,
)
from lobbyledger.sources.tables import Tables
from lobbyledger.staging import new_staging_path
from lobbyledger.streaming import alerts, amendments, crawling, dashboards


def stream_page_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming API pages into deduplicated filings with nonzero spend."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "page-ingest")
    live_table = crawling.page_ingest(
        tables.stream("api_responses"), tables.aliases, out_dir
    )
    output_cols = ["company", "filing_year", "filing_period", "lobbying_spend"]
    return cast_decimals_to_double(
        live_table.catch_up().select("filing_uuid", "response_id", *output_cols)
    )


def stream_rate_limit_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of rate limits, timeouts and errors in a crawl's API responses."""
    responses = Tables(spark, data_dir).stream("api_responses")
    return crawling.track_failure_bursts(
        responses, out_dir or new_staging_path(spark, "bursts")
    ).catch_up()


def stream_annual_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate annual spend incrementally, deduplicating redelivered filings."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "annual-spend")
    live_table = dashboards.annual_spend(
        tables.stream("filings"), tables.sectors, out_dir
    )
    return cast_decimals_to_double(live_table.catch_up())


def stream_posting_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate filing counts and spend per sector over seven-day sliding windows."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "posting-windows")
    live_table = dashboards.posting_windows(
        tables.stream("filings"), tables.sectors, out_dir
    )
    return cast_decimals_to_double(live_table.catch_up())


def stream_first_agency_contact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track when each company first and last disclosed contact with each agency."""
    filings = Tables(spark, data_dir).stream("filings")
    return dashboards.track_agency_contacts(
        filings, out_dir or new_staging_path(spark, "register")
    ).catch_up()


def stream_signal_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a row for each incoming filing that changes its company's urgency signal."""
    filings = Tables(spark, data_dir).stream("filings")
    return alerts.track_signal_changes(
        filings, out_dir or new_staging_path(spark, "signals")
    ).catch_up()


def stream_topic_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert once when a company's spend on a tracked topic reaches $250,000 in a filing year."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_staging_path(spark, "topic-alerts")
    live_table = alerts.topic_alerts(
        tables.stream("filings"), tables.topic_terms, out_dir
    )
    return cast_decimals_to_double(live_table.catch_up())


def stream_current_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each quarterly report, handling out-of-order amendments."""
    raw_filings = Tables(spark, data_dir).stream("raw_filings")
    live_table = amendments.current_reports(
        raw_filings, out_dir or new_staging_path(spark, "current-reports")
    )
    return cast_decimals_to_double(live_table.catch_up())


def stream_amendment_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each amendment to the recent reports it corrects and compute the change in spend."""
    raw_filings = Tables(spark, data_dir).stream("raw_filings")
    live_table = amendments.amendment_matches(
        raw_filings, out_dir or new_staging_path(spark, "amendment-matches")
    )
    return cast_decimals_to_double(live_table.catch_up())


STREAM_PAGE_INGEST_SQL = f"""
WITH {RESPONSES_SQL}, {RESULTS_SQL}, {OWNERS_SQL}
SELECT filing_uuid, response_id, company, year AS filing_year, filing_period,
       usd::DOUBLE AS lobbying_spend
FROM results JOIN owners ON client_name = alias
WHERE filing_uuid IS NOT NULL AND usd <> 0
QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY response_id, place) = 1
"""

STREAM_RATE_LIMIT_BURSTS_SQL = """
WITH failures AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY client_name ORDER BY fetched_at)
                           + INTERVAL 60 SECONDS AS after_pause
    FROM api_responses WHERE http_status IS DISTINCT FROM 200
)
SELECT client_name, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       count(*) FILTER (http_status = 429) AS n_rate_limited,
       count(*) FILTER (http_status IS NULL) AS n_timeouts,
       count(*) FILTER (http_status <> 429) AS n_errors
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY client_name ORDER BY fetched_at) AS n
    FROM failures
)
GROUP BY client_name, n
"""

STREAM_ANNUAL_SPEND_SQL = f"""
WITH {SPENT_SQL}
SELECT company, year, sector, count(*) AS n_filings, sum(usd)::DOUBLE AS annual_spend_usd,
       round_even(annual_spend_usd / 1e6 * 100, 0) / 100 + 0.0 AS annual_spend_m
FROM (FROM spent QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY ingest_seq) = 1)
WHERE year IS NOT NULL AND sector IS NOT NULL GROUP BY company, year, sector
"""

STREAM_POSTING_WINDOWS_SQL = f"""
WITH {SPENT_SQL}
SELECT posted_at::DATE - back AS window_start, coalesce(sector, 'UNKNOWN') AS sector,
       count(*) AS n_filings, sum(usd)::DOUBLE AS spend_usd, max(usd)::DOUBLE AS largest_usd
FROM (SELECT *, unnest(range(7))::INTEGER AS back FROM spent WHERE posted_at IS NOT NULL)
GROUP BY ALL
"""

STREAM_FIRST_AGENCY_CONTACT_SQL = f"""
WITH {SPENT_SQL}, {LISTINGS_SQL}, {CONTACTS_SQL}
SELECT company, agency, min(posted_at) AS first_posted_at,
       first(ingest_seq ORDER BY posted_at, ingest_seq) AS first_seq,
       max(posted_at) AS last_posted_at, count(*) AS n_filings
FROM contacts JOIN filings USING (ingest_seq, company)
WHERE posted_at IS NOT NULL GROUP BY company, agency
"""

STREAM_SIGNAL_CHANGES_SQL = f"""
WITH {SPENT_SQL},
means AS (
    SELECT ingest_seq, company,
           (sum(usd) FILTER (year < 2022) OVER w)::DOUBLE
               / count(DISTINCT year) FILTER (year < 2022) OVER w AS pre,
           (sum(usd) FILTER (year >= 2022) OVER w)::DOUBLE
               / count(DISTINCT year) FILTER (year >= 2022) OVER w AS post
    FROM spent WHERE company IS NOT NULL AND year IS NOT NULL
    WINDOW w AS (PARTITION BY company ORDER BY ingest_seq)
)
SELECT ingest_seq, company,
       lag(signal, 1, 'STABLE/DECLINING') OVER (PARTITION BY company ORDER BY ingest_seq)
           AS old_signal,
       signal AS new_signal, growth_pct
FROM (SELECT *, {GROWTH_PCT_SQL} AS growth_pct, {SIGNAL_SQL} AS signal FROM means)
QUALIFY old_signal <> new_signal
"""

STREAM_TOPIC_ALERTS_SQL = f"""
WITH {SPENT_SQL}, {TERM_HITS_SQL},
running AS (
    SELECT company, topic, year, ingest_seq, count(*) OVER w AS n_filings, sum(usd) OVER w AS usd
    FROM spent JOIN (SELECT DISTINCT ingest_seq, topic FROM hits) USING (ingest_seq)
    WHERE company IS NOT NULL AND year IS NOT NULL
    WINDOW w AS (PARTITION BY company, topic, year ORDER BY ingest_seq)
)
SELECT * EXCLUDE (usd), usd::DOUBLE AS spend_usd FROM running WHERE usd >= 250000
QUALIFY row_number() OVER (PARTITION BY company, topic, year ORDER BY ingest_seq) = 1
"""

STREAM_CURRENT_REPORTS_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT client_id, year, filing_period, ingest_seq, filing_uuid, filing_type, posted_at,
       usd::DOUBLE AS lobbying_spend
FROM delivered
WHERE filing_type IN ('report', 'termination', 'amendment') AND client_id IS NOT NULL
  AND year IS NOT NULL AND filing_period IN ('Q1', 'Q2', 'Q3', 'Q4')
QUALIFY row_number() OVER (PARTITION BY client_id, year, filing_period
                           ORDER BY posted_at DESC NULLS LAST, ingest_seq DESC) = 1
"""

STREAM_AMENDMENT_MATCHES_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT a.ingest_seq AS amendment_seq, r.ingest_seq AS report_seq, client_id, year, filing_period,
       a.usd::DOUBLE AS amended_usd, r.usd::DOUBLE AS reported_usd,
       (a.usd::DECIMAL(38, 2) - r.usd)::DOUBLE AS change_usd
FROM delivered a JOIN delivered r USING (client_id, year, filing_period)
WHERE a.filing_type = 'amendment' AND r.filing_type IN ('report', 'termination')
  AND a.posted_at BETWEEN r.posted_at AND r.posted_at + INTERVAL 90 DAYS
"""
