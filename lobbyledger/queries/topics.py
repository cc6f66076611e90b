"""Queries for exposure to the trade corridor and to the topics tracked in ``topic_terms``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.config import INDIA_CORRIDOR
from lobbyledger.functions.lists import join_list
from lobbyledger.operators import controls, spend, terms, topics
from lobbyledger.queries.results import cast_decimals_to_double
from lobbyledger.queries.shared_sql import (
    CORRIDOR_CODES_SQL,
    CORRIDOR_TEXT_SQL,
    GROWTH_SQL,
    SPENT_SQL,
    TERM_HITS_SQL,
    YEARLY_SQL,
)
from lobbyledger.sources.tables import Tables


def topic_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate filings that match the corridor's keywords by company, with sample issue text."""
    flagged_df = topics.flag_keywords(Tables(spark, data_dir).filings, INDIA_CORRIDOR)
    return cast_decimals_to_double(topics.topic_exposure(flagged_df, INDIA_CORRIDOR))


def topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's annual spend under the corridor's issue codes."""
    tables = Tables(spark, data_dir)
    flagged_df = topics.flag_issue_codes(tables.filings, INDIA_CORRIDOR)
    return cast_decimals_to_double(
        topics.topic_trend(flagged_df, tables.sectors, INDIA_CORRIDOR)
    )


def topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's corridor share from unrounded spend, so small filers are covered."""
    tables = Tables(spark, data_dir)
    flagged_df = topics.flag_issue_codes(tables.filings, INDIA_CORRIDOR)
    trend_df = topics.topic_trend(flagged_df, tables.sectors, INDIA_CORRIDOR)
    annual_spend_df = spend.annual_spend(tables.filings, tables.sectors)
    return topics.topic_share(
        annual_spend_df, trend_df, INDIA_CORRIDOR, round_inputs=False
    )


def topic_sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate corridor spend by sector and year, with subtotals for each and a grand total."""
    tables = Tables(spark, data_dir)
    flagged_df = topics.flag_issue_codes(tables.filings, INDIA_CORRIDOR)
    return cast_decimals_to_double(
        topics.topic_sector_rollup(flagged_df, tables.sectors, INDIA_CORRIDOR)
    )


def topic_definition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the corridor's keyword matches and issue code matches."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        topics.definition_agreement(tables.filings, tables.sectors, INDIA_CORRIDOR)
    )


def topic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each filing with its matching topics, flagging keyword and issue code matches."""
    tables = Tables(spark, data_dir)
    return terms.match_topics(tables.filings, tables.topic_terms).select(
        "ingest_seq",
        "topic",
        (F.size("keywords_hit") > 0).alias("by_keyword"),
        (F.size("codes_hit") > 0).alias("by_code"),
        join_list("keywords_hit").alias("keywords_hit"),
    )


def topic_share_apportioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare full filing spend with spend apportioned by issue code, per company and topic."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        terms.apportioned_topic_share(tables.filings, tables.topic_terms)
    )


def keyword_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword is a substring, whole-word or sole match for its topic."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        terms.keyword_hit_audit(tables.filings, tables.topic_terms)
    )


def suggest_topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to 20 new keywords per topic, ranked by association with its issue codes."""
    tables = Tables(spark, data_dir)
    return terms.suggest_keywords(tables.filings, tables.topic_terms)


def topic_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample keyword matches deterministically per topic and year to check for false positives."""
    tables = Tables(spark, data_dir)
    return terms.sample_for_review(tables.filings, tables.topic_terms)


def topic_matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend growth of companies lobbying early on a topic with size-matched controls."""
    tables = Tables(spark, data_dir)
    return controls.match_controls(tables.filings, tables.sectors, tables.topic_terms)


TOPIC_EXPOSURE_SQL = f"""
SELECT company, count(*) AS india_filings,
       coalesce(sum(lobbying_spend), 0)::DOUBLE AS india_spend_usd,
       substr(arg_min(specific_issues, ingest_seq), 1, 300) AS sample_issue,
       round_even(india_spend_usd / 1e6 * 100, 0) / 100 + 0.0 AS india_spend_m
FROM filings WHERE company IS NOT NULL AND {CORRIDOR_TEXT_SQL}
GROUP BY company
"""

TOPIC_TREND_SQL = f"""
WITH {SPENT_SQL}
SELECT company, year, sector, sum(usd)::DOUBLE AS spend,
       round_even(spend / 1e6 * 100, 0) / 100 + 0.0 AS spend_m
FROM spent WHERE year IS NOT NULL AND sector IS NOT NULL AND {CORRIDOR_CODES_SQL}
GROUP BY company, year, sector
"""

TOPIC_SHARE_SQL = f"""
WITH {SPENT_SQL}
SELECT company, round_even(whole * 10, 0) / 10 + 0.0 AS total_spend_m,
       round_even(part * 10, 0) / 10 + 0.0 AS india_spend_m,
       round_even(part / nullif(whole, 0) * 100 * 10, 0) / 10 + 0.0 AS india_share_pct,
       round_even((whole - part) * 10, 0) / 10 + 0.0 AS non_india_m
FROM (
    SELECT company, sum(usd)::DOUBLE / 1e6 AS whole,
           coalesce(sum(usd) FILTER ({CORRIDOR_CODES_SQL}), 0)::DOUBLE / 1e6 AS part
    FROM spent WHERE year IS NOT NULL AND sector IS NOT NULL GROUP BY company
)
"""

TOPIC_SECTOR_ROLLUP_SQL = f"""
WITH {SPENT_SQL}
SELECT ['sector_year', 'sector', 'year', 'all'][grouping(sector, year) + 1] AS level, sector, year,
       count(DISTINCT company) AS n_companies, count(*) AS n_filings, sum(usd)::DOUBLE AS spend_usd,
       round_even(spend_usd / 1e6 * 10, 0) / 10 + 0.0 AS spend_m
FROM spent WHERE year IS NOT NULL AND sector IS NOT NULL AND {CORRIDOR_CODES_SQL}
GROUP BY CUBE (sector, year) HAVING count(*) > 0
"""

TOPIC_DEFINITION_AGREEMENT_SQL = f"""
WITH {SPENT_SQL}
SELECT sector, year,
       CASE WHEN by_word AND by_code THEN 'both' WHEN by_word THEN 'keyword_only'
            WHEN by_code THEN 'code_only' ELSE 'neither' END AS agreement,
       count(*) AS n_filings, count(DISTINCT company) AS n_companies, sum(usd)::DOUBLE AS spend_usd
FROM (SELECT *, {CORRIDOR_TEXT_SQL} AS by_word, {CORRIDOR_CODES_SQL} AS by_code FROM spent)
WHERE year IS NOT NULL AND sector IS NOT NULL
GROUP BY ALL
"""

TOPIC_FLAGS_SQL = f"""
WITH {TERM_HITS_SQL}
SELECT ingest_seq, topic, bool_or(kind = 'keyword') AS by_keyword,
       bool_or(kind = 'issue_code') AS by_code,
       coalesce(string_agg(term, '|' ORDER BY term) FILTER (kind = 'keyword'), '') AS keywords_hit
FROM hits GROUP BY ingest_seq, topic
"""

TOPIC_SHARE_APPORTIONED_SQL = f"""
WITH {TERM_HITS_SQL},
paid AS (
    SELECT ingest_seq, company, lobbying_spend AS usd,
           len(list_distinct([c FOR c IN issue_codes IF c <> ''])) AS n_codes,
           (sum(lobbying_spend) OVER (PARTITION BY company))::DOUBLE AS company_usd
    FROM filings WHERE company IS NOT NULL AND lobbying_spend > 0
),
shared AS (
    SELECT ingest_seq, topic, count(*) AS n_shared
    FROM hits WHERE kind = 'issue_code' AND term <> '' GROUP BY ALL
)
SELECT company, topic, count(*) AS n_filings, sum(usd)::DOUBLE AS whole_usd,
       fsum(usd::DOUBLE * n_shared / n_codes) AS apportioned_usd,
       whole_usd / company_usd AS whole_share, apportioned_usd / company_usd AS apportioned_share
FROM paid JOIN shared USING (ingest_seq) GROUP BY company, topic, company_usd
"""

KEYWORD_HIT_AUDIT_SQL = rf"""
WITH {TERM_HITS_SQL},
judged AS (
    SELECT topic, term, ingest_seq, lobbying_spend,
           regexp_matches(lower(specific_issues), '(^|[^\pL\p{{Nd}}])'
               || regexp_escape(trim(term, ' ')) || '($|[^\pL\p{{Nd}}])') AS as_word,
           count(*) OVER (PARTITION BY ingest_seq, topic) = 1 AS alone
    FROM hits JOIN filings USING (ingest_seq) WHERE kind = 'keyword' AND trim(term, ' ') <> ''
)
SELECT topic, term AS keyword, count(ingest_seq) AS n_hits,
       count(*) FILTER (as_word) AS n_word_hits,
       count(*) FILTER (alone) AS n_sole_hits,
       coalesce(sum(lobbying_spend) FILTER (alone), 0)::DOUBLE AS sole_spend_usd
FROM terms LEFT JOIN judged USING (topic, term)
WHERE kind = 'keyword' AND trim(term, ' ') <> '' GROUP BY topic, term
"""

SUGGEST_TOPIC_KEYWORDS_SQL = rf"""
WITH {TERM_HITS_SQL},
words AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_all FROM (
        SELECT DISTINCT ingest_seq,
               unnest(regexp_extract_all(lower(specific_issues), '\pL+')) AS word
        FROM filings
    ) WHERE length(word) >= 4
),
scored AS (
    SELECT topic, word, count(*) AS n_inside, n_all - n_inside AS n_outside,
           n_inside / (n_outside + 10) AS score
    FROM (SELECT DISTINCT ingest_seq, topic FROM hits WHERE kind = 'issue_code')
    JOIN words USING (ingest_seq) GROUP BY topic, word, n_all HAVING count(*) >= 5
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY score DESC, word))::INTEGER
           AS word_rank, word, n_inside, n_outside, score
FROM scored s
WHERE NOT EXISTS (
    FROM terms t WHERE t.topic = s.topic AND kind = 'keyword' AND contains(word, term))
QUALIFY word_rank <= 20
"""

TOPIC_REVIEW_SAMPLE_SQL = f"""
WITH {TERM_HITS_SQL},
firsts AS (
    SELECT * FROM filings WHERE filing_uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY ingest_seq) = 1
)
SELECT topic, filing_year AS year, filing_uuid, company, specific_issues,
       count(*) OVER (PARTITION BY topic, filing_year) AS n_matching,
       n_matching / least(n_matching, 20) AS weight
FROM firsts JOIN (SELECT DISTINCT ingest_seq, topic FROM hits WHERE kind = 'keyword')
     USING (ingest_seq)
WHERE filing_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, filing_year ORDER BY sha256(topic || ':' || filing_uuid)) <= 20
"""

TOPIC_MATCHED_CONTROLS_SQL = f"""
WITH {SPENT_SQL}, {YEARLY_SQL}, {GROWTH_SQL}, {TERM_HITS_SQL},
participants AS (
    SELECT company, sector, growth_pct, sum(usd) AS size FROM yearly JOIN growth USING (company)
    WHERE year < 2022 AND pre > 0 AND post IS NOT NULL GROUP BY ALL
),
exposed AS (
    SELECT DISTINCT topic, company FROM hits JOIN filings USING (ingest_seq)
    WHERE kind = 'issue_code' AND filing_year < 2022
),
unexposed AS (
    SELECT * FROM (SELECT * FROM (SELECT DISTINCT topic FROM terms), participants)
    ANTI JOIN exposed USING (topic, company)
),
pairs AS (
    SELECT e.topic, p.company, c.company AS control, p.growth_pct,
           c.growth_pct AS control_growth_pct,
           round_even((p.growth_pct - c.growth_pct) * 10, 0) / 10 + 0.0 AS excess_points
    FROM exposed e JOIN participants p USING (company)
    LEFT JOIN unexposed c ON c.topic = e.topic AND c.sector = p.sector
    QUALIFY row_number() OVER (
        PARTITION BY e.topic, p.company ORDER BY abs(p.size - c.size), c.company) = 1
)
SELECT *, (quantile_disc(excess_points, 0.5) OVER topics
           - quantile_disc(-excess_points, 0.5) OVER topics) / 2 AS topic_median_points
FROM pairs WINDOW topics AS (PARTITION BY topic)
"""
