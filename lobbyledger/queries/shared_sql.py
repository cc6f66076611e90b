"""DuckDB SQL fragments shared across queries."""

# SQL expressions; {0} is the placeholder for the input string expression.
IS_NUMBER_SQL = (
    "regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
)
AMOUNT_SQL = (
    f"CASE WHEN {IS_NUMBER_SQL} THEN TRY_CAST(trim({{0}}) AS DECIMAL(18, 2)) END"
)
WHOLE_NUMBER_SQL = f"""
    CASE WHEN {IS_NUMBER_SQL} AND TRY_CAST({{0}} AS DOUBLE) % 1 = 0
         THEN TRY_CAST(TRY_CAST({{0}} AS DOUBLE) AS INTEGER) END"""
# DuckDB's upper() maps characters one-to-one, so first expand those that uppercase to two.
UPPER_SQL = "upper(replace(replace(replace({0}, 'ß', 'ss'), 'ﬁ', 'fi'), 'ﬂ', 'fl'))"
CORRIDOR_WORDS_SQL = """
    coalesce(regexp_matches(lower({0}), 'india|icet|quad|dtti|major defense partner'
        || '|initiative on critical|hal |bangalore|mumbai|new delhi|rupee|indo-pacific'), false)"""

CORRIDOR_TEXT_SQL = CORRIDOR_WORDS_SQL.format("specific_issues")
CORRIDOR_CODES_SQL = """
    coalesce(list_has_any(issue_codes, ['DEF', 'TRD', 'TEC', 'AER', 'FOR', 'INT', 'COM']), false)"""
SPEND_SQL = f"""
    CASE WHEN {AMOUNT_SQL.format("income")} > 0 THEN {AMOUNT_SQL.format("income")}
         ELSE coalesce({AMOUNT_SQL.format("expenses")}, 0) END"""
GROWTH_PCT_SQL = "round_even((post - pre) / nullif(pre, 0) * 100 * 10, 0) / 10 + 0.0"
SIGNAL_SQL = """
    CASE WHEN growth_pct > 30 OR (pre = 0 AND post > 0) THEN 'HIGH URGENCY'
         WHEN growth_pct > 10 THEN 'ELEVATED' ELSE 'STABLE/DECLINING' END"""

# Flatten a nested filing's issue codes, issue text and agencies without truncation.
FLAT_COLUMNS_SQL = """
    coalesce(list_sort(list_distinct(
        [a.general_issue_code FOR a IN lobbying_activities IF a.general_issue_code <> '']
    )), []) AS code_list,
    coalesce(array_to_string(
        [a.specific_issues FOR a IN lobbying_activities IF a.specific_issues <> ''], ' | '
    ), '') AS whole_text,
    coalesce(list_sort(list_distinct([
        nullif(CASE WHEN e NOT LIKE '{%' THEN e WHEN json_valid(e) THEN e ->> 'name' END, '')
        FOR e IN flatten([a.government_entities FOR a IN lobbying_activities])
    ])), []) AS agency_list"""

# Common table expressions.
SPENT_SQL = """
spent AS (
    SELECT f.*, filing_year AS year, coalesce(lobbying_spend, 0) AS usd, s.sector
    FROM filings f LEFT JOIN company_sectors s USING (company)
)"""

YEARLY_SQL = """
yearly AS (
    SELECT company, year, sector, sum(usd) AS usd
    FROM spent WHERE year IS NOT NULL AND sector IS NOT NULL GROUP BY ALL
)"""

GROWTH_SQL = f"""
growth AS (
    SELECT *, {GROWTH_PCT_SQL} AS growth_pct, {SIGNAL_SQL} AS signal,
           CASE WHEN pre IS NULL THEN 'EMERGING PRESENCE' ELSE signal END AS brief_signal
    FROM (
        SELECT company, round_even(sum(usd)::DOUBLE / 1e6 * 10, 0) / 10 + 0.0 AS total_m,
               (sum(usd) FILTER (year < 2022))::DOUBLE / count(*) FILTER (year < 2022) AS pre,
               (sum(usd) FILTER (year >= 2022))::DOUBLE / count(*) FILTER (year >= 2022) AS post
        FROM yearly GROUP BY company
    )
)"""

LISTINGS_SQL = r"""
listings AS (
    SELECT *, regexp_replace(listed, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS agency
    FROM (
        SELECT ingest_seq, company, sector, year, usd, registrant_name,
               unnest(agencies) AS listed, generate_subscripts(agencies, 1) AS place
        FROM spent
    )
    WHERE agency NOT IN ('', 'nan')
)"""

CONTACTS_SQL = "contacts AS (SELECT DISTINCT * EXCLUDE (listed, place) FROM listings)"

TERM_HITS_SQL = """
terms AS (
    SELECT DISTINCT topic, kind, CASE kind WHEN 'keyword' THEN lower(term) ELSE term END AS term
    FROM topic_terms WHERE kind = 'issue_code' OR (kind = 'keyword' AND term <> '')
),
hits AS (
    SELECT ingest_seq, terms.* FROM filings, terms
    WHERE CASE kind WHEN 'keyword' THEN contains(lower(specific_issues), term)
                    ELSE list_contains(issue_codes, term) END
)"""

OWNERS_SQL = """
owners AS (
    SELECT alias, arg_min(company, alias_rank) AS company, min(alias_rank) AS alias_rank
    FROM company_aliases GROUP BY alias
)"""

ARCHIVE_SQL = f"""{OWNERS_SQL},
landed AS (
    SELECT r.*, o.company, {WHOLE_NUMBER_SQL.format("filing_year")} AS year, {SPEND_SQL} AS usd,
           coalesce({AMOUNT_SQL.format("income")} > 0, false) AS from_income
    FROM raw_filings r LEFT JOIN owners o ON r.client.name = o.alias
),
delivered AS (SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1)"""

INGESTED_SQL = """
ingested AS (
    SELECT * FROM delivered WHERE company IS NOT NULL AND year BETWEEN 2020 AND 2025 AND usd <> 0
    QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY ingest_seq) = 1
)"""

RESPONSES_SQL = """
responses AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*[{]')
                   THEN body END AS page
    FROM api_responses
)"""

RESULT_SHAPE_SQL = """'{
    "filing_uuid": "VARCHAR", "filing_year": "VARCHAR", "filing_period": "VARCHAR",
    "income": "VARCHAR", "expenses": "VARCHAR",
    "client": {"name": "VARCHAR"}, "registrant": {"name": "VARCHAR"},
    "lobbying_activities": [{"general_issue_code": "VARCHAR", "specific_issues": "VARCHAR",
                             "government_entities": ["VARCHAR"]}]}'"""

RESULTS_SQL = f"""
results AS (
    SELECT *, {WHOLE_NUMBER_SQL.format("filing_year")} AS year, {SPEND_SQL} AS usd
    FROM (
        SELECT * EXCLUDE (element), unnest(json_transform(element, {RESULT_SHAPE_SQL}))
        FROM (
            SELECT response_id, client_name, filing_year AS requested_year, page_no,
                   unnest(elements) AS element, generate_subscripts(elements, 1) AS place
            FROM (SELECT *, json_extract(page, '$.results[*]') AS elements FROM responses)
        )
    )
)"""

CSV_FIELD_SQL = r'"(?:[^"]|"")*"|[^,"\r\n]*'

# Parse a CSV extract into filings, using the CTE name and schema that YEARLY_SQL expects.
PULL_SQL = f"""
records AS (
    SELECT record_no, [
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(csv_text || ',', '({CSV_FIELD_SQL}),', 1)] AS f
    FROM pull_records WHERE regexp_full_match(csv_text || ',', '(({CSV_FIELD_SQL}),){{10}}')
),
spent AS (
    SELECT record_no, f[1] AS filing_uuid, {WHOLE_NUMBER_SQL.format("f[2]")} AS year,
           f[3] AS filing_period, f[4] AS company, s.sector, f[5] AS client_name_raw,
           f[6] AS registrant_name, coalesce({AMOUNT_SQL.format("f[7]")}, 0) AS usd,
           f[8] AS issue_codes, f[9] AS specific_issues, f[10] AS agencies
    FROM records LEFT JOIN company_sectors s ON s.company = f[4]
    WHERE f[1] IS DISTINCT FROM 'filing_uuid'
)"""
