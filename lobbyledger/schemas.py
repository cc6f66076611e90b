"""Explicit schemas as Spark DDL strings. The library never relies on schema inference."""

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"

# Column types of the flat filing export format, in column order.
FILING_TYPES = {
    "filing_uuid": "string",
    "filing_year": "int",
    "filing_period": "string",
    "company": "string",
    "client_name_raw": "string",
    "registrant_name": "string",
    "lobbying_spend": MONEY,
    "issue_codes": "array<string>",
    "specific_issues": "string",
    "agencies": "array<string>",
}
FILING_COLUMNS = list(FILING_TYPES)
LIST_COLUMNS = ["issue_codes", "agencies"]

FLAT_FILING_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in FILING_TYPES.items()
)
CSV_FILING_SCHEMA = FLAT_FILING_SCHEMA.replace("array<string>", "string")
FILINGS_SCHEMA = f"ingest_seq bigint, {FLAT_FILING_SCHEMA}, posted_at timestamp_ntz"

# Entities are either names or JSON objects. Reading them as strings keeps objects as raw JSON.
ACTIVITIES_TYPE = """array<struct<
    general_issue_code: string, specific_issues: string, government_entities: array<string>>>"""

RAW_FILINGS_SCHEMA = f"""
    ingest_seq bigint, filing_uuid string, filing_year string, filing_period string,
    filing_type string, posted_at timestamp_ntz, income string, expenses string, client_id bigint,
    client struct<name: string>, registrant struct<name: string>,
    lobbying_activities {ACTIVITIES_TYPE}"""

# One result in an API page. Years and amounts may be JSON numbers or strings; string accepts both.
PAGE_RESULT_TYPE = f"""struct<
    filing_uuid: string, filing_type: string, filing_year: string, filing_period: string,
    income: string, expenses: string,
    client: struct<name: string>, registrant: struct<name: string>,
    lobbying_activities: {ACTIVITIES_TYPE}>"""

API_ATTEMPTS_SCHEMA = """
    client_name string, filing_year int, page_no int,
    fetched_at timestamp_ntz, http_status int, body string"""
API_RESPONSES_SCHEMA = f"response_id bigint, {API_ATTEMPTS_SCHEMA}"
VALIDATED_RESPONSES_SCHEMA = f"""{API_RESPONSES_SCHEMA},
    readable boolean, leads_on boolean, announced bigint, n_results bigint"""
TYPED_RESPONSES_SCHEMA = (
    f"{VALIDATED_RESPONSES_SCHEMA}, results array<{PAGE_RESULT_TYPE}>"
)

PULL_RECORDS_SCHEMA = "record_no bigint, csv_text string"
COMPANY_ALIASES_SCHEMA = "alias_rank bigint, company string, alias string"
COMPANY_SECTORS_SCHEMA = "company string, sector string"
BRIEF_TEXTS_SCHEMA = "company string, brief string"
TOPIC_TERMS_SCHEMA = "topic string, kind string, term string"
AGENCY_DIRECTORY_SCHEMA = "agency string, focus string"

TABLE_SCHEMAS = {
    "filings": FILINGS_SCHEMA,
    "raw_filings": RAW_FILINGS_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "pull_records": PULL_RECORDS_SCHEMA,
    "company_aliases": COMPANY_ALIASES_SCHEMA,
    "company_sectors": COMPANY_SECTORS_SCHEMA,
    "brief_texts": BRIEF_TEXTS_SCHEMA,
    "topic_terms": TOPIC_TERMS_SCHEMA,
    "agency_directory": AGENCY_DIRECTORY_SCHEMA,
}
