"""Decode the JSON pages returned by the filing API."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger import schemas
from lobbyledger.functions import with_columns_no_pushdown
from lobbyledger.functions.json import decode_object
from lobbyledger.functions.lists import length
from lobbyledger.functions.numbers import parse_amount, parse_year

HTTP_OK = 200
HTTP_RATE_LIMITED = 429
ISSUE_TEXT_MEMBER = "specific_issues"


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON page per file as responses, using the file path's hash as ``response_id``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.col("_metadata.file_path").alias("file_path"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("value").alias("body"),
    )


def decode_pages(responses: DataFrame, result_type: str) -> DataFrame:
    """Parse each body into ``count``, ``next`` and ``results`` (an array of ``result_type``).

    All three are null unless the response is ``readable``: a JSON object with status 200.
    """
    page_schema = "struct<count: string, next: string, results: array<{}>>".format
    page = F.when(
        F.col("http_status") == HTTP_OK, decode_object("body", page_schema(result_type))
    )
    # A single non-object element nulls the whole array, so fall back to parsing each element.
    elements = F.from_json("body", page_schema("variant"))["results"]
    fallback_results = F.transform(
        elements, lambda x: F.from_json(F.to_json(x), result_type)
    )
    return with_columns_no_pushdown(responses, page=page).select(
        *responses.columns,
        F.col("page").isNotNull().alias("readable"),
        "page.count",
        "page.next",
        F.when(
            F.col("page").isNotNull(), F.coalesce("page.results", fallback_results)
        ).alias("results"),
    )


def find_unparseable_pages(responses: DataFrame) -> DataFrame:
    """Return the HTTP 200 responses whose body is missing, truncated or not a JSON object."""
    ok_responses = responses.where(F.col("http_status") == HTTP_OK)
    return ok_responses.where(decode_object("body", "struct<next: string>").isNull())


def decode_filings(
    responses: DataFrame, text_member: str = ISSUE_TEXT_MEMBER
) -> DataFrame:
    """Run `decode_pages`, parsing ``results`` as full filings of type `schemas.PAGE_RESULT_TYPE`.

    ``text_member`` is the JSON key under which the API returns an activity's free text.
    """
    # Parsing a JSON number as a string goes through a double; a variant preserves its precision.
    source_type = re.sub(
        "(income|expenses): string", r"\1: variant", schemas.PAGE_RESULT_TYPE
    )
    pages = decode_pages(
        responses, source_type.replace(ISSUE_TEXT_MEMBER, f"`{text_member}`")
    )
    return pages.withColumn(
        "results", F.col("results").cast(f"array<{schemas.PAGE_RESULT_TYPE}>")
    )


def _explode_filings(
    pages: DataFrame, passthrough_cols: list[str], explode_expr: Column
) -> DataFrame:
    filings = pages.select(*passthrough_cols, explode_expr.alias("offset", "filing"))
    return filings.select(
        *passthrough_cols, (F.col("offset") + 1).alias("position"), "filing.*"
    )


def explode_page_results(
    responses: DataFrame, text_member: str = ISSUE_TEXT_MEMBER
) -> DataFrame:
    """Explode each readable page into one row per nested filing, with a 1-based ``position``.

    Other response columns are passed through. The request's year, which may differ from the
    filing's, is renamed to ``requested_year``. Pages that already have a ``results`` column are not
    decoded again, and their bodies are not read.
    """
    pages = responses.where(F.col("http_status") == HTTP_OK)
    pages = pages.withColumnRenamed("filing_year", "requested_year")
    passthrough_cols = pages.drop("body", "results").columns
    if "results" not in pages.columns:
        pages = decode_filings(pages, text_member)
    return _explode_filings(pages, passthrough_cols, F.posexplode("results"))


def _select_inventory_columns(filings: DataFrame, *passthrough_cols: str) -> DataFrame:
    entities = F.flatten(F.array_compact("lobbying_activities.government_entities"))
    return filings.select(
        "response_id",
        "position",
        "filing_uuid",
        parse_year("filing_year").alias("filing_year"),
        "filing_period",
        F.col("client.name").alias("client_name_raw"),
        F.col("registrant.name").alias("registrant_name"),
        parse_amount("income").alias("income"),
        parse_amount("expenses").alias("expenses"),
        length("lobbying_activities").cast("bigint").alias("n_activities"),
        length(entities).cast("bigint").alias("n_entities"),
        *passthrough_cols,
    )


def scan_filing_pages(responses: DataFrame) -> DataFrame:
    """Return the typed header fields and array sizes of each filing in the landed pages."""
    return _select_inventory_columns(explode_page_results(responses))


def scan_with_rejects(responses: DataFrame) -> DataFrame:
    """Combine `scan_filing_pages` and `find_unparseable_pages` in a single pass over the bodies.

    Each unparseable page yields a row with its full response in ``rejected``, otherwise null.
    """
    pages = decode_filings(responses.where(F.col("http_status") == HTTP_OK))
    pages = pages.withColumn(
        "rejected", F.when(~F.col("readable"), F.struct(*responses.columns))
    )
    exploded = _explode_filings(
        pages, ["response_id", "rejected"], F.posexplode_outer("results")
    )
    is_empty_page = F.col("position").isNull() & F.col("rejected").isNull()
    return _select_inventory_columns(exploded.where(~is_empty_page), "rejected")
