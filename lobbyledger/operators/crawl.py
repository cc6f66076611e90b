"""Crawl planning and response validation.

The pages for one client name and year form a pagination chain. Chains are traversed without
iteration: a single aggregation finds where each ends, at the lowest page with no next-page link.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.functions import ColumnOrName
from lobbyledger.functions.lists import length
from lobbyledger.functions.numbers import or_zero
from lobbyledger.functions.text import form_encode, non_empty
from lobbyledger.operators.entities import deduplicate_aliases
from lobbyledger.operators.ingest import (
    as_filing_table,
    dedup_filings,
    drop_zero_spend,
    flatten_filings,
    parse_filings,
)
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import first_per_key, running_sums
from lobbyledger.sources.pages import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    ISSUE_TEXT_MEMBER,
    decode_filings,
    decode_pages,
    explode_page_results,
)
from lobbyledger.staging import materialize

CHAIN_KEY = ["client_name", "filing_year"]
PAGE_KEY = [*CHAIN_KEY, "page_no"]
OK = "ok"
PAGE_SIZE = 25


def first_page_url(
    base_url: str, client_name: ColumnOrName, year: ColumnOrName
) -> Column:
    url_template = f"%s?client_name=%s&filing_year=%d&format=json&limit={PAGE_SIZE}"
    return F.format_string(
        url_template, F.lit(base_url), form_encode(client_name), year
    )


def build_request_grid(
    aliases: DataFrame, years: list[int], base_url: str
) -> DataFrame:
    """Build one first-page request per alias entry and year."""
    grid = aliases.select(
        "alias_rank", F.explode(F.lit(years)).alias("filing_year"), "company", "alias"
    )
    return grid.withColumn("url", first_page_url(base_url, "alias", "filing_year"))


def build_seed_requests(aliases: DataFrame, years: list[int]) -> DataFrame:
    """Build the first-page request for each chain. Duplicate aliases are requested only once."""
    names = aliases.select(F.col("alias").alias("client_name")).distinct()
    year = F.explode(F.lit(years)).alias("filing_year")
    return names.select("client_name", year, F.lit(1).alias("page_no"))


def _with_response_metadata(decoded: DataFrame) -> DataFrame:
    metadata_cols = {
        "leads_on": non_empty("next"),
        "announced": F.col("count").try_cast("bigint"),
        "n_results": F.when(F.col("readable"), length("results")).cast("bigint"),
    }
    return decoded.withColumns(metadata_cols).drop("count", "next")


def annotate_responses(responses: DataFrame, with_uuids: bool = False) -> DataFrame:
    """Add crawl metadata from each response body, unless it is already present.

    The columns are ``readable``, ``leads_on`` (has a next page), ``announced`` (the total count
    reported by the API), ``n_results`` and, if ``with_uuids`` is set, the results' ``uuids``.
    """
    if "readable" not in responses.columns or (
        with_uuids and "results" not in responses.columns
    ):
        decoded = decode_pages(
            responses.drop("readable"), "struct<filing_uuid: string>"
        )
        responses = _with_response_metadata(decoded)
    uuid_cols = {"uuids": F.col("results.filing_uuid")} if with_uuids else {}
    return responses.withColumns(uuid_cols).drop("results")


def parse_responses(
    responses: DataFrame, text_field: str = ISSUE_TEXT_MEMBER
) -> DataFrame:
    """Parse each body once into typed ``results`` and the metadata of `annotate_responses`.

    Once the output is persisted, no downstream step reads the raw bodies.
    """
    return _with_response_metadata(
        decode_filings(responses.drop("readable", "results"), text_field)
    )


def _summarize_pages(
    requests: DataFrame, responses: DataFrame, *aggs: Column
) -> DataFrame:
    """Aggregate attempts per page of the requested chains, without shuffling response bodies.

    Pages that were requested or linked to, but never fetched, get a row with zero attempts.
    """
    annotated = annotate_responses(responses)
    attempt = F.struct(*annotated.drop(*PAGE_KEY, "body").columns)
    # An attempt with a next-page link also emits a null placeholder for that page.
    with_placeholder = F.when(F.col("leads_on"), F.array(attempt, F.lit(None)))
    attempts = (
        annotated.select(
            *PAGE_KEY, F.posexplode(with_placeholder.otherwise(F.array(attempt)))
        )
        .select(*CHAIN_KEY, F.try_add("page_no", "pos").alias("page_no"), "col.*")
        .unionByName(requests.select(PAGE_KEY), allowMissingColumns=True)
    )
    pages = attempts.groupBy(PAGE_KEY).agg(
        F.count("response_id").alias("attempts"), *aggs
    )
    starts = requests.select(*CHAIN_KEY, F.col("page_no").alias("start"))
    return (
        skew_join(pages, starts, CHAIN_KEY)
        .where(F.col("page_no") >= F.col("start"))
        .drop("start")
    )


def _has_no_next_page() -> Column:
    return ~F.col("leads_on").eqNullSafe(True)


def _page_outcome() -> Column:
    return (
        F.when(F.col("attempts") == 0, "missing")
        .when(F.col("response_id").isNull(), "rate_limited")
        .when(F.col("http_status").isNull(), "timeout")
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .when(~F.col("readable"), "bad_body")
        .otherwise(OK)
    )


def walk_chains(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per page reachable from ``requests``, with its ``outcome``.

    Rate-limited pages are retried, and the first response that is not rate-limited is final. A
    failure ends only its own chain, so only the last row of a chain can be a failure.
    """
    is_throttled = F.col("http_status").eqNullSafe(HTTP_RATE_LIMITED)
    unthrottled_id = F.when(~is_throttled, F.col("response_id"))
    response_fields = [
        "response_id",
        "http_status",
        "readable",
        "n_results",
        "leads_on",
    ]
    aggs = [F.min_by(name, unthrottled_id).alias(name) for name in response_fields]
    pages = materialize(
        _summarize_pages(
            requests, responses, F.count_if(is_throttled).alias("refusals"), *aggs
        )
    )
    ends = (
        pages.where(_has_no_next_page())
        .groupBy(CHAIN_KEY)
        .agg(F.min("page_no").alias("last_page"))
    )
    # Rate-limited responses after a page's final response come from a later crawl, not retries.
    throttled = responses.where(is_throttled).select(
        *PAGE_KEY, F.col("response_id").alias("refusal_id")
    )
    later_throttle_counts = (
        skew_join(throttled, pages.where(F.col("refusals") > 0), PAGE_KEY)
        .where(F.col("refusal_id") > F.col("response_id"))
        .groupBy(PAGE_KEY)
        .agg(F.count("*").alias("later"))
    )
    reachable = skew_join(pages, ends, CHAIN_KEY).where(
        F.col("page_no") <= F.col("last_page")
    )
    return reachable.join(later_throttle_counts, PAGE_KEY, "left").select(
        *PAGE_KEY,
        "response_id",
        (F.col("refusals") - or_zero("later")).alias("retries"),
        _page_outcome().alias("outcome"),
        "n_results",
    )


def build_resume_plan(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the first unfetched page of each incomplete chain, with its latest attempt.

    A page counts as fetched once any attempt was readable, even one made after a failure.
    """
    readable_id = F.when(F.col("readable"), F.col("response_id"))
    pages = _summarize_pages(
        requests,
        responses,
        F.min(readable_id).alias("landed_by"),
        F.min_by("leads_on", readable_id).alias("leads_on"),
        F.max_by("http_status", "response_id").alias("last_status"),
        F.max_by("fetched_at", "response_id").alias("last_attempt_at"),
    )
    last_pages = first_per_key(pages.where(_has_no_next_page()), CHAIN_KEY, "page_no")
    return last_pages.where(F.col("landed_by").isNull()).drop("landed_by", "leads_on")


def crawl_coverage(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile each chain's fetched filings against the count reported by the API.

    A chain can end normally and still be incomplete if the result set changed during pagination.
    One filing is then often returned twice in place of another, so ``n_landed`` counts distinct
    UUIDs and ``n_repeats`` counts duplicates. Each result without a UUID counts as one filing. The
    ``status`` is ``unknown`` until a fetched page reports a count.
    """
    readable_id = F.when(F.col("readable"), F.col("response_id"))
    aggs = [
        F.min_by(name, readable_id).alias(name)
        for name in ("announced", "n_results", "uuids")
    ]
    pages = _summarize_pages(
        requests, annotate_responses(responses, with_uuids=True), *aggs
    )
    exploded = pages.select("*", F.posexplode_outer("uuids").alias("place", "uuid"))
    n_duplicates = F.count("uuid") - F.count_distinct("uuid")
    chains = exploded.groupBy(CHAIN_KEY).agg(
        F.count_if(F.col("n_results").isNotNull() & (or_zero("place") == 0)).alias(
            "n_pages"
        ),
        (F.count("place") - n_duplicates).alias("n_landed"),
        n_duplicates.alias("n_repeats"),
        F.max("announced").alias("n_announced"),
    )
    status = (
        F.when(F.col("n_landed") < F.col("n_announced"), "short")
        .when(F.col("n_landed") > F.col("n_announced"), "surplus")
        .when(F.col("n_landed") == F.col("n_announced"), "complete")
        .otherwise("unknown")
    )
    return chains.withColumn("status", status)


def extract_paid_filings(
    accepted: DataFrame,
    pages: DataFrame,
    aliases: DataFrame,
    text_field: str = ISSUE_TEXT_MEMBER,
) -> DataFrame:
    """Flatten and label the paid filings on the ``accepted`` pages, keeping duplicates.

    ``accepted`` holds each page's request, ``response_id``, ``n_results`` and any passthrough
    columns. ``pages`` holds their parsed results or raw bodies, which are flattened before the join.

    A filing is assigned the company of the request that returned it, regardless of its client name.
    ``ingest_seq`` numbers the results by alias rank, requested year, page and position on the page.
    """
    alias_lookup = deduplicate_aliases(aliases).withColumnRenamed(
        "alias", "client_name"
    )
    order_by = ["alias_rank", "filing_year", "page_no"]
    labelled = skew_join(accepted, alias_lookup, "client_name")
    page_offsets = running_sums(labelled, [], order_by, {"reached": F.col("n_results")})
    payload_col = "results" if "results" in pages.columns else "body"
    raw = explode_page_results(
        pages.select("response_id", "http_status", payload_col), text_field
    )
    paid = flatten_filings(drop_zero_spend(parse_filings(raw)))
    ingest_seq = F.col("reached") - F.col("n_results") + F.col("position")
    return paid.join(page_offsets.drop(*PAGE_KEY), "response_id").withColumns(
        {"ingest_seq": ingest_seq, "posted_at": F.lit(None).cast("timestamp_ntz")}
    )


def filings_from_pages(
    outcomes: DataFrame,
    pages: DataFrame,
    aliases: DataFrame,
    text_field: str = ISSUE_TEXT_MEMBER,
) -> DataFrame:
    """Build the filing table from accepted pages, keeping the first occurrence of each filing."""
    accepted = outcomes.where(F.col("outcome") == OK).select(
        *PAGE_KEY, "response_id", "n_results"
    )
    filings = as_filing_table(
        extract_paid_filings(accepted, pages, aliases, text_field)
    )
    return dedup_filings(filings, source=explode_page_results(pages, text_field))
