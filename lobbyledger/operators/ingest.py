"""Parse, flatten and deduplicate nested source filings into the filing table."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger import schemas
from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions import ColumnOrName
from lobbyledger.functions.lists import agency_set, issue_code_set, issue_text
from lobbyledger.functions.numbers import or_zero, parse_amount, parse_year
from lobbyledger.functions.text import null_to_empty
from lobbyledger.operators.bloom import BloomFilter, split_by_bloom_filter
from lobbyledger.operators.entities import resolve_entities
from lobbyledger.operators.filters import filter_years
from lobbyledger.operators.joins import is_broadcastable
from lobbyledger.operators.ranking import first_per_key
from lobbyledger.staging import materialize_table

# Limits on the issue text length and number of agencies stored per filing.
MAX_ISSUE_CHARS = 600
MAX_AGENCIES = 6


def coerce_year(raw: DataFrame) -> DataFrame:
    """Parse ``filing_year`` as an integer; values that are not whole numbers become null."""
    return raw.withColumn("filing_year", parse_year("filing_year"))


def resolve_spend(raw: DataFrame) -> DataFrame:
    """Add ``lobbying_spend`` and record its source field in ``spend_source``.

    Outside firms report income, while clients that lobby in-house report expenses. Spend is the
    income if positive and the expenses otherwise, never their sum.
    """
    income = parse_amount("income")
    return raw.withColumns(
        {
            "lobbying_spend": F.when(income > 0, income).otherwise(
                or_zero(parse_amount("expenses"))
            ),
            "spend_source": F.when(income > 0, "income").otherwise("expenses"),
        }
    )


def parse_filings(raw: DataFrame) -> DataFrame:
    """Parse the year and spend of nested filings. A malformed value affects only its own row."""
    return resolve_spend(coerce_year(raw))


def drop_zero_spend(filings: DataFrame) -> DataFrame:
    """Drop filings with zero or null spend. Negative amounts are corrections and are kept."""
    return filings.where(F.col("lobbying_spend") != 0)


def flatten_filings(
    raw: DataFrame,
    max_issue_chars: int | None = MAX_ISSUE_CHARS,
    max_agencies: int | None = MAX_AGENCIES,
) -> DataFrame:
    """Flatten the activities into top-level columns and add the client and registrant names.

    The agency limit keeps the names that sort first, so disable it (``None``) to analyze agencies.
    """
    flat_cols = {
        "client_name_raw": null_to_empty("client.name"),
        "registrant_name": null_to_empty("registrant.name"),
        "issue_codes": issue_code_set("lobbying_activities"),
        "specific_issues": issue_text("lobbying_activities", max_issue_chars),
        "agencies": agency_set("lobbying_activities", max_agencies),
    }
    return raw.withColumns(flat_cols).drop("lobbying_activities")


def delivered_once(raw: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows. Rows with the same ``ingest_seq`` are exact duplicates.

    This shuffles every input column, so select the required columns first.
    """
    return raw.distinct()


def _deduplicate_by_uuid(
    filings: DataFrame,
    order_by: ColumnOrName,
    set_aside: Callable[[DataFrame], None] | None,
) -> DataFrame:
    if set_aside is None:
        return first_per_key(filings, ["filing_uuid"], order_by)
    # Use the whole row as the key when the UUID is null, so only exact duplicates are dropped.
    is_null_uuid = F.isnull("filing_uuid")
    keyed = filings.withColumn("_row", F.when(is_null_uuid, F.struct(*filings.columns)))
    deduped = materialize_table(
        first_per_key(keyed, ["filing_uuid", "_row"], order_by), "zstd"
    )
    set_aside(deduped.where(is_null_uuid).select("_row.*"))
    return identified(deduped).drop("_row")


def dedup_filings(
    filings: DataFrame,
    order_by: ColumnOrName = "ingest_seq",
    source: DataFrame | None = None,
    set_aside: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Keep the first row per UUID across all companies, treating null UUIDs as a single key.

    A UUID-only scan builds a Bloom filter of duplicate UUIDs, and only matching rows are shuffled.
    ``source`` may be an upstream table of ``filings`` that is cheaper to scan. If it is small
    enough to broadcast, the filter is skipped: a full shuffle costs less than planning twice.
    ``filings`` must be deterministic across reads.

    If ``set_aside`` is given, it is called with the distinct null-UUID rows, which are excluded
    from the result. They are detected in the same pass as the duplicate UUIDs.
    """
    if source is not None and is_broadcastable(source):
        return _deduplicate_by_uuid(filings, order_by, set_aside)
    bloom_filter = BloomFilter.of_repeated(
        filings if source is None else source, "filing_uuid"
    )
    candidates, unique = split_by_bloom_filter(filings, "filing_uuid", bloom_filter)
    return _deduplicate_by_uuid(candidates, order_by, set_aside).union(unique)


def identified(filings: DataFrame) -> DataFrame:
    return filings.where(F.col("filing_uuid").isNotNull())


def dedup_non_null_uuids(filings: DataFrame) -> DataFrame:
    """Keep the first row per non-null UUID. Intended for narrow rows without text columns."""
    return first_per_key(identified(filings), ["filing_uuid"], "ingest_seq")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def _has_multiple_values(col_name: str) -> Column:
    """Check whether a column has multiple distinct values in a group, counting null as a value."""
    is_partly_null = F.count(col_name).between(1, F.count("*") - 1)
    return is_partly_null | ~F.min(col_name).eqNullSafe(F.max(col_name))


def compact_pulls(*batches: DataFrame) -> DataFrame:
    """Union the batches and keep the first row per UUID, adding duplicate statistics.

    ``n_copies`` is the UUID's row count, and ``conflicting`` flags duplicates that differ in
    company or amount. Ties on ``ingest_seq`` go to the earlier batch. As in `dedup_filings`,
    nearly all rows with a unique UUID bypass the shuffle.
    """
    df = union_batches(
        *[batch.withColumn("pull_no", F.lit(i)) for i, batch in enumerate(batches)]
    )
    columns = df.drop("pull_no").columns
    values = F.struct(*[name for name in columns if name != "filing_uuid"])
    candidates, unique = split_by_bloom_filter(
        df, "filing_uuid", BloomFilter.of_repeated(df, "filing_uuid")
    )
    by_uuid = candidates.groupBy("filing_uuid").agg(
        F.min_by(values, F.struct("ingest_seq", "pull_no")).alias("first"),
        F.count("*").alias("n_copies"),
        (
            _has_multiple_values("company") | _has_multiple_values("lobbying_spend")
        ).alias("conflicting"),
    )
    compacted = by_uuid.select("*", "first.*").select(
        *columns, "n_copies", "conflicting"
    )
    return compacted.union(unique.select(*columns, F.lit(1), F.lit(False)))


def get_paid_filings(raw: DataFrame, aliases: DataFrame, years: list[int]) -> DataFrame:
    """Return matched clients' flattened filings with spend in ``years``, including duplicates."""
    paid = drop_zero_spend(filter_years(parse_filings(raw), years))
    # Flatten first to keep the untruncated activities out of the join.
    return resolve_entities(flatten_filings(paid), aliases)


def as_filing_table(filings: DataFrame) -> DataFrame:
    return filings.select("ingest_seq", *schemas.FILING_COLUMNS, "posted_at")


def build_filing_table(
    raw: DataFrame, aliases: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the table of labelled, paid filings in the study years, deduplicated by UUID."""
    return dedup_filings(
        as_filing_table(get_paid_filings(raw, aliases, study.years)), source=raw
    )
