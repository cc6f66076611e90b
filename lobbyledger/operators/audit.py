"""Data quality checks: totals, duplicates, alias coverage, validation errors and data loss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study, Topic
from lobbyledger.functions.keywords import contains_any_keyword
from lobbyledger.functions.numbers import (
    is_bad_amount,
    millions,
    or_zero,
    parse_year,
    total,
)
from lobbyledger.functions.quarters import is_quarter
from lobbyledger.functions.text import non_empty, null_to_empty
from lobbyledger.operators import ingest
from lobbyledger.operators.entities import (
    deduplicate_aliases,
    attach_sector,
    resolve_entities,
)
from lobbyledger.operators.filters import filter_years
from lobbyledger.operators.joins import skew_join

FUNNEL_STAGES = [
    "landed",
    "delivered_once",
    "matched",
    "in_years",
    "paid",
    "deduplicated",
    "with_sector",
]


def dataset_summary(filings: DataFrame) -> DataFrame:
    """Return one row of summary statistics for a filing table."""
    return filings.agg(
        F.count("*").alias("n_filings"),
        F.count_distinct("company").alias("n_companies"),
        F.min("filing_year").alias("first_year"),
        F.max("filing_year").alias("last_year"),
        total("lobbying_spend").alias("total_spend_usd"),
    ).withColumn("total_spend_m", millions("total_spend_usd", 1))


def stored_totals(filings: DataFrame) -> DataFrame:
    """Total the rows and spend per company and year, including null keys, to reconcile a load."""
    return filings.groupBy("company", "filing_year").agg(
        F.count("*").alias("n_filings"), total("lobbying_spend").alias("spend_usd")
    )


def duplicate_audit(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate UUIDs per source and across all sources (``combined``) in one shuffle."""
    tagged = [
        df.select("filing_uuid", F.lit(tag).alias("tag")) for tag, df in sources.items()
    ]
    counts = F.array(
        *[F.count_if(F.col("tag") == tag) for tag in sources], F.count("*")
    )
    per_uuid = (
        ingest.union_batches(*tagged).groupBy("filing_uuid").agg(counts.alias("copies"))
    )
    has_uuid = F.col("filing_uuid").isNotNull()

    def build_stats(source: str, copies: Column) -> Column:
        return F.struct(
            F.lit(source).alias("source"),
            total(copies).alias("n_rows"),
            total(copies, ~has_uuid).alias("null_uuids"),
            F.count_if(has_uuid & (copies > 0)).alias("distinct_uuids"),
            total(copies - 1, has_uuid & (copies > 1)).alias("duplicate_rows"),
            F.count_if(has_uuid & (copies > 1)).alias("repeated_uuids"),
            or_zero(F.max(F.when(has_uuid, copies))).alias("max_copies"),
        )

    stats = [
        build_stats(name, F.get("copies", i))
        for i, name in enumerate([*sources, "combined"])
    ]
    return per_uuid.agg(F.array(*stats).alias("rows")).select(F.inline("rows"))


def _deduplicate_raw_filings(raw: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate deliveries, returning each filing's client name, spend and ``columns``."""
    name = F.col("client.name").alias("client_name")
    parsed = ingest.parse_filings(raw).select(
        "ingest_seq", name, "lobbying_spend", *columns
    )
    return ingest.delivered_once(parsed)


def alias_coverage(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the filing count, spend and alias resolution status of each client name."""
    client_totals = (
        _deduplicate_raw_filings(raw)
        .where(non_empty("client_name"))
        .groupBy("client_name")
        .agg(
            F.count("*").alias("n_filings"), F.sum("lobbying_spend").alias("spend_usd")
        )
    )
    alias_lookup = deduplicate_aliases(aliases).withColumnRenamed(
        "alias", "client_name"
    )
    status = F.when(F.col("company").isNull(), "unlisted").when(
        F.col("ambiguous"), "ambiguous"
    )
    return client_totals.join(alias_lookup, "client_name", "left").select(
        "client_name",
        "company",
        status.otherwise("resolved").alias("status"),
        "n_filings",
        "spend_usd",
    )


def ingest_audit(
    raw: DataFrame, aliases: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Total filings and spend per alias and year before UUID deduplication, with company subtotals.

    Each alias entry is a separate request, so a name listed twice is counted twice.
    """
    paid = ingest.drop_zero_spend(
        filter_years(_deduplicate_raw_filings(raw, "filing_year"), study.years)
    )
    alias_totals = paid.groupBy(F.col("client_name").alias("alias"), "filing_year").agg(
        F.count("*").alias("n_found"), F.sum("lobbying_spend").alias("usd")
    )
    request_keys = ["company", "alias", "filing_year"]
    totals = (
        aliases.join(alias_totals, "alias", "left")
        .groupingSets([request_keys, ["company"]], *request_keys)
        .agg(
            F.when(F.grouping("alias") == 1, "company")
            .otherwise("request")
            .alias("level"),
            total("n_found").alias("n_filings"),
            total("usd").alias("spend_usd"),
        )
        .where((F.col("level") == "company") | (F.col("n_filings") > 0))
    )
    spend_m = millions("spend_usd", 1).alias("spend_m")
    return totals.select("level", *request_keys, "n_filings", "spend_usd", spend_m)


def count_ingest_errors(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row counting filings with an invalid year, invalid amount or unmatched client."""
    flagged = raw.select(
        "ingest_seq",
        F.col("client.name").alias("client_name"),
        parse_year("filing_year").isNull().alias("bad_years"),
        (is_bad_amount("income") | is_bad_amount("expenses")).alias("bad_amounts"),
    )
    client_counts = (
        ingest.delivered_once(flagged)
        .groupBy("client_name")
        .agg(
            F.count("*").alias("delivered"),
            *[F.count_if(flag).alias(flag) for flag in ("bad_years", "bad_amounts")],
        )
    )
    return resolve_entities(
        client_counts, aliases, "client_name", keep_unlisted=True
    ).agg(
        *[
            total(metric).alias(metric)
            for metric in ("delivered", "bad_years", "bad_amounts")
        ],
        total("delivered", F.col("company").isNull()).alias("unmatched_clients"),
    )


def with_validation_errors(raw: DataFrame) -> DataFrame:
    """Add a ``faults`` array with the ``reason`` and ``bad_value`` of each failed rule."""

    def is_null_or_empty(text: Column) -> Column:
        return null_to_empty(text) == ""

    rules = [
        ("missing_uuid", "filing_uuid", is_null_or_empty),
        ("bad_year", "filing_year", lambda year: parse_year(year).isNull()),
        (
            "bad_period",
            "filing_period",
            lambda period: ~is_quarter(null_to_empty(period)),
        ),
        ("bad_income", "income", is_bad_amount),
        ("bad_expenses", "expenses", is_bad_amount),
        ("missing_client", "client.name", is_null_or_empty),
        ("missing_registrant", "registrant.name", is_null_or_empty),
    ]
    errors = [
        F.when(
            is_invalid(F.col(field)),
            F.struct(F.lit(reason).alias("reason"), F.col(field).alias("bad_value")),
        )
        for reason, field, is_invalid in rules
    ]
    return raw.withColumn("faults", F.array_compact(F.array(*errors)))


def truncation_loss(
    raw: DataFrame,
    topic: Topic,
    max_issue_chars: int = ingest.MAX_ISSUE_CHARS,
    max_agencies: int = ingest.MAX_AGENCIES,
) -> DataFrame:
    """Measure the text, agencies and keyword matches lost per year to filing table truncation."""
    full = ingest.flatten_filings(
        ingest.coerce_year(raw), max_issue_chars=None, max_agencies=None
    )
    text = F.col("specific_issues")
    losses = full.where(F.col("filing_year").isNotNull()).select(
        "ingest_seq",
        F.col("filing_year").alias("year"),
        F.greatest(F.length(text) - max_issue_chars, F.lit(0)).alias("chars"),
        F.greatest(F.size("agencies") - max_agencies, F.lit(0)).alias("agencies"),
        contains_any_keyword(text, topic.keywords).alias("on_topic"),
        (
            (F.length(text) > max_issue_chars)
            & ~contains_any_keyword(
                F.substring(text, 1, max_issue_chars), topic.keywords
            )
        ).alias("cut_off_topic"),
    )
    return (
        ingest.delivered_once(losses)
        .groupBy("year")
        .agg(
            F.count("*").alias("n_filings"),
            F.count_if(F.col("chars") > 0).alias("texts_cut"),
            F.sum("chars").alias("chars_lost"),
            F.count_if(F.col("agencies") > 0).alias("lists_cut"),
            F.sum("agencies").alias("agencies_lost"),
            F.count_if("on_topic").alias("topic_filings"),
            F.count_if(F.col("on_topic") & F.col("cut_off_topic")).alias(
                "topic_filings_lost"
            ),
        )
    )


def ingest_funnel(
    raw: DataFrame, aliases: DataFrame, sectors: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the rows and spend remaining after each of the `FUNNEL_STAGES` in a single pass."""
    spend = F.col("lobbying_spend")
    delivery_counts = (
        ingest.parse_filings(raw)
        .groupBy("ingest_seq", "filing_uuid", "client.name", "filing_year", spend)
        .agg(F.count("*").alias("copies"))
    )
    lookup = attach_sector(deduplicate_aliases(aliases), sectors).withColumnRenamed(
        "alias", "name"
    )
    is_matched = F.col("company").isNotNull()
    in_study_years = is_matched & F.col("filing_year").isin(study.years)
    is_paid = in_study_years & (spend != 0)

    def get_first_paid(value: Column) -> Column:
        return F.min_by(value, F.when(is_paid, F.col("ingest_seq")))

    # Compute one UUID's contribution to each stage, weighting each of its rows by ``value``.
    def agg_by_stage(value: Column) -> Column:
        return F.array(
            F.sum(value * F.col("copies")),
            F.sum(value),
            total(value, is_matched),
            total(value, in_study_years),
            total(value, is_paid),
            get_first_paid(value),
            get_first_paid(F.when(F.col("sector").isNotNull(), value)),
        )

    def sum_elementwise(name: str) -> Column:
        return F.array(
            *[total(F.get(name, i)) for i in range(len(FUNNEL_STAGES))]
        ).alias(name)

    stage_index = F.col("place")
    n_rows = F.get("rows", stage_index)
    n_prev_rows = F.get("rows", stage_index - 1)
    return (
        skew_join(delivery_counts, lookup, "name", "left")
        .groupBy("filing_uuid")
        .agg(agg_by_stage(F.lit(1)).alias("rows"), agg_by_stage(spend).alias("dollars"))
        .agg(sum_elementwise("rows"), sum_elementwise("dollars"))
        .select("*", F.posexplode(F.lit(FUNNEL_STAGES)).alias("place", "stage"))
        .select(
            (stage_index + 1).alias("stage_no"),
            "stage",
            n_rows.alias("n_rows"),
            F.get("dollars", stage_index).alias("spend_usd"),
            or_zero(n_prev_rows - n_rows).alias("rows_dropped"),
        )
    )
