"""Metrics on each company's registrants (lobbying firms). A self-filer counts as a registrant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions.numbers import as_double, ratio, total
from lobbyledger.functions.quarters import to_quarter_index, quarter_label
from lobbyledger.functions.text import empty_to_null
from lobbyledger.operators.entities import require_sector
from lobbyledger.operators.filters import (
    filter_with_company_and_firm,
    filter_years,
    filter_labelled,
    filter_quarterly,
)
from lobbyledger.operators.ingest import dedup_non_null_uuids, get_paid_filings
from lobbyledger.operators.joins import pair_join, skew_join
from lobbyledger.operators.ranking import top_per_key
from lobbyledger.staging import materialize

ENGAGEMENT_KEY = ["company", "registrant_name"]


def get_engagements(filings: DataFrame) -> DataFrame:
    """Return the distinct (company, firm) pairs."""
    return filter_with_company_and_firm(filings).select(ENGAGEMENT_KEY).distinct()


def registrant_breadth(filings: DataFrame) -> DataFrame:
    """Compute each company's firm count and its spend concentration across the firms it paid.

    ``concentration`` is the Herfindahl index: the sum of the firms' squared shares.
    """
    fees = (
        filter_labelled(filings)
        .groupBy("company", empty_to_null("registrant_name").alias("firm"))
        .agg(F.sum("lobbying_spend").alias("usd"))
    )
    is_paid = F.col("firm").isNotNull() & (F.col("usd") > 0)
    fee = F.when(is_paid, F.col("usd"))
    return fees.groupBy("company").agg(
        F.count("firm").alias("n_registrants"),
        F.min(F.when(is_paid, F.struct(-F.col("usd"), "firm")))["firm"].alias(
            "top_registrant"
        ),
        ratio(F.max(fee), F.sum(fee)).alias("top_share"),
        ratio(F.sum(as_double(fee) ** 2), as_double(F.sum(fee)) ** 2).alias(
            "concentration"
        ),
    )


def inhouse_outside_spend(
    raw: DataFrame, aliases: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Split each company's annual spend into outside firm fees and in-house expenses."""
    filings = get_paid_filings(raw, aliases, study.years).select(
        "ingest_seq",
        "filing_uuid",
        "company",
        F.col("filing_year").alias("year"),
        "lobbying_spend",
        (F.col("spend_source") == "income").alias("outside"),
        empty_to_null("registrant_name").alias("firm"),
    )
    is_outside = F.col("outside")
    model = F.when(F.bool_and(is_outside), "outside").when(
        F.bool_or(is_outside), "mixed"
    )
    return (
        dedup_non_null_uuids(filings)
        .groupBy("company", "year")
        .agg(
            total("lobbying_spend", is_outside).alias("outside_usd"),
            total("lobbying_spend", ~is_outside).alias("inhouse_usd"),
            F.count_distinct(F.when(is_outside, F.col("firm"))).alias("outside_firms"),
            model.otherwise("in_house").alias("lobbying_model"),
        )
    )


def registrant_turnover(filings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count each company's retained, new, rehired and dropped firms year over year."""
    years_filed = [
        F.max(F.when(F.col("filing_year") == year, year)) for year in study.years
    ]
    engagements = (
        filter_years(filter_with_company_and_firm(filings), study.years)
        .groupBy(ENGAGEMENT_KEY)
        .agg(F.array_compact(F.array(*years_filed)).alias("years"))
    )
    next_years = F.transform("years", lambda year: year + 1)
    engagement_years = engagements.withColumn(
        "year", F.explode(F.array_union("years", next_years))
    )
    year = F.col("year")
    is_active = F.array_contains("years", year)
    was_active = F.array_contains("years", year - 1)
    is_first_year = F.array_min("years") == year
    return (
        engagement_years.where(year.isin(study.years[1:]))
        .groupBy("company", "year")
        .agg(
            F.count_if(is_active).alias("n_firms"),
            F.count_if(is_active & was_active).alias("n_kept"),
            F.count_if(is_first_year).alias("n_new"),
            F.count_if(is_active & ~was_active & ~is_first_year).alias("n_returned"),
            F.count_if(~is_active).alias("n_dropped"),
        )
    )


def engagement_spells(filings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return one row per run of consecutive quarters in which a firm filed for a company."""
    index = F.col("quarter_index")
    quarterly_totals = (
        filter_quarterly(filter_with_company_and_firm(filings), study)
        .groupBy(*ENGAGEMENT_KEY, index)
        .agg(
            F.count("*").alias("n_filings"), total("lobbying_spend").alias("spend_usd")
        )
    )
    # Gaps and islands: quarter index minus row number is constant across consecutive quarters.
    run_id = index - F.row_number().over(
        Window.partitionBy(*ENGAGEMENT_KEY).orderBy(index)
    )
    return (
        quarterly_totals.withColumn("run", run_id)
        .groupBy(*ENGAGEMENT_KEY, "run")
        .agg(
            quarter_label(F.min(index)).alias("first_quarter"),
            quarter_label(F.max(index)).alias("last_quarter"),
            F.count("*").cast("int").alias("n_quarters"),
            F.sum("n_filings").alias("n_filings"),
            F.sum("spend_usd").alias("spend_usd"),
            (
                F.max(index)
                >= to_quarter_index(study.last_year, study.quarters_covered)
            ).alias("ongoing"),
        )
        .drop("run")
    )


def find_competitors_sharing_firms(
    filings: DataFrame, sectors: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Find pairs of companies in the same sector that share at least ``min_shared`` firms.

    A self-join on firm would be quadratic in the largest firm's client count, so this uses an exact
    prefix filter (Chaudhuri, Ganti and Kaushik, 2006). Each company's ``min_shared - 1`` most
    widely used firms form its suffix and the rest its prefix. Any qualifying pair shares a prefix
    firm, so only prefixes generate candidate pairs, and suffix firms are looked up afterwards.
    Pair generation for a large firm that remains in a prefix is spread across many tasks.
    """
    engagements = materialize(require_sector(get_engagements(filings), sectors))
    firm_key = ["sector", "registrant_name"]
    client_counts = engagements.groupBy(firm_key).agg(F.count("*").alias("n_clients"))
    multi_client = skew_join(
        engagements, client_counts.where(F.col("n_clients") > 1), firm_key
    ).withColumn("popularity", F.struct("n_clients", "registrant_name"))
    rank = F.col("place")
    cutoffs = (
        top_per_key(
            multi_client, ["company"], [F.desc("popularity")], min_shared, "place"
        )
        .groupBy("company")
        .agg(
            F.max(F.when(rank == min_shared, F.col("popularity"))).alias("cut"),
            F.collect_list(F.when(rank < min_shared, F.col("registrant_name"))).alias(
                "aside"
            ),
        )
        .withColumn("aside", F.sort_array("aside"))
    )
    prefixes = materialize(
        skew_join(multi_client, cutoffs, "company")
        .where(F.col("popularity") <= F.col("cut"))
        .select(*firm_key, F.struct("cut", "company", "aside").alias("side"))
    )

    # The self-join finds every shared firm up to the lower of the pair's two cutoffs. Above that,
    # the company with the lower cutoff has only its suffix firms (`aside`) left to check.
    candidates = (
        pair_join(prefixes, prefixes.withColumnRenamed("side", "other"), firm_key)
        .where(F.col("side") < F.col("other"))
        .groupBy("sector", "side", F.col("other.company").alias("company"))
        .agg(F.count("*").alias("n_proposing"))
        .withColumn("registrant_name", F.explode_outer("side.aside"))
    )
    pairs = (
        candidates.join(
            engagements.select(*ENGAGEMENT_KEY, F.lit(1).alias("hired")),
            ENGAGEMENT_KEY,
            "left",
        )
        .groupBy(
            F.least("side.company", "company").alias("company_a"),
            F.greatest("side.company", "company").alias("company_b"),
            "sector",
        )
        .agg((F.max("n_proposing") + F.count("hired")).alias("shared_firms"))
        .where(F.col("shared_firms") >= min_shared)
    )
    firm_counts = engagements.groupBy("company").count()
    union_size = F.col("n_a") + F.col("n_b") - F.col("shared_firms")
    with_counts = skew_join(pairs, firm_counts.toDF("company_a", "n_a"), "company_a")
    with_counts = skew_join(
        with_counts, firm_counts.toDF("company_b", "n_b"), "company_b"
    )
    return with_counts.select(
        *pairs.columns, ratio("shared_firms", union_size).alias("overlap")
    )
