"""Approximate aggregations using fixed-size sketches to avoid shuffling every distinct value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.functions.lists import distinct_values
from lobbyledger.functions.numbers import as_double
from lobbyledger.functions.text import non_empty
from lobbyledger.operators.agencies import agency_contacts
from lobbyledger.operators.entities import require_sector
from lobbyledger.operators.filters import filter_dated
from lobbyledger.operators.joins import skew_join
from lobbyledger.operators.ranking import top_per_key
from lobbyledger.staging import materialize

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def agency_reach_sketches(filings: DataFrame) -> DataFrame:
    """Count filings and build mergeable HLL sketches of companies and firms per agency and year."""

    def build_sketch(col_name: str, condition: Column) -> Column:
        # Hash the names because HLL sketches ignore empty strings.
        return F.hll_sketch_agg(F.when(condition, F.xxhash64(col_name)), _SKETCH_BITS)

    return (
        agency_contacts(filings.where(F.col("filing_year").isNotNull()))
        .groupBy("agency", F.col("filing_year").alias("year"))
        .agg(
            F.count("*").alias("n_filings"),
            build_sketch("company", F.col("company").isNotNull()).alias("companies"),
            build_sketch("registrant_name", non_empty("registrant_name")).alias(
                "registrants"
            ),
        )
    )


def estimate_agency_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies and firms per agency, by year and overall (``all``).

    Filter ``sketches`` first to estimate any range of years without rescanning the filings.
    """
    span = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("span", span)
        .groupBy("agency", "span")
        .agg(
            F.sum("n_filings").alias("n_filings"),
            F.hll_sketch_estimate(F.hll_union_agg("companies")).alias(
                "approx_companies"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("registrants")).alias(
                "approx_registrants"
            ),
        )
    )


def spend_quantiles(
    filings: DataFrame,
    sectors: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate filing spend percentiles by sector and year, with rank error ``1 / accuracy``."""
    with_spend = filter_dated(filings).where(F.col("lobbying_spend").isNotNull())
    amounts = with_spend.select(
        "company", "year", as_double("lobbying_spend").alias("usd")
    )
    quantiles = F.percentile_approx("usd", [pct / 100 for pct in percentiles], accuracy)
    return (
        require_sector(amounts, sectors)
        .groupBy("sector", "year")
        .agg(
            F.count("*").alias("n_filings"),
            F.min("usd").alias("min_usd"),
            *[quantiles[i].alias(f"p{pct}_usd") for i, pct in enumerate(percentiles)],
            F.max("usd").alias("max_usd"),
        )
    )


def top_registrants(
    filings: DataFrame, k: int = 10, sketch_size: int = 6000
) -> DataFrame:
    """Estimate the top ``k`` firms by filing count per issue code, tracking ``sketch_size`` firms.

    The count error is at most ``2.7 / sketch_size`` of the code's filings. Falls back to exact
    counts for codes whose distribution is so uniform that the sketch returns under ``k`` firms.
    """
    exploded = filings.where(non_empty("registrant_name")).select(
        F.explode(distinct_values("issue_codes")).alias("issue_code"), "registrant_name"
    )
    top_firms = F.call_function(
        "approx_top_k", "registrant_name", F.lit(sketch_size), F.lit(sketch_size)
    )
    by_code = materialize(
        exploded.groupBy("issue_code").agg(
            F.count("*").alias("code_filings"), top_firms.alias("firms")
        )
    )
    is_complete = (F.size("firms") >= k) | (F.col("code_filings") <= sketch_size)
    counts = by_code.where(is_complete).select(
        "issue_code",
        "code_filings",
        F.inline("firms").alias("registrant_name", "approx_filings"),
    )
    fallback_codes = by_code.where(~is_complete).drop("firms")
    if not fallback_codes.isEmpty():
        fallback_rows = skew_join(exploded, fallback_codes, "issue_code")
        grouped = fallback_rows.groupBy(*fallback_codes.columns, "registrant_name")
        counts = counts.unionByName(grouped.agg(F.count("*").alias("approx_filings")))
    order = [F.desc("approx_filings"), "registrant_name"]
    return top_per_key(counts, ["issue_code"], order, k, "firm_rank").select(
        "issue_code", "firm_rank", "registrant_name", "approx_filings", "code_filings"
    )
