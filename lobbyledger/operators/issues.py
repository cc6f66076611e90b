"""Lobbying issue analysis: policy areas, bill citations and frequent itemsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions.lists import distinct_agencies, distinct_values, join_list
from lobbyledger.functions.numbers import or_zero, portion, ratio, total
from lobbyledger.operators.entities import require_sector
from lobbyledger.operators.filters import filter_dated
from lobbyledger.operators.ingest import union_batches
from lobbyledger.staging import materialize, materialize_table, release

NO_CODE = "(none)"

# Matches a House or Senate bill number that is not part of a word or an abbreviation like "U.S.".
# Avoids a lookbehind, which would see only half of a surrogate pair for non-BMP letters.
_BILL_CITATION_PATTERN = (
    r"(?:\A|[^\p{L}0-9.'])((?i:H\.R\.|HR|S\.|S) ?[0-9]{1,5})(?![0-9])"
)


def _spend_by_code(filings: DataFrame) -> DataFrame:
    """Aggregate filings and spend (full and ``split`` evenly) by company, year and issue code."""
    usd = or_zero("lobbying_spend")
    return (
        filter_dated(filings)
        .withColumn("codes", distinct_values("issue_codes"))
        .withColumn("portion", portion(usd, F.greatest(F.size("codes"), F.lit(1))))
        .withColumn("issue_code", F.explode_outer("codes"))
        .fillna({"issue_code": NO_CODE})
        .groupBy("company", "year", "issue_code")
        .agg(
            F.count("*").alias("n_filings"),
            F.sum(usd).alias("full_usd"),
            F.sum("portion").alias("split"),
        )
    )


def issue_code_trend(filings: DataFrame, sectors: DataFrame) -> DataFrame:
    """Aggregate filings and spend by sector, year and code. ``split_usd`` sums across codes."""
    per_company = _spend_by_code(filings.where(F.col("lobbying_spend") > 0))
    return (
        require_sector(per_company, sectors)
        .groupBy("sector", "year", "issue_code")
        .agg(
            F.sum("n_filings").alias("n_filings"),
            F.count("*").alias("n_companies"),
            F.sum("full_usd").alias("full_usd"),
            F.sum("split").alias("split_usd"),
        )
    )


def growth_by_issue(filings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Decompose each company's growth in mean annual spend by issue code.

    ``contribution_pct`` is in percentage points and sums to the company's growth. Only companies
    that filed in both periods are included.
    """
    is_pre = F.col("year") < study.split_year
    by_code = (
        _spend_by_code(filings)
        .groupBy("company", "issue_code")
        .agg(
            total("split", is_pre).alias("pre_usd"),
            total("split", ~is_pre).alias("post_usd"),
        )
    )
    baselines = (
        filter_dated(filings)
        .groupBy("company", "year")
        .agg(total("lobbying_spend").alias("usd"))
        .groupBy("company")
        .agg(
            F.count_if(is_pre).alias("pre_years"),
            F.count_if(~is_pre).alias("post_years"),
            ratio(total("usd", is_pre), F.count_if(is_pre)).alias("baseline"),
        )
        .where((F.col("pre_years") > 0) & (F.col("post_years") > 0))
    )
    pre_avg = ratio("pre_usd", "pre_years")
    post_avg = ratio("post_usd", "post_years")
    return by_code.join(baselines, "company").select(
        "company",
        "issue_code",
        pre_avg.alias("pre_avg_usd"),
        post_avg.alias("post_avg_usd"),
        (ratio(post_avg - pre_avg, "baseline") * 100).alias("contribution_pct"),
    )


def extract_cited_bills(text_col: str) -> Column:
    """Extract distinct bill citations, normalized to the form ``HR 12`` or ``S 7``."""

    def normalize_citation(citation: Column) -> Column:
        chamber = F.when(citation.rlike("^[Hh]"), "HR").otherwise("S")
        return F.concat_ws(
            " ", chamber, F.regexp_extract(citation, "[0-9]+", 0).cast("int")
        )

    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(text_col, F.lit(_BILL_CITATION_PATTERN), 1),
            normalize_citation,
        )
    )


def bill_mentions(filings: DataFrame) -> DataFrame:
    """Aggregate filings, companies and spend per cited bill and year, with the top spender."""
    per_company = (
        filter_dated(filings)
        .withColumn("bill", F.explode(extract_cited_bills("specific_issues")))
        .groupBy("year", "bill", "company")
        .agg(F.count("*").alias("n_filings"), total("lobbying_spend").alias("usd"))
    )
    return per_company.groupBy("year", "bill").agg(
        F.sum("n_filings").alias("n_filings"),
        F.count("*").alias("n_companies"),
        F.sum("usd").alias("spend_usd"),
        F.min(F.struct(-F.col("usd"), "company"))["company"].alias("top_company"),
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each remaining basket item, leaving the later items in ``rest``."""
    exploded = itemsets.select("*", F.posexplode("rest").alias("place", "item"))
    return exploded.select(
        F.array_prepend("items", F.col("item")).alias("items"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "n_filings",
    )


def issue_agency_bundles(
    filings: DataFrame,
    max_items: int = 4,
    min_filings: int = 5,
    min_support: float = 0.005,
) -> DataFrame:
    """Mine frequent itemsets of issue codes and agencies that contain at least one code.

    Uses Apriori (Agrawal and Srikant, 1994): each pass extends only frequent itemsets by one item.
    Items are sorted descending, which puts codes first, so itemsets without one are pruned early.
    Each pass starts from the itemsets materialized by the previous pass.
    """

    def add_prefix(prefix: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat(F.lit(prefix), value))

    items = F.concat(
        add_prefix("code:", distinct_values("issue_codes")),
        add_prefix("agency:", distinct_agencies("agencies")),
    )
    baskets = materialize(
        filings.groupBy(F.sort_array(items, asc=False).alias("rest")).agg(
            F.count("*").alias("n_filings")
        )
    )
    n_baskets = baskets.agg(total("n_filings")).first()[0]
    support = ratio("n_filings", F.lit(n_baskets))

    frontier = baskets.withColumn("items", F.array().cast("array<string>"))
    levels = []
    for n_items in range(1, max_items + 1):
        candidates = _extend_itemsets(frontier).where(
            F.element_at("items", -1).startswith("code:")
        )
        counts = candidates.groupBy("items").agg(F.sum("n_filings").alias("n_filings"))
        frequent = counts.where(
            (F.col("n_filings") >= min_filings) & (support >= min_support)
        )
        levels.append(materialize_table(frequent))
        previous_frontier = frontier
        if n_items < max_items:
            extendable = candidates.where(F.size("rest") > 0)
            frontier = materialize_table(
                extendable.join(levels[-1], "items", "left_semi")
            )
        release(previous_frontier)
    return (
        union_batches(*levels)
        .where(F.size("items") > 1)
        .select(
            join_list("items").alias("bundle"),
            F.size("items").alias("n_items"),
            "n_filings",
            support.alias("support"),
        )
    )
