"""Exposure metrics for a single topic.

A topic has two definitions. Keywords are narrow but also match inside other words. Issue codes are
broad: one matching code counts the filing's full amount, so those metrics measure filings in
the topic's policy areas rather than money spent on the topic itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.config import Topic
from lobbyledger.functions.keywords import contains_any_keyword
from lobbyledger.functions.numbers import millions, or_zero, ratio, scaled_round, total
from lobbyledger.functions.text import non_empty, null_to_empty
from lobbyledger.operators.entities import require_sector
from lobbyledger.operators.filters import filter_dated, filter_labelled
from lobbyledger.operators.spend import annual_spend

EXPOSURE_SAMPLE_CHARS = 300


def matches_keywords(topic: Topic) -> Column:
    return contains_any_keyword("specific_issues", topic.keywords)


def matches_issue_codes(topic: Topic) -> Column:
    codes = F.lit(list(topic.issue_codes)).cast("array<string>")
    return F.coalesce(F.arrays_overlap("issue_codes", codes), F.lit(False))


def flag_keywords(filings: DataFrame, topic: Topic) -> DataFrame:
    """Add ``<topic>_flag``: whether the issue text contains any of the topic's keywords."""
    return filings.withColumn(f"{topic.name}_flag", matches_keywords(topic))


def flag_issue_codes(filings: DataFrame, topic: Topic) -> DataFrame:
    """Add ``<topic>_flag``: whether the filing has any of the topic's issue codes."""
    return filings.withColumn(f"{topic.name}_flag", matches_issue_codes(topic))


def first_issue_text(max_chars: int) -> Column:
    """Return an aggregate for the first non-empty issue text ingested (truncated), or ``''``."""
    ingest_order = F.when(non_empty("specific_issues"), F.col("ingest_seq"))
    return null_to_empty(
        F.min_by(F.substring("specific_issues", 1, max_chars), ingest_order)
    )


def exposure_aggregates(topic: Topic) -> list[Column]:
    """Return aggregates over flagged filings: count, spend in USD and spend in millions."""
    flag = F.col(f"{topic.name}_flag")
    usd = total("lobbying_spend", flag)
    return [
        F.count_if(flag).alias(f"{topic.name}_filings"),
        usd.alias(f"{topic.name}_spend_usd"),
        millions(usd, 2).alias(f"{topic.name}_spend_m"),
    ]


def topic_exposure(flagged: DataFrame, topic: Topic) -> DataFrame:
    """Compute `exposure_aggregates` and a sample issue text for each company with flagged filings."""
    topic_filings = filter_labelled(flagged).where(F.col(f"{topic.name}_flag"))
    n_filings, spend_usd, spend_m = exposure_aggregates(topic)
    sample = first_issue_text(EXPOSURE_SAMPLE_CHARS).alias("sample_issue")
    return topic_filings.groupBy("company").agg(n_filings, spend_usd, sample, spend_m)


def topic_trend(flagged: DataFrame, sectors: DataFrame, topic: Topic) -> DataFrame:
    """Compute annual spend from flagged filings only, omitting years that have none."""
    annual = annual_spend(flagged.where(F.col(f"{topic.name}_flag")), sectors)
    return annual.withColumnsRenamed(
        {"annual_spend_usd": "spend", "annual_spend_m": "spend_m"}
    )


def topic_share(
    annual: DataFrame, trend: DataFrame, topic: Topic, round_inputs: bool = True
) -> DataFrame:
    """Compute the topic's share of each company's total spend, and the non-topic spend.

    With ``round_inputs``, both are derived from the rounded millions so that each row reconciles.
    Filers below $50,000 then get a null share; disable it to include them.
    """
    amounts = annual.select("company", "annual_spend_usd").unionByName(
        trend.select("company", "spend"), allowMissingColumns=True
    )
    totals = amounts.groupBy("company").agg(
        total("annual_spend_usd").alias("all_usd"), total("spend").alias("topic_usd")
    )
    total_m, topic_m = (
        millions(usd, 1) if round_inputs else ratio(usd, F.lit(1e6))
        for usd in ("all_usd", "topic_usd")
    )
    return totals.select(
        "company",
        millions("all_usd", 1).alias("total_spend_m"),
        millions("topic_usd", 1).alias(f"{topic.name}_spend_m"),
        scaled_round(ratio(topic_m, total_m) * 100, 1).alias(f"{topic.name}_share_pct"),
        scaled_round(total_m - topic_m, 1).alias(f"non_{topic.name}_m"),
    )


def sector_totals(trend: DataFrame) -> DataFrame:
    """Roll up `topic_trend` spend by sector. The grand total row has a null sector."""
    totals = trend.rollup("sector").agg(F.sum("spend").alias("spend_usd"))
    return totals.withColumn("spend_m", millions("spend_usd", 1))


def topic_sector_rollup(
    flagged: DataFrame, sectors: DataFrame, topic: Topic
) -> DataFrame:
    """Aggregate flagged spend by sector and year, with subtotals for each and a grand total."""
    annual = (
        filter_dated(flagged.where(F.col(f"{topic.name}_flag")))
        .groupBy("company", "year")
        .agg(
            F.count("*").alias("n_filings"), total("lobbying_spend").alias("spend_usd")
        )
    )
    levels = F.lit(["sector_year", "sector", "year", "all"])
    cube = (
        require_sector(annual, sectors)
        .cube("sector", "year")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.count_distinct("company").alias("n_companies"),
            F.sum("n_filings").alias("n_filings"),
            F.sum("spend_usd").alias("spend_usd"),
        )
    )
    return cube.select(
        "level", *cube.drop("level").columns, millions("spend_usd", 1).alias("spend_m")
    )


def definition_agreement(
    filings: DataFrame, sectors: DataFrame, topic: Topic
) -> DataFrame:
    """Aggregate filings and spend by sector, year and match type (keyword, code, both, neither)."""
    labels = F.lit(["neither", "code_only", "keyword_only", "both"])
    label_index = matches_keywords(topic).cast("int") * 2 + matches_issue_codes(
        topic
    ).cast("int")
    per_company = (
        filter_dated(filings)
        .groupBy("company", "year", F.get(labels, label_index).alias("agreement"))
        .agg(
            F.count("*").alias("n_filings"),
            F.sum(or_zero("lobbying_spend")).alias("usd"),
        )
    )
    return (
        require_sector(per_company, sectors)
        .groupBy("sector", "year", "agreement")
        .agg(
            F.sum("n_filings").alias("n_filings"),
            F.count("*").alias("n_companies"),
            F.sum("usd").alias("spend_usd"),
        )
    )
