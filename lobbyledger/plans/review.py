"""Validate briefs against the filings before publication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.functions.numbers import or_zero, total
from lobbyledger.functions.text import non_empty
from lobbyledger.operators.filters import filter_labelled
from lobbyledger.operators.terms import KEYWORD, match_topics, filter_by_kind
from lobbyledger.session import run_concurrently
from lobbyledger.sinks.files import write_parquet
from lobbyledger.sinks.releases import ReleaseStore

UNSUPPORTED = "unsupported"


def verify_claims(briefs: DataFrame, filings: DataFrame, terms: DataFrame) -> DataFrame:
    """For each company with a brief, return one row per topic matched in its brief or filings.

    Briefs match a topic by keyword; filings match by keyword or issue code. The ``verdict`` is
    ``supported``, ``unsupported`` or ``omitted``, and any unsupported topic marks the whole brief
    as ``held``. ``evidence_seq`` identifies the highest-spend filing; ties go to the earliest.
    """
    keys = ["company", "topic"]
    non_empty_briefs = briefs.where(non_empty("brief"))
    empty_codes = F.array().cast("array<string>").alias("issue_codes")
    texts = non_empty_briefs.select(
        "company", F.col("brief").alias("specific_issues"), empty_codes
    )
    brief_topics = match_topics(texts, filter_by_kind(terms, KEYWORD), key="company")
    spend_desc_order = F.struct(-or_zero("lobbying_spend"), "ingest_seq")
    evidence = (
        match_topics(filter_labelled(filings), terms)
        .groupBy(keys)
        .agg(
            F.count("*").alias("n_filings"),
            total("lobbying_spend").alias("spend_usd"),
            F.min_by("ingest_seq", spend_desc_order).alias("evidence_seq"),
        )
        .join(non_empty_briefs.select("company"), "company")
    )
    verdict = (
        F.when(F.isnull("n_filings"), UNSUPPORTED)
        .when(F.isnull("keywords_hit"), "omitted")
        .otherwise("supported")
    )
    return evidence.join(
        brief_topics.select(*keys, "keywords_hit"), keys, "full"
    ).select(
        *keys,
        *[or_zero(name).alias(name) for name in ("n_filings", "spend_usd")],
        "evidence_seq",
        verdict.alias("verdict"),
        F.bool_or(verdict == UNSUPPORTED)
        .over(Window.partitionBy("company"))
        .alias("held"),
    )


def review_briefs(
    briefs: DataFrame, filings: DataFrame, terms: DataFrame, out_dir: str
) -> DataFrame:
    """Split the briefs using `verify_claims`, and return the resulting ``claims``.

    Briefs that need review go to ``held`` with their ``unsupported_topics``. The rest go unchanged
    to ``cleared``, the briefs table for the report. All three outputs are published as one release,
    so every brief is always in exactly one of ``held`` and ``cleared``.
    """
    with ReleaseStore(briefs.sparkSession, out_dir).publishing() as folder:
        claims = write_parquet(
            verify_claims(briefs, filings, terms), f"{folder}/claims"
        )
        topics = F.sort_array(F.collect_list("topic")).alias("unsupported_topics")
        unsupported = (
            claims.where(F.col("verdict") == UNSUPPORTED).groupBy("company").agg(topics)
        )
        held, cleared = (
            briefs.join(unsupported, "company", how) for how in ("inner", "left_anti")
        )
        run_concurrently(
            briefs.sparkSession,
            lambda: write_parquet(held, f"{folder}/held"),
            lambda: write_parquet(cleared, f"{folder}/cleared"),
        )
    return claims
