"""Company profiles, and the prompts and report sections generated from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions.numbers import formatted
from lobbyledger.functions.text import fill_template, null_to_empty
from lobbyledger.operators import agencies, spend
from lobbyledger.operators.findings import Findings
from lobbyledger.operators.joins import (
    broadcasts_allowed,
    can_broadcast,
    is_broadcastable,
)

PROFILE_SAMPLE_CHARS = 250
# This many sequence numbers take about 100 MB as a broadcast hash table.
_MAX_BROADCAST_SAMPLES = 2_000_000

DEFAULT_PROMPT = """\
Write a short brief on the federal lobbying of {company}, using only these facts.

- Sector: {sector}
- Spend from {first_year} to {last_year}: {total_text}
- Change in mean annual spend from {split_year}: {growth_text}
- Signal: {signal}
- Most contacted bodies: {top_agencies}
- Filings on the topic "{topic}": {topic_filings}, worth {topic_spend_text}
- From one of its filings: {sample_issue}

Give one sentence on each of: its main priority in government affairs; the trajectory of its \
spending; and the implication for those who would work with it or against it."""

# Template for the metrics line under each company's title in the report.
METRICS_LINE = "Sector: {sector}  |  {span}yr Total: {total}  |  Signal: {signal}  |  {year} YoY: {yoy}"


def sample_issue(
    filings: DataFrame, first_texts: DataFrame, max_chars: int = PROFILE_SAMPLE_CHARS
) -> DataFrame:
    """Return the ``company`` and truncated issue text for each ``ingest_seq`` in ``first_texts``.

    Selecting the text in an aggregate would make Spark sort every filing along with its text.
    """
    sample_keys = first_texts.select("ingest_seq")
    should_broadcast = is_broadcastable(sample_keys) or (
        broadcasts_allowed(sample_keys.sparkSession)
        and can_broadcast(sample_keys, _MAX_BROADCAST_SAMPLES)
    )
    sample_keys = sample_keys.hint("broadcast" if should_broadcast else "shuffle_hash")
    excerpt = F.substring("specific_issues", 1, max_chars).alias("sample_issue")
    excerpts = filings.select("ingest_seq", "company", excerpt)
    return excerpts.join(sample_keys, "ingest_seq", "left_semi").drop("ingest_seq")


def _with_spend_metrics(
    companies: DataFrame, annual: DataFrame, study: Study
) -> DataFrame:
    totals = annual.groupBy("company").agg(*spend.total_and_period_aggregates(study))
    joined = companies.select("company", "sector").join(totals, "company", "left")
    return spend.with_growth_or_defaults(joined, study)


def company_profiles(findings: Findings, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Profile each company: sector, spend, growth, top agencies, topic exposure and sample text."""
    return (
        spend.with_growth_or_defaults(findings.companies, study)
        .join(sample_issue(findings.filings, findings.first_texts), "company", "left")
        .join(agencies.top_agencies(findings.agency_spend), "company", "left")
        .select(
            "company",
            "sector",
            "total_spend_m",
            "growth_pct",
            "signal",
            F.coalesce("top_agencies", F.lit("N/A")).alias("top_agencies"),
            f"{study.topic.name}_filings",
            f"{study.topic.name}_spend_m",
            null_to_empty("sample_issue").alias("sample_issue"),
        )
    )


def _sector_text() -> Column:
    return F.coalesce("sector", F.lit("n/a"))


def brief_prompts(
    profiles: DataFrame, study: Study = DEFAULT_STUDY, template: str = DEFAULT_PROMPT
) -> DataFrame:
    """Add each profile's ``prompt`` and the formatted ``total_text`` and ``growth_text`` it uses.

    ``template`` may use any of the placeholders in `DEFAULT_PROMPT`.
    """
    text_cols = {
        "total_text": formatted("$%.1fM", "total_spend_m"),
        "growth_text": formatted("%+.1f%%", "growth_pct"),
    }
    fields = {
        **{
            name: name
            for name in (
                "company",
                "signal",
                "top_agencies",
                "sample_issue",
                *text_cols,
            )
        },
        "sector": _sector_text(),
        "first_year": F.lit(study.first_year),
        "last_year": F.lit(study.last_year),
        "split_year": F.lit(study.split_year),
        "topic": F.lit(study.topic.name),
        "topic_filings": f"{study.topic.name}_filings",
        "topic_spend_text": formatted("$%.2fM", f"{study.topic.name}_spend_m"),
    }
    return profiles.withColumns(text_cols).withColumn(
        "prompt", fill_template(template, fields)
    )


def mark_sample(prompts: DataFrame, findings: Findings) -> DataFrame:
    """Add ``is_sample`` to flag the first ingested company's prompt for manual review."""
    first_company = findings.by_year.agg(F.min_by("company", "first_seq"))
    return prompts.withColumn("is_sample", F.col("company") == first_company.scalar())


def build_brief_report(
    companies: DataFrame,
    annual: DataFrame,
    briefs: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build each company's title, metrics line and brief. ``companies`` must include ``sector``."""
    latest_yoy = spend.yoy_growth(annual).where(F.col("year") == study.last_year)
    metrics = {
        "sector": _sector_text(),
        "span": F.lit(len(study.years)),
        "total": formatted("$%.1fM", "total_spend_m"),
        "signal": "brief_signal",
        "year": F.lit(study.last_year),
        "yoy": formatted("%.1f%%", "yoy_pct"),
    }
    return (
        _with_spend_metrics(companies, annual, study)
        .join(latest_yoy, "company", "left")
        .join(briefs.select("company", "brief"), "company", "left")
        .select(
            "company",
            F.upper("company").alias("title"),
            fill_template(METRICS_LINE, metrics).alias("metrics_line"),
            null_to_empty("brief").alias("brief"),
        )
    )
