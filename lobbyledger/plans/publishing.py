"""Publish findings: dashboard tables as CSV, profiles as JSON, and the report as text.

Outputs are folders of part files. Each job publishes one `ReleaseStore` release in ``out_dir``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.functions.quarters import QUARTERS
from lobbyledger.operators import spend, topics
from lobbyledger.operators.findings import Findings, summarize
from lobbyledger.operators.profiles import (
    brief_prompts,
    build_brief_report,
    company_profiles,
)
from lobbyledger.session import run_concurrently
from lobbyledger.sinks.files import (
    export_profiles,
    write_csv,
    write_parquet,
    write_text,
)
from lobbyledger.sinks.releases import ReleaseStore
from lobbyledger.sources.pulls import read_exported_csv
from lobbyledger.staging import materialize

PROFILES = "profiles"
_RULE_WIDTH = 60


def dashboard_names(study: Study = DEFAULT_STUDY) -> list[str]:
    return ["annual_spend", "growth", study.topic.name, "agencies"]


def dashboard_tables(
    findings: Findings, study: Study = DEFAULT_STUDY
) -> dict[str, DataFrame]:
    """Return the four dashboard tables by name, each sorted for display."""
    growth = spend.growth_rates(findings.annual, study).drop("brief_signal")
    tables = [
        findings.annual.orderBy("company", "year"),
        growth.orderBy(F.desc_nulls_last("growth_pct"), "company"),
        findings.exposure.orderBy(F.desc(f"{study.topic.name}_spend_usd"), "company"),
        findings.agency_spend.drop("n_listings").orderBy(
            "company", F.desc("spend"), "agency"
        ),
    ]
    return dict(zip(dashboard_names(study), tables))


def topic_tables(findings: Findings) -> dict[str, DataFrame]:
    """Return the sorted dashboard tables for the topic, as defined by its issue codes.

    They are ``<topic>_trend`` per company and year, ``<topic>_share`` per company, and
    ``<topic>_sectors``, whose last row has a null sector and holds the grand total.
    """
    name, trend = findings.topic.name, findings.trend
    share = topics.topic_share(findings.annual, trend, findings.topic)
    return {
        f"{name}_trend": trend.orderBy("company", "year"),
        f"{name}_share": share.orderBy(
            F.desc_nulls_last(f"{name}_share_pct"), "company"
        ),
        f"{name}_sectors": topics.sector_totals(trend).orderBy(
            F.asc_nulls_last("sector")
        ),
    }


def overview_tables(
    findings: Findings, study: Study = DEFAULT_STUDY
) -> dict[str, DataFrame]:
    """Return the sorted ``intensity`` (spend per filing) and ``heat_map`` (spend by year) tables."""
    return {
        "intensity": findings.intensity.orderBy(
            F.desc_nulls_last("spend_per_filing_k"), "company"
        ),
        "heat_map": spend.spend_pivot(findings.annual, study.years).orderBy("company"),
    }


def all_tables(
    findings: Findings, study: Study = DEFAULT_STUDY
) -> dict[str, DataFrame]:
    tables = dashboard_tables(findings, study) | overview_tables(findings, study)
    return tables | topic_tables(findings)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write the tables concurrently, each as CSV under its name."""
    run_concurrently(
        spark, *[partial(write_csv, df, f"{folder}/{n}") for n, df in tables.items()]
    )


def write_findings(
    findings: Findings,
    folder: str,
    outputs: Sequence[str],
    study: Study = DEFAULT_STUDY,
) -> None:
    """Write the named ``outputs`` into ``folder``: dashboards, `overview_tables` and `PROFILES`."""
    tables = dashboard_tables(findings, study) | overview_tables(findings, study)

    def write(name: str) -> None:
        if name == PROFILES:
            export_profiles(company_profiles(findings, study), f"{folder}/{name}")
        else:
            write_csv(tables[name], f"{folder}/{name}")

    run_concurrently(
        findings.filings.sparkSession, *[partial(write, name) for name in outputs]
    )


def publish(
    filings: DataFrame, sectors: DataFrame, out_dir: str, study: Study = DEFAULT_STUDY
) -> Findings:
    """Publish the four dashboards, the `overview_tables` and the profiles."""
    findings = summarize(filings, sectors, study)
    outputs = [*dashboard_names(study), "intensity", "heat_map", PROFILES]
    with ReleaseStore(filings.sparkSession, out_dir).publishing() as folder:
        write_findings(findings, folder, outputs, study)
    return findings


def read_dashboard(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    # CSV cannot distinguish '' from null, but company is never null in a dashboard.
    return read_exported_csv(spark, path, schema).fillna({"company": ""})


def _read_exported_table(
    tables: Mapping[str, DataFrame], folder: str, name: str
) -> DataFrame:
    return read_dashboard(
        tables[name].sparkSession, f"{folder}/{name}", tables[name].schema
    )


def export_dashboards(
    filings: DataFrame, sectors: DataFrame, out_dir: str, study: Study = DEFAULT_STUDY
) -> dict[str, DataFrame]:
    """Publish the four dashboard tables and return them as read back from the exported files."""
    tables = dashboard_tables(
        summarize(filings, sectors, study, for_profiles=False), study
    )
    with ReleaseStore(filings.sparkSession, out_dir).publishing() as folder:
        write_tables(filings.sparkSession, tables, folder)
    return {name: _read_exported_table(tables, folder, name) for name in tables}


def dashboard_amounts(
    tables: dict[str, DataFrame], study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Unpivot all dashboard dollar amounts into one long-format table for reconciliation."""
    annual, growth, exposure, agencies = (
        tables[name].withColumn("dashboard", F.lit(name))
        for name in dashboard_names(study)
    )
    id_cols = ["dashboard", "company"]
    return (
        growth.unpivot(
            id_cols, [study.pre_column, study.post_column], "item", "amount_usd"
        )
        .where(F.col("amount_usd").isNotNull())
        .union(
            annual.select(*id_cols, F.col("year").cast("string"), "annual_spend_usd")
        )
        .union(
            exposure.unpivot(
                id_cols, f"{study.topic.name}_spend_usd", "item", "amount_usd"
            )
        )
        .union(agencies.select(*id_cols, "agency", "spend"))
    )


def export_topic_dashboards(
    filings: DataFrame, sectors: DataFrame, out_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Publish the `topic_tables` of the study's topic and return each company's topic share."""
    findings = summarize(filings, sectors, study, for_profiles=False)
    with ReleaseStore(filings.sparkSession, out_dir).publishing() as folder:
        write_tables(filings.sparkSession, topic_tables(findings), folder)
    return topics.topic_share(findings.annual, findings.trend, study.topic)


def format_report_header(study: Study = DEFAULT_STUDY) -> str:
    lines = [f"COMPANY LOBBYING REPORT, {study.first_year} TO {study.last_year}"]
    if study.quarters_covered < len(QUARTERS):
        quarters = " and ".join(QUARTERS[: study.quarters_covered])
        lines.append(
            f"Note: {study.last_year} covers {quarters} only, and is not annualized."
        )
    return "\n".join([*lines, "=" * _RULE_WIDTH, ""])


def write_brief_report(
    blocks: DataFrame, path: str, study: Study = DEFAULT_STUDY
) -> None:
    """Write the header and each company's block as text, sorted by company across part files."""
    separator = F.lit("-" * _RULE_WIDTH)
    text = F.concat_ws("\n", "title", "metrics_line", separator, "brief", F.lit(""))
    write_text(blocks.select("company", text), path, head=format_report_header(study))


def publish_everything(
    filings: DataFrame,
    sectors: DataFrame,
    briefs: DataFrame,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish `all_tables`, the profiles keyed by company, the ``prompts`` and the ``report``.

    Returns:
        Each company's filing count, plus its spend, topic spend by issue code, growth and brief
        as read back from the published files.
    """
    spark = filings.sparkSession
    topic = study.topic.name
    findings = summarize(filings, sectors, study)
    tables = all_tables(findings, study)

    def write_profiles(folder: str) -> None:
        profiles = materialize(company_profiles(findings, study))
        export_profiles(profiles, f"{folder}/{PROFILES}", keyed=True)
        prompts = brief_prompts(profiles, study).select("company", "prompt")
        write_parquet(prompts, f"{folder}/prompts")

    def write_report_blocks(folder: str) -> DataFrame:
        blocks = build_brief_report(findings.companies, findings.annual, briefs, study)
        blocks = write_parquet(blocks, f"{folder}/report_blocks")
        write_brief_report(blocks, f"{folder}/report", study)
        return blocks

    with ReleaseStore(spark, out_dir).publishing() as folder:
        writers = (
            write_report_blocks,
            write_profiles,
            partial(write_tables, spark, tables),
        )
        blocks, *_ = run_concurrently(
            spark, *[partial(write, folder) for write in writers]
        )
    spend_cols = ["total_spend_m", f"{topic}_spend_m"]
    return (
        findings.companies.select("company", "n_filings")
        .join(_read_exported_table(tables, folder, f"{topic}_share"), "company", "left")
        .join(_read_exported_table(tables, folder, "growth"), "company", "left")
        .join(blocks, "company")
        .select("company", "n_filings", *spend_cols, "growth_pct", "brief")
        .fillna(0.0, spend_cols)
    )
