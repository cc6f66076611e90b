"""End-to-end analysis pipelines, from a CSV pull or the paginated API to the published outputs."""

from pyspark.sql import DataFrame

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.folders import write_report
from lobbyledger.operators import spend
from lobbyledger.operators.audit import dataset_summary
from lobbyledger.plans.acquisition import FILING_TABLE, acquire_filings
from lobbyledger.plans.ingestion import load_pull
from lobbyledger.plans.publishing import publish, publish_everything
from lobbyledger.session import run_concurrently
from lobbyledger.sinks.files import write_filing_table
from lobbyledger.sources.pages import ISSUE_TEXT_MEMBER
from lobbyledger.sources.service import PageSource


def analyse_pull(
    pull: DataFrame | str,
    sectors: DataFrame,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Load a CSV pull, publish its analysis, and return each company's main findings.

    ``pull`` is a DataFrame of CSV records or a path to CSV files. In addition to the `publish`
    outputs, this writes the summary metrics, and the quarantined records under ``load``.
    """
    spark = sectors.sparkSession
    filings = load_pull(spark, pull, f"{out_dir}/load", require_year=True)
    findings, summary = run_concurrently(
        spark,
        lambda: publish(filings, sectors, out_dir, study),
        dataset_summary(filings).first,
    )
    write_report(spark, out_dir, summary.asDict())

    return (
        findings.companies.join(findings.intensity, "company")
        .join(spend.growth_rates(findings.annual, study), "company", "left")
        .select(
            "company",
            "growth_pct",
            "signal",
            f"{study.topic.name}_filings",
            "total_filings",
            "spend_per_filing_k",
        )
    )


def publish_from_pages(
    aliases: DataFrame,
    source: PageSource,
    sectors: DataFrame,
    briefs: DataFrame,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
    text_field: str = ISSUE_TEXT_MEMBER,
) -> DataFrame:
    """Run `acquire_filings`, then `publish_everything`, in one folder. Reruns replace all outputs."""
    filings = acquire_filings(
        aliases, study.years, source, out_dir, text_field, sort_pull=True
    )
    return publish_everything(filings, sectors, briefs, out_dir, study)


def publish_from_pull(
    pull: DataFrame | str,
    sectors: DataFrame,
    briefs: DataFrame,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish a saved pull like `publish_from_pages`, using its record order as ingestion order."""
    loaded = load_pull(sectors.sparkSession, pull, f"{out_dir}/load")
    filings = write_filing_table(loaded, f"{out_dir}/{FILING_TABLE}")
    return publish_everything(filings, sectors, briefs, out_dir, study)
