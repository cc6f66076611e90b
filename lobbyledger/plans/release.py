"""Publish all findings as a release with one named file per output, and compare releases."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.operators.findings import summarize
from lobbyledger.operators.profiles import build_brief_report, company_profiles
from lobbyledger.plans.publishing import all_tables, read_dashboard, write_brief_report
from lobbyledger.session import run_concurrently
from lobbyledger.sinks.files import export_profiles, write_csv_file, write_single_file
from lobbyledger.sinks.releases import Release, ReleaseStore
from lobbyledger.staging import materialize

PROFILES_FILE = "company_profiles.json"
REPORT_FILE = "company_briefs.txt"


def csv_name(table_name: str) -> str:
    return f"dashboard_{table_name}.csv"


def publish_release(
    filings: DataFrame,
    sectors: DataFrame,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
    briefs: DataFrame | None = None,
) -> Release:
    """Publish all dashboard tables and the profiles for a filing table, one file each.

    The report is included if ``briefs`` is given. The new release atomically replaces the current
    one in ``out_dir``. All outputs share one materialized summary.
    """
    spark = filings.sparkSession
    findings = summarize(filings, sectors, study)
    store = ReleaseStore(spark, out_dir)
    with store.publishing(keep_others=False) as folder:

        def write_text(
            name: str, df: DataFrame, write: Callable[[DataFrame, str], None]
        ) -> None:
            write_single_file(
                spark, f"{folder}/{name}", partial(write, materialize(df))
            )

        json_writer = partial(export_profiles, keyed=True)
        jobs = [
            partial(
                write_text,
                PROFILES_FILE,
                company_profiles(findings, study),
                json_writer,
            )
        ]
        for name, df in all_tables(findings, study).items():
            jobs.append(partial(write_csv_file, df, f"{folder}/{csv_name(name)}"))
        if briefs is not None:
            blocks = build_brief_report(
                findings.companies, findings.annual, briefs, study
            )
            report_writer = partial(write_brief_report, study=study)
            jobs.append(partial(write_text, REPORT_FILE, blocks, report_writer))
        run_concurrently(spark, *jobs)
    return store.current()


def read_profiles(spark: SparkSession, path: str, fields: str) -> DataFrame:
    """Read ``company`` and ``fields`` from keyed profiles in parallel, one profile per line."""
    lines = spark.read.text(path, lineSep="\n").where(F.col("value").startswith('"'))
    entry_json = F.concat(F.lit("{"), F.rtrim("value", F.lit(",")), F.lit("}"))
    entry = F.from_json(
        entry_json, f"map<string, struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return lines.select(F.explode(entry).alias("company", "profile")).select(
        "company", "profile.*"
    )


def read_headline_metrics(
    spark: SparkSession, release: Release, study: Study
) -> DataFrame:
    """Read the heat map, spend per filing and profile totals from a release's files."""

    def read_table(name: str, columns: str) -> DataFrame:
        return read_dashboard(
            spark, release.path(csv_name(name)), f"company string, {columns}"
        )

    def unpivot_metrics(output: str, df: DataFrame, value_cols: list[str]) -> DataFrame:
        metrics = df.unpivot("company", value_cols, "item", "value")
        return metrics.select(F.lit(output).alias("output"), "*")

    years = list(map(str, study.years))
    heat_map = read_table("heat_map", ", ".join(f"y{year} double" for year in years))
    ratio_col = "spend_per_filing_k"
    intensity = read_table(
        "intensity", f"total_filings long, total_spend string, {ratio_col} double"
    )
    profiles = read_profiles(
        spark, release.path(PROFILES_FILE), "total_spend_m: double"
    )
    return (
        unpivot_metrics("heatmap", heat_map.toDF("company", *years), years)
        .where(F.col("value").isNotNull())
        .union(unpivot_metrics("intensity", intensity, [ratio_col]))
        .union(unpivot_metrics("profiles", profiles, ["total_spend_m"]))
    )


def compare_releases(
    spark: SparkSession, old: Release, new: Release, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the `read_headline_metrics` values of two releases of the same study.

    ``change`` is ``added``, ``removed``, ``changed`` or ``unchanged``; two nulls are unchanged.
    """

    def read_tagged_metrics(release: Release, tag: str) -> DataFrame:
        metrics = read_headline_metrics(spark, release, study)
        return metrics.withColumnRenamed("value", f"{tag}_value").withColumn(
            tag, F.lit(True)
        )

    keys = ["output", "company", "item"]
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old_value").eqNullSafe(F.col("new_value")), "unchanged")
        .otherwise("changed")
    )
    joined = read_tagged_metrics(old, "old").join(
        read_tagged_metrics(new, "new"), keys, "full"
    )
    return joined.select(*keys, "old_value", "new_value", change.alias("change"))
