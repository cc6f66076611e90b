"""Restartable job that builds all exports from a raw archive."""

import hashlib
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.folders import is_write_complete
from lobbyledger.functions.numbers import total
from lobbyledger.operators.audit import FUNNEL_STAGES, ingest_funnel
from lobbyledger.operators.findings import summarize
from lobbyledger.operators.ingest import build_filing_table
from lobbyledger.operators.spend import annual_spend
from lobbyledger.plans.publishing import PROFILES, dashboard_names, write_findings
from lobbyledger.session import run_concurrently
from lobbyledger.sinks.files import write_csv, write_filing_table
from lobbyledger.sinks.releases import ReleaseStore
from lobbyledger.sources.pulls import read_exported_csv
from lobbyledger.sources.tables import read_filing_table


class ReconciliationError(RuntimeError):
    """The exported spend does not match the total computed from the archive."""


def _fingerprint(study: Study, *tables: DataFrame) -> str:
    """Hash the study and the tables' rows, independent of row order and file layout."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    checksum_jobs = [table.agg(F.count("*"), F.sum(row_hash)).first for table in tables]
    checksums = list(
        map(tuple, run_concurrently(tables[0].sparkSession, *checksum_jobs))
    )
    return hashlib.sha256(repr((study, checksums)).encode()).hexdigest()[:32]


def _reconcile(annual: DataFrame, run_report: DataFrame) -> None:
    exported = annual.agg(total("annual_spend_usd")).first()[0]
    expected = run_report.where(F.col("stage") == FUNNEL_STAGES[-1]).first()[
        "spend_usd"
    ]
    if exported != expected:
        raise ReconciliationError(
            f"Annual spend sums to {exported}, the archive to {expected}"
        )


def refresh(
    raw: DataFrame,
    aliases: DataFrame,
    sectors: DataFrame,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the filing table, dashboards, profiles and ``run_report``, and return the report.

    The run report lists row counts and spend at every stage. It is computed independently from the
    archive, and the exported annual spend must sum to its final stage. Only then are the outputs
    published atomically as the current release of the `ReleaseStore` in ``out_dir``.

    A run is identified by a fingerprint of its inputs and the study. A rerun with the same
    fingerprint skips completed outputs, published or not, and recomputes the rest.

    Raises:
        ReconciliationError: If the totals differ. The previous release stays current.
    """
    spark = raw.sparkSession
    run_id = _fingerprint(study, raw, aliases, sectors)
    store = ReleaseStore(spark, out_dir)
    published = store.current().written_by(run_id)
    reusable = {
        name: path for name, path in published.items() if is_write_complete(spark, path)
    }
    analysis_outputs = [*dashboard_names(study), PROFILES]
    is_current = reusable.keys() >= {"filings", *analysis_outputs, "run_report"}

    with nullcontext() if is_current else store.publishing(run=run_id) as staging_dir:

        def resolve_path(name: str) -> str:
            return reusable.get(name, f"{staging_dir}/{name}")

        def is_pending(name: str) -> bool:
            return not is_write_complete(spark, resolve_path(name))

        def export_outputs() -> DataFrame:
            if is_pending("filings"):
                write_filing_table(
                    build_filing_table(raw, aliases, study), resolve_path("filings")
                )
            filings = read_filing_table(spark, resolve_path("filings"))
            if pending := list(filter(is_pending, analysis_outputs)):
                write_findings(
                    summarize(filings, sectors, study), staging_dir, pending, study
                )
            schema = annual_spend(filings, sectors).schema
            return read_exported_csv(spark, resolve_path("annual_spend"), schema)

        def export_run_report() -> DataFrame:
            funnel = ingest_funnel(raw, aliases, sectors, study)
            if is_pending("run_report"):
                write_csv(funnel, resolve_path("run_report"))
            return read_exported_csv(spark, resolve_path("run_report"), funnel.schema)

        annual, run_report = run_concurrently(spark, export_outputs, export_run_report)
        _reconcile(annual, run_report)
    return run_report
