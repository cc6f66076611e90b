"""Fetch filings from the paginated API: crawl, resume, and parse pages into a filing table."""

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger import schemas
from lobbyledger.folders import write_report
from lobbyledger.operators import crawl
from lobbyledger.operators.audit import dataset_summary
from lobbyledger.operators.ingest import as_filing_table, dedup_filings
from lobbyledger.operators.spend import company_totals
from lobbyledger.session import run_concurrently
from lobbyledger.sinks.batches import AppendTable
from lobbyledger.sinks.files import (
    write_csv,
    write_filing_table,
    write_filings_csv,
    write_parquet,
)
from lobbyledger.sources.pages import ISSUE_TEXT_MEMBER, scan_with_rejects
from lobbyledger.sources.service import PageSource
from lobbyledger.staging import materialize_table

# Using this name lets an output folder serve as an input data folder for the analyses.
FILING_TABLE = "filings.parquet"


@dataclass(frozen=True)
class CrawlResult:
    """The visited pages, readable responses and failed pages of a crawl."""

    walk: DataFrame
    pages: DataFrame
    failures: DataFrame


def crawl_pages(
    requests: DataFrame,
    source: PageSource,
    out_dir: str,
    text_field: str = ISSUE_TEXT_MEMBER,
) -> CrawlResult:
    """Follow each request's pagination chain and write ``responses``, ``walk`` and ``failures``.

    ``requests`` has one row per chain: either its first page or a request from `plan_resume`.
    Each body is parsed once and stored with its validation status and typed ``results``. Valid
    responses go to ``responses/readable=true``. The traversal reads only the status columns.
    """
    parsed = crawl.parse_responses(source.fetch(requests), text_field)
    responses = write_parquet(parsed, f"{out_dir}/responses", partition_by="readable")
    visited = write_parquet(crawl.walk_chains(requests, responses), f"{out_dir}/walk")
    failures = write_parquet(
        visited.where(F.col("outcome") != crawl.OK), f"{out_dir}/failures"
    )
    return CrawlResult(visited, responses.where("readable"), failures)


def plan_resume(
    aliases: DataFrame, years: list[int], responses: DataFrame, out_dir: str
) -> DataFrame:
    """Write ``work_list``, the requests `crawl_pages` needs to finish an interrupted crawl."""
    plan = crawl.build_resume_plan(crawl.build_seed_requests(aliases, years), responses)
    return write_parquet(plan, f"{out_dir}/work_list")


def scan_pages(responses: DataFrame, out_dir: str) -> DataFrame:
    """Extract filings from stored pages and write unreadable pages to ``quarantine``.

    Each body is read once, and only the unreadable ones are stored.
    """
    scanned = materialize_table(scan_with_rejects(responses))
    is_filing = F.col("rejected").isNull()
    write_parquet(
        scanned.where(~is_filing).select("rejected.*"), f"{out_dir}/quarantine"
    )
    return scanned.where(is_filing).drop("rejected")


def acquire_filings(
    aliases: DataFrame,
    years: list[int],
    source: PageSource,
    out_dir: str,
    text_field: str = ISSUE_TEXT_MEMBER,
    sort_pull: bool = False,
) -> DataFrame:
    """Fetch filings for every alias and year, and return the deduplicated filing table.

    In addition to the crawl outputs, this writes the table as `FILING_TABLE`, its ten columns as
    CSV (``pull``), ``spend_by_company``, and a report of summary metrics and failures. The CSV
    omits ``ingest_seq``; ``sort_pull`` preserves that order at the cost of a global sort.
    """
    spark = aliases.sparkSession
    crawled = crawl_pages(
        crawl.build_seed_requests(aliases, years), source, out_dir, text_field
    )
    extracted = crawl.filings_from_pages(crawled.walk, crawled.pages, aliases)
    filings = write_filing_table(extracted, f"{out_dir}/{FILING_TABLE}")
    pull = filings.orderBy("ingest_seq") if sort_pull else filings
    totals = company_totals(filings).orderBy(F.desc("total_spend_usd"), "company")
    summary, failed_chains, *_ = run_concurrently(
        spark,
        dataset_summary(filings).first,
        crawled.failures.count,
        lambda: write_filings_csv(pull, f"{out_dir}/pull"),
        lambda: write_csv(totals, f"{out_dir}/spend_by_company"),
    )
    write_report(spark, out_dir, {**summary.asDict(), "failed_chains": failed_chains})
    return filings


def recover_chains(
    aliases: DataFrame,
    years: list[int],
    source: PageSource,
    out_dir: str,
    max_runs: int | None,
) -> DataFrame:
    """Crawl repeatedly, resuming the pagination chains left incomplete in the ``attempts`` log.

    Successfully stored pages are never refetched, even by a later call with the same ``out_dir``.
    Crawling stops after ``max_runs`` or when a run gets no new response. A live API always returns
    one, so set a limit in that case. A ``response_id`` must always identify the same response, so
    configure `LivePageSource` with a log.

    This writes `FILING_TABLE` from the pages of all runs, the ``unfinished`` chains, and a report
    of the number of new filings per run.

    Returns:
        The filing table, with the ``response_id`` and ``run_no`` each row came from.
    """
    spark = aliases.sparkSession
    requests = crawl.build_seed_requests(aliases, years)
    schema = StructType.fromDDL(f"{schemas.TYPED_RESPONSES_SCHEMA}, run_no int")
    log = AppendTable(spark, f"{out_dir}/attempts", schema)

    def write_resume_plan() -> DataFrame:
        return write_parquet(
            crawl.build_resume_plan(requests, log.read()), f"{out_dir}/unfinished"
        )

    unfinished = write_resume_plan()
    for batch in islice(count(log.next_batch()), max_runs):
        responses = source.fetch(unfinished).join(
            log.read(), "response_id", "left_anti"
        )
        if responses.isEmpty():
            break
        log.write(
            crawl.parse_responses(responses).withColumn("run_no", F.lit(batch + 1)),
            batch,
        )
        unfinished = write_resume_plan()

    readable_pages = log.read().where("readable")
    accepted = readable_pages.select(
        *crawl.PAGE_KEY, "response_id", "n_results", "run_no"
    )
    extracted = crawl.extract_paid_filings(accepted, readable_pages, aliases)
    columns = [*as_filing_table(extracted).columns, "response_id", "run_no"]
    extracted = materialize_table(extracted.select(columns))
    first_seen = extracted.groupBy("filing_uuid").agg(F.min("run_no").alias("run_no"))
    filings, new_filing_counts, n_unfinished = run_concurrently(
        spark,
        lambda: write_filing_table(
            dedup_filings(extracted), f"{out_dir}/{FILING_TABLE}"
        ),
        lambda: dict(first_seen.groupBy("run_no").count().collect()),
        unfinished.count,
    )
    run_counts = [new_filing_counts.get(batch + 1, 0) for batch in log.batches()]
    write_report(
        spark, out_dir, {"gained_by_run": run_counts, "unfinished_chains": n_unfinished}
    )
    return filings
