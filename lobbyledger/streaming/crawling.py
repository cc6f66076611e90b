"""Streaming page ingestion and failure monitoring for a running crawl."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger import schemas
from lobbyledger.operators.entities import deduplicate_aliases
from lobbyledger.operators.ingest import drop_zero_spend, flatten_filings, parse_filings
from lobbyledger.operators.joins import stream_lookup
from lobbyledger.sinks.batches import AppendTable
from lobbyledger.sources.pages import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    explode_page_results,
    find_unparseable_pages,
)
from lobbyledger.streaming.runner import (
    LiveTable,
    append_stream,
    deduplicate_across_batches,
    for_each_batch_in_order,
    upsert_stream,
)

_FAILURE_COUNTS = ["n_rate_limited", "n_timeouts", "n_errors"]


def page_ingest(responses: DataFrame, aliases: DataFrame, output_dir: str) -> LiveTable:
    """Ingest pages into a flat filing table, keeping the first occurrence of each paid filing.

    Unparseable pages are appended to ``quarantine/table``.
    """
    spark = responses.sparkSession
    paid_filings = drop_zero_spend(parse_filings(explode_page_results(responses)))
    company_lookup = deduplicate_aliases(aliases).select(
        F.col("alias").alias("client_name"), "company"
    )
    labelled = stream_lookup(
        flatten_filings(paid_filings),
        company_lookup,
        "client_name",
        salt_by="response_id",
        stateless=True,
    )
    candidates = labelled.where(F.col("filing_uuid").isNotNull()).select(
        *schemas.FILING_COLUMNS, "response_id", "position"
    )
    table = AppendTable(spark, f"{output_dir}/table", candidates.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        crawl_order = F.struct("response_id", "position")
        table.write(
            deduplicate_across_batches(
                batch_df, "filing_uuid", crawl_order, output_dir, batch_id
            ),
            batch_id,
        )

    writer = for_each_batch_in_order(
        candidates, "response_id", output_dir, process_batch
    )
    quarantine = append_stream(
        find_unparseable_pages(responses), f"{output_dir}/quarantine"
    )
    return LiveTable(spark, [writer, *quarantine.writers], table.read)


def _merge_failure_runs(runs: DataFrame, max_gap: Column) -> DataFrame:
    window_spec = Window.partitionBy("client_name", "day").orderBy("first_at")
    is_burst_start = F.col("first_at") > F.lag("last_at").over(window_spec) + max_gap
    return (
        runs.withColumn("opens_burst", is_burst_start)
        .withColumn("burst", F.count_if("opens_burst").over(window_spec))
        .groupBy("client_name", "day", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *[F.sum(name).alias(name) for name in _FAILURE_COUNTS],
        )
        .drop("burst")
    )


def _merge_panes(panes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge panes within each day, then merge the bursts near midnight (at most two per day)."""
    gap = F.lit(max_gap)
    daily = _merge_failure_runs(panes.withColumn("day", F.to_date("first_at")), gap)
    is_within_day = F.to_date(F.col("first_at") - gap) == F.to_date(
        F.col("last_at") + gap
    )
    return _merge_failure_runs(
        daily.withColumn("day", F.when(is_within_day, F.col("day"))), gap
    ).drop("day")


def track_failure_bursts(
    responses: DataFrame, output_dir: str, max_gap_s: int = 60
) -> LiveTable:
    """Sessionize failed requests per client name, with gaps of at most ``max_gap_s`` seconds.

    A session window would withhold open bursts and drop late rows, so the stream aggregates into
    tumbling windows (panes) of that length. Each pane belongs to a single burst, and adjacent panes
    are merged on read.
    """
    status = F.col("http_status")
    conditions = [
        status == HTTP_RATE_LIMITED,
        status.isNull(),
        status != HTTP_RATE_LIMITED,
    ]
    panes = (
        responses.where(~status.eqNullSafe(HTTP_OK))
        .groupBy("client_name", F.window("fetched_at", f"{max_gap_s} seconds"))
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in zip(_FAILURE_COUNTS, conditions)
            ],
        )
    )
    live_table = upsert_stream(panes, ["client_name", "window"], output_dir)
    return replace(
        live_table,
        read=lambda: _merge_panes(live_table.read(), timedelta(seconds=max_gap_s)),
    )
