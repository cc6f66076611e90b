"""Tests that streams match batch results regardless of micro-batch boundaries and restarts."""

import os
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from lobbyledger import schemas
from lobbyledger.operators import joins
from lobbyledger.operators.bloom import BloomFilter
from lobbyledger.queries import streams
from lobbyledger.sinks.batches import UpsertTable
from lobbyledger.sinks.files import write_filing_table
from lobbyledger.sources.pages import find_unparseable_pages
from lobbyledger.sources.tables import Tables
from lobbyledger.streaming import crawling, dashboards, runner
from tests import rows
from tests.comparing import assert_matches_sql, get_reference_sql
from tests.plans import get_operator_input_columns, measure, get_query_plan
from tests.rows import filing, make_df, collect_sorted_tuples

ORDER_DEPENDENT_SOURCES = {
    streams.stream_page_ingest: "api_responses",
    streams.stream_annual_spend: "filings",
    streams.stream_signal_changes: "filings",
    streams.stream_topic_alerts: "filings",
}
SOURCES = ORDER_DEPENDENT_SOURCES | {
    streams.stream_rate_limit_bursts: "api_responses",
    streams.stream_posting_windows: "filings",
    streams.stream_first_agency_contact: "filings",
    streams.stream_current_reports: "raw_filings",
    streams.stream_amendment_matches: "raw_filings",
}


class LandingZone:
    """A data directory that receives the files of one source table incrementally."""

    def __init__(self, folder, source, static_tables_dir):
        self.folder = str(folder)
        self.table = folder / f"{source}.parquet"
        self.table.mkdir(parents=True)
        for name in schemas.TABLE_SCHEMAS.keys() - {source}:
            (folder / f"{name}.parquet").symlink_to(
                f"{static_tables_dir}/{name}.parquet"
            )

    def land(self, arrow_table):
        part_number = len(list(self.table.iterdir()))
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        temp_path = self.table / "_landing"
        pq.write_table(arrow_table, temp_path)
        temp_path.rename(self.table / f"part-{part_number}.parquet")


def delete_last_commit(out_dir):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(out_dir).rglob("progress/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("query", SOURCES, ids=lambda query: query.__name__)
def test_matches_sql_across_batches_restarts_and_replays(
    spark, awkward_dir, tmp_path, out_dir, query
):
    source_table = pq.read_table(f"{awkward_dir}/{SOURCES[query]}.parquet")
    rng = np.random.default_rng(0)
    row_order = (np.arange if query in ORDER_DEPENDENT_SOURCES else rng.permutation)(
        len(source_table)
    )
    landing = LandingZone(tmp_path / "landing", SOURCES[query], awkward_dir)
    for batch_id, row_indices in enumerate(
        np.split(row_order, [40, len(source_table) // 2])
    ):
        landing.land(source_table.take(rng.permutation(row_indices)))
        result_df = query(spark, landing.folder, out_dir)
        assert_matches_sql(result_df, get_reference_sql(query), landing.folder)
        if batch_id == 1:
            delete_last_commit(out_dir)
    assert result_df.count() > 0


@pytest.mark.parametrize(
    "query", ORDER_DEPENDENT_SOURCES, ids=lambda query: query.__name__
)
def test_out_of_order_batch_fails_stream(spark, awkward_dir, tmp_path, out_dir, query):
    source_table = pq.read_table(f"{awkward_dir}/{SOURCES[query]}.parquet")
    landing = LandingZone(tmp_path / "landing", SOURCES[query], awkward_dir)
    landing.land(source_table[len(source_table) // 2 :])
    query(spark, landing.folder, out_dir)
    landing.land(source_table[: len(source_table) // 2])
    with pytest.raises(
        StreamingQueryException, match=r"OutOfOrderError: \w+ -?\d+ came after"
    ):
        query(spark, landing.folder, out_dir)
    assert not list(Path(out_dir).rglob("batch=1"))


def test_stream_state_excludes_text_and_stores_each_amendment_once(
    spark, awkward_dir, tmp_path
):
    streams.stream_page_ingest(spark, awkward_dir, f"{tmp_path}/pages")
    (seen_keys_dir,) = (tmp_path / "pages").rglob("seen/changes")
    assert spark.read.parquet(str(seen_keys_dir)).columns == [
        "key",
        "first_batch",
        "batch",
    ]
    streams.stream_amendment_matches(spark, awkward_dir, f"{tmp_path}/matches")
    (versions_dir,) = (tmp_path / "matches").rglob("versions/changes")
    stored_seqs = collect_sorted_tuples(
        spark.read.parquet(str(versions_dir)), "ingest_seq"
    )
    assert len(set(stored_seqs)) == len(stored_seqs) > 0
    assert not list(tmp_path.rglob("state"))


def test_running_stream_writes_only_changed_rows(spark, empty_dir, tmp_path, out_dir):
    landing = LandingZone(tmp_path / "landing", "filings", empty_dir)
    batches = [
        [filing("Acme", filing_uuid="a"), filing("Zed", filing_uuid="b")],
        [
            filing(filing_uuid="c", ingest_seq=3),
            filing("Zed", filing_uuid="a", ingest_seq=4),
        ],
    ]
    sectors_df = make_df(
        spark, "company_sectors", rows.sectors(Acme="Tech", Zed="Tech")
    )
    stream_df = Tables(spark, landing.folder).stream("filings", max_files_per_batch=1)
    pipeline = dashboards.annual_spend(stream_df, sectors_df, out_dir)
    (streaming_query,) = pipeline.start(processingTime="100 milliseconds")
    try:
        for batch in batches:
            landing.land(rows.arrow_table("filings", batch))
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_sorted_tuples(pipeline.read(), "company", "annual_spend_usd") == [
        ("Acme", 200),
        ("Zed", 100),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/table/changes/batch=1"), "company"
    ) == [("Acme",)]


def test_year_partitioned_table_can_be_streamed(spark, tables, tmp_path, out_dir):
    write_filing_table(tables.filings, f"{tmp_path}/filings.parquet")
    result_df = streams.stream_signal_changes(spark, str(tmp_path), out_dir)
    assert_matches_sql(result_df, streams.STREAM_SIGNAL_CHANGES_SQL, tables.folder)


def test_file_with_old_timestamp_is_not_skipped(spark, empty_dir, tmp_path, out_dir):
    landing = LandingZone(tmp_path / "landing", "api_responses", empty_dir)
    for name in ("FIRST", "RESTORED"):
        landing.land(
            rows.arrow_table("api_responses", [rows.response(name, status=429)])
        )
        if name == "RESTORED":
            os.utime(landing.table / "part-1.parquet", (1e9, 1e9))
        bursts_df = streams.stream_rate_limit_bursts(spark, landing.folder, out_dir)
    assert collect_sorted_tuples(bursts_df, "client_name") == [
        ("FIRST",),
        ("RESTORED",),
    ]


def test_page_ingest_stores_full_filings_and_quarantines_unparseable_pages(
    spark, awkward_dir, out_dir
):
    tables = Tables(spark, awkward_dir)
    pipeline = crawling.page_ingest(
        tables.stream("api_responses"), tables.aliases, out_dir
    )
    ingested_df = pipeline.catch_up()
    assert ingested_df.columns[:10] == schemas.FILING_COLUMNS
    unparseable_ids = collect_sorted_tuples(
        find_unparseable_pages(tables.responses), "response_id"
    )
    assert (
        unparseable_ids
        == collect_sorted_tuples(
            spark.read.parquet(f"{out_dir}/quarantine/table"), "response_id"
        )
        != []
    )


def test_deduplication_avoids_shuffling_rows_with_new_keys(
    spark, spread_out, monkeypatch, out_dir
):
    shuffle_counts = []
    original_materialize = runner.materialize

    def materialize_with_metrics(df):
        if "text" in df.columns:
            shuffle_counts.append(measure(df, "shuffleRecordsWritten"))
        return original_materialize(df)

    monkeypatch.setattr(runner, "materialize", materialize_with_metrics)
    for batch_id, start in enumerate([0, 4990]):
        ids_df = spark.range(start, start + 5000).union(
            spark.range(start + 20, start + 30)
        )
        batch_df = ids_df.selectExpr("id", "string(id) AS uuid", "'words' AS text")
        deduplicated_df = runner.deduplicate_across_batches(
            batch_df, "uuid", "id", out_dir, batch_id
        )
        assert collect_sorted_tuples(deduplicated_df, "id") == [
            (n,) for n in range(5000 * batch_id, start + 5000)
        ]
    assert len(shuffle_counts) == 2 and max(shuffle_counts) < 250


@pytest.mark.parametrize("has_filter", [True, False])
def test_deduplicates_null_empty_and_repeated_keys(
    spark, monkeypatch, out_dir, has_filter
):
    if not has_filter:
        monkeypatch.setattr(BloomFilter, "of_hashes", lambda hashes: None)
    batches = [
        (
            [("a", 2), ("a", 1), ("a", 1), (None, 3), ("", 4)],
            [(None, 3), ("", 4), ("a", 1)],
        ),
        ([], []),
        (
            [(None, 5), ("", 6), ("a", 7), ("b", 9), ("b", 8), ("c", 10)],
            [("b", 8), ("c", 10)],
        ),
    ]
    for batch_id, (batch, expected) in enumerate(batches):
        batch = spark.createDataFrame(batch, "uuid string, place int").coalesce(1)
        assert (
            collect_sorted_tuples(
                runner.deduplicate_across_batches(
                    batch, "uuid", "place", out_dir, batch_id
                )
            )
            == expected
        )


def test_page_ingest_joins_large_alias_table_without_replication(
    spark, awkward_dir, monkeypatch, out_dir
):
    monkeypatch.setattr(joins, "can_broadcast", lambda *_: False)
    tables = Tables(spark, awkward_dir)
    pipeline = crawling.page_ingest(
        tables.stream("api_responses"), tables.aliases, out_dir
    )
    assert not any("_lane" in get_query_plan(writer._df) for writer in pipeline.writers)
    ingested_df = streams.stream_page_ingest(spark, awkward_dir, out_dir)
    assert_matches_sql(ingested_df, streams.STREAM_PAGE_INGEST_SQL, awkward_dir)


@pytest.mark.parametrize("n_hot", [0, 400])
def test_alerts_range_partition_only_hot_keys(
    spark, spread_out, stored_plans, tmp_path, out_dir, n_hot
):
    amounts = [200_000, None, -100_000, 150_000, -300_000, 400_000]
    regular_rows = [
        filing(f"C{n}", usd=usd, issue_codes=["TRD"])
        for usd in amounts
        for n in range(200)
    ]
    hot_key_rows = [filing("Hot", usd=1000, issue_codes=["TRD"])] * n_hot
    edge_cases = [
        filing(None, issue_codes=["TRD"]),
        filing(year=None, issue_codes=["TRD"]),
        filing(),
    ]
    terms = rows.terms(("trade", "issue_code", "TRD"), ("trade", "keyword", "tariff"))
    input_dir = rows.write_tables(
        tmp_path / "data",
        filings=[*regular_rows, *hot_key_rows, *edge_cases],
        topic_terms=terms,
    )
    alerts_df = streams.stream_topic_alerts(spark, input_dir, out_dir)
    assert_matches_sql(alerts_df, streams.STREAM_TOPIC_ALERTS_SQL, input_dir)
    assert alerts_df.count() == 200 + bool(n_hot)
    if n_hot:
        assert any("rangepartitioning" in plan for plan in stored_plans)
    else:
        assert len(get_operator_input_columns("Exchange", stored_plans)) == 1


def test_upsert_table_reads_are_consistent_across_snapshots(spark, out_dir):
    schema = StructType.fromDDL("key int, value int")
    table = UpsertTable(spark, out_dir, schema, ["key"], snapshot_every=3)
    expected_states = [{}]
    for batch_id in range(7):
        changes = {batch_id % 4: batch_id, 9: None if batch_id % 2 else batch_id}
        for _ in range(2):
            table.upsert(
                spark.createDataFrame(list(changes.items()), schema).coalesce(1),
                batch_id,
            )
        expected_states.append(expected_states[-1] | changes)
    assert table.snapshots.batches() == [2, 5]
    assert [
        dict(collect_sorted_tuples(table.read(before=batch_id)))
        for batch_id in range(8)
    ] == expected_states
    assert len(table.read().inputFiles()) == 2


def test_rate_limit_bursts_span_day_boundaries(spark, tmp_path, out_dir):
    day_seconds = 86_400
    burst_offsets = [
        [-121],
        range(-60, 2 * day_seconds + 1, 60),
        [2 * day_seconds + 61, 2 * day_seconds + 121],
        [3 * day_seconds - 1],
    ]
    burst_times = [
        [rows.START + timedelta(seconds=offset) for offset in burst]
        for burst in burst_offsets
    ]
    responses = [
        rows.response(status=429, fetched_at=timestamp)
        for burst in burst_times
        for timestamp in burst
    ]
    input_dir = rows.write_tables(tmp_path / "data", api_responses=responses)
    bursts_df = streams.stream_rate_limit_bursts(spark, input_dir, out_dir)
    expected = [(burst[0], burst[-1], len(burst)) for burst in burst_times]
    assert (
        collect_sorted_tuples(bursts_df, "first_at", "last_at", "n_rate_limited")
        == expected
    )
