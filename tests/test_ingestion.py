"""Tests for ingestion and maintenance job outputs, including reruns and failure recovery."""

import re
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lobbyledger import Study, schemas
from lobbyledger.plans import ingestion, maintenance
from lobbyledger.plans.refresh import ReconciliationError, refresh
from lobbyledger.sinks import files
from lobbyledger.sinks.releases import ReleaseStore
from lobbyledger.sources import pulls
from lobbyledger.sources.tables import Tables, read_filing_table
from tests import rows
from tests.comparing import assert_same_rows
from tests.rows import (
    activity,
    read_csv_records,
    filing,
    make_df,
    part_files,
    raw_filing,
    collect_sorted_tuples,
)


@pytest.fixture
def aliases(spark):
    return make_df(spark, "company_aliases", rows.aliases(("Acme", "ACME INC")))


def failing(raw_df):
    """Return a copy of the archive that raises when evaluated, to simulate a cluster failure."""
    error_expr = F.when(F.rand() < 2, F.raise_error("stopped")).otherwise(
        F.col("filing_period")
    )
    return raw_df.repartition(2).withColumn("filing_period", error_expr)


def test_ingest_archive_partitions_by_year_and_reports_quality_metrics(
    spark, aliases, out_dir
):
    archive = [
        raw_filing("1", lobbying_activities=[activity("TRD")]),
        raw_filing("2", year="2023.0", income="abc", expenses="50"),
        raw_filing("3", year="FY2021", ingest_seq=3),
        raw_filing("3", year="FY2021", ingest_seq=3),
        raw_filing("4", client="UNLISTED"),
    ]
    for _ in range(2):
        table = ingestion.ingest_archive(
            make_df(spark, "raw_filings", archive), aliases, out_dir
        )
    stored_rows = collect_sorted_tuples(
        table, "filing_uuid", "filing_year", "lobbying_spend", "issue_codes"
    )
    assert stored_rows == [("1", 2022, 100, ["TRD"]), ("2", 2023, 50, [])]
    partitions = {path.parent.name for path in part_files(out_dir)}
    assert partitions == {"filing_year=2022", "filing_year=2023"}
    expected_counts = {
        "delivered": 4,
        "bad_years": 1,
        "bad_amounts": 1,
        "unmatched_clients": 1,
    }
    assert rows.report(out_dir) == expected_counts


def test_validation_marks_each_filing_as_either_clean_or_quarantined(
    spark, awkward_dir, out_dir
):
    raw_df = Tables(spark, awkward_dir).raw_filings
    violations_df = ingestion.validate_archive(raw_df, out_dir)
    clean_df = spark.read.parquet(f"{out_dir}/checked/status=clean")
    quarantined_df = spark.read.parquet(f"{out_dir}/checked/status=quarantined")
    combined_df = clean_df.union(quarantined_df).select(raw_df.columns)
    assert_same_rows(combined_df.collect(), raw_df.distinct().collect())
    assert set(collect_sorted_tuples(quarantined_df, "ingest_seq")) == set(
        collect_sorted_tuples(violations_df, "ingest_seq")
    )
    assert rows.report(out_dir) == dict(
        violations_df.groupBy("reason").count().collect()
    )


@pytest.mark.parametrize("require_year", [False, True])
def test_malformed_records_are_quarantined_and_counted(spark, out_dir, require_year):
    # Synthetic records, some of them deliberately malformed.
    csv_texts = [
        ",".join(schemas.FILING_COLUMNS),
        'a,2021.0,Q1,Acme,,,x,TRD|TAX,"one, ""two""\r\n",A',
        "b,FY21,Q1,Acme,,,5,,,",
        "c,2021,Q1",
        'd,2021,Q1,Ac"me,,,5,,,',
    ]
    records = make_df(spark, "pull_records", [{"csv_text": text} for text in csv_texts])
    loaded_df = ingestion.load_pull(spark, records, out_dir, require_year)
    loaded_rows = collect_sorted_tuples(
        loaded_df, "ingest_seq", "filing_year", "lobbying_spend", "specific_issues"
    )
    assert loaded_rows == [
        (2, 2021, 0, 'one, "two"\r\n'),
        *[(3, None, 5, None)] * (not require_year),
    ]
    quarantined_rows = collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/quarantine"), "record_no", "reason"
    )
    assert quarantined_rows == [
        *[(3, "bad_year")] * require_year,
        (4, "malformed"),
        (5, "malformed"),
    ]
    expected_counts = {
        "records": 5,
        "malformed_records": 2,
        "bad_years": 1,
        "bad_amounts": 1,
    }
    assert rows.report(out_dir) == expected_counts


def test_load_pull_gives_same_result_for_files_and_dataframe(spark, tables, tmp_path):
    csv_texts = [
        row.csv_text for row in tables.pull_records.orderBy("record_no").collect()
    ]
    (tmp_path / "pull").mkdir()
    for name, chunk in {
        "a": csv_texts[:5],
        "b": csv_texts[5:700],
        "c": [],
        "d": csv_texts[700:],
    }.items():
        lines = [",".join(schemas.FILING_COLUMNS), *chunk, ""]
        (tmp_path / "pull" / f"{name}.csv").write_bytes("\n".join(lines).encode())
    records = make_df(spark, "pull_records", [{"csv_text": text} for text in csv_texts])

    def load_and_collect(source, out_dir):
        filings = collect_sorted_tuples(ingestion.load_pull(spark, source, out_dir))
        return filings, collect_sorted_tuples(
            spark.read.parquet(f"{out_dir}/quarantine"), "record_no"
        )

    filings, quarantined_rows = load_and_collect(records, f"{tmp_path}/from_table")
    assert filings and quarantined_rows
    assert load_and_collect(f"{tmp_path}/pull", f"{tmp_path}/from_files") == (
        filings,
        quarantined_rows,
    )


# Synthetic records, most of them deliberately malformed.
GOOD_RECORDS = [f"g{n},2021,Q1,Acme,,,5,,t,A" for n in range(5)]
EDGE_CASE_RECORDS = [
    *['a,2021,Q1,Acme,,,5,,t,"A', *GOOD_RECORDS],
    *['b,2021,Q1,Acme,,,5,,"t,A', *GOOD_RECORDS],
    'ok1,2021,Q1,Acme,,,5,,"x\r\ny",A',
    'c,2021,Q1,Ac"me,,,5,,t,A',
    'd,2021,Q1,"Ac"me,,,5,,t,A',
    'ok2,2021,Q1,Acme,,,5,,"\n\ng9,2021,Q1,Acme,,,5,,t,A\n""\n","A\r"',
    *['ok3,2021,Q1,Acme,,,5,,t,"\n"'] * 3,
    'e,2021,"too\nshort"',
    *['f,2021,Q1,Acme,,,5,,t,"A', *GOOD_RECORDS, 'h,2021,Q1,Acme",,,5,,t,A'],
    "",
    'i,2021,Q1,Acme,,,5,,t,"A',
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_quotes_do_not_corrupt_other_records(
    spark, tmp_path, configure, line_end
):
    csv_path = tmp_path / "pull.csv"
    csv_path.write_bytes(
        line_end.join([",".join(schemas.FILING_COLUMNS), *EDGE_CASE_RECORDS]).encode()
    )
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    assert spark.read.text(str(csv_path)).rdd.getNumPartitions() > 5
    records = make_df(
        spark, "pull_records", [{"csv_text": text} for text in EDGE_CASE_RECORDS]
    )
    parsed_df = pulls.read_pull(spark, str(csv_path))
    assert collect_sorted_tuples(parsed_df) == collect_sorted_tuples(
        pulls.read_pull(spark, records)
    )
    loaded_rows = collect_sorted_tuples(
        pulls.load_filings(parsed_df), "filing_uuid", "specific_issues"
    )
    assert len(loaded_rows) == 20 and ("ok1", "x\r\ny") in loaded_rows


def test_read_pull_resolves_columns_by_header_name(spark, tmp_path):
    header = ["", *reversed(schemas.FILING_COLUMNS)]
    (tmp_path / "a.csv").write_text(
        ",".join(header) + "\n0,A,t,,5,,,Acme,Q1,2021,u", "utf-8-sig"
    )
    loaded_df = pulls.load_filings(pulls.read_pull(spark, str(tmp_path)))
    assert collect_sorted_tuples(loaded_df, "filing_uuid", "company", "agencies") == [
        ("u", "Acme", ["A"])
    ]
    (tmp_path / "b.csv").write_text(",".join(header[:-1]))
    with pytest.raises(ValueError, match="b.csv lacks filing_uuid"):
        pulls.read_pull(spark, str(tmp_path))


def test_long_field_with_escaped_quotes_is_not_truncated(spark):
    text = 'a,2021,Q1,Acme,,,5,,"' + 'x"",' * 200_000 + '",'
    parsed_df = pulls.read_pull(
        spark, make_df(spark, "pull_records", [{"csv_text": text}])
    )
    assert parsed_df.first().specific_issues == 'x",' * 200_000


def test_read_pull_parses_pandas_csv_with_crlf_line_endings(spark, tmp_path):
    record = {
        "filing_uuid": "a",
        "filing_year": 2021,
        "lobbying_spend": 5e4,
        "agencies": "A|B, C",
    }
    csv_path = tmp_path / "pull.csv"
    filings_pdf = pd.DataFrame(
        [record, record | {"agencies": "D"}], columns=schemas.FILING_COLUMNS
    )
    filings_pdf.to_csv(csv_path, index=False, lineterminator="\r\n")
    loaded_df = pulls.load_filings(pulls.read_pull(spark, str(csv_path)))
    assert collect_sorted_tuples(loaded_df, "lobbying_spend", "agencies") == [
        (5e4, ["A", "B, C"]),
        (5e4, ["D"]),
    ]


def test_exported_csv_is_readable_outside_spark(spark, awkward_dir, out_dir):
    filings = Tables(spark, awkward_dir).filings
    files.write_filings_csv(filings, out_dir)
    serialized_rows = files.join_array_columns(
        filings.select(schemas.FILING_COLUMNS)
    ).collect()
    expected = [
        ["" if value is None else str(value) for value in row]
        for row in serialized_rows
    ]
    assert read_csv_records(out_dir) == (schemas.FILING_COLUMNS, expected)


def test_merge_is_idempotent_and_atomic(spark, aliases, out_dir):
    store = maintenance.FilingStore(spark, out_dir)
    existing_rows = [
        filing(filing_uuid=uuid) for uuid in ("kept", "unchanged", "updated", None)
    ]
    store.merge(make_df(spark, "filings", existing_rows))
    rows_before = collect_sorted_tuples(store.read())
    incoming_rows = [raw_filing(uuid) for uuid in ("unchanged", "inserted", None)]
    archive = make_df(
        spark, "raw_filings", [*incoming_rows, raw_filing("updated", income="7")]
    )

    with pytest.raises(PySparkException, match="stopped"):
        store.merge_archive(failing(archive), aliases)
    assert collect_sorted_tuples(store.read()) == rows_before

    outcome = store.outcome(store.merge_archive(archive, aliases)).collect()
    assert len(outcome) == 4 and all(row.filing_uuid == row.action for row in outcome)
    assert store.read().columns == schemas.FILING_COLUMNS
    merged_rows = collect_sorted_tuples(store.read())
    null_uuid_rows = collect_sorted_tuples(store.unidentified.read())
    assert [row[:2] for row in null_uuid_rows] == [("archive", 3), ("filings", 4)]
    for _ in range(2):
        rerun = store.merge_archive(archive, aliases)
        assert {row.action for row in store.outcome(rerun).collect()} == {
            "kept",
            "unchanged",
        }
        assert (
            collect_sorted_tuples(store.read()),
            collect_sorted_tuples(store.unidentified.read()),
        ) == (merged_rows, null_uuid_rows)
        for table in (store.table, store.unidentified):
            assert table.changes.read_batches([rerun.number]).count() == 0


def test_merge_avoids_redundant_input_scans(spark, tables, out_dir, stored_plans):
    def count_scans(column):
        return len(re.findall(rf"ReadSchema: .*\b{column}:", "\n".join(stored_plans)))

    store = maintenance.FilingStore(spark, out_dir)
    store.merge(tables.filings)
    # Full rows are scanned twice: once for duplicate or null UUIDs, and once for the rest.
    assert "\n".join(stored_plans).count("filings.parquet]") == 2
    stored_plans.clear()
    store.merge_archive(tables.raw_filings, tables.aliases)
    assert count_scans("lobbying_activities") == count_scans("alias_rank") == 1
    assert "LeftSemi" not in stored_plans[-1]


@pytest.mark.parametrize("n_unidentified", [0, 1, 3])
def test_merge_routes_null_uuid_rows_to_unidentified_table(
    spark, out_dir, n_unidentified
):
    null_uuid_rows = [
        filing("Anon", usd=None, ingest_seq=10 + n) for n in range(n_unidentified)
    ]
    keyed_rows = [
        filing(company, filing_uuid=uuid) for company, uuid in ("Aa", "Ba", "Cb")
    ]
    filings = make_df(
        spark,
        "filings",
        [*keyed_rows, filing(None, None, filing_uuid=""), *null_uuid_rows],
    )
    store = maintenance.FilingStore(spark, out_dir)
    first_merge = store.merge(filings, "once")
    second_merge = store.merge(filings.union(filings), "twice")
    for merge, action in [(first_merge, "inserted"), (second_merge, "unchanged")]:
        outcome = collect_sorted_tuples(
            store.outcome(merge), "filing_uuid", "company", "action"
        )
        assert outcome == [("", None, action), ("a", "A", action), ("b", "C", action)]
    expected = [
        (source, row["ingest_seq"], "Anon")
        for source in ("once", "twice")
        for row in null_uuid_rows
    ]
    assert (
        collect_sorted_tuples(
            store.unidentified.read(), "source", "ingest_seq", "company"
        )
        == expected
    )


def test_merge_with_empty_input_is_noop(spark, aliases, out_dir):
    store = maintenance.FilingStore(spark, out_dir)
    assert (
        collect_sorted_tuples(store.outcome(store.merge(make_df(spark, "filings", []))))
        == []
    )
    archive = make_df(spark, "raw_filings", [])
    assert (
        collect_sorted_tuples(store.outcome(store.merge_archive(archive, aliases)))
        == []
    )
    assert (
        collect_sorted_tuples(store.read())
        == collect_sorted_tuples(store.unidentified.read())
        == []
    )


def test_relabel_updates_only_company_and_is_idempotent(spark, tmp_path, out_dir):
    alias_rows = rows.aliases(
        ("Acme", "ACME INC"), ("Zed", "ACME INC"), ("Acme", "ACME INC")
    )
    updated_aliases = make_df(spark, "company_aliases", alias_rows)
    existing_rows = [
        filing(company, client_name_raw="ACME INC") for company in ("Acme", "Zed", None)
    ]
    existing_rows.append(filing("Zed", usd=None, client_name_raw="acme inc"))
    filings = make_df(spark, "filings", existing_rows)
    assert collect_sorted_tuples(
        maintenance.relabel(filings, updated_aliases, out_dir)
    ) == [
        (None, "Acme", 2022, "relabelled", 1, 100),
        ("Acme", "Acme", 2022, "confirmed", 1, 100),
        ("Zed", "Acme", 2022, "relabelled", 1, 100),
        ("Zed", "Zed", 2022, "unlisted", 1, 0),
    ]
    changes = spark.read.parquet(f"{out_dir}/changes")
    assert collect_sorted_tuples(changes) == [(2, "Zed", "Acme"), (3, None, "Acme")]
    relabelled_df = Tables(spark, out_dir).filings
    assert collect_sorted_tuples(
        relabelled_df.drop("company")
    ) == collect_sorted_tuples(filings.drop("company"))
    maintenance.relabel(relabelled_df, updated_aliases, f"{tmp_path}/again")
    assert spark.read.parquet(f"{tmp_path}/again/changes").count() == 0


def test_reload_year_overwrites_only_target_partition(spark, aliases, out_dir):
    existing_rows = [filing("Old", year) for year in (2024, 2025, None)]
    files.write_filing_table(make_df(spark, "filings", existing_rows), out_dir)
    other_partition_files = {
        path for path in part_files(out_dir) if path.parent.name != "filing_year=2025"
    }
    archive = make_df(
        spark, "raw_filings", [raw_filing(year="2024"), raw_filing(year="2025")]
    )

    with pytest.raises(PySparkException, match="stopped"):
        maintenance.reload_year(failing(archive), aliases, out_dir, 2025)
    assert read_filing_table(spark, out_dir).count() == 3

    for _ in range(2):
        table = maintenance.reload_year(archive, aliases, out_dir, 2025)
    assert collect_sorted_tuples(table, "filing_year", "company") == [
        (None, "Old"),
        (2024, "Old"),
        (2025, "Acme"),
    ]
    remaining_df = maintenance.reload_year(archive.limit(1), aliases, out_dir, 2025)
    assert collect_sorted_tuples(remaining_df, "filing_year") == [(None,), (2024,)]
    assert other_partition_files <= set(part_files(out_dir))


def test_restarted_refresh_rewrites_only_incomplete_outputs(tables, out_dir):
    refresh_args = (tables.raw_filings, tables.aliases, tables.sectors, out_dir)
    expected = collect_sorted_tuples(refresh(*refresh_args))
    outputs = [
        "agencies",
        "annual_spend",
        "filings",
        "growth",
        "india",
        "profiles",
        "run_report",
    ]
    paths = rows.published(out_dir)
    assert sorted(paths) == outputs
    original_files = {name: part_files(paths[name]) for name in outputs}
    expected_growth = read_csv_records(paths["growth"])

    Path(paths["growth"], "_SUCCESS").unlink()
    original_files["growth"][0].write_text("half written")
    assert collect_sorted_tuples(refresh(*refresh_args)) == expected
    paths = rows.published(out_dir)
    assert read_csv_records(paths["growth"]) == expected_growth
    assert [
        name for name in outputs if part_files(paths[name]) != original_files[name]
    ] == ["growth"]


def test_failed_refresh_publishes_nothing_and_resumes_on_retry(
    spark, aliases, out_dir, monkeypatch
):
    sectors = make_df(spark, "company_sectors", rows.sectors(Acme="Tech"))
    old_archive, new_archive = (
        make_df(spark, "raw_filings", [raw_filing(income=usd)]) for usd in ("100", "7")
    )
    refresh(old_archive, aliases, sectors, out_dir)
    previous_release = {
        path: part_files(path) for path in rows.published(out_dir).values()
    }

    def fail_mid_export(profiles, path):
        Path(path).mkdir()
        Path(path, "part-00000.json").write_text("half written")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("lobbyledger.plans.publishing.export_profiles", fail_mid_export)
        refresh(new_archive, aliases, sectors, out_dir)
    assert {
        path: part_files(path) for path in rows.published(out_dir).values()
    } == previous_release

    files_before_retry = set(part_files(out_dir))
    for _ in range(2):
        assert refresh(new_archive, aliases, sectors, out_dir).first().spend_usd == 7
    paths = rows.published(out_dir)
    assert (
        ReleaseStore(spark, out_dir).numbers() == [1, 2]
        and not previous_release.keys() & paths.values()
    )
    assert [
        name for name in paths if files_before_retry.isdisjoint(part_files(paths[name]))
    ] == ["profiles"]


def test_refresh_recomputes_outputs_when_inputs_change(spark, aliases, out_dir):
    sectors = make_df(spark, "company_sectors", rows.sectors(Acme="Tech"))
    for income, study in [
        ("100", Study()),
        ("7", Study()),
        ("7", Study(split_year=2024)),
    ]:
        archive = make_df(spark, "raw_filings", [raw_filing(income=income)])
        assert refresh(
            archive, aliases, sectors, out_dir, study
        ).first().spend_usd == int(income)
        header, (record,) = read_csv_records(rows.published(out_dir)["growth"])
        assert header[1] == study.pre_column and f"{income}.0" in record


def test_refresh_rejects_exports_that_fail_reconciliation(
    spark, aliases, out_dir, monkeypatch
):
    sectors = make_df(spark, "company_sectors", rows.sectors(Acme="Tech"))
    mismatched_df = make_df(spark, "filings", [filing(usd=99)])
    monkeypatch.setattr(
        "lobbyledger.plans.refresh.build_filing_table", lambda *_: mismatched_df
    )
    with pytest.raises(ReconciliationError, match="99.00.*100.00"):
        refresh(
            make_df(spark, "raw_filings", [raw_filing()]), aliases, sectors, out_dir
        )
    assert not ReleaseStore(spark, out_dir).numbers()
