"""Tests that releases are published atomically and their single-file outputs are self-contained."""

import csv
import json
from pathlib import Path

import pytest

from lobbyledger import Study, Topic
from lobbyledger.config import INDIA_CORRIDOR
from lobbyledger.operators import agencies, spend, topics
from lobbyledger.operators.findings import summarize
from lobbyledger.plans import publishing
from lobbyledger.plans.release import compare_releases, publish_release
from lobbyledger.sinks.releases import ReleaseStore
from lobbyledger.sources.tables import Tables
from tests import rows
from tests.comparing import assert_same_rows
from tests.rows import (
    read_csv_records,
    filing,
    make_df,
    published,
    collect_sorted_tuples,
)


def publish_texts(store, keep_others=True, **texts):
    with store.publishing(keep_others) as release_dir:
        Path(release_dir).mkdir(parents=True)
        for name, text in texts.items():
            Path(release_dir, name).write_text(text)
    return release_dir


def read_published_texts(out_dir):
    return {name: path.read_text() for name, path in published(out_dir).items()}


def test_summary_matches_individual_operators(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    filings_df = tables.filings
    sectors_df = tables.sectors
    findings = summarize(filings_df, sectors_df)
    flagged_df = topics.flag_issue_codes(filings_df, INDIA_CORRIDOR)
    for actual_df, expected_df in [
        (findings.annual, spend.annual_spend(filings_df, sectors_df)),
        (findings.trend, topics.topic_trend(flagged_df, sectors_df, INDIA_CORRIDOR)),
        (findings.intensity, spend.lobbying_intensity(filings_df)),
        (
            findings.agency_spend,
            agencies.agency_spend(agencies.explode_agencies(filings_df)),
        ),
    ]:
        assert actual_df.columns == expected_df.columns
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_release_files_are_self_contained(
    spark, awkward_dir, tmp_path, out_dir, spread_out
):
    tables = Tables(spark, awkward_dir)
    publish_release(tables.filings, tables.sectors, out_dir)
    files = published(out_dir)
    parts_dir = f"{tmp_path}/parts"
    expected_tables = publishing.all_tables(summarize(tables.filings, tables.sectors))
    publishing.write_tables(spark, expected_tables, parts_dir)
    names = (
        "annual_spend growth india agencies intensity heat_map india_trend india_share"
    )
    assert list(expected_tables) == [*names.split(), "india_sectors"]
    assert len(rows.part_files(f"{parts_dir}/agencies")) > 1
    for name in expected_tables:
        with files.pop(f"dashboard_{name}.csv").open(newline="") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        assert records and (header, records) == read_csv_records(f"{parts_dir}/{name}")
    profiles = json.loads(files.pop("company_profiles.json").read_text())
    companies = [
        name
        for (name,) in collect_sorted_tuples(
            tables.filings.select("company").dropna().distinct()
        )
    ]
    assert list(profiles) == companies and profiles["Zed"]["sector"] is None
    assert not files


def test_release_fully_replaces_previous_release(spark, out_dir):
    sectors_df = make_df(spark, "company_sectors", rows.sectors(Acme="Tech"))
    old_filings = [filing(usd=1e6, filing_uuid="a"), filing("Gone")]
    new_filings = [filing(usd=1e6, filing_uuid="a"), filing(year=2023, usd=545_000)]
    old_release = publish_release(
        make_df(spark, "filings", old_filings), sectors_df, out_dir
    )
    study = Study(topic=Topic("chips", ("wafer",)))
    new_release = publish_release(
        make_df(spark, "filings", new_filings), sectors_df, out_dir, study
    )
    assert (old_release.number, new_release.number) == (1, 2)
    assert (
        "dashboard_chips.csv" in new_release.outputs
        and "dashboard_india.csv" not in new_release.outputs
    )
    assert collect_sorted_tuples(compare_releases(spark, old_release, new_release)) == [
        ("heatmap", "Acme", "2022", 1.0, 1.0, "unchanged"),
        ("heatmap", "Acme", "2023", None, 0.6, "added"),
        ("intensity", "Acme", "spend_per_filing_k", 1000.0, 1545.0, "changed"),
        ("intensity", "Gone", "spend_per_filing_k", None, None, "removed"),
        ("profiles", "Acme", "total_spend_m", 1.0, 1.5, "changed"),
        ("profiles", "Gone", "total_spend_m", 0.0, None, "removed"),
    ]


def test_partial_failure_preserves_previous_dashboards(spark, out_dir, monkeypatch):
    sectors_df = make_df(spark, "company_sectors", rows.sectors(Acme="Tech"))
    original_write_csv = publishing.write_csv

    def export(usd):
        topic_filing = filing(usd=usd, agencies=["A"], specific_issues="India")
        publishing.export_dashboards(
            make_df(spark, "filings", [topic_filing]), sectors_df, out_dir
        )

    def read_dashboards():
        return {
            name: read_csv_records(path) for name, path in published(out_dir).items()
        }

    def fail_on_growth_write(df, path):
        if path.endswith("growth"):
            raise OSError("disk full")
        original_write_csv(df, path)

    export(1)
    previous_dashboards = read_dashboards()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(publishing, "write_csv", fail_on_growth_write)
        export(2)
    assert read_dashboards() == previous_dashboards and len(previous_dashboards) == 4
    export(3)
    assert all(
        read_dashboards()[name] != records
        for name, records in previous_dashboards.items()
    )
    assert len(ReleaseStore(spark, out_dir).unused()) == 2


def test_store_preserves_other_job_outputs_and_supports_rollback(spark, out_dir):
    store = ReleaseStore(spark, out_dir)
    assert store.current().number == 0 and store.unused() == []
    first_dir = publish_texts(store, a="a1", b="b1")
    second_dir = publish_texts(store, a="a2")
    assert (
        read_published_texts(out_dir) == {"a": "a2", "b": "b1"} and store.unused() == []
    )
    publish_texts(store, keep_others=False, a="a3")
    assert read_published_texts(out_dir) == {"a": "a3"}
    assert store.unused() == [first_dir, second_dir] and store.unused(n_kept=2) == []
    assert store.restore(1).number == 4
    assert read_published_texts(out_dir) == {"a": "a1", "b": "b1"}


def test_concurrent_publish_rejects_later_commit(spark, out_dir):
    store = ReleaseStore(spark, out_dir)
    with pytest.raises(FileExistsError), store.publishing():
        publish_texts(store, a="faster")
    assert read_published_texts(out_dir) == {"a": "faster"}
