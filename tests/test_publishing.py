"""Tests for published outputs: dashboards, profiles, prompts, briefs and the report."""

import json
from decimal import Decimal

import pytest

from lobbyledger.plans import prose
from lobbyledger.queries import reports
from lobbyledger.sinks.files import export_profiles, write_csv
from tests import rows
from tests.rows import (
    read_csv_records,
    part_files,
    published,
    collect_sorted_tuples,
    write_tables,
)


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in part_files(folder)
        for line in path.open(newline="\n")
    ]


def read_concatenated_text(folder):
    return "".join(path.read_bytes().decode() for path in part_files(folder))


def descending_sort_key(text):
    return (text == "", -float(text or 0))


def assert_sorted(folder, key):
    records = read_csv_records(folder)[1]
    assert records and records == sorted(records, key=key)


def test_dashboards_are_sorted_across_part_files(spark, data_dir, out_dir, spread_out):
    reports.export_dashboards(spark, data_dir, out_dir)
    assert len(part_files(published(out_dir)["agencies"])) > 1
    assert_sorted(published(out_dir)["annual_spend"], lambda record: record[:2])
    assert_sorted(
        published(out_dir)["growth"], lambda record: descending_sort_key(record[3])
    )
    assert_sorted(
        published(out_dir)["india"], lambda record: descending_sort_key(record[2])
    )
    assert_sorted(
        published(out_dir)["agencies"],
        lambda record: (record[0], descending_sort_key(record[2])),
    )


def test_rerun_replaces_dashboards_and_keeps_headers_when_empty(
    spark, data_dir, empty_dir, out_dir
):
    headers = {
        "annual_spend": "company,year,sector,annual_spend_usd,annual_spend_m",
        "growth": "company,pre_2022_avg,post_2022_avg,growth_pct,signal",
        "india": "company,india_filings,india_spend_usd,sample_issue,india_spend_m",
        "agencies": "company,agency,spend",
        "india_trend": "company,year,sector,spend,spend_m",
        "india_share": "company,total_spend_m,india_spend_m,india_share_pct,non_india_m",
    }
    for input_dir in (data_dir, empty_dir):
        reports.export_dashboards(spark, input_dir, out_dir)
        reports.export_corridor_dashboards(spark, input_dir, out_dir)
    for name, header in headers.items():
        assert read_csv_records(published(out_dir)[name]) == (header.split(","), [])


def test_large_means_are_written_without_exponent_or_precision_loss(spark, out_dir):
    means = [14882500.0, -20244775.75, 1e8 / 3, 0.5, 1e15]
    write_csv(
        spark.createDataFrame([(mean,) for mean in means], "mean double"), out_dir
    )
    assert read_csv_records(out_dir)[1] == [[repr(mean)] for mean in means]


def test_corridor_totals_reconcile(spark, data_dir, out_dir):
    reports.export_corridor_dashboards(spark, data_dir, out_dir)
    assert_sorted(
        published(out_dir)["india_share"], lambda record: descending_sort_key(record[3])
    )
    *sector_totals, grand_total = read_csv_records(published(out_dir)["india_sectors"])[
        1
    ]
    _, trend_records = read_csv_records(published(out_dir)["india_trend"])
    trend_usd = sum(Decimal(record[3]) for record in trend_records)
    assert grand_total[0] == ""
    assert (
        Decimal(grand_total[1])
        == sum(Decimal(record[1]) for record in sector_totals)
        == trend_usd
    )


def test_profile_export_preserves_nulls(spark, awkward_dir, out_dir):
    for _ in range(2):
        profiles_df = reports.company_profiles(spark, awkward_dir, out_dir)
    expected = {row.company: row.asDict() for row in profiles_df.collect()}
    exported = read_json_lines(f"{out_dir}/profiles")
    assert len(exported) == len(expected) and expected["Zed"]["sector"] is None
    assert {profile["company"]: profile for profile in exported} == expected


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_keyed_profiles_export_as_single_json_object(
    spark, request, out_dir, spread_out, folder
):
    profiles_df = reports.company_profiles(spark, request.getfixturevalue(folder))
    export_profiles(profiles_df, out_dir, keyed=True)
    exported = json.loads(read_concatenated_text(out_dir))
    actual = [{"company": company, **fields} for company, fields in exported.items()]
    assert actual == [row.asDict() for row in profiles_df.orderBy("company").collect()]


def test_prompts_include_all_profile_fields(spark, any_dir):
    profiles_by_company = {
        row.company: row for row in reports.company_profiles(spark, any_dir).collect()
    }
    prompts = reports.brief_prompts(spark, any_dir).collect()
    assert sorted(row.company for row in prompts) == sorted(profiles_by_company)
    for row in prompts:
        profile = profiles_by_company[row.company]
        growth_text = (
            "n/a" if profile.growth_pct is None else f"{profile.growth_pct:+.1f}%"
        )
        assert (row.total_text, row.growth_text) == (
            f"${profile.total_spend_m:.1f}M",
            growth_text,
        )
        expected_substrings = [
            row.company,
            profile.sector or "n/a",
            row.total_text,
            growth_text,
            profile.signal,
        ]
        expected_substrings += [profile.top_agencies, profile.sample_issue]
        expected_substrings += [
            f"{profile.india_filings}, worth ${profile.india_spend_m:.2f}M"
        ]
        expected_substrings += ["priority", "trajectory", "implication"]
        assert all(substring in row.prompt for substring in expected_substrings)
    filings_df = spark.read.parquet(f"{any_dir}/filings.parquet")
    first_filing = filings_df.where("company IS NOT NULL").orderBy("ingest_seq").first()
    assert [row.company for row in prompts if row.is_sample] == [first_filing.company]


def test_prompts_accept_custom_template(spark, tmp_path):
    input_dir = write_tables(tmp_path, filings=[rows.filing()])
    prompts_df = reports.brief_prompts(
        spark, input_dir, template="{company}: {total_text} {growth_text}"
    )
    assert prompts_df.first().prompt == "Acme: $0.0M +0.0%"


def test_report_contains_header_and_all_sections_in_order(
    spark, any_dir, out_dir, spread_out
):
    for _ in range(2):
        sections = sorted(reports.brief_report(spark, any_dir, out_dir).collect())
    header, body = read_concatenated_text(out_dir).split("=" * 60 + "\n\n")
    assert "2025 covers Q1 and Q2 only" in header
    separator = "-" * 60
    assert body == "".join(
        f"{s.title}\n{s.metrics_line}\n{separator}\n{s.brief}\n\n" for s in sections
    )


def test_analysis_succeeds_with_no_topic_matches(spark, tmp_path, out_dir):
    csv_lines = [
        "a,2021,Q1,Acme,,,1000,,tax,A",
        "b,2022,Q1,Acme,,,2000,,tax,A|B",
        "c,x,Q1,Acme,,,1,,,",
    ]
    records = [{"csv_text": line} for line in csv_lines]
    input_dir = write_tables(
        tmp_path, pull_records=records, company_sectors=rows.sectors(Acme="Tech")
    )
    for _ in range(2):
        findings_df = reports.analyse_csv_pull(spark, input_dir, out_dir)
    assert collect_sorted_tuples(findings_df) == [
        ("Acme", 100.0, "HIGH URGENCY", 0, 2, 1.5)
    ]
    expected_counts = dict(
        annual_spend=2, growth=1, india=0, agencies=2, intensity=1, heat_map=1
    )
    assert {
        name: len(read_csv_records(published(out_dir)[name])[1])
        for name in expected_counts
    } == expected_counts
    (profile,) = read_json_lines(published(out_dir)["profiles"])
    assert profile["top_agencies"] == "A, B"
    assert rows.report(out_dir)["total_spend_usd"] == 3000
    assert rows.report(f"{out_dir}/load")["bad_years"] == 1


def stand_in(label, failing_prompts=()):
    """Return a stub brief writer that prefixes each response with `label` to identify the run."""

    def generate(prompt):
        if prompt in failing_prompts:
            raise TimeoutError("no answer")
        return f"{label} {prompt}"

    return prose.BriefWriter("stand-in", lambda: generate)


def test_only_failed_and_stale_briefs_are_regenerated(spark, out_dir):
    def make_prompts(**prompts_by_company):
        return spark.createDataFrame(
            list(prompts_by_company.items()), "company string, prompt string"
        )

    first_df = prose.generate_briefs(
        make_prompts(A="a", B="b", C="c"), stand_in("first", ["b"]), out_dir
    )
    assert collect_sorted_tuples(first_df, "company", "brief", "error")[1] == (
        "B",
        None,
        "TimeoutError: no answer",
    )
    second_df = prose.generate_briefs(
        make_prompts(A="a", B="b", C="new"), stand_in("second"), out_dir
    )
    assert collect_sorted_tuples(second_df, "brief") == [
        ("first a",),
        ("second b",),
        ("second new",),
    ]


def test_completed_brief_batches_persist_after_interruption(
    spark, out_dir, monkeypatch
):
    prompts_df = spark.range(30).selectExpr(
        "string(id) AS company", "string(id) AS prompt"
    )
    original_upsert = prose.UpsertTable.upsert

    def interrupt_second_batch(table, briefs_df, batch):
        if batch == 1:
            raise KeyboardInterrupt
        original_upsert(table, briefs_df, batch)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(prose.UpsertTable, "upsert", interrupt_second_batch)
        prose.generate_briefs(
            prompts_df, stand_in("first"), out_dir, batch_size=10, tasks=2
        )
    briefs_df = prose.generate_briefs(
        prompts_df, stand_in("second"), out_dir, batch_size=10, tasks=2
    )
    labels = [row.brief.split()[0] for row in briefs_df.collect()]
    assert len(labels) == 30 and 0 < labels.count("first") < 30


def test_fact_drafts_cover_every_company(spark, data_dir):
    totals = dict(
        collect_sorted_tuples(
            reports.brief_prompts(spark, data_dir), "company", "total_text"
        )
    )
    drafts = reports.generate_brief_prose(spark, data_dir).collect()
    assert sorted(row.company for row in drafts) == sorted(totals)
    assert all(
        totals[row.company] in row.brief and row.writer == "fact-draft"
        for row in drafts
    )


def test_briefs_with_unsupported_topics_are_quarantined(spark, tmp_path, out_dir):
    # Synthetic briefs.
    briefs = {
        "Acme": "On WAFERS and levies.",
        "Zed": "A levy.",
        "Moo": "",
        "Void": None,
    }
    terms = [
        ("chips", "keyword", "Wafer"),
        ("tax", "keyword", "lev"),
        ("tax", "issue_code", "TAX"),
    ]
    filings = [
        rows.filing(usd=None, issue_codes=["TAX"], specific_issues="levy"),
        *[rows.filing(usd=5, issue_codes=["TAX"])] * 2,
        rows.filing("Zed", specific_issues="wafer levy"),
        rows.filing("Moo", specific_issues="wafer"),
    ]
    input_tables = {
        "brief_texts": [
            {"company": company, "brief": brief} for company, brief in briefs.items()
        ],
        "topic_terms": rows.terms(*terms),
    }
    reports.audit_brief_claims(
        spark, write_tables(tmp_path / "first", **input_tables), out_dir
    )
    input_dir = write_tables(tmp_path / "second", filings=filings, **input_tables)
    assert collect_sorted_tuples(
        reports.audit_brief_claims(spark, input_dir, out_dir)
    ) == [
        ("Acme", "chips", 0, 0.0, None, "unsupported", True),
        ("Acme", "tax", 3, 10.0, 2, "supported", True),
        ("Zed", "chips", 1, 100.0, 4, "omitted", False),
        ("Zed", "tax", 1, 100.0, 4, "supported", False),
    ]
    held_df, cleared_df = (
        spark.read.parquet(str(published(out_dir)[name]))
        for name in ("held", "cleared")
    )
    assert collect_sorted_tuples(held_df) == [("Acme", briefs.pop("Acme"), ["chips"])]
    assert dict(collect_sorted_tuples(cleared_df)) == briefs
