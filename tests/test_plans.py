"""Tests for the physical plan properties that queries need to scale to large data."""

import re

import pytest

from lobbyledger.operators.filters import filter_years
from lobbyledger.queries import catalog
from lobbyledger.sinks.files import write_filing_table
from lobbyledger.sources.tables import read_filing_table
from tests.plans import get_scanned_columns, get_operator_input_columns, get_query_plan

QUERIES = catalog()
QUERIES_WITH_PYTHON_TASKS = {"approx_company_peers", "generate_brief_prose"}


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_product_forced_broadcast_or_unexpected_python_udf(
    spark, data_root, spread_out, stored_plans, name
):
    result_df = QUERIES[name](spark, f"{data_root}/sf0.001")
    plans = "\n".join([*stored_plans, get_query_plan(result_df)])
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plans)
    assert bool(re.search("InPandas|InArrow|EvalPython", plans)) == (
        name in QUERIES_WITH_PYTHON_TASKS
    )


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("growth_rates", "company filing_year lobbying_spend sector"),
        ("topic_share_apportioned", "company lobbying_spend issue_codes"),
        (
            "resolve_entities",
            "ingest_seq income expenses client name alias alias_rank company",
        ),
        (
            "inhouse_outside_spend",
            "ingest_seq filing_uuid filing_year income expenses client registrant name"
            " alias alias_rank company",
        ),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, name, needed):
    assert get_scanned_columns(QUERIES[name](spark, data_dir)) == set(needed.split())


def test_year_filters_are_pushed_down(spark, tables, out_dir):
    partial_year_plan = get_query_plan(
        QUERIES["annualize_partial_year"](spark, tables.folder)
    )
    assert "In(filing_year, [2024,2025])" in partial_year_plan
    write_filing_table(tables.filings, out_dir)
    single_year_plan = get_query_plan(
        filter_years(read_filing_table(spark, out_dir), [2021])
    )
    assert re.search(r"PartitionFilters: .*filing_year#\d+ = 2021", single_year_plan)


@pytest.mark.parametrize(
    "name",
    [
        "sector_leaders",
        "agency_top_companies",
        "top_agencies",
        "suggest_topic_keywords",
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize("name", ["crawl_filing_pages", "acquire_filings"])
def test_page_bodies_are_not_shuffled(spark, data_root, spread_out, stored_plans, name):
    QUERIES[name](spark, f"{data_root}/sf0.001")
    shuffle_inputs = get_operator_input_columns("Exchange", stored_plans)
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)


def test_profiles_do_not_sort_issue_text(spark, data_root, spread_out, stored_plans):
    QUERIES["company_profiles"](spark, f"{data_root}/sf0.001")
    assert "SortAggregate" not in "".join(stored_plans)
    sort_inputs = get_operator_input_columns("Sort", stored_plans)
    assert sort_inputs and not any(
        "specific_issues" in columns or {"sample_issue", "ingest_seq"} <= columns
        for columns in sort_inputs
    )


def test_exposure_dashboard_filters_before_aggregating(spark, data_root, stored_plans):
    QUERIES["export_dashboards"](spark, f"{data_root}/sf0.001")
    (plan,) = [plan for plan in stored_plans if "sample_issue" in plan]
    assert re.search(r"\(2\) Filter.*\n.*\nCondition .*specific_issues", plan)
    assert "sector" not in plan


@pytest.mark.parametrize(
    ("name", "column"),
    [("scan_filing_pages", "body"), ("suggest_topic_keywords", "specific_issues")],
)
def test_wide_columns_are_scanned_once(spark, data_root, stored_plans, name, column):
    result_df = QUERIES[name](spark, f"{data_root}/sf0.001")
    scans = re.findall(
        r"ReadSchema: (.*)", "\n".join([*stored_plans, get_query_plan(result_df)])
    )
    assert sum(f"{column}:" in scan and "rejected:" not in scan for scan in scans) == 1


def test_bundles_reuse_previous_materialized_level(spark, data_root, stored_plans):
    QUERIES["issue_agency_bundles"](spark, f"{data_root}/sf0.001")
    assert (
        max(
            len(get_operator_input_columns("Generate", [plan])) for plan in stored_plans
        )
        == 1
    )


def test_acquire_filings_scans_page_bodies_once(spark, data_root, stored_plans):
    QUERIES["acquire_filings"](spark, f"{data_root}/sf0.001")
    scans = re.findall(r"ReadSchema: (.*)", "\n".join(stored_plans))
    assert sum("body:" in scan for scan in scans) == 1


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [("company_profiles", 3), ("brief_prompts", 3), ("publish_release", 2 * 4)],
)
def test_outputs_reuse_shared_summary(spark, data_root, stored_plans, name, n_scans):
    result_df = QUERIES[name](spark, f"{data_root}/sf0.001")
    plans = "\n".join([*stored_plans, get_query_plan(result_df)])
    assert len(re.findall(r"Location: .*/filings.parquet", plans)) == n_scans
