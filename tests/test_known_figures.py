"""Regression tests based on the annual totals disclosed by five large filers."""

import pytest

from lobbyledger import INDIA_CORRIDOR, Study, Topic, watchlist
from lobbyledger.operators import profiles, spend, topics
from lobbyledger.operators.findings import summarize
from tests.rows import filing, make_df, collect_sorted_tuples

# Disclosed spend in USD: (annual totals for 2020-2025, total under the India corridor issue codes).
DISCLOSED = {
    "Apple": ([9910000, 8370000, 14160000, 13420000, 10670000, 21280000], 70600000),
    "Boeing": ([16590000, 17232500, 16600000, 17900000, 14590000, 13270000], 91742500),
    "Goldman Sachs": ([4832000, 4090000, 3800000, 6430000, 4180000, 5480000], 19617000),
    "Google": ([10310000, 13035000, 14610000, 16195000, 16330000, 18735000], 71140000),
    "NVIDIA": ([None, None, 90000, 510000, 640000, 9340000], 10480000),
}


@pytest.fixture(scope="module")
def filings(spark):
    """Build synthetic filings that sum to the disclosed totals."""
    rows = []
    for company, (annual_totals, remaining_topic_usd) in DISCLOSED.items():
        for year, usd in enumerate(annual_totals, start=2020):
            if usd is not None:
                topic_usd = min(usd, remaining_topic_usd)
                remaining_topic_usd -= topic_usd
                rows.append(
                    filing(company, year, topic_usd, issue_codes=["TAX", "TRD"])
                )
                rows.append(filing(company, year, usd - topic_usd, issue_codes=["TAX"]))
    return make_df(spark, "filings", rows)


@pytest.fixture(scope="module")
def sectors(spark):
    return watchlist.build_sector_table(spark)


def test_growth_rates(filings, sectors):
    growth = spend.growth_rates(spend.annual_spend(filings, sectors)).drop(
        "brief_signal"
    )
    assert collect_sorted_tuples(growth) == [
        ("Apple", 9140000.0, 14882500.0, 62.8, "HIGH URGENCY"),
        ("Boeing", 16911250.0, 15590000.0, -7.8, "STABLE/DECLINING"),
        ("Goldman Sachs", 4461000.0, 4972500.0, 11.5, "ELEVATED"),
        ("Google", 11672500.0, 16467500.0, 41.1, "HIGH URGENCY"),
        ("NVIDIA", None, 2645000.0, None, "STABLE/DECLINING"),
    ]


def test_topic_share(filings, sectors):
    flagged_df = topics.flag_issue_codes(filings, INDIA_CORRIDOR)
    trend = topics.topic_trend(flagged_df, sectors, INDIA_CORRIDOR)
    share = topics.topic_share(
        spend.annual_spend(filings, sectors), trend, INDIA_CORRIDOR
    )
    assert collect_sorted_tuples(share) == [
        ("Apple", 77.8, 70.6, 90.7, 7.2),
        ("Boeing", 96.2, 91.7, 95.3, 4.5),
        ("Goldman Sachs", 28.8, 19.6, 68.1, 9.2),
        ("Google", 89.2, 71.1, 79.7, 18.1),
        ("NVIDIA", 10.6, 10.5, 99.1, 0.1),
    ]


def test_brief_report_metrics_lines(spark, filings, sectors):
    findings = summarize(filings, sectors)
    empty_briefs = make_df(spark, "brief_texts", [])
    report = profiles.build_brief_report(
        findings.companies, findings.annual, empty_briefs
    )
    assert [
        line.split("  |  ")[1:]
        for _, line in collect_sorted_tuples(report, "title", "metrics_line")
    ] == [
        ["6yr Total: $77.8M", "Signal: HIGH URGENCY", "2025 YoY: 99.4%"],
        ["6yr Total: $96.2M", "Signal: STABLE/DECLINING", "2025 YoY: -9.0%"],
        ["6yr Total: $28.8M", "Signal: ELEVATED", "2025 YoY: 31.1%"],
        ["6yr Total: $89.2M", "Signal: HIGH URGENCY", "2025 YoY: 14.7%"],
        ["6yr Total: $10.6M", "Signal: EMERGING PRESENCE", "2025 YoY: 1359.4%"],
    ]


def test_run_rate_doubles_rounded_half_year_spend(filings, sectors):
    rounded_rates = dict(
        collect_sorted_tuples(
            spend.annualize_partial_year(filings, sectors), "company", "run_rate_m"
        )
    )
    unrounded_df = spend.annualize_partial_year(filings, sectors, round_inputs=False)
    assert (rounded_rates["Apple"], rounded_rates["NVIDIA"]) == (42.6, 18.6)
    assert (
        dict(collect_sorted_tuples(unrounded_df, "company", "run_rate_m"))["NVIDIA"]
        == 18.68
    )


def test_custom_study_changes_metrics_and_column_names(filings, sectors):
    study = Study(
        split_year=2024, high_growth_pct=50, topic=Topic("tax", keywords=("levy",))
    )
    findings = summarize(filings, sectors, study)
    growth = spend.growth_rates(findings.annual, study)
    expected_apple_row = ("Apple", 11465000.0, 15975000.0, 39.3, "ELEVATED")
    assert collect_sorted_tuples(growth, *growth.columns[:5])[0] == expected_apple_row
    assert growth.columns[1:3] == ["pre_2024_avg", "post_2024_avg"]
    assert {"tax_filings", "tax_spend_m"} < set(
        profiles.company_profiles(findings, study).columns
    )


def test_watchlist_aliases_are_ranked_in_order(spark):
    alias_rows = collect_sorted_tuples(watchlist.build_alias_table(spark))
    assert (len(alias_rows), alias_rows[0]) == (42, (1, "Google", "GOOGLE"))
