"""Operator tests on small inputs, checked against hand-computed or brute-force results."""

import itertools
import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from lobbyledger.operators import (
    agencies,
    entities,
    ingest,
    issues,
    profiles,
    ranking,
    registrants,
    reliability,
    spend,
    terms,
)
from lobbyledger.operators.findings import summarize
from lobbyledger.operators.filters import filter_dated, filter_labelled
from lobbyledger.sources.tables import Tables
from tests import rows
from tests.comparing import assert_same_rows
from tests.plans import measure
from tests.rows import activity, filing, make_df, raw_filing, collect_sorted_tuples


def test_spend_is_income_if_positive_else_expenses(spark):
    with_spend = [
        ("100", "50"),
        ("0", "50"),
        (None, "50"),
        ("-5", "50"),
        ("abc", "50"),
        (None, "-5"),
    ]
    zero_spend = [(None, None), ("", "0.00"), ("-5", None)]
    raw_filings = [
        raw_filing(income=income, expenses=expenses)
        for income, expenses in with_spend + zero_spend
    ]
    spend_df = ingest.drop_zero_spend(
        ingest.resolve_spend(make_df(spark, "raw_filings", raw_filings))
    )
    assert [
        usd
        for _, usd in collect_sorted_tuples(spend_df, "ingest_seq", "lobbying_spend")
    ] == [100, *[50] * 4, -5]


def test_flatten_filings_sorts_deduplicates_and_truncates(spark):
    mixed = [
        activity("TRD", "tariffs", ["SENATE", '{"id": 2, "name": "HOUSE"}']),
        activity("TAX", "R&D credit"),
        None,
        activity(
            "TRD", "", ['{"name": "SENATE"}', '{"id": 0}', '{"name": "CUT', "", None]
        ),
    ]
    oversized = [activity(text="🚀" * 700, entities=list("HGFEDCBA"))]
    raw_filings = [
        raw_filing(lobbying_activities=activities)
        for activities in (mixed, oversized, [], None)
    ]
    flattened_df = ingest.flatten_filings(make_df(spark, "raw_filings", raw_filings))
    assert collect_sorted_tuples(
        flattened_df, "ingest_seq", "issue_codes", "specific_issues", "agencies"
    ) == [
        (1, ["TAX", "TRD"], "tariffs | R&D credit", ["HOUSE", "SENATE"]),
        (2, [], "🚀" * 600, list("ABCDEF")),
        (3, [], "", []),
        (4, [], "", []),
    ]


def test_deduplication_is_idempotent_and_ignores_row_order(tables):
    deduplicated_df = ingest.dedup_filings(tables.filings)
    shuffled_df = tables.filings.orderBy(F.rand(1)).repartition(7)
    assert_same_rows(
        ingest.dedup_filings(ingest.dedup_filings(shuffled_df)).collect(),
        deduplicated_df.collect(),
    )


def test_compact_pulls_unions_by_column_name(spark):
    older_df = make_df(
        spark, "filings", [filing("Acme", filing_uuid="a"), filing(filing_uuid="b")]
    )
    newer_df = make_df(
        spark, "filings", [filing("Zed", filing_uuid="a"), filing(filing_uuid="b")]
    )
    newer_df = newer_df.select(newer_df.columns[::-1]).drop("posted_at")
    compacted_df = ingest.compact_pulls(older_df, newer_df)
    assert compacted_df.columns == [*older_df.columns, "n_copies", "conflicting"]
    actual = collect_sorted_tuples(
        compacted_df, "filing_uuid", "company", "n_copies", "conflicting"
    )
    assert actual == [("a", "Acme", 2, True), ("b", "Acme", 2, False)]


def test_running_sums_carry_across_partition_boundaries(spark, spread_out):
    rng = random.Random(0)
    records = [(rng.choice("aaaaaabcd"), n, rng.randint(-9, 9)) for n in range(500)]
    df = spark.createDataFrame(records, "key string, place int, value int")
    sums_df = ranking.running_sums(
        df, ["key"], [F.desc("place")], {"sum": F.col("value")}
    )
    expected = [
        (
            *row,
            sum(
                v
                for key, position, v in records
                if key == row[0] and position >= row[1]
            ),
            sum(v for key, _, v in records if key == row[0]),
        )
        for row in records
    ]
    assert collect_sorted_tuples(sums_df, *df.columns, "sum", "sum_overall") == sorted(
        expected
    )


@pytest.mark.parametrize("n_hot", [0, 2000])
def test_splitting_only_hot_keys_matches_splitting_all_keys(spark, spread_out, n_hot):
    key_expr = (
        f"CASE WHEN id < {n_hot} THEN -1 WHEN id % 97 > 0 THEN id % 300 END AS key"
    )
    df = spark.range(4000).selectExpr(key_expr, "id AS place", "id % 19 - 9 AS value")
    compute_sums = partial(
        ranking.running_sums, df, ["key"], ["place"], {"sum": F.col("value")}
    )
    actual_df = compute_sums(slice_all=False)
    expected_df = compute_sums()
    assert collect_sorted_tuples(
        actual_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert (
        actual_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )
    assert measure(actual_df, "shuffleRecordsWritten") < 4100


def test_profile_defaults_and_agency_ties(spark):
    filings = [
        filing("Acme", 2020, 5, agencies=["C", " B ", "A", "", "nan"]),
        filing("Acme", 2022, 9, agencies=["D"], specific_issues=""),
        filing("Acme", 2022, None, specific_issues="b"),
        filing("Acme", 2022, None, specific_issues="a"),
        filing("New", 2023, 2_000_000, specific_issues="Mumbai " + "x" * 300),
        filing("Unmapped", 2020, 1_000_000),
        filing(None),
    ]
    sectors_df = make_df(
        spark, "company_sectors", rows.sectors(Acme="Tech", New="Tech")
    )
    findings = summarize(make_df(spark, "filings", filings), sectors_df)
    assert collect_sorted_tuples(profiles.company_profiles(findings)) == [
        ("Acme", "Tech", 0.0, 80.0, "HIGH URGENCY", "D, A, B", 0, 0.0, "b"),
        (
            "New",
            "Tech",
            2.0,
            None,
            "STABLE/DECLINING",
            "N/A",
            1,
            2.0,
            "Mumbai " + "x" * 243,
        ),
        ("Unmapped", None, 0.0, 0.0, "UNKNOWN", "N/A", 0, 0.0, ""),
    ]


def test_split_spend_sums_to_total_spend(tables):
    mix_df = agencies.agency_focus_mix(tables.filings, tables.agency_directory)
    positive_spend_df = filter_labelled(tables.filings).where("lobbying_spend > 0")
    with_agencies_df = positive_spend_df.join(
        agencies.explode_agencies(positive_spend_df), "ingest_seq", "left_semi"
    )
    split_total = mix_df.agg(F.sum("split_usd")).first()[0]
    assert (
        round(split_total, 2)
        == with_agencies_df.agg(F.sum("lobbying_spend")).first()[0]
    )


def test_agency_directory_join_matches_inline_lookup(spark, any_dir):
    tables = Tables(spark, any_dir)
    inline_df = agencies.agency_focus_mix(tables.filings, tables.agency_directory)
    joined_df = agencies.agency_focus_mix(
        tables.filings, tables.agency_directory, max_inline=1
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(inline_df)


def test_issue_contributions_match_brute_force_and_sum_to_growth(spark, any_dir):
    tables = Tables(spark, any_dir)
    period_years = defaultdict(lambda: [set(), set()])
    period_spend = defaultdict(lambda: [0.0, 0.0])
    for row in filter_dated(tables.filings).collect():
        period_years[row.company][row.year >= 2022].add(row.year)
        codes = set(filter(None, row.issue_codes or [])) or {"(none)"}
        for code in codes:
            period_spend[row.company, code][row.year >= 2022] += float(
                row.lobbying_spend or 0
            ) / len(codes)
    contributions_df = issues.growth_by_issue(tables.filings)
    assert {tuple(row[:2]): list(row[2:4]) for row in contributions_df.collect()} == {
        key: pytest.approx(
            [usd / len(years) for usd, years in zip(amounts, period_years[key[0]])],
            abs=1e-6,
        )
        for key, amounts in period_spend.items()
        if all(period_years[key[0]])
    }
    growth_df = spend.growth_rates(spend.annual_spend(tables.filings, tables.sectors))
    totals_df = contributions_df.groupBy("company").agg(
        F.sum("contribution_pct").alias("points")
    )
    for row in totals_df.join(growth_df, "company").collect():
        assert row.points == pytest.approx(row.growth_pct, abs=0.0501)


@pytest.mark.parametrize("kinds", [["keyword", "issue_code"], ["issue_code"]])
def test_topic_terms_join_matches_inline_lookup(spark, any_dir, kinds):
    tables = Tables(spark, any_dir)
    terms_df = tables.topic_terms.where(F.col("kind").isin(kinds))
    inline_df = terms.match_topics(tables.filings, terms_df)
    joined_df = terms.match_topics(tables.filings, terms_df, max_inline_terms=1)
    assert_same_rows(joined_df.select(inline_df.columns).collect(), inline_df.collect())


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    return min(
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
    )


def test_alias_suggestions_match_brute_force(spark):
    base_names = [
        "".join(chars)
        for n in range(1, 5)
        for chars in itertools.product("AÉ𝔸", repeat=n)
    ]
    known_aliases = random.Random(0).sample(base_names, 12)
    raw_df = make_df(
        spark,
        "raw_filings",
        [raw_filing(client=f"The {name}, Inc.") for name in base_names],
    )
    aliases_df = make_df(
        spark, "company_aliases", rows.aliases(*zip(known_aliases, known_aliases))
    )
    expected = []
    for name in base_names:
        distance, rank = min(
            (edit_distance(name, alias), n) for n, alias in enumerate(known_aliases)
        )
        if distance <= 1:
            expected.append(
                (
                    f"The {name}, Inc.",
                    known_aliases[rank],
                    known_aliases[rank],
                    distance,
                )
            )
    assert collect_sorted_tuples(
        entities.suggest_aliases(raw_df, aliases_df)
    ) == sorted(expected)


@pytest.mark.parametrize("min_shared", [1, 2, 3, 4])
def test_competitors_match_brute_force_with_skewed_firms(spark, min_shared):
    rng = random.Random(min_shared)
    company_firms = {
        f"C{n}": {f"F{firm}" for firm in range(25) if rng.random() < 2 / (firm + 2.5)}
        for n in range(60)
    }
    filings = [
        filing(company, registrant_name=firm)
        for company in company_firms
        for firm in company_firms[company]
    ]
    sectors_df = make_df(
        spark, "company_sectors", rows.sectors(**dict.fromkeys(company_firms, "Tech"))
    )
    pairs_df = registrants.find_competitors_sharing_firms(
        make_df(spark, "filings", filings), sectors_df, min_shared
    )
    assert collect_sorted_tuples(pairs_df) == [
        (a, b, "Tech", n_shared, n_shared / len(company_firms[a] | company_firms[b]))
        for a, b in itertools.combinations(sorted(company_firms), 2)
        if (n_shared := len(company_firms[a] & company_firms[b])) >= min_shared
    ]


def test_outliers_use_inclusive_bounds_and_require_six_filings(spark):
    amounts = {
        "Six": [10, 10.01, 70, 90, 639.99, 640],
        "Five": [1, 100, 100, 100, 9000],
    }
    filings = [
        filing(company, usd=usd, registrant_name="F")
        for company in amounts
        for usd in amounts[company]
    ]
    outliers_df = reliability.find_spend_outliers(make_df(spark, "filings", filings))
    actual = collect_sorted_tuples(
        outliers_df, "lobbying_spend", "median_spend", "ratio", "direction"
    )
    assert actual == [(10, 80, 0.125, "low"), (640, 80, 8.0, "high")]
