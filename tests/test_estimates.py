"""Tests that compare approximate aggregations with exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from lobbyledger.operators import estimates as operators
from lobbyledger.queries import estimates
from lobbyledger.sources.tables import Tables
from tests.rows import filing, make_df, collect_sorted_tuples


def contacts_by_span(filings):
    contacts = defaultdict(list)
    for row in filings.where("filing_year IS NOT NULL").collect():
        for agency in {name.strip() for name in row.agencies or [] if name} - {
            "",
            "nan",
        }:
            contacts[agency, str(row.filing_year)].append(row)
            contacts[agency, "all"].append(row)
    return contacts


def assert_reach_estimates(actual, filings):
    contacts = contacts_by_span(filings)
    assert collect_sorted_tuples(actual, "agency", "span") == sorted(contacts)
    for row in actual.collect():
        group = contacts[row.agency, row.span]
        n_companies = len({r.company for r in group} - {None})
        n_registrants = len({r.registrant_name for r in group} - {None, ""})
        assert row.n_filings == len(group)
        assert row.approx_companies == pytest.approx(n_companies, rel=0.04)
        assert row.approx_registrants == pytest.approx(n_registrants, rel=0.04)


def test_agency_reach_for_any_range_of_stored_years(spark, any_dir, out_dir):
    filings = Tables(spark, any_dir).filings
    assert_reach_estimates(
        estimates.approx_agency_reach(spark, any_dir, out_dir), filings
    )
    sketches = spark.read.parquet(f"{out_dir}/sketches").where(
        "year BETWEEN 2021 AND 2023"
    )
    filings_in_range = filings.where("filing_year BETWEEN 2021 AND 2023")
    assert_reach_estimates(operators.estimate_agency_reach(sketches), filings_in_range)


def test_agency_reach_with_high_and_zero_cardinality(spark):
    distinct_company_rows = [
        filing(f"C{n}", 2020 + n % 3, agencies=["A"]) for n in range(40_000)
    ]
    filings = make_df(
        spark,
        "filings",
        [*distinct_company_rows, filing(None, agencies=["B"], registrant_name="")],
    )
    assert_reach_estimates(
        operators.estimate_agency_reach(operators.agency_reach_sketches(filings)),
        filings,
    )


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.1"


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    tables = Tables(spark, folder)
    filings_with_sector = tables.filings.join(tables.sectors, "company")
    groups = defaultdict(list)
    amounts = filings_with_sector.select(
        "sector", "filing_year", "lobbying_spend"
    ).dropna()
    for sector, year, usd in amounts.collect():
        groups[sector, year].append(float(usd))
    actual = estimates.approx_spend_quantiles(spark, folder).collect()
    assert sorted(tuple(row[:2]) for row in actual) == sorted(groups)
    for row in actual:
        usd = np.array(groups[row.sector, row.year])
        assert (row.n_filings, row.min_usd, row.max_usd) == (
            len(usd),
            usd.min(),
            usd.max(),
        )
        for quantile, value in [
            (0.5, row.p50_usd),
            (0.9, row.p90_usd),
            (0.99, row.p99_usd),
        ]:
            assert value in usd
            assert (usd < value).sum() <= (quantile + 0.001) * len(usd) + 1
            assert (usd <= value).sum() >= (quantile - 0.001) * len(usd) - 1


def assert_top_firms(actual, filings, error):
    counts = defaultdict(Counter)
    for row in filings.where("registrant_name <> ''").collect():
        for code in set(filter(None, row.issue_codes or [])):
            counts[code][row.registrant_name] += 1
    firms_by_code = defaultdict(list)
    for row in sorted(actual.collect()):
        firms_by_code[row.issue_code].append(row)
    assert firms_by_code.keys() == counts.keys()
    for code, firms in firms_by_code.items():
        tolerance = error * counts[code].total()
        assert [row.firm_rank - 1 for row in firms] == list(
            range(min(10, len(counts[code])))
        )
        assert firms == sorted(
            firms, key=lambda row: (-row.approx_filings, row.registrant_name)
        )
        assert {row.code_filings for row in firms} == {counts[code].total()}
        true_counts = [counts[code].pop(row.registrant_name) for row in firms]
        assert [row.approx_filings for row in firms] == pytest.approx(
            true_counts, abs=tolerance
        )
        assert max(counts[code].values(), default=0) <= min(true_counts) + 2 * tolerance


def test_top_registrants(spark, folder):
    actual = estimates.approx_top_registrants(spark, folder)
    assert_top_firms(actual, Tables(spark, folder).filings, error=0.001)


def test_top_registrants_when_sketch_capacity_is_exceeded(spark):
    uniform_rows = [
        filing(registrant_name=f"F{n}", issue_codes=["EVEN", "HOT"])
        for n in range(30_000)
    ]
    heavy_hitters = [f"F{n}" for n in range(15) for _ in range(n * 40)]
    skewed_rows = [
        filing(registrant_name=name, issue_codes=["HOT"]) for name in heavy_hitters
    ]
    filings = make_df(spark, "filings", uniform_rows + skewed_rows)
    assert_top_firms(operators.top_registrants(filings), filings, error=0.001)
