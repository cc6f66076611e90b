"""Test queries on small datasets against manually calculated results."""

import hashlib
from datetime import date, datetime

import pytest

from lobbyledger.queries import catalog
from tests import rows
from tests.comparing import assert_same_rows
from tests.rows import activity, filing, raw_filing, write_tables

SECTORS = rows.sectors(Acme="Tech", Zed="Tech", Moo="Farm", Void=None)
ALIASES = rows.aliases(("Acme", "ACME INC"), ("Zed", "ZED CO"))


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        input_tables = {
            "company_sectors": SECTORS,
            "company_aliases": ALIASES,
            **tables,
        }
        result_df = catalog()[query_name](spark, write_tables(tmp_path, **input_tables))
        assert_same_rows(result_df.collect(), expected)

    return assert_query_result


def version(
    uuid,
    posted_iso,
    usd,
    filing_type="report",
    client="ACME INC",
    client_id=1,
    **fields,
):
    posted_at = posted_iso and datetime.fromisoformat(posted_iso)
    fields |= {
        "filing_type": filing_type,
        "posted_at": posted_at,
        "client_id": client_id,
    }
    return raw_filing(uuid, client, income=str(usd), **fields)


def test_duplicate_audit(check):
    expected = [
        ("filings", 5, 1, 2, 2, 1, 3),
        ("raw_filings", 3, 1, 2, 0, 0, 1),
        ("combined", 8, 2, 3, 3, 2, 3),
    ]
    filings = [filing(filing_uuid=uuid) for uuid in ("a", "a", "a", "", None)]
    raw_filings = [raw_filing(uuid) for uuid in ("", "A", None)]
    check("duplicate_audit", expected, filings=filings, raw_filings=raw_filings)


def test_ingest_audit_counts_each_alias_row(check):
    aliases = rows.aliases(
        *[("Acme", "ACME INC")] * 2, ("Zed", "ACME INC"), ("Moo", "MOO")
    )
    raw_filings = [
        raw_filing(income="125000"),
        raw_filing(income="0"),
        raw_filing(year="2019"),
    ]
    expected = [
        ("request", "Acme", "ACME INC", 2022, 2, 250_000.0, 0.2),
        ("request", "Zed", "ACME INC", 2022, 1, 125_000.0, 0.1),
        ("company", "Acme", None, None, 2, 250_000.0, 0.2),
        ("company", "Zed", None, None, 1, 125_000.0, 0.1),
        ("company", "Moo", None, None, 0, 0.0, 0.0),
    ]
    check("ingest_audit", expected, raw_filings=raw_filings, company_aliases=aliases)


def test_resolve_entities(check):
    aliases = rows.aliases(
        ("Zed", "BOTH"), ("Acme", "BOTH"), *[("Acme", "ACME INC")] * 2
    )
    raw_filings = [
        raw_filing(client=name) for name in (*["ACME INC"] * 2, "ACME INC ", "BOTH", "")
    ]
    expected = [
        ("ACME INC", "Acme", "resolved", 2, 200.0),
        ("ACME INC ", None, "unlisted", 1, 100.0),
        ("BOTH", "Zed", "ambiguous", 1, 100.0),
    ]
    raw_filings.append(raw_filing(ingest_seq=1))
    check(
        "resolve_entities", expected, raw_filings=raw_filings, company_aliases=aliases
    )


def test_truncation_loss(check):
    padding = activity(text="\N{GRINNING FACE}" * 592, entities=list("ABCDEF"))
    at_limit = [padding, activity(text="India", entities=["A", ""])]
    over_limit = [padding, activity(text=" India", entities=['{"name": "G"}', "A "])]
    raw_filings = [
        raw_filing(lobbying_activities=at_limit),
        raw_filing(lobbying_activities=over_limit),
    ]
    check("truncation_loss", [(2022, 2, 1, 1, 1, 2, 2, 1)], raw_filings=raw_filings)


def test_amendment_adjusted_spend(check):
    raw_filings = [
        version("a", "2022-04-20", 100),
        version("b", "2022-06-01", 70, "amendment", "ZED CO"),
        version("c", None, 900, "amendment"),
        version("d", "2022-04-20", 5, client_id=2),
        version("e", "2022-04-20", 8, "termination", client_id=2),
        version("a", "2023-01-01", 1),
    ]
    expected = [
        ("Acme", 2022, 4, 3, 1013.0, 8.0, 1005.0),
        ("Zed", 2022, 1, 0, 70.0, 70.0, 0.0),
    ]
    check("amendment_adjusted_spend", expected, raw_filings=raw_filings)


def test_spend_revision_history(check):
    raw_filings = [
        version("a", "2022-04-30 23:59:59", 100),
        version("b", "2022-05-02", 500, "amendment"),
        version("c", "2022-05-20", 100, "amendment"),
        version("d", "2022-07-01", 70, "amendment", "ZED CO"),
        version("e", "2022-06-15", 9, client_id=2),
    ]
    expected = [
        ("Acme", 2022, date(2022, 4, 30), 100.0, 100.0),
        ("Acme", 2022, date(2022, 6, 30), 109.0, 9.0),
        ("Acme", 2022, date(2022, 7, 31), 9.0, -100.0),
        ("Zed", 2022, date(2022, 7, 31), 70.0, 70.0),
    ]
    check("spend_revision_history", expected, raw_filings=raw_filings)


def test_late_filers_q4_deadline_is_in_next_year(check):
    timestamps = ["2023-01-20 23:59:00", "2023-01-21", "2023-02-01"]
    raw_filings = [version(ts, ts, 1, filing_period="Q4") for ts in timestamps]
    raw_filings.append(version("x", "2024-01-01", 1, "amendment"))
    raw_filings.append(version("y", "2022-04-01", 1, registrant={"name": "EARLY"}))
    check(
        "late_filers",
        [("FIRM", 3, 2, 12, 6.5), ("EARLY", 1, 0, 0, None)],
        raw_filings=raw_filings,
    )


def test_signal_sensitivity(check):
    filings = [
        filing(year=2021, usd=100),
        filing(year=2024, usd=120),
        filing(year=2025, usd=80),
    ]
    expected = (
        "Acme",
        0.0,
        "STABLE/DECLINING",
        40.0,
        "HIGH URGENCY",
        20.0,
        "ELEVATED",
        False,
    )
    check("signal_sensitivity", [expected], filings=filings)


def test_spend_pivot_rounds_twice(check):
    # 0.346 rounds to 0.35 and then 0.4; 0.254 rounds to 0.25 and then 0.2.
    amounts = {2019: 9e6, 2020: 346_000, 2021: 254_000, 2023: None}
    filings = [filing(year=year, usd=usd) for year, usd in amounts.items()] + [
        filing("Void")
    ]
    check("spend_pivot", [("Acme", 0.4, 0.2, None, 0.0, None, None)], filings=filings)


def test_company_totals(check):
    filings = [
        filing("a", usd=3e5),
        filing("B", None, 3e5),
        filing("C", usd=-2e5),
        filing(None),
    ]
    expected = [
        ("B", 3e5, 0.3, 1, 0.75),
        ("a", 3e5, 0.3, 2, 1.5),
        ("C", -2e5, -0.2, 3, 1.0),
    ]
    check("company_totals", expected, filings=filings)


def test_sector_leaders_previous_rank_can_be_outside_top_n(check):
    filings = [filing(name, 2021, 10) for name in "ABCDEFGH"] + [filing("G", 2022, 5)]
    expected = [
        ("T", 2021, rank, name, 10.0, 0.125, None)
        for rank, name in enumerate("ABCDE", 1)
    ]
    expected.append(("T", 2022, 1, "G", 5.0, 1.0, 7))
    sectors = rows.sectors(**dict.fromkeys("ABCDEFGH", "T"))
    check("sector_leaders", expected, filings=filings, company_sectors=sectors)


def test_quarterly_trailing_spend(check):
    amounts = [(2020, "Q2", 100), (2022, "Q1", 130), (2022, "Q2", 1), (2022, "q3", 9)]
    filings = [
        filing(year=year, usd=usd, filing_period=period)
        for year, period, usd in amounts
    ]
    expected = [
        (2020, 2, 100.0, None, None),
        (2020, 3, 0.0, None, None),
        (2020, 4, 0.0, None, None),
        (2021, 1, 0.0, 100.0, None),
        *[(2021, quarter, 0.0, 0.0, None) for quarter in (2, 3, 4)],
        (2022, 1, 130.0, 130.0, 100.0),
        (2022, 2, 1.0, 131.0, 0.0),
    ]
    check(
        "quarterly_trailing_spend",
        [("Acme", *row, False) for row in expected],
        filings=filings,
    )


def test_inflection_year(check):
    spend_by_company = {
        "Acme": [100, 100, 400],
        "Zed": [50, 50, 50],
        "Moo": [-10, 10, 99],
    }
    filings = [
        filing(company, year, usd)
        for company, amounts in spend_by_company.items()
        for year, usd in zip([2020, 2021, 2024], amounts)
    ]
    expected = [("Acme", 2024, 100.0, 400.0, 300.0), ("Zed", 2021, 50.0, 50.0, 0.0)]
    check("inflection_year", expected, filings=filings)


def test_topic_sector_rollup(check):
    company_years = [("Acme", 2021), ("Acme", 2022), ("Moo", 2022), ("Void", 2022)]
    filings = [
        filing(*key, 40_000, issue_codes=["DEF", "TRD"]) for key in company_years
    ]
    expected = [
        ("sector_year", "Tech", 2021, 1, 1, 4e4, 0.0),
        ("sector_year", "Tech", 2022, 1, 1, 4e4, 0.0),
        ("sector_year", "Farm", 2022, 1, 1, 4e4, 0.0),
        ("sector", "Tech", None, 1, 2, 8e4, 0.1),
        ("sector", "Farm", None, 1, 1, 4e4, 0.0),
        ("year", None, 2021, 1, 1, 4e4, 0.0),
        ("year", None, 2022, 2, 2, 8e4, 0.1),
        ("all", None, None, 2, 3, 12e4, 0.1),
    ]
    check(
        "topic_sector_rollup", expected, filings=[*filings, filing(issue_codes=["def"])]
    )


def test_topic_definition_agreement(check):
    filings = [
        filing(specific_issues="INDIANA", issue_codes=["COM"]),
        filing(specific_issues="lethal aid"),
        filing("Zed", usd=None, specific_issues="a squadron", issue_codes=["com"]),
        filing(specific_issues="lethal", issue_codes=["AER"]),
        filing(),
    ]
    counts = {"both": 1, "keyword_only": 2, "code_only": 1, "neither": 1}
    expected = [
        ("Tech", 2022, agreement, n, n, 100.0) for agreement, n in counts.items()
    ]
    check("topic_definition_agreement", expected, filings=filings)


def test_topic_flags(check):
    keywords = [
        ("t", "keyword", term) for term in ("ÉNERGIE", "énergie", "(ai) ", "a.c", "")
    ]
    terms = rows.terms(
        *keywords, ("t", "issue_code", "ENG"), ("u", "issue_code", "TAX")
    )
    filings = [
        filing(specific_issues="Bioénergie (AI) abc", issue_codes=["TAX", "eng"]),
        filing(specific_issues="energie (ai)", issue_codes=["ENG"]),
    ]
    expected = [
        (1, "t", True, False, "(ai) |énergie"),
        (1, "u", False, True, ""),
        (2, "t", False, True, ""),
    ]
    check("topic_flags", expected, filings=filings, topic_terms=terms)


def test_topic_share_apportioned(check):
    terms = rows.terms(("t", "issue_code", "A"), ("t", "issue_code", "B"))
    filings = [
        filing(usd=90, issue_codes=["A", "A", "B", "C", ""]),
        filing(usd=30),
        filing(usd=-50, issue_codes=["A"]),
    ]
    expected = [("Acme", "t", 1, 90.0, 60.0, 0.75, 0.5)]
    check("topic_share_apportioned", expected, filings=filings, topic_terms=terms)


def test_keyword_hit_audit(check):
    terms = rows.terms(
        *[("t", "keyword", term) for term in ("India", "hal ", "none", " ")]
    )
    texts = ["Indiana", "indiana, india2, (India)", "lethal india", "HAL jets"]
    filings = [filing(usd=10**n, specific_issues=text) for n, text in enumerate(texts)]
    expected = [
        ("india", 3, 2, 2, 11.0),
        ("hal ", 2, 1, 1, 1000.0),
        ("none", 0, 0, 0, 0.0),
    ]
    expected = [("t", *row) for row in expected]
    check("keyword_hit_audit", expected, filings=filings, topic_terms=terms)


def test_suggest_topic_keywords(check):
    terms = rows.terms(("t", "issue_code", "TRD"), ("t", "keyword", "TARIF"))
    topic_filing = filing(
        specific_issues="Tariffs on steel, steel2 and zinc", issue_codes=["TRD"]
    )
    filings = [*[topic_filing] * 5, *[filing(specific_issues="steel")] * 10]
    filings += [filing(specific_issues="rare", issue_codes=["TRD"])] * 4
    expected = [("t", 1, "zinc", 5, 0, 0.5), ("t", 2, "steel", 5, 10, 0.25)]
    check("suggest_topic_keywords", expected, filings=filings, topic_terms=terms)


def test_topic_review_sample(check):
    uuids = [f"u{n}" for n in range(25)]
    filings = [filing(filing_uuid="repeated", specific_issues="other")]
    filings += [
        filing(filing_uuid=uuid, specific_issues="Key") for uuid in [*uuids, "repeated"]
    ]
    sample = sorted(
        uuids, key=lambda uuid: hashlib.sha256(f"t:{uuid}".encode()).digest()
    )[:20]
    expected = [("t", 2022, uuid, "Acme", "Key", 25, 1.25) for uuid in sample]
    terms = rows.terms(("t", "keyword", "key"))
    check("topic_review_sample", expected, filings=filings, topic_terms=terms)


def test_issue_code_trend(check):
    filings = [
        filing(issue_codes=["A", "B", "B"]),
        filing("Zed", issue_codes=["A"]),
        filing(usd=7, issue_codes=["", None]),
        filing(usd=0, issue_codes=["C"]),
    ]
    expected = [
        ("A", 2, 2, 200.0, 150.0),
        ("B", 1, 1, 100.0, 50.0),
        ("(none)", 1, 1, 7.0, 7.0),
    ]
    check(
        "issue_code_trend", [("Tech", 2022, *row) for row in expected], filings=filings
    )


def test_bill_mentions(check):
    filings = [
        filing("Zed", specific_issues="H.R. 012, hr12 and (s.7)"),
        filing(
            "Acme",
            specific_issues="HR 12; U.S. 2030, it's 5, és 6, S  8, S 123456, 1S 9",
        ),
    ]
    expected = [(2022, "HR 12", 2, 2, 200.0, "Acme"), (2022, "S 7", 1, 1, 100.0, "Zed")]
    check("bill_mentions", expected, filings=filings)


def test_issue_agency_bundles(check):
    filings = [filing(issue_codes=["T"], agencies=[" A", "A", "B", "nan"])] * 5
    filings += [filing(issue_codes=["T", "U"], agencies=["A"])] * 4 + [filing()]
    expected = [
        ("agency:A|code:T", 2, 9, 0.9),
        ("agency:B|code:T", 2, 5, 0.5),
        ("agency:A|agency:B|code:T", 3, 5, 0.5),
    ]
    check("issue_agency_bundles", expected, filings=filings)


def test_agency_bridge(check):
    filings = [filing(agencies=["nan", "\tA ", None, "A"])]
    filings.append(filing(None, usd=None, agencies=["NaN"]))
    expected = [
        (1, 2, "Acme", "Tech", "A", 100.0),
        (1, 4, "Acme", "Tech", "A", 100.0),
        (2, 1, None, None, "NaN", 0.0),
    ]
    check("agency_bridge", expected, filings=filings)


def test_agency_top_companies(check):
    amounts = {"a": 5, "B": 5, "C": 9, "D": 1, "E": 2, "F": -4}
    filings = [
        filing(name, usd=usd, agencies=["X", " X"]) for name, usd in amounts.items()
    ]
    expected = [
        ("X", 2022, n, c, float(amounts[c]), 18.0, 6) for n, c in enumerate("CBaED", 1)
    ]
    check("agency_top_companies", expected, filings=filings)


def test_agency_shift(check):
    filings = [
        filing("Acme", 2021, 1, agencies=["X", "Y", "Y"]),
        filing("Acme", 2022, 10, agencies=["X"]),
        filing("Zed", 2025, None, agencies=["X"]),
    ]
    expected = [("Tech", "X", 1, 0, 1, 1.0, 10.0), ("Tech", "Y", 0, 1, 0, 1.0, 0.0)]
    check("agency_shift", expected, filings=filings)


def test_registrant_breadth(check):
    amounts = [("a", 2), ("B", 2), ("C", 1), ("D", -9), ("", 50)]
    filings = [filing(usd=usd, registrant_name=name) for name, usd in amounts] + [
        filing("Zed")
    ]
    expected = [("Acme", 4, "B", 0.4, 0.36), ("Zed", 0, None, None, None)]
    check("registrant_breadth", expected, filings=filings)


def test_inhouse_outside_spend(check):
    raw_filings = [
        raw_filing("a", income="0"),
        raw_filing("a", income="10", expenses="99"),
        raw_filing("b", income="-1", expenses="-5"),
        raw_filing("c", "ZED CO", income="n/a", expenses="7"),
    ]
    expected = [
        ("Acme", 2022, 10.0, -5.0, 1, "mixed"),
        ("Zed", 2022, 0.0, 7.0, 0, "in_house"),
    ]
    check("inhouse_outside_spend", expected, raw_filings=raw_filings)


def test_registrant_turnover(check):
    registrants = {2019: "C", 2020: "AB", 2021: "A", 2022: "BC"}
    filings = [
        filing(year=year, registrant_name=r)
        for year in registrants
        for r in registrants[year]
    ]
    expected = [(2021, 1, 1, 0, 0, 1), (2022, 2, 0, 1, 1, 1), (2023, 0, 0, 0, 0, 2)]
    check("registrant_turnover", [("Acme", *row) for row in expected], filings=filings)


def test_engagement_spells(check):
    quarters = [(2021, "Q4"), (2022, "Q1"), (2022, "Q1"), (2025, "Q2"), (2022, "q2")]
    filings = [
        filing(year=year, filing_period=q, registrant_name="F") for year, q in quarters
    ]
    expected = [
        ("2021Q4", "2022Q1", 2, 3, 300.0, False),
        ("2025Q2", "2025Q2", 1, 1, 100.0, True),
    ]
    check(
        "engagement_spells", [("Acme", "F", *row) for row in expected], filings=filings
    )


def test_topic_matched_controls(check):
    # Company -> (spend before 2022, spend from 2022 onward, issue codes before 2022).
    companies = {
        "A": (90, 90, []),
        "B": (90, 180, []),
        "C": (100, 150, ["TAX"]),
        "D": (105, 105, ["TAX"]),
        "E": (110, 121, []),
        "F": (110, 220, ["TAX"]),
        "No baseline": (0, 5, ["TAX"]),
        "Moo": (100, 300, ["TAX"]),
    }
    filings = [
        filing(c, 2019, usd, issue_codes=codes)
        for c, (usd, _, codes) in companies.items()
    ]
    filings += [
        filing(c, 2022, usd, issue_codes=["TAX"])
        for c, (_, usd, _) in companies.items()
    ]
    expected = [
        ("C", "A", 50.0, 0.0, 50.0),
        ("D", "E", 0.0, 10.0, -10.0),
        ("F", "E", 100.0, 10.0, 90.0),
        ("Moo", None, 200.0, None, None),
    ]
    check(
        "topic_matched_controls",
        [("tax", *row, 50.0) for row in expected],
        filings=filings,
        company_sectors=rows.sectors(
            **dict.fromkeys(companies, "Tech") | {"Moo": "Farm"}
        ),
        topic_terms=rows.terms(("tax", "issue_code", "TAX")),
    )


def test_crawl_pacing(check):
    attempts = [
        (0, 0, 200),
        (0, 2, 429),
        (1, 0, 200),
        (1, 10, None),
        (2, 0, 429),
        (2, 30, 429),
    ]
    responses = [
        rows.response(status=status, fetched_at=datetime(2025, 1, 1, hour, 0, second))
        for hour, second, status in attempts
    ]
    hourly_metrics = [(2, 1, 2.0, 5.0), (2, 0, 10.0, 8.0), (2, 2, 30.0, 60.0)]
    expected = [
        (datetime(2025, 1, 1, hour), *row) for hour, row in enumerate(hourly_metrics)
    ]
    check("crawl_pacing", expected, api_responses=responses)


def test_filing_corrections(check):
    common = {
        "client_name_raw": "ACME INC",
        "registrant_name": "FIRM",
        "specific_issues": "",
    }
    filings = [
        filing(filing_uuid="a", **common),
        filing(year=None, usd=5, filing_uuid="b", **common),
    ]
    expected = [
        ("b", "filing_year", None, "2022"),
        ("b", "lobbying_spend", "5.00", "100.00"),
    ]
    check(
        "filing_corrections",
        expected,
        filings=filings,
        raw_filings=list(map(raw_filing, "abc")),
    )
