"""Tests for crawling and page decoding. The API is stubbed, so no test uses the network."""

import json
import time
from dataclasses import replace
from decimal import Decimal
from email.utils import formatdate
from io import BytesIO
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from lobbyledger import schemas
from lobbyledger.operators import crawl
from lobbyledger.plans import acquisition
from lobbyledger.sources.pacing import (
    ThrottleState,
    RateLimitConfig,
    Throttle,
    parse_retry_after,
)
from lobbyledger.sources.pages import (
    explode_page_results,
    read_page_files,
    scan_filing_pages,
)
from lobbyledger.sources.service import (
    LivePageSource,
    RecordedPageSource,
    ReplayPageSource,
    http_get,
)
from tests import rows
from tests.rows import (
    read_csv_records,
    make_df,
    page,
    raw_filing,
    response,
    collect_sorted_tuples,
)

URL = "https://filings.example/api/"
NO_DELAY_CONFIG = RateLimitConfig(
    page_pause_s=0, rate_limit_wait_s=0, max_retries=2, connections=2
)


def make_scripted_transport(responses_by_page):
    """Build a transport that returns each page's responses in order, then repeats the last."""

    def transport(url, timeout_s):
        query = parse_qs(urlsplit(url).query)
        queue = responses_by_page[
            query["client_name"][0], int(query.get("page", ["1"])[0])
        ]
        return queue.pop(0) if len(queue) > 1 else queue[0]

    return transport


def page_url(name, page_no):
    return f"{URL}?client_name={name}&page={page_no}"


def make_alias_table(spark, *names):
    return make_df(
        spark,
        "company_aliases",
        rows.aliases(*[(name.title(), name) for name in names]),
    )


def test_live_crawl_retries_rate_limits_and_isolates_failures(spark, out_dir):
    responses_by_page = {
        ("A&B", 1): [
            (429, None),
            (200, page(raw_filing("1"), link="?client_name=A%26B&page=2")),
        ],
        ("A&B", 2): [(200, page(raw_filing("2"), raw_filing("3")))],
        ("BROKEN", 1): [(200, page(raw_filing("4"), link=page_url("BROKEN", 2)))],
        ("BROKEN", 2): [(500, None)],
        ("CIRCLE", 1): [(200, page(link=page_url("CIRCLE", 2)))],
        ("CIRCLE", 2): [(200, page(link=page_url("CIRCLE", 2)))],
        ("ELSEWHERE", 1): [(200, page(link="file:///somewhere/else"))],
        ("HTML", 1): [(200, "<html>")],
        ("LIMITED", 1): [(429, None)],
        ("SLOW", 1): [(None, None)],
    }
    aliases = make_alias_table(spark, *{name for name, _ in responses_by_page})
    source = LivePageSource(
        URL, NO_DELAY_CONFIG, make_scripted_transport(responses_by_page)
    )
    result = acquisition.crawl_pages(
        crawl.build_seed_requests(aliases, [2022]), source, out_dir
    )
    assert collect_sorted_tuples(
        result.walk, "client_name", "page_no", "retries", "outcome", "n_results"
    ) == [
        ("A&B", 1, 1, "ok", 1),
        ("A&B", 2, 0, "ok", 2),
        ("BROKEN", 1, 0, "ok", 1),
        ("BROKEN", 2, 0, "http_error", None),
        ("CIRCLE", 1, 0, "ok", 0),
        ("CIRCLE", 2, 0, "ok", 0),
        ("CIRCLE", 3, 0, "missing", None),
        ("ELSEWHERE", 1, 0, "ok", 0),
        ("ELSEWHERE", 2, 0, "missing", None),
        ("HTML", 1, 0, "bad_body", None),
        ("LIMITED", 1, 3, "rate_limited", None),
        ("SLOW", 1, 0, "timeout", None),
    ]
    assert spark.read.parquet(f"{out_dir}/failures").count() == 6
    pages = spark.read.parquet(f"{out_dir}/responses/readable=true")
    filings = crawl.filings_from_pages(result.walk, pages, aliases)
    assert [uuid for (uuid,) in collect_sorted_tuples(filings, "filing_uuid")] == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_requests_are_throttled_and_not_repeated_by_spark_actions(spark, tmp_path):
    call_log = tmp_path / "calls"
    first_page = [(429, None), (200, page(link=page_url("A", 2)))]
    scripted_transport = make_scripted_transport(
        {("A", 1): first_page, ("A", 2): [(404, "")]}
    )

    def transport(url, timeout_s):
        with call_log.open("a") as log:
            print(time.monotonic(), timeout_s, file=log)
        return scripted_transport(url, timeout_s)

    config = RateLimitConfig(
        page_pause_s=0.05, rate_limit_wait_s=0.3, timeout_s=7, connections=2
    )
    requests = crawl.build_seed_requests(make_alias_table(spark, "A"), [2022])
    responses = LivePageSource(URL, config, transport).fetch(requests)
    assert responses.count() == len(responses.collect()) == 3
    times, timeouts = zip(
        *(map(float, line.split()) for line in call_log.read_text().splitlines())
    )
    assert timeouts == (7, 7, 7)
    assert times[1] - times[0] >= 0.3 and times[2] - times[1] >= 0.1


def test_resumed_live_crawl_fetches_only_unlogged_pages(spark, out_dir):
    names = [f"N{n}" for n in range(6)]
    config = replace(NO_DELAY_CONFIG, chains_per_turn=2)
    for requested, served in [(names[:2], names[:2]), (names, names[2:])]:
        transport = make_scripted_transport(
            {(name, 1): [(429, None), (200, page())] for name in served}
        )
        requests = crawl.build_seed_requests(
            make_alias_table(spark, *requested), [2022]
        )
        responses = LivePageSource(URL, config, transport, log_dir=out_dir).fetch(
            requests
        )
    assert (
        len(set(collect_sorted_tuples(responses, "response_id")))
        == responses.count()
        == 12
    )
    outcomes = collect_sorted_tuples(
        crawl.walk_chains(requests, responses), "client_name", "retries", "outcome"
    )
    assert outcomes == [(name, 1, "ok") for name in names]


def test_rerun_completes_failed_chains_without_refetching_stored_pages(
    spark, tmp_path, out_dir
):
    failures = {
        "LIMITED": (429, ""),
        "SLOW": (None, None),
        "BROKEN": (500, ""),
        "CUT": (200, "{"),
    }
    aliases = make_alias_table(spark, *failures)

    def acquire(responses):
        source = LivePageSource(
            URL,
            NO_DELAY_CONFIG,
            make_scripted_transport(responses),
            log_dir=f"{tmp_path}/log",
        )
        filings = acquisition.acquire_filings(aliases, [2022], source, out_dir)
        ordered_uuids = [
            uuid
            for _, uuid in collect_sorted_tuples(filings, "ingest_seq", "filing_uuid")
        ]
        return ordered_uuids, rows.report(out_dir)["failed_chains"]

    faulty = {(name, 2): [failure] for name, failure in failures.items()}
    faulty |= {
        (n, 1): [(200, page(raw_filing(f"{n}1"), link=page_url(n, 2)))]
        for n in failures
    }
    assert acquire(faulty) == ([f"{name}1" for name in failures], 4)
    # First pages are no longer stubbed, so refetching one would fail.
    healthy = {(name, 2): [(200, page(raw_filing(f"{name}2")))] for name in failures}
    all_uuids = [f"{name}{page_no}" for name in failures for page_no in (1, 2)]
    assert acquire(healthy) == acquire({}) == (all_uuids, 0)


def test_recovery_resumes_from_stored_attempts(spark, out_dir):
    recorded = [
        response("A", status=429),
        response("A", status=500),
        response("A", body=page(raw_filing("shared"), link="more")),
        response("A", body=page(raw_filing("never asked for"))),
        response("A", page_no=2, status=None),
        response("A", page_no=2, body=page(raw_filing("late"))),
        response("B", body=page(raw_filing("shared"), link="more")),
        response("B", page_no=2, status=429),
    ]
    source = ReplayPageSource(make_df(spark, "api_responses", recorded))
    inputs = make_alias_table(spark, "A", "B"), [2022], source, out_dir
    columns = "filing_uuid", "company", "response_id", "run_no"
    assert collect_sorted_tuples(acquisition.recover_chains(*inputs, 1), *columns) == [
        ("shared", "B", 7, 1)
    ]
    recovered = acquisition.recover_chains(*inputs, None)
    assert collect_sorted_tuples(recovered, *columns) == [
        ("late", "A", 6, 3),
        ("shared", "A", 3, 2),
    ]
    assert rows.report(out_dir) == {"gained_by_run": [1, 0, 1], "unfinished_chains": 1}
    attempts = collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/attempts"), "response_id"
    )
    assert [response_id for (response_id,) in attempts] == [1, 2, 3, 5, 6, 7, 8]


def test_live_recovery_stores_each_attempt_once(spark, tmp_path, out_dir):
    responses = {
        ("A", 1): [(200, page(raw_filing(), link=page_url("A", 2)))],
        ("A", 2): [(500, None)],
    }
    source = LivePageSource(
        URL,
        NO_DELAY_CONFIG,
        make_scripted_transport(responses),
        log_dir=f"{tmp_path}/log",
    )
    filings = acquisition.recover_chains(
        make_alias_table(spark, "A"), [2022], source, out_dir, 2
    )
    assert collect_sorted_tuples(filings, "filing_uuid", "run_no") == [("u1", 1)]
    attempts = collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/attempts"), "run_no", "page_no"
    )
    assert attempts == [(1, 1), (1, 2), (2, 2)]


def test_coverage_reports_shortfall_when_filing_is_duplicated(spark):
    def make_page_body(uuids, link):
        return json.dumps(
            {"count": 4, "next": link, "results": list(map(raw_filing, uuids))}
        )

    recorded = [
        response(body=make_page_body("ab", "more")),
        response(page_no=2, body=make_page_body("bd", None)),
    ]
    requests = crawl.build_seed_requests(make_alias_table(spark, "ACME INC"), [2022])
    coverage = crawl.crawl_coverage(requests, make_df(spark, "api_responses", recorded))
    assert collect_sorted_tuples(coverage) == [("ACME INC", 2022, 2, 3, 1, 4, "short")]


@pytest.mark.parametrize(
    "tail", [',"next":"p2"', ',"content":{}', ',"envelope_closed":true', "}"]
)
def test_page_with_trailing_data_is_quarantined(spark, out_dir, tail):
    responses = make_df(
        spark, "api_responses", [response(body=page(raw_filing()) + tail)]
    )
    assert acquisition.scan_pages(responses, out_dir).collect() == []
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == 1


def test_http_get_preserves_success_and_error_status_codes(monkeypatch):
    ok_response = addinfourl(BytesIO("é".encode()), {}, URL, 200)
    http_error = HTTPError(URL, 429, "Too Many Requests", {"Retry-After": "7"}, None)
    monkeypatch.setattr(
        "urllib.request.urlopen",
        Mock(side_effect=[ok_response, http_error, TimeoutError]),
    )
    expected = [(200, "é", None), (429, None, 7), (None, None, None)]
    assert [http_get(URL, 1) for _ in range(3)] == expected


def test_retry_after_is_parsed_as_seconds_or_http_date():
    assert 90 < parse_retry_after(formatdate(time.time() + 100, usegmt=True)) <= 100
    assert parse_retry_after("Sun Nov  6 08:49:37 1994") == 0
    assert parse_retry_after(" 120 ") == 120
    assert set(map(parse_retry_after, [None, "", "-5", "nan", "soon"])) == {None}


def make_rate_limit_once_transport(call_log, retry_after_s):
    """Build a transport that rate-limits only the first request and logs call times to a file."""

    def transport(url, timeout_s):
        with call_log.open("a") as log:
            print(time.time(), file=log)
        try:
            call_log.with_suffix(".refused").touch(exist_ok=False)
        except FileExistsError:
            return 200, page()
        return 429, None, retry_after_s

    return transport


def test_retry_after_is_respected_and_next_batch_backs_off(spark, tmp_path, out_dir):
    config = RateLimitConfig(
        page_pause_s=0.05, rate_limit_wait_s=60, connections=1, chains_per_turn=3
    )
    requests = crawl.build_seed_requests(make_alias_table(spark, *"ABCDEFGHI"), [2022])
    LivePageSource(
        URL, config, make_rate_limit_once_transport(tmp_path / "calls", 0.7), out_dir
    ).fetch(requests)
    times = list(map(float, (tmp_path / "calls").read_text().split()))
    assert len(times) == 10 and 0.7 <= times[1] - times[0] < 60
    batches = collect_sorted_tuples(
        spark.read.parquet(out_dir).groupBy("batch", "pause_s").count()
    )
    first_batch_size = batches[0][2]
    backoff_pause_s = 0.05 * 1.25 * first_batch_size / (first_batch_size - 1)
    assert [pause for _, pause, _ in batches] == pytest.approx(
        [0.05, backoff_pause_s, backoff_pause_s / 1.25]
    )
    assert times[first_batch_size + 1] - times[first_batch_size] >= backoff_pause_s


def test_long_retry_after_on_one_connection_stops_all_connections(
    spark, tmp_path, out_dir
):
    config = replace(NO_DELAY_CONFIG, chains_per_turn=3)
    call_log = tmp_path / "calls"
    source = LivePageSource(
        URL, config, make_rate_limit_once_transport(call_log, 3600), out_dir
    )
    requests = crawl.build_seed_requests(make_alias_table(spark, *"ABCDEFGHI"), [2022])
    n_attempts = source.fetch(requests).count()
    assert collect_sorted_tuples(
        spark.read.parquet(out_dir).select("batch").distinct()
    ) == [(0,)]
    assert (
        crawl.build_resume_plan(requests, source.fetch(requests)).count()
        == 9 - n_attempts + 1
    )
    assert len(call_log.read_text().split()) == n_attempts < 9


def test_throttle_waits_for_backoff_from_previous_batch():
    not_before = time.time() + 0.2
    Throttle(NO_DELAY_CONFIG, ThrottleState(0, not_before)).wait()
    assert time.time() >= not_before


def test_http_get_returns_empty_response_for_unreachable_url(tmp_path):
    assert http_get((tmp_path / "absent.json").as_uri(), 1) == (None, None, None)


def test_resume_plan_completes_failed_crawl(spark, out_dir):
    aliases = make_alias_table(spark, "DONE", "HALF", "UNTRIED")
    recorded = [
        response("DONE", body=page()),
        response("HALF", body=page(link="more")),
        response("HALF", page_no=2, status=503),
    ]
    acquisition.plan_resume(
        aliases, [2022], make_df(spark, "api_responses", recorded), out_dir
    )
    responses = {
        ("HALF", 2): [(200, page(raw_filing()))],
        ("UNTRIED", 1): [(200, page())],
    }
    source = LivePageSource(URL, NO_DELAY_CONFIG, make_scripted_transport(responses))
    result = acquisition.crawl_pages(
        spark.read.parquet(f"{out_dir}/work_list"), source, out_dir
    )
    outcomes = collect_sorted_tuples(result.walk, "client_name", "page_no", "outcome")
    assert outcomes == [("HALF", 2, "ok"), ("UNTRIED", 1, "ok")]


def test_acquisition_assigns_company_from_request_and_overwrites_outputs(
    spark, out_dir
):
    recorded = [
        response(
            "ZED", body=page(raw_filing("1", income="7"), raw_filing("2", income="2e6"))
        ),
        response(
            "ACME",
            body=page(raw_filing("1", "OTHER", "2021"), raw_filing("3", income="0")),
        ),
    ]
    source = RecordedPageSource(make_df(spark, "api_responses", recorded))
    for _ in range(2):
        aliases = make_alias_table(spark, "ACME", "ZED")
        acquisition.acquire_filings(
            aliases, [2022, 2023], source, out_dir, sort_pull=True
        )
    header, records = read_csv_records(f"{out_dir}/pull")
    assert header == schemas.FILING_COLUMNS
    assert records == [
        ["1", "2021", "Q1", "Acme", "OTHER", "FIRM", "100.00", "", "", ""],
        ["2", "2022", "Q1", "Zed", "ACME INC", "FIRM", "2000000.00", "", "", ""],
    ]
    partitions = {
        path.parent.name for path in rows.part_files(f"{out_dir}/filings.parquet")
    }
    assert partitions == {"filing_year=2021", "filing_year=2022"}
    expected_spend = [["Zed", "2000000.00", "2.0"], ["Acme", "100.00", "0.0"]]
    assert read_csv_records(f"{out_dir}/spend_by_company")[1] == expected_spend
    assert rows.report(out_dir) == {
        "n_filings": 2,
        "n_companies": 2,
        "first_year": 2021,
        "last_year": 2022,
        "total_spend_usd": 2000100.0,
        "total_spend_m": 2.0,
        "failed_chains": 2,
    }


def test_reads_pages_from_directory(spark, tmp_path, out_dir):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "good.json").write_text(
        page(raw_filing("1"), raw_filing("2")).replace(",", ",\n")
    )
    (pages_dir / "cut.json").write_text(page(raw_filing("3"))[:-2])
    filings = acquisition.scan_pages(read_page_files(spark, str(pages_dir)), out_dir)
    assert collect_sorted_tuples(filings, "position", "filing_uuid") == [
        (1, "1"),
        (2, "2"),
    ]
    (quarantined,) = spark.read.parquet(f"{out_dir}/quarantine").collect()
    assert (
        quarantined.file_path.endswith("cut.json")
        and quarantined.response_id is not None
    )


def test_field_type_mismatch_does_not_affect_other_filings(spark):
    malformed = raw_filing(
        "2", registrant="FIRM", income={"usd": 1}, lobbying_activities="none"
    )
    body = page(7, raw_filing("1", income=0.5), malformed).replace(
        "0.5", "1234567890123456.78"
    )
    responses = make_df(spark, "api_responses", [response(body=body)])
    assert collect_sorted_tuples(
        scan_filing_pages(responses), "position", "filing_uuid", "income"
    ) == [
        (1, None, None),
        (2, "1", Decimal("1234567890123456.78")),
        (3, "2", None),
    ]
    requests = crawl.build_seed_requests(make_alias_table(spark, "ACME INC"), [2022])
    assert collect_sorted_tuples(
        crawl.walk_chains(requests, responses), "outcome", "n_results"
    ) == [("ok", 3)]


def test_text_field_name_is_configurable(spark):
    filing = raw_filing(lobbying_activities=[{"description": "tariffs"}])
    responses = make_df(spark, "api_responses", [response(body=page(filing))])
    results = explode_page_results(responses, text_member="description")
    assert results.first().lobbying_activities[0].specific_issues == "tariffs"
