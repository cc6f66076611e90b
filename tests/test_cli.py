"""End-to-end CLI tests, from argument parsing to output files."""

import json

import pytest

from lobbyledger.cli import main
from lobbyledger.queries import catalog
from lobbyledger.sources.tables import Tables
from tests import rows
from tests.rows import (
    read_csv_records,
    page,
    published,
    raw_filing,
    response,
    write_tables,
)


def test_list_describes_every_query(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(catalog())


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["run", "nothing", "--data", "in", "--out", "out"])
    assert "no query is named 'nothing'" in capsys.readouterr().err


def test_missing_table_error_includes_path(spark, tmp_path, out_dir, capsys):
    with pytest.raises(SystemExit):
        main(
            ["run", "stream_signal_changes", "--data", str(tmp_path), "--out", out_dir]
        )
    assert f"{tmp_path}/filings.parquet" in capsys.readouterr().err


@pytest.mark.parametrize("name", ["growth_rates", "company_profiles"])
def test_run_writes_query_result(spark, data_root, out_dir, name):
    main(["run", name, "--data", f"{data_root}/sf0.001", "--out", out_dir])
    expected = catalog()[name](spark, f"{data_root}/sf0.001")
    assert rows.collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/result")
    ) == rows.collect_sorted_tuples(expected)


def test_acquire_then_analyse_with_default_watchlist(spark, tmp_path, out_dir):
    # Synthetic filings under a real filer's name.
    recorded = [
        response(
            "BOEING CO",
            year=year,
            body=page(raw_filing(str(year), year=year, income=usd)),
        )
        for year, usd in [(2022, 100), (2023, 120)]
    ]
    responses_path = (
        f"{write_tables(tmp_path, api_responses=recorded)}/api_responses.parquet"
    )
    main(["acquire", "--recorded", responses_path, "--out", f"{out_dir}/raw"])
    study_args = ["--split-year", "2023", "--topic", "chips", "--keywords", "wafer"]
    main(
        ["analyse", f"{out_dir}/raw/pull", "--out", f"{out_dir}/findings", *study_args]
    )
    assert (
        read_csv_records(published(f"{out_dir}/findings")["chips"])[0][1]
        == "chips_filings"
    )
    assert read_csv_records(published(f"{out_dir}/findings")["growth"]) == (
        ["company", "pre_2023_avg", "post_2023_avg", "growth_pct", "signal"],
        [["Boeing", "100.0", "120.0", "20.0", "ELEVATED"]],
    )


def test_publish_from_pages_matches_publish_from_saved_pull(spark, tmp_path, out_dir):
    def make_api_filing(uuid, year, usd, code, text):
        activities = [rows.activity(code, text, ["Senate"])]
        return raw_filing(uuid, year=year, income=usd, lobbying_activities=activities)

    first = make_api_filing("b", 2021, 1e6, "TRD", 'steel,\n"India"')
    second = make_api_filing("a", 2022, 3e6, "TAX", "levies")
    data_dir = write_tables(
        tmp_path,
        api_responses=[
            response(body=page(second)),
            response(year=2021, body=page(first)),
        ],
        company_aliases=rows.aliases(("Acme", "ACME INC")),
        company_sectors=rows.sectors(Acme="Tech"),
        brief_texts=[{"company": "Acme", "brief": "Some prose."}],
    )
    tables = {
        "sectors": "company_sectors",
        "briefs": "brief_texts",
        "aliases": "company_aliases",
    }
    table_args = [
        f"--{flag}={data_dir}/{name}.parquet" for flag, name in tables.items()
    ]
    source_args = {
        "pages": f"--recorded={data_dir}/api_responses.parquet",
        "pull": f"--pull={out_dir}/pages/pull",
    }
    for name, source_arg in source_args.items():
        publish_dir = f"{out_dir}/{name}"
        main(["publish", source_arg, *table_args, "--out", publish_dir])
        outputs = published(publish_dir)

        def read_output(output):
            return "".join(
                path.read_text() for path in rows.part_files(outputs[output])
            )

        stored = rows.collect_sorted_tuples(
            Tables(spark, publish_dir).filings, "ingest_seq", "filing_uuid"
        )
        assert stored == [(1, "b"), (2, "a")]
        assert read_csv_records(outputs["india_trend"]) == (
            ["company", "year", "sector", "spend", "spend_m"],
            [["Acme", "2021", "Tech", "1000000.00", "1.0"]],
        )
        assert read_csv_records(outputs["india_share"])[1] == [
            ["Acme", "4.0", "1.0", "25.0", "3.0"]
        ]
        profile = json.loads(read_output("profiles"))["Acme"]
        assert (profile["growth_pct"], profile["sample_issue"]) == (
            200.0,
            'steel,\n"India"',
        )
        assert "+200.0%" in spark.read.parquet(str(outputs["prompts"])).first().prompt
        assert "ACME\n" in read_output("report") and "Some prose." in read_output(
            "report"
        )
        assert read_csv_records(outputs["intensity"])[1] == [
            ["Acme", "2", "4000000.00", "2000.0"]
        ]
        assert read_csv_records(outputs["heat_map"])[1] == [
            ["Acme", "", "1.0", "3.0", "", "", ""]
        ]

    main(
        [
            "release",
            f"--data={out_dir}/pages",
            *table_args[:2],
            "--out",
            f"{out_dir}/files",
        ]
    )
    assert (
        "Some prose." in published(f"{out_dir}/files")["company_briefs.txt"].read_text()
    )
