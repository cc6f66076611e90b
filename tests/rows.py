"""Builders for small test tables. All companies, firms and texts in the tests are fictional."""

import csv
import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lobbyledger import schemas

START = datetime(2025, 8, 1)


def arrow_table(name, rows):
    """Build an Arrow table from dicts.

    Missing fields default to null, except an integer first column, which defaults to the
    1-based row number.
    """
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))
    id_column = schema.names[0] if pa.types.is_integer(schema.types[0]) else None
    return pa.Table.from_pylist(
        [{id_column: n, **row} for n, row in enumerate(rows, 1)], schema
    )


def make_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), schemas.TABLE_SCHEMAS[name])


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def filing(company="Acme", year=2022, usd=100, **fields):
    spend = None if usd is None else Decimal(str(usd))
    row = {"company": company, "filing_year": year, "lobbying_spend": spend}
    return {**row, "filing_period": "Q1", **fields}


def activity(code=None, text=None, entities=None):
    return {
        "general_issue_code": code,
        "specific_issues": text,
        "government_entities": entities,
    }


def raw_filing(uuid="u1", client="ACME INC", year="2022", income="100", **fields):
    return {
        "filing_uuid": uuid,
        "filing_year": year,
        "filing_period": "Q1",
        "filing_type": "report",
        "income": income,
        "client": {"name": client},
        "registrant": {"name": "FIRM"},
        **fields,
    }


def page(*results, link=None):
    return json.dumps({"count": len(results), "next": link, "results": results})


def response(name="ACME INC", page_no=1, status=200, body=None, year=2022, **fields):
    row = {"client_name": name, "filing_year": year, "page_no": page_no}
    return {**row, "http_status": status, "body": body, "fetched_at": START, **fields}


def aliases(*pairs):
    return [{"company": company, "alias": alias} for company, alias in pairs]


def sectors(**sector_by_company):
    return [
        {"company": company, "sector": sector}
        for company, sector in sector_by_company.items()
    ]


def terms(*rows):
    return [dict(zip(["topic", "kind", "term"], row)) for row in rows]


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def part_files(output_dir):
    return sorted(Path(output_dir).rglob("part-*"))


def read_csv_records(output_dir):
    """Return the header and records of a CSV output, in part file order."""
    header, records = None, []
    for path in part_files(output_dir):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_records = csv.reader(csv_file, strict=True)
            records += part_records
    return header, records


def report(output_dir):
    return json.loads(Path(output_dir, "report.json").read_text())


def published(output_dir):
    """Return output paths by name from the current release's manifest."""
    manifest = json.loads(
        max(Path(output_dir, "manifests").glob("[0-9]*.json")).read_text()
    )
    return {name: Path(output_dir, path) for name, path in manifest["outputs"].items()}
