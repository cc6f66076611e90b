"""File writers for tables consumed by users and dashboards.

Each output is a directory of part files. Sorted output is ordered across parts by file name, so
no write has to go through a single task. When one file is required, the parts are merged afterward.
"""

import csv
import io
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger import schemas
from lobbyledger.folders import merge_part_files, overwrite_writer
from lobbyledger.functions.lists import join_list
from lobbyledger.staging import scratch_folder


def _format_plain_decimal(col_name: str) -> Column:
    """Format a double as a string, writing large values as ``14160000.0``, not ``1.416E7``."""
    decimal_str = F.regexp_replace(
        F.col(col_name).try_cast("decimal(38,10)"), r"(?<=\d)0+$", ""
    )
    return F.coalesce(
        F.when(F.abs(col_name) >= 1e7, decimal_str), F.col(col_name).cast("string")
    )


def write_csv(rows: DataFrame, path: str, header: bool = True) -> None:
    """Write RFC 4180 CSV, with a header even for empty input. Null and ``''`` are empty fields."""
    formatted_cols = {
        name: _format_plain_decimal(name)
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    overwrite_writer(rows.withColumns(formatted_cols)).csv(
        path,
        header=header,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_single_file(
    spark: SparkSession, path: str, write_parts: Callable[[str], None], head: str = ""
) -> None:
    """Compute, sort and format part files in parallel, then concatenate them into one file.

    The final copy is necessarily serial, so use this for summaries rather than the filing table.
    """
    with scratch_folder(spark, "parts") as parts_dir:
        write_parts(parts_dir)
        merge_part_files(spark, parts_dir, path, head)


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write a single new CSV file with one header row, in the same format as `write_csv`."""
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(rows.columns)
    write_records = partial(write_csv, rows, header=False)
    write_single_file(rows.sparkSession, path, write_records, header.getvalue())


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write Parquet and read it back so that downstream steps avoid recomputing the rows."""
    overwrite_writer(rows).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def join_array_columns(filings: DataFrame) -> DataFrame:
    """Convert issue codes and agencies to pipe-delimited strings for formats without arrays."""
    return filings.withColumns({name: join_list(name) for name in schemas.LIST_COLUMNS})


def write_filings_csv(filings: DataFrame, path: str) -> None:
    """Write the ten export columns of a filing table as CSV."""
    write_csv(join_array_columns(filings.select(schemas.FILING_COLUMNS)), path)


def write_filing_table(filings: DataFrame, path: str) -> DataFrame:
    """Write a filing table as Parquet partitioned by filing year, and return the stored rows.

    Rows are not repartitioned by year first, as that would put a sixth of the table in one task.
    """
    return write_parquet(filings, path, partition_by="filing_year")


def overwrite_year_partition(filings: DataFrame, path: str, year: int) -> None:
    """Overwrite one year partition of a filing table, leaving other partitions untouched.

    New files are staged and swapped in on commit, so a failed run preserves the old partition.
    """
    year_df = filings.where(F.col("filing_year") == year)
    if year_df.isEmpty():
        # Dynamic partition overwrite only replaces partitions that have input rows.
        overwrite_writer(year_df.drop("filing_year").limit(0)).parquet(
            f"{path}/filing_year={year}"
        )
    else:
        writer = overwrite_writer(year_df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("filing_year").parquet(path)


def export_profiles(profiles: DataFrame, path: str, keyed: bool = False) -> None:
    """Write profiles as JSON Lines, one object per company, with missing values as ``null``.

    With ``keyed``, the part files concatenated in name order form one object keyed by company.
    """
    if not keyed:
        overwrite_writer(profiles).json(path, ignoreNullFields=False)
        return
    profile_map = F.create_map("company", F.struct(*profiles.drop("company").columns))
    json_member = F.regexp_replace(
        F.to_json(profile_map, {"ignoreNullFields": "false"}), r"\A\{|\}\z", ""
    )
    comma = F.when(F.col("company") < profiles.agg(F.max("company")).scalar(), ",")
    lines_df = profiles.select("company", F.concat_ws("", json_member, comma))
    write_text(lines_df, path, head="{", foot="}")


def write_text(df: DataFrame, path: str, head: str, foot: str | None = None) -> None:
    """Write the second column of ``df``, sorted by the first, with a header and optional footer."""
    body_df = df.toDF("key", "text").withColumn("section", F.lit(1))
    header_footer = F.posexplode(F.array(F.lit(head), F.lit(None), F.lit(foot))).alias(
        "section", "text"
    )
    header_footer_df = df.sparkSession.range(1).select(header_footer).dropna()
    output_df = body_df.unionByName(header_footer_df, allowMissingColumns=True).orderBy(
        "section", "key"
    )
    overwrite_writer(output_df.select("text")).text(path)
