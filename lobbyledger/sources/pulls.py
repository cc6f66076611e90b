"""Read pulls: flat, ten-column CSV extracts of the filing table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger import schemas
from lobbyledger.functions.lists import split_list
from lobbyledger.functions.numbers import or_zero, parse_amount, parse_year
from lobbyledger.sources.csv_lines import extract_named_fields, read_fields
from lobbyledger.staging import materialize_table

CSV_DIALECT = {"header": True, "escape": '"', "multiLine": True}


def read_pull(spark: SparkSession, pull: DataFrame | str) -> DataFrame:
    """Parse a pull once into ``record_no``, the ten string columns, and ``malformed_text``.

    ``pull`` is a ``pull_records`` table or a path to CSV files; both use the same parsing rules.
    Each file must have a header row. Columns may be in any order, and extra columns are ignored.

    Raises:
        ValueError: If a file's header is missing any of the ten required columns.
    """
    columns = schemas.FILING_COLUMNS
    if isinstance(pull, DataFrame):
        records = pull.select("record_no", "csv_text")
        return materialize_table(extract_named_fields(records, columns, F.lit(columns)))
    return read_fields(spark, pull, columns)


def is_malformed() -> Column:
    return F.col("malformed_text").isNotNull()


def is_filing_record() -> Column:
    """Match well-formed records, excluding header rows repeated in concatenated files."""
    return ~is_malformed() & ~F.col("filing_uuid").eqNullSafe("filing_uuid")


def coerce_types(records: DataFrame) -> DataFrame:
    """Cast string columns without dropping rows: invalid years become null, invalid amounts 0."""
    return records.withColumns(
        {
            "filing_year": parse_year("filing_year"),
            "lobbying_spend": or_zero(parse_amount("lobbying_spend")),
            **{name: split_list(name) for name in schemas.LIST_COLUMNS},
        }
    )


def load_filings(records: DataFrame) -> DataFrame:
    """Build the filing table from a parsed pull, using the record number as ``ingest_seq``."""
    typed = coerce_types(records.where(is_filing_record()))
    return typed.select(F.col("record_no").alias("ingest_seq"), *schemas.FILING_COLUMNS)


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files exported by this library, preserving text values exactly."""
    return spark.read.schema(schema).csv(
        path, **CSV_DIALECT, lineSep="\n", mode="FAILFAST"
    )
