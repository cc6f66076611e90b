"""Read a data directory's Parquet tables, each stored as a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lobbyledger import schemas
from lobbyledger.folders import is_file


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
        # Spark puts partition columns last, so restore the declared column order.
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        return df if df.columns == schema.names else df.select(schema.names)

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest file first, including files that arrive later."""
        path = f"{self.folder}/{name}.parquet"
        if is_file(self.spark, path):
            # The file stream source rejects a single-file path, but accepts a glob that matches it.
            path = f"{self.folder}/{{{name}.parquet}}"
        # By default, Spark skips new files whose modification time is over a week old.
        reader = self.spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(path)

    @property
    def filings(self) -> DataFrame:
        return self.read("filings")

    @property
    def raw_filings(self) -> DataFrame:
        return self.read("raw_filings")

    @property
    def responses(self) -> DataFrame:
        return self.read("api_responses")

    @property
    def pull_records(self) -> DataFrame:
        return self.read("pull_records")

    @property
    def aliases(self) -> DataFrame:
        return self.read("company_aliases")

    @property
    def sectors(self) -> DataFrame:
        return self.read("company_sectors")

    @property
    def briefs(self) -> DataFrame:
        return self.read("brief_texts")

    @property
    def topic_terms(self) -> DataFrame:
        return self.read("topic_terms")

    @property
    def agency_directory(self) -> DataFrame:
        return self.read("agency_directory")


def read_filing_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a filing table partitioned by year. Filters on ``filing_year`` prune partitions."""
    return spark.read.schema(schemas.FILINGS_SCHEMA).parquet(path)
