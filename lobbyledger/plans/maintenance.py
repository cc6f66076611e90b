"""Update a stored filing table incrementally, without a full refetch or rewrite."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger import schemas
from lobbyledger.config import DEFAULT_STUDY, Study
from lobbyledger.folders import is_write_complete
from lobbyledger.functions.lists import or_empty_list, join_list
from lobbyledger.functions.numbers import total
from lobbyledger.operators import ingest
from lobbyledger.operators.entities import resolve_entities
from lobbyledger.plans.acquisition import FILING_TABLE
from lobbyledger.session import run_concurrently
from lobbyledger.sinks.batches import UpsertTable
from lobbyledger.sinks.buckets import DEFAULT_BUCKETS, BucketedTable
from lobbyledger.sinks.files import (
    overwrite_year_partition,
    write_filing_table,
    write_parquet,
)
from lobbyledger.sources.tables import read_filing_table
from lobbyledger.staging import materialize_table, release

# A merge reports a filing as updated if any of these columns changed.
COMPARED_COLUMNS = ["company", "filing_year", "filing_period", "lobbying_spend"]


@dataclass(frozen=True)
class MergeResult:
    """A completed merge: its batch ``number`` and the ``incoming`` row for each UUID."""

    number: int
    incoming: DataFrame


def _upsert_changes(table: UpsertTable, df: DataFrame, batch: int) -> None:
    existing = table.read(before=batch, matching=df.select(table.keys))
    table.upsert(df.select(table.columns).subtract(existing) if batch else df, batch)


class FilingStore:
    """A ten-column filing table in ``folder`` that supports upserts by UUID.

    It is partitioned by year and bucketed by UUID. A merge reads only the buckets of its UUIDs,
    writes only the changed rows, and commits only after all of them are written.

    Rows without a UUID cannot be merged. They are stored in `unidentified`, keyed by ``source``
    and ``ingest_seq``, so merges are idempotent for both tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ) -> None:
        schema = StructType.fromDDL(schemas.FLAT_FILING_SCHEMA)
        self.table = BucketedTable(
            spark, f"{folder}/filings", schema, "filing_uuid", "filing_year", n_buckets
        )
        self.unidentified = UpsertTable(
            spark,
            f"{folder}/unidentified",
            StructType.fromDDL(
                f"source string, ingest_seq bigint, {schemas.FLAT_FILING_SCHEMA}"
            ),
            ["source", "ingest_seq"],
        )

    def is_new(self) -> bool:
        return not self.table.changes.batches()

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, filings: DataFrame, source: str = "filings") -> MergeResult:
        """Upsert the first row per UUID. ``source`` names the input ``ingest_seq`` refers to."""
        batch = self.table.changes.next_batch()

        def upsert_unkeyed(df: DataFrame) -> None:
            _upsert_changes(
                self.unidentified, df.withColumn("source", F.lit(source)), batch
            )

        # Write the UUID-keyed table last, because its batch marks the merge as committed.
        deduped = ingest.dedup_filings(filings, set_aside=upsert_unkeyed).select(
            self.table.columns
        )
        if batch == 0:
            # The initial load reads the rows once and stores them all, so skip materialization.
            self.table.upsert(deduped, batch)
            return MergeResult(batch, self.read())
        incoming = materialize_table(deduped, "zstd")
        self.table.upsert(incoming, batch)
        return MergeResult(batch, incoming)

    def merge_archive(
        self,
        raw: DataFrame,
        aliases: DataFrame,
        study: Study = DEFAULT_STUDY,
        source: str = "archive",
    ) -> MergeResult:
        paid_filings = ingest.get_paid_filings(raw, aliases, study.years)
        # Materialize to avoid parsing and labelling the archive again on each pass of the merge.
        staged = materialize_table(ingest.as_filing_table(paid_filings), "zstd")
        result = self.merge(staged, source)
        release(staged)
        return result

    def outcome(self, result: MergeResult) -> DataFrame:
        """Return each UUID's `COMPARED_COLUMNS` values after a merge, and the ``action`` taken."""

        def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
            return df.select("filing_uuid", F.struct(*COMPARED_COLUMNS).alias(name))

        old, new = F.col("old"), F.col("new")
        action = (
            F.when(old.isNull(), "inserted")
            .when(new.isNull(), "kept")
            .when(old == new, "unchanged")
            .otherwise("updated")
        )
        return (
            pack_as_struct(self.table.read(before=result.number), "old")
            .join(pack_as_struct(result.incoming, "new"), "filing_uuid", "full")
            .select(
                "filing_uuid", F.coalesce(new, old).alias("now"), action.alias("action")
            )
            .select("filing_uuid", "now.*", "action")
        )

    def corrections(self, result: MergeResult) -> DataFrame:
        """Return each ``field`` that a merge changed, with its old and new values as strings.

        Arrays are sorted first. Only the merge's own batch and the buckets of its UUIDs are read.
        """
        fields = [name for name in schemas.FILING_COLUMNS if name != "filing_uuid"]

        def to_string(name: str) -> Column:
            if name in schemas.LIST_COLUMNS:
                return join_list(F.sort_array(or_empty_list(name)))
            return F.col(name).cast("string")

        def pack_as_array(df: DataFrame, name: str) -> DataFrame:
            return df.select(
                "filing_uuid", F.array(*map(to_string, fields)).alias(name)
            )

        upserted = self.table.changes.read_batches([result.number]).where(
            ~F.col("is_tombstone")
        )
        return (
            pack_as_array(self.table.find(upserted, before=result.number), "old_value")
            .join(pack_as_array(upserted, "new_value"), "filing_uuid")
            .withColumn("field", F.lit(fields))
            .select(
                "filing_uuid", F.inline(F.arrays_zip("field", "old_value", "new_value"))
            )
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        )


def relabel(filings: DataFrame, aliases: DataFrame, out_dir: str) -> DataFrame:
    """Apply an updated alias list to a filing table and summarize the company reassignments.

    Rows whose client name matches an alias take its company; unmatched rows keep their own. This
    writes the full table as `FILING_TABLE` and the changed rows as ``changes``.

    Returns:
        Filing count and spend by ``old_company``, ``new_company``, ``filing_year`` and ``outcome``,
        which is ``unlisted``, ``confirmed`` or ``relabelled``.
    """
    existing = filings.withColumnRenamed("company", "old_company")
    resolved = resolve_entities(
        existing, aliases, "client_name_raw", keep_unlisted=True
    )
    outcome = (
        F.when(F.isnull("company"), "unlisted")
        .when(F.col("company") == F.col("old_company"), "confirmed")
        .otherwise("relabelled")
    )
    new_company = F.coalesce("company", "old_company")
    classified = resolved.withColumns({"new_company": new_company, "outcome": outcome})
    updated = classified.withColumn("company", new_company).select(filings.columns)
    company_cols = ["old_company", "new_company"]
    changes = classified.where(F.col("outcome") == "relabelled").select(
        "ingest_seq", *company_cols
    )
    run_concurrently(
        filings.sparkSession,
        lambda: write_filing_table(updated, f"{out_dir}/{FILING_TABLE}"),
        lambda: write_parquet(changes, f"{out_dir}/changes"),
    )
    return classified.groupBy(*company_cols, "filing_year", "outcome").agg(
        F.count("*").alias("n_filings"), total("lobbying_spend").alias("spend_usd")
    )


def init_year_partitioned_table(filings: DataFrame, table_path: str) -> None:
    """Create a year-partitioned table from ``filings`` unless a complete one already exists."""
    if not is_write_complete(filings.sparkSession, table_path):
        write_filing_table(filings, table_path)


def reload_year(
    raw: DataFrame, aliases: DataFrame, table_path: str, year: int
) -> DataFrame:
    """Overwrite the table's ``year`` partition with that year's filings from a new archive."""
    year_filings = ingest.build_filing_table(
        raw, aliases, Study(first_year=year, last_year=year)
    )
    overwrite_year_partition(year_filings, table_path, year)
    return read_filing_table(raw.sparkSession, table_path)
