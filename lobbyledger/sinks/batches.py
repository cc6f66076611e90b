"""Parquet tables written incrementally in numbered batches.

Each batch has its own directory and is visible only once fully written. Rewriting a batch
overwrites it, so a failed job leaves the previous table state readable and a retry neither drops
nor duplicates rows. Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger.folders import is_write_complete, list_names, overwrite_writer
from lobbyledger.operators.joins import broadcasts_allowed, can_broadcast
from lobbyledger.staging import materialize


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, read as the union of its committed batches."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def batches(self, before: int | None = None, after: int = -1) -> list[int]:
        """Return the committed batch IDs between the exclusive bounds, in ascending order."""
        dir_names = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("batch=")
        ]
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in dir_names)
        ids_in_range = [
            n for n in batch_ids if n > after and (before is None or n < before)
        ]
        return [
            n for n in ids_in_range if is_write_complete(self.spark, self._folder(n))
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self._fields()]
        )
        overwrite_writer(typed_df).parquet(
            self._folder(batch_id), partitionBy=list(self.partition_by) or None
        )

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        reader = self.spark.read.schema(self._fields().add("batch", "long"))
        if batch_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def _fields(self) -> StructType:
        return self.schema.toNullable()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table: batches store changed rows, and reads return the latest row per key.

    Upsert cost scales with the changes rather than the table size. A full snapshot is written
    every ``snapshot_every`` batches, so readers never merge more batches than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ) -> None:
        self.changes = AppendTable(spark, f"{path}/changes", schema)
        self.snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self.columns = schema.fieldNames()
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` as the given batch. Keys must be unique within ``df``."""
        self.changes.write(df, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            snapshot_ids = self.snapshots.batches(before=batch_id)
            self.snapshots.write(
                self._merge(snapshot_ids[-1:], before=batch_id + 1), batch_id
            )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state before the given batch.

        If given, ``matching`` holds a subset of the key columns and filters rows before the merge.
        """
        return self._merge(self.snapshots.batches(before)[-1:], before, matching)

    def _merge(
        self,
        snapshot_ids: list[int],
        before: int | None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        change_ids = self.changes.batches(before, after=max(snapshot_ids, default=-1))
        versions_df = self.changes.read_batches(change_ids)
        if snapshot_ids:
            versions_df = versions_df.unionByName(
                self.snapshots.read_batches(snapshot_ids)
            )
        if matching is not None and (snapshot_ids or change_ids):
            keys_df = materialize(matching.distinct())
            if broadcasts_allowed(keys_df.sparkSession) and can_broadcast(keys_df):
                keys_df = F.broadcast(keys_df)
            versions_df = versions_df.join(keys_df, matching.columns, "left_semi")
        if len(snapshot_ids) + len(change_ids) > 1:
            values = F.struct(*[name for name in self.columns if name not in self.keys])
            latest_df = versions_df.groupBy(self.keys).agg(
                F.max_by(values, "batch").alias("latest")
            )
            versions_df = latest_df.select(*self.keys, "latest.*")
        return versions_df.select(self.columns)
