"""A keyed table partitioned by a column, such as the year, and hash-bucketed by key."""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger.folders import is_file, read_file, write_file_atomically
from lobbyledger.operators.bloom import BloomFilter, split_by_bloom_filter
from lobbyledger.operators.ranking import first_per_key
from lobbyledger.sinks.batches import AppendTable

DEFAULT_BUCKETS = 8


class BucketedTable:
    """A merge-on-read table of numbered batches, partitioned as ``<divided_by>=.../bucket=...``.

    Reads return the latest row per key. An upsert scans only the buckets of its keys and writes
    only new or changed rows. A row that moves to another partition leaves a tombstone in the old
    one, which allows partition pruning on ``divided_by``. Reads shuffle only the keys that have
    changed since the last snapshot, which is taken every ``snapshot_every`` batches.

    Keys must not be null. ``n_buckets`` applies only to new tables; aim for 1 GB per directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        divided_by: str,
        n_buckets: int = DEFAULT_BUCKETS,
        snapshot_every: int = 50,
    ) -> None:
        storage_schema = (
            StructType(list(schema))
            .add("is_tombstone", "boolean")
            .add("bucket", "integer")
        )
        self.folders = (divided_by, "bucket")
        self.changes = AppendTable(
            spark, f"{path}/changes", storage_schema, self.folders
        )
        self.snapshots = AppendTable(
            spark, f"{path}/snapshots", storage_schema, self.folders
        )
        self.columns = schema.fieldNames()
        self.key = key
        self.divided_by = divided_by
        self.snapshot_every = snapshot_every
        self._spark = spark
        self._layout = f"{path}/layout.json"
        self._new_buckets = n_buckets

    @cached_property
    def n_buckets(self) -> int:
        if not is_file(self._spark, self._layout):
            write_file_atomically(
                self._spark, self._layout, json.dumps({"n_buckets": self._new_buckets})
            )
        return json.loads(read_file(self._spark, self._layout))["n_buckets"]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state before the given batch."""
        versions_df, batch_ids = self._versions(before)
        if len(batch_ids) < 2:
            return versions_df.select(self.columns)
        changed_hashes_df = versions_df.where(F.col("batch") > batch_ids[0]).select(
            F.xxhash64(self.key)
        )
        changed_df, unchanged_df = split_by_bloom_filter(
            versions_df, self.key, BloomFilter.of_hashes(changed_hashes_df.distinct())
        )
        return self._latest(changed_df).union(unchanged_df.select(self.columns))

    def find(
        self, keys_df: DataFrame, before: int | None = None, exact: bool = True
    ) -> DataFrame:
        """Look up the rows for the keys in ``keys_df``, scanning only their buckets.

        A Bloom filter on the keys drops nearly all other rows in those buckets, so shuffle size
        scales with the key count rather than the table size. Callers that join the result to the
        keys anyway can set ``exact=False``, which skips a join but leaves a few false positives.
        """
        versions_df, batch_ids = self._versions(before)
        if not batch_ids:
            return versions_df.select(self.columns)
        bucket_ids = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        pruned_df = versions_df.where(F.col("bucket").isin(bucket_ids))
        bloom_filter = BloomFilter.of_hashes(
            keys_df.select(F.xxhash64(self.key)).distinct()
        )
        matched_df, _ = split_by_bloom_filter(pruned_df, self.key, bloom_filter)
        if exact or bloom_filter is None:
            matched_df = matched_df.join(
                keys_df.select(self.key), self.key, "left_semi"
            )
        return (
            self._latest(matched_df)
            if len(batch_ids) > 1
            else matched_df.select(self.columns)
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write the new or changed rows of ``df`` as the given batch. Input keys must be unique."""
        changes_df = df.select(*self.columns, F.lit(False).alias("is_tombstone"))
        if self.changes.batches(before=batch_id):
            old_row = F.col("_old")
            new_row = F.struct(*self.columns)
            existing_df = self.find(df, before=batch_id, exact=False).select(
                self.key, new_row.alias("_old")
            )
            partition_changed = ~old_row[self.divided_by].eqNullSafe(
                F.col(self.divided_by)
            )
            change_records = F.array(
                F.when(
                    ~old_row.eqNullSafe(new_row),
                    new_row.withField("is_tombstone", F.lit(False)),
                ),
                F.when(
                    partition_changed, old_row.withField("is_tombstone", F.lit(True))
                ),
            )
            changes_df = df.join(existing_df, self.key, "left").select(
                F.inline(F.array_compact(change_records))
            )
        self._write(self.changes, changes_df, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            self.compact()

    def compact(self) -> None:
        """Write a full snapshot so that readers do not need to merge earlier batches."""
        _, batch_ids = self._versions(None)
        if len(batch_ids) > 1:
            snapshot_df = self.read().withColumn("is_tombstone", F.lit(False))
            self._write(self.snapshots, snapshot_df, batch_ids[-1])

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.n_buckets))

    def _write(self, table: AppendTable, df: DataFrame, batch_id: int) -> None:
        # Unlike repartition, the rebalance hint splits partitions that are too large for one task.
        table.write(
            df.withColumn("bucket", self._bucket()).hint("rebalance", *self.folders),
            batch_id,
        )

    def _versions(self, before: int | None) -> tuple[DataFrame, list[int]]:
        """Return the rows and batch IDs of the latest snapshot and the change batches after it."""
        snapshot_ids = self.snapshots.batches(before)[-1:]
        change_ids = self.changes.batches(before, after=max(snapshot_ids, default=-1))
        versions_df = self.changes.read_batches(change_ids)
        if snapshot_ids:
            versions_df = versions_df.unionByName(
                self.snapshots.read_batches(snapshot_ids)
            )
        return versions_df, snapshot_ids + change_ids

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        # Also group by the partition column so Spark can push down filters and prune partitions.
        latest_df = first_per_key(
            versions_df, [self.key, self.divided_by], -F.col("batch")
        )
        return latest_df.where(~F.col("is_tombstone")).select(self.columns)
