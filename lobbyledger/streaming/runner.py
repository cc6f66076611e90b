"""Shared streaming utilities for starting queries, writing output and keeping cross-batch state."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lobbyledger.functions import ColumnOrName
from lobbyledger.operators.bloom import BloomFilter, split_by_bloom_filter
from lobbyledger.operators.ingest import union_batches
from lobbyledger.operators.ranking import first_per_key
from lobbyledger.sinks.batches import AppendTable, UpsertTable
from lobbyledger.staging import materialize

# State is never evicted, so keep it on disk in RocksDB and upload only a changelog per batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class OutOfOrderError(RuntimeError):
    """Raised when a stream that requires ordered batches receives a row out of sequence."""


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [
        name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@dataclass(frozen=True)
class LiveTable:
    """Configured stream writers and a ``read`` callable that returns their current result."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start all writers with the given trigger, e.g. ``start(processingTime="5 minutes")``."""
        with _state_store_defaults(self.spark):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()


def for_each_batch(
    stream: DataFrame, output_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each batch's new or updated rows to ``process_batch``, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{output_dir}/progress")


def for_each_batch_in_order(
    stream: DataFrame,
    sequence_col: str,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Like `for_each_batch`, but require batches to arrive in ``sequence_col`` order.

    Files are read by modification time, which may differ from that order. A batch with a value
    below the high-water mark fails the stream with an `OutOfOrderError` before writing anything.
    """
    schema = StructType.fromDDL("highest bigint")

    def process_in_order(batch_df: DataFrame, batch_id: int) -> None:
        high_water_marks = AppendTable(
            batch_df.sparkSession, f"{output_dir}/reached", schema
        )
        batch_df = materialize(batch_df)
        combined = union_batches(
            batch_df, high_water_marks.read_batches([batch_id - 1] if batch_id else [])
        )
        bounds = (
            F.min(sequence_col),
            F.max(F.coalesce(sequence_col, "highest")),
            F.max("highest"),
        )
        min_seq, max_seq, prior_max_seq = combined.agg(*bounds).first()
        if None not in (min_seq, prior_max_seq) and min_seq < prior_max_seq:
            raise OutOfOrderError(
                f"{sequence_col} {min_seq} came after {prior_max_seq}. Start again in a new folder, and take"
                " the files that are out of order in one batch."
            )
        process_batch(batch_df, batch_id)
        mark_df = batch_df.sparkSession.range(1, numPartitions=1).withColumn(
            "highest", F.lit(max_seq)
        )
        high_water_marks.write(mark_df, batch_id)

    return for_each_batch(stream, output_dir, process_in_order)


def upsert_stream(
    aggregates: DataFrame, keys: Sequence[str], output_dir: str
) -> LiveTable:
    """Upsert a streaming aggregate into a table, writing only the keys that changed."""
    spark = aggregates.sparkSession
    table = UpsertTable(spark, f"{output_dir}/table", aggregates.schema, keys)
    return LiveTable(
        spark, [for_each_batch(aggregates, output_dir, table.upsert)], table.read
    )


def append_stream(stream: DataFrame, output_dir: str) -> LiveTable:
    """Append a stream to Parquet using Spark's built-in exactly-once file sink."""
    spark = stream.sparkSession
    path = f"{output_dir}/table"
    writer = stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{output_dir}/progress"
    )
    return LiveTable(
        spark, [writer], lambda: spark.read.schema(stream.schema).parquet(path)
    )


def deduplicate_across_batches(
    batch_df: DataFrame,
    key: str,
    order_by: ColumnOrName,
    output_dir: str,
    batch_id: int,
    sifted: bool = True,
) -> DataFrame:
    """Return the first row for each key not seen in an earlier batch; null is a regular key value.

    Only the keys are persisted, in ``seen`` under ``output_dir``. If ``sifted`` is true, keys
    duplicated within or across batches are added to a Bloom filter, and only rows that match it
    are shuffled. ``batch_df`` is scanned several times, so it should be materialized.
    """
    state_cols = F.struct(key).alias("key"), F.lit(batch_id).alias("first_batch")
    batch_keys = batch_df.select(*state_cols)
    seen_table = UpsertTable(
        batch_df.sparkSession, f"{output_dir}/seen", batch_keys.schema, ["key"]
    )
    seen_keys = seen_table.read(
        before=batch_id, matching=batch_keys.select("key")
    ).select("key")
    bloom_filter = None
    if sifted:
        seen_keys = materialize(seen_keys) if batch_id else seen_keys
        counts = (
            batch_df.select(key)
            .union(seen_keys.select("key.*"))
            .groupBy(F.xxhash64(key))
            .count()
        )
        # Materialize first so that no task holds both the counts and the Bloom filter's bit array.
        duplicate_hashes = materialize(counts.where(F.col("count") > 1).drop("count"))
        bloom_filter = BloomFilter.of_hashes(duplicate_hashes)
    possible_duplicates, unique_df = split_by_bloom_filter(batch_df, key, bloom_filter)
    deduplicated_df = first_per_key(possible_duplicates, [key], order_by)
    if batch_id:
        deduplicated_df = deduplicated_df.join(
            seen_keys, F.struct(key) == F.col("key"), "left_anti"
        )
    new_df = materialize(deduplicated_df.union(unique_df))
    seen_table.upsert(new_df.select(*state_cols), batch_id)
    return new_df


def merge_aggregates(
    table: UpsertTable,
    updates: DataFrame,
    batch_id: int,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
) -> None:
    """Merge a batch's aggregates into ``table``. ``combine`` overrides the default sum per column.

    Stored values are read as of before the batch, so replaying it does not double-count.
    """
    if batch_id > 0:
        updates = materialize(updates)
        stored_df = table.read(before=batch_id, matching=updates.select(table.keys))
        value_cols = updates.drop(*table.keys).columns
        agg_exprs = [
            (combine or {}).get(name, F.sum)(name).alias(name) for name in value_cols
        ]
        updates = updates.unionByName(stored_df).groupBy(table.keys).agg(*agg_exprs)
    table.upsert(updates, batch_id)
