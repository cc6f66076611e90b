"""DataFrame utilities shared by the corpus operators."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbyledger.llm.arrays import ROW_BYTES
from lobbyledger.operators.joins import can_broadcast, skew_join
from lobbyledger.session import enable_pickle_by_value
from lobbyledger.staging import materialize_table

Batches = Iterator[pa.RecordBatch]

# Bytes of text that a Python worker holds at a time. Its arrays use about 20 times as much memory.
BLOCK_BYTES = 6 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by ``''`` and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Return a key that identifies and orders documents even if ``doc_id`` is null or duplicated."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_or_empty())
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``exclusions`` on ``doc_id`` and ``text_hash``."""
    keys = store(
        exclusions.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    )
    keyed_documents = documents.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    if can_broadcast(keys):
        return keyed_documents.join(F.broadcast(keys), "key", "left_anti").select(
            "document.*"
        )
    return skew_join(keyed_documents, keys, "key", "left_anti").select("document.*")


class _PickleWithClasses:
    """Serializes a value along with the classes it needs, and unpickles as the original value."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size without requiring this library on the executors."""
    enable_pickle_by_value()
    return spark.sparkContext.broadcast(_PickleWithClasses(value))


def map_batches(
    df: DataFrame, step: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` without requiring this library on the executors."""
    enable_pickle_by_value()
    return df.mapInArrow(step, schema)


def map_groups(
    df: DataFrame, key: str, step: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on each group. The caller must bound the group size."""
    enable_pickle_by_value()
    return df.groupBy(key).applyInArrow(step, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by ``key``."""
    enable_pickle_by_value()
    # Spark rejects a cogroup whose sides share column lineage unless the columns are re-aliased.
    right = right.select([F.col(name).alias(name) for name in right.columns])
    return (
        left.groupBy(F.col(key))
        .cogroup(right.groupBy(F.col(key)))
        .applyInArrow(step, schema)
    )


def count_blocks(texts: DataFrame, block_bytes: int) -> int:
    """Return the number of ``block_bytes`` blocks needed for the ``text`` column (at least one)."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)


def repartition_evenly(df: DataFrame, key: str) -> DataFrame:
    """Assign evenly sized groups, numbered by ``key``, to partitions in round-robin order.

    With so few groups, hash partitioning would cause skew, giving some tasks several times the
    average load.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(key, F.col(key).cast("int")).repartitionById(n_partitions, key)


def repartition_into_blocks(texts: DataFrame, n_blocks: int) -> DataFrame:
    """Add a ``block`` number and repartition by it.

    The number is a deterministic hash of the row, so a block has the same rows when recomputed,
    for example after executor loss. Downstream steps that group by it reuse this shuffle.
    """
    block = F.pmod(F.xxhash64(*texts.columns), F.lit(n_blocks))
    return repartition_evenly(texts.withColumn("block", block), "block")


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as each write in this context finishes."""
    return setting(spark, _SHUFFLE_CLEANUP, "true")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python in this context to `BLOCK_BYTES`, or one larger row.

    An executor holds several off-heap copies of each batch, and idle workers retain theirs.
    """
    return setting(spark, _BATCH_BYTES, BLOCK_BYTES)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in the shared directory, and read it back."""
    with shuffle_cleanup(df.sparkSession):
        if path is None:
            return materialize_table(df, compression="zstd")
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
