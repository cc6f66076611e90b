"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.folders import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_staging_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="lobbyledger-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the staging directory."""
    return f"{get_staging_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a `new_staging_path` and delete it on exit."""
    path = new_staging_path(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the staging directory so they survive executor loss."""
    get_staging_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Like `materialize`, but as Parquet, for column pruning and accurate join size estimates.

    Use this for iterative self-joins. A checkpoint inherits the size estimate of its plan, and that
    estimate would be raised to a power on every iteration.
    """
    path = new_staging_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression=compression)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    table._scratch_path = path
    return table


def release(table: DataFrame) -> None:
    """Delete a `materialize_table` result that will not be read again; no-op for other tables."""
    if path := vars(table).pop("_scratch_path", None):
        fs, hadoop_path = resolve_path(table.sparkSession, path)
        fs.delete(hadoop_path, True)


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` to the session's shuffle partition count before expensive per-row work.

    Spark sizes tasks by input bytes, so a small input would otherwise run on very few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def iter_batches(rows: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield ``rows`` in batches of about ``batch_size``, for slow work persisted batch by batch."""
    spark = rows.sparkSession
    n_batches = math.ceil(rows.count() / batch_size)
    if n_batches:
        path = new_staging_path(spark, "turns")
        batched = rows.withColumn("turn", F.pmod(F.xxhash64(*rows.columns), n_batches))
        batched.repartition("turn").write.parquet(path, partitionBy="turn")
        staged = spark.read.schema(batched.schema).parquet(path)
        yield from (
            staged.where(F.col("turn") == batch_id).drop("turn")
            for batch_id in range(n_batches)
        )
