"""Join strategies for skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.staging import materialize_table, repartition_for_parallelism

# A lookup table with this many names uses tens of megabytes per executor.
MAX_BROADCAST_ROWS = 200_000

# With all of these enabled (the default), Spark handles skewed joins in stateless streams.
_STREAM_SKEW_SETTINGS = [
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.streaming.stateless.enabled",
]


def broadcasts_allowed(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def can_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check by row count whether a narrow table is small enough to broadcast."""
    return df.count() <= max_rows


def is_broadcastable(df: DataFrame) -> bool:
    """Check Spark's size estimate against the broadcast threshold, without running a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _drop_partitioning_metadata(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing the partitions."""
    return df.coalesce(2**31 - 1)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Equi-join two tables, splitting hot keys across tasks when too large to broadcast.

    Adaptive query execution (AQE) handles skew only if neither of the join's shuffles is shared.
    It silently skips the optimization when ``right`` is aggregated by the join key, or when the
    next step groups by that key. Dropping the partitioning metadata prevents that shuffle reuse.
    """
    return _drop_partitioning_metadata(
        left.join(_drop_partitioning_metadata(right), on, how)
    )


def pair_join(
    left: DataFrame, right: DataFrame, keys: list[str], block_rows: int = 1000
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on both sides.

    AQE sizes tasks by their input and does not account for join fan-out. Each key's rows are
    therefore hashed into blocks of about ``block_rows`` per side, and the block pairs are
    distributed across tasks.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    block_counts = tagged_keys.groupBy(keys).agg(
        F.ceil(F.count_if("_left") / block_rows).alias("_n_rows"),
        F.ceil(F.count_if(~F.col("_left")) / block_rows).alias("_n_columns"),
    )
    hot_keys = materialize_table(
        block_counts.where(F.col("_n_rows") * F.col("_n_columns") > 1)
    )
    salted_keys = [*keys, "_rows", "_columns"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(f"_n{name}", F.lit(1)) for name in (salt_col, replica_col)
        )
        replicated = skew_join(df, hot_keys, keys, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), n_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
        )
        return repartition_for_parallelism(replicated, *salted_keys)

    pairs = salt_and_replicate(left, "_rows", "_columns").join(
        salt_and_replicate(right, "_columns", "_rows"), salted_keys
    )
    return pairs.drop("_rows", "_columns")


def stream_lookup(
    stream: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    n_salts: int = 32,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    stateless: bool = False,
) -> DataFrame:
    """Perform a stream-static inner join. AQE applies only if the stream is ``stateless``.

    A small ``lookup`` is broadcast, and a larger one uses `skew_join`. Without AQE, fall back to
    a salted join: replicate ``lookup`` ``n_salts`` times and salt the stream by hashing the
    ``salt_by`` column.
    """
    if can_broadcast(lookup, max_broadcast_rows):
        return stream.join(F.broadcast(lookup), key)
    conf = stream.sparkSession.conf
    if stateless and all(
        conf.get(name).lower() == "true" for name in _STREAM_SKEW_SETTINGS
    ):
        return skew_join(stream, lookup, key)
    salted = stream.withColumn("_lane", F.pmod(F.hash(salt_by), n_salts))
    replicated = lookup.withColumn("_lane", F.explode(F.lit(list(range(n_salts)))))
    return salted.join(replicated.hint("merge"), [key, "_lane"]).drop("_lane")
