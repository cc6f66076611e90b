"""Skew-resistant ranking and running sums that avoid sending a whole hot key to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.functions import ColumnOrName
from lobbyledger.functions.numbers import or_zero
from lobbyledger.staging import materialize

# Hash buckets per task for skew detection, enough that few keys collide with a hot key.
_GROUPS_PER_TASK = 16


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, treating null as a regular key.

    Partial aggregation means each task shuffles only one row per key.
    """
    values = F.struct(*[name for name in rows.columns if name not in keys])
    first_rows = rows.groupBy(*keys).agg(F.min_by(values, order_by).alias("first"))
    return first_rows.select(*keys, "first.*").select(rows.columns)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based rank in ``rank_col``.

    Spark pushes the ``row_number`` limit below the shuffle, so a task emits ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def _hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate covering keys larger than half an average partition, or ``None``.

    Rows are counted per hash bucket, so shuffle and collect sizes do not grow with key cardinality.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), _GROUPS_PER_TASK * n_partitions)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / n_partitions / 2
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def _sums_in_one_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
) -> DataFrame:
    # Drop null keys to match the range-partitioned path, where the join to offsets drops them.
    for key in keys:
        rows = rows.where(F.col(key).isNotNull())
    window = Window.partitionBy(*keys).orderBy(*order)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running = {name: F.sum(value).over(running_frame) for name, value in sums.items()}
    overall = {
        f"{name}_overall": F.sum(value).over(full_frame) for name, value in sums.items()
    }
    return rows.withColumns(running | overall)


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    slice_all: bool = True,
) -> DataFrame:
    """Add a running sum ``<name>`` and its total ``<name>_overall`` for each entry in ``sums``.

    A plain window would send all rows of a key to one task. Instead, rows are range-partitioned
    evenly by sort order. Each partition is summed independently and offset by the preceding
    subtotals, so the only window over a whole key processes one row per partition.

    This shuffles the rows twice. With ``slice_all=False``, only hot keys are range-partitioned and
    the rest are shuffled once. Detecting them takes a pass, so ``rows`` should be materialized.

    Keys must be non-null, and ``order`` must have no ties. With no keys, the sums are global.
    """
    if not keys:
        # A constant key avoids Spark's unpartitioned-window warning; it only sees subtotals.
        return running_sums(
            rows.withColumn("_all", F.lit(0)), ["_all"], order, sums
        ).drop("_all")
    if not slice_all:
        is_hot = _hot_key_condition(rows, keys)
        if is_hot is None:
            return _sums_in_one_window(rows, keys, order, sums)
        partitioned = running_sums(rows.where(is_hot), keys, order, sums)
        return _sums_in_one_window(rows.where(~is_hot), keys, order, sums).unionByName(
            partitioned
        )
    terms = {f"_term_{name}": value for name, value in sums.items()}
    # Range boundaries are sampled, so materialize to give both downstream plans the same ones.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumns(terms)

    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_frame = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*keys, "_slice").agg(
        *[F.sum(term).alias(term) for term in terms]
    )
    offsets = subtotals.select(
        *keys,
        "_slice",
        *[
            or_zero(F.sum(term).over(preceding_frame)).alias(name)
            for name, term in zip(sums, terms)
        ],
        *[
            F.sum(term).over(full_frame).alias(f"{name}_overall")
            for name, term in zip(sums, terms)
        ],
    )

    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = {
        name: F.col(name) + F.sum(term).over(running_frame)
        for name, term in zip(sums, terms)
    }
    return (
        partitioned.join(offsets, [*keys, "_slice"])
        .withColumns(running)
        .drop("_slice", *terms)
    )
