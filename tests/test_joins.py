"""Tests for skewed joins, where one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql import functions as F

from lobbyledger.operators.joins import pair_join, skew_join, stream_lookup
from tests.plans import get_query_plan

N_ROWS = 90_000


@pytest.fixture
def rows(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(N_ROWS, numPartitions=16).select("id", key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()


@pytest.fixture
def as_if_large(spread_out, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def assert_complete_and_balanced(joined_df):
    with_partition_id = joined_df.withColumn("task", F.spark_partition_id())
    counts_pdf = (
        with_partition_id.groupBy("key", "task")
        .agg(F.count("*").alias("n"), F.sum("id"))
        .toPandas()
    )
    assert counts_pdf.n.sum() == N_ROWS
    assert counts_pdf.groupby("task").n.sum().max() < N_ROWS / 10


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    rows, lookup, as_if_large
):
    assert_complete_and_balanced(skew_join(rows, lookup, "key"))


@pytest.mark.parametrize("max_broadcast_rows", [4999, 5000])
def test_stream_lookup_uses_broadcast_or_salting(
    rows, lookup, as_if_large, max_broadcast_rows, capsys
):
    joined_df = stream_lookup(
        rows, lookup, "key", "id", max_broadcast_rows=max_broadcast_rows
    )
    assert_complete_and_balanced(joined_df)
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (max_broadcast_rows == 5000)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_stateless_lookup_is_salted_only_when_aqe_is_disabled(
    rows, lookup, as_if_large, configure, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    joined_df = stream_lookup(
        rows, lookup, "key", "id", max_broadcast_rows=0, stateless=True
    )
    assert_complete_and_balanced(joined_df)
    assert ("_lane" in get_query_plan(joined_df)) == (adaptive == "false")


def test_pair_join_distributes_hot_key_pairs_across_partitions(spark, as_if_large):
    key = F.when(F.col("id") < 1500, F.col("id") % 3).otherwise(F.col("id"))
    left_df = spark.range(2000).select(key.alias("key"), F.col("id").alias("one"))
    right_df = left_df.where("one % 2 = 0").withColumnRenamed("one", "other")
    pairs = pair_join(left_df, right_df, ["key"], block_rows=100)
    partition_sizes = [
        n for _, n in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == pairs.distinct().count()
        == left_df.join(right_df, "key").count()
    )
    assert max(partition_sizes) < sum(partition_sizes) / 8
