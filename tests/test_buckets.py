"""Tests for upserts, reads and partition pruning in a table partitioned by year and bucket."""

import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from lobbyledger.sinks.buckets import BucketedTable
from tests.plans import measure
from tests.rows import part_files, collect_sorted_tuples

SCHEMA = "uuid string, year int, text string"


@pytest.fixture
def open_table(spark, out_dir):
    schema = StructType.fromDDL(SCHEMA)
    return lambda **options: BucketedTable(
        spark, out_dir, schema, "uuid", "year", **options
    )


def test_upserts_and_snapshots_match_reference_dict(spark, open_table):
    rng, states = random.Random(1), [{}]
    for batch in range(5):
        keys = rng.sample(range(60), 25)
        rows = [
            (f"u{n:02}", rng.choice([2021, 2022, None]), rng.choice(["a", None]))
            for n in keys
        ]
        # Only the initial n_buckets takes effect; later values are ignored.
        table = open_table(n_buckets=3 + batch, snapshot_every=3)
        table.upsert(spark.createDataFrame(rows, SCHEMA).coalesce(1), batch)
        states.append(states[-1] | {row[0]: row for row in rows})
        written = table.changes.read_batches([batch]).where("NOT is_tombstone")
        assert set(collect_sorted_tuples(written, *table.columns)) == set(rows) - set(
            states[-2].values()
        )
    assert table.snapshots.batches() == [2]
    for before_batch in (0, 2, 3, 5):
        assert collect_sorted_tuples(table.read(before_batch)) == sorted(
            states[before_batch].values()
        )
    expected_2021 = [row for row in sorted(states[-1].values()) if row[1] == 2021]
    assert collect_sorted_tuples(table.read().where("year = 2021")) == expected_2021
    lookup_keys = spark.createDataFrame(
        [(key,) for key in [*states[1], "absent"]], "uuid string"
    )
    assert collect_sorted_tuples(table.find(lookup_keys)) == sorted(
        states[-1][key] for key in states[1]
    )


def test_prunes_year_and_bucket_partitions(spark, open_table, out_dir, stored_plans):
    table = open_table(n_buckets=5)
    columns = "string(id) AS uuid", "int(2020 + id % 4) AS year", "'old' AS text"
    table.upsert(spark.range(2000).selectExpr(*columns), 0)
    assert len(part_files(out_dir)) == 4 * 5

    updates = spark.createDataFrame([("0", 2021, "new")], SCHEMA)
    assert measure(table.find(updates), "numFiles") == 4
    table.upsert(updates, 1)
    (partition_filters,) = [
        line for line in stored_plans[-1].splitlines() if "PartitionFilters" in line
    ]
    assert "bucket#" in partition_filters
    assert len(part_files(Path(out_dir, "changes", "batch=1"))) == 2

    assert [table.read().where(f"year = {year}").count() for year in (2020, 2021)] == [
        499,
        501,
    ]
    # Changed and unchanged rows each need a scan of the year's five old files and one new file.
    assert measure(table.read().where("year = 2021"), "numFiles") == 2 * (5 + 1)
    assert measure(table.read(), "shuffleRecordsWritten") < 5


def test_lookup_does_not_shuffle_entire_buckets(spark, open_table, spread_out):
    table = open_table(n_buckets=2)
    table.upsert(
        spark.range(5000).selectExpr("string(id) uuid", "2020 year", "'old' text"), 0
    )
    matches = table.find(spark.range(4900, 5100).selectExpr("string(id) AS uuid"))
    assert collect_sorted_tuples(matches) == [
        (str(n), 2020, "old") for n in range(4900, 5000)
    ]
    assert measure(matches, "shuffleRecordsWritten") < 500
