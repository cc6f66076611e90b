"""Tests for staging intermediate results and running Spark actions concurrently."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from lobbyledger import session, staging


def fake_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = fake_session("yarn", "hdfs:///shared")
    staging.get_staging_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_staging_dir(fake_session("yarn", None))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = fake_session("local[2]", None)
    staging.get_staging_dir(spark)
    assert Path(*spark.sparkContext.setCheckpointDir.call_args.args).parent == tmp_path


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, spark.range(3).count, spark.range(2).count
    ) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_release_deletes_only_staged_tables(spark, out_dir):
    spark.range(3).write.parquet(out_dir)
    external_df = spark.read.parquet(out_dir)
    staged_df = staging.materialize_table(external_df)
    staged_files = [Path(urlsplit(uri).path) for uri in staged_df.inputFiles()]
    for df in (external_df, staged_df.limit(1)):
        staging.release(df)
    assert staged_df.count() == external_df.count() == 3
    staging.release(staged_df)
    assert staged_files and not any(path.exists() for path in staged_files)
