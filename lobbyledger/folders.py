"""File and directory helpers built on the Hadoop FileSystem API that Spark uses."""

import json
import logging
import uuid
from collections.abc import Mapping
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

logger = logging.getLogger(__name__)

_MARKER = "_SUCCESS"
_BUFFER_BYTES = 1 << 20


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates a ``_SUCCESS`` marker on completion."""
    writer = df.write.mode("overwrite")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` contains the ``_SUCCESS`` marker of a completed write."""
    return is_file(spark, f"{path}/{_MARKER}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_file(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a file atomically by writing a hidden temporary file and renaming it.

    Raises:
        FileExistsError: If ``path`` already exists. A race between concurrent writers is only
            detected on file systems that refuse to rename onto an existing file, such as HDFS.
    """
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    write_file(spark, temp_path, text)
    (fs, target), (_, source) = resolve_path(spark, path), resolve_path(
        spark, temp_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


def read_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def merge_part_files(
    spark: SparkSession, parts_dir: str, path: str, header: str = ""
) -> None:
    """Stream ``header`` and the part files in ``parts_dir``, in name order, into a new file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(header.encode())
        for name in sorted(
            n for n in list_names(spark, parts_dir) if n.startswith("part-")
        ):
            part_fs, part_path = resolve_path(spark, f"{parts_dir}/{name}")
            with closing(part_fs.open(part_path)) as source:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    source, stream, _BUFFER_BYTES
                )


def write_report(spark: SparkSession, out_dir: str, metrics: Mapping[str, Any]) -> None:
    """Log a job's summary metrics and write them to ``report.json`` in ``out_dir``."""
    logger.info("%s: %s", out_dir, json.dumps(metrics, default=float))
    write_file(
        spark, f"{out_dir}/report.json", json.dumps(metrics, default=float, indent=2)
    )
