"""Exactly-once micro-batch output without deleting anything.

``foreachBatch`` may run a batch again after a restart.  Every attempt writes to its own folder
``<root>/batch_id=<n>/attempt=<id>``; once its files are complete, an empty file in
``<root>/_committed`` names the attempt.  A batch with such a record is not written again, and
readers only open recorded attempts, so files of an attempt that stopped halfway are never seen.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    """(file system, Path) of the JVM for a folder or file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, root: str, batch_id: int | None = None) -> dict[int, str]:
    """Folder of the recorded attempt of every batch under ``root``, or of one batch."""
    fs, pattern = _file_system(spark, os.path.join(root, "_committed", "*" if batch_id is None else f"{batch_id}.*"))
    names = sorted((f.getPath().getName() for f in fs.globStatus(pattern) or []), reverse=True)
    return {int(batch): os.path.join(root, f"batch_id={batch}", f"attempt={attempt}")
            for batch, attempt in (name.split(".") for name in names)}


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch unless an earlier attempt was completed."""
    spark = df.sparkSession
    if committed_batches(spark, root, batch_id):
        return
    attempt = uuid.uuid4().hex
    df.write.parquet(os.path.join(root, f"batch_id={batch_id}", f"attempt={attempt}"))
    fs, record = _file_system(spark, os.path.join(root, "_committed", f"{batch_id}.{attempt}"))
    fs.createNewFile(record)


def read_batches(spark: SparkSession, root: str, schema, batches: dict[int, str] | None = None) -> DataFrame:
    """Rows of the completed batches under ``root`` (empty when there are none), or of the given ones.

    Adds ``batch_id`` and ``attempt``, unless the schema already has them.
    """
    folders = (committed_batches(spark, root) if batches is None else batches).values()
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, folder = _file_system(spark, path)
    fs.mkdirs(folder)


def add_batch_folder(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch to ``<root>/batch_id=<n>``, unless it is there, for another stream to read ``root``.

    The folder gets its name once its files are complete, so a reader sees all of a batch or nothing.
    """
    spark = df.sparkSession
    fs, folder = _file_system(spark, os.path.join(root, f"batch_id={batch_id}"))
    if fs.exists(folder):
        return
    attempt = os.path.join(root, "_attempts", uuid.uuid4().hex)
    df.write.parquet(attempt)
    if not fs.rename(_file_system(spark, attempt)[1], folder):
        raise OSError(f"could not name the finished batch {folder.toString()}")


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict]:
    """(folder, options) to stream ``path``: a folder of files, or one file picked by a glob filter."""
    fs, p = _file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return str(p.getParent().toString()), {"pathGlobFilter": p.getName()}
    return path, {}
