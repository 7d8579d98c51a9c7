"""Reading the text tables of a data folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, such as ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files when they end, not when the driver collects garbage.

    For steps that write their result as a table, which nothing reads through those files again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
