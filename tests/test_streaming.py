"""Streams over files that arrive in pieces equal the batch results, across a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from riskloom.operators.aggregates import customer_aggregates, rfm_metrics
from riskloom.sources.tables import RAW_TRANSACTION_SCHEMA
from riskloom.streaming.sinks import read_batches, write_batch_once
from tests.compare import rows_of


def _pieces(spark, odd_dir, scratch_dir, parts=4):
    """The odd transaction table cut into ``parts`` files, in a shuffled arrival order."""
    raw = spark.read.parquet(f"{odd_dir}/transactions.parquet")
    tagged = raw.withColumn("_part", (F.abs(F.xxhash64("TransactionId", "BatchId", "Amount")) % parts).cast("int"))
    folders = []
    for p in range(parts):
        folder = os.path.join(scratch_dir, f"piece{p}")
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return raw, folders


def _arrive(folders, upto, dest):
    os.makedirs(dest, exist_ok=True)
    for i, folder in enumerate(folders[:upto]):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                target = os.path.join(dest, f"part{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(folder, name), target)


def _same(a, b, keys):
    cols = list(a.columns)
    ra = sorted(rows_of(a.toPandas(), cols), key=lambda r: [str(r[cols.index(k)]) for k in keys])
    rb = sorted(rows_of(b.select(*cols).toPandas(), cols), key=lambda r: [str(r[cols.index(k)]) for k in keys])
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-6)
            else:
                assert u == v, (x, y)


def _made_up_rows(spark, *rows):
    """Made-up transactions of (id, batch number, customer, value), all at the same hour."""
    raw = spark.createDataFrame(list(rows), "TransactionId string, n int, CustomerId string, Value double")
    known = {"BatchId": F.concat(F.lit("BatchId_"), "n"), "Amount": F.col("Value"), "TransactionStartTime": F.lit("2025-03-01T10:05:00Z")}
    filled = raw.withColumns(known)
    return filled.select(*[(F.col(f.name) if f.name in filled.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in RAW_TRANSACTION_SCHEMA])


def test_a_half_finished_attempt_is_never_read(spark, scratch_dir):
    """A made-up stop: the first attempt leaves complete files but no commit record."""
    root, batch = os.path.join(scratch_dir, "sink"), spark.range(5)
    batch.write.parquet(os.path.join(root, "batch_id=0", "attempt=stopped"))
    assert read_batches(spark, root, batch.schema).count() == 0
    for _ in range(2):
        write_batch_once(batch, root, 0)
    write_batch_once(spark.range(5, 7), root, 1)
    assert sorted(r.id for r in read_batches(spark, root, batch.schema).collect()) == list(range(7))
