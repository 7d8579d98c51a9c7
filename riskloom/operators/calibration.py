"""Isotonic calibration: the non-decreasing map from predicted to observed risk, for each run.

Distinct scores are sorted over the cluster.  Every task pools neighbouring scores whose observed
shares fall, which leaves few pools; those of a run are then pooled once more in order.  Pooling in
parts gives the same result as pooling everything at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pool_violators(rows: np.ndarray, events: np.ndarray) -> np.ndarray:
    """For points in ascending order, the position of the first point of each one's pool.

    Neighbouring pools are joined until the share of events rises from pool to pool.
    """
    starts, sizes, hits = [], [], []
    for at, (size, hit) in enumerate(zip(rows.tolist(), events.tolist())):
        start = at
        while starts and hits[-1] * size >= hit * sizes[-1]:
            start, size, hit = starts.pop(), size + sizes.pop(), hit + hits.pop()
        starts.append(start)
        sizes.append(size)
        hits.append(hit)
    return np.repeat(starts, np.diff([*starts, len(rows)])) if starts else np.empty(0, np.int64)


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool each run of a sorted partition: (run, score, rows, events) to (run, score, first score of the pool)."""
    def pooled(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        first = pool_violators(table["rows"].to_numpy(), table["events"].to_numpy())
        scores = table["score"].combine_chunks()
        return pa.RecordBatch.from_arrays([table["run"].combine_chunks(), scores, scores.take(pa.array(first))],
                                          ["run", "score", "pool"])

    run, parts = None, []
    for batch in batches:
        runs = batch.column(0).dictionary_encode()
        codes = runs.indices.to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            name = batch.column(0)[start].as_py()
            if parts and name != run:
                yield pooled(parts)
                parts = []
            run = name
            parts.append(batch.slice(start, end - start))
    if parts:
        yield pooled(parts)


def calibrated_probabilities(preds: DataFrame, folder: str, run: str = "run_id", label: str = "is_high_risk",
                             p: str = "risk_probability") -> DataFrame:
    """One row per run and distinct probability with its calibrated value.

    Returns ``run``, ``p``, ``rows``, ``high_risk`` (rows with label 1) and ``calibrated_probability``: the
    non-decreasing function of ``p`` with the least squared distance from the labels of the run's
    rows.  Rows with a missing probability are left out.  Intermediate tables go to ``folder``.
    """
    spark = preds.sparkSession
    counts = (preds.where(F.col(p).isNotNull() & ~F.isnan(p))
              .groupBy(F.col(run).alias("run"), F.col(p).alias("score"))
              .agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("events")))
    counts.write.parquet(os.path.join(folder, "counts"))
    counts = spark.read.parquet(os.path.join(folder, "counts"))

    def pooled(points: DataFrame, name: str) -> DataFrame:
        points.mapInArrow(_pool_partition, "run string, score double, pool double").write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    # A run is cut into ranges of its scores, so one run with most of the rows has many tasks.
    local = pooled(counts.repartitionByRange("run", "score").sortWithinPartitions("run", "score"), "local_pools")
    parts = (counts.join(local, ["run", "score"]).groupBy("run", "pool")
             .agg(F.sum("rows").alias("rows"), F.sum("events").alias("events"))
             .select("run", F.col("pool").alias("score"), "rows", "events"))
    merged = pooled(parts.repartition("run").sortWithinPartitions("run", "score"), "merged_pools")
    merged = merged.select("run", F.col("score").alias("pool"), F.col("pool").alias("final"))
    placed = counts.join(local, ["run", "score"]).join(merged, ["run", "pool"])
    share = placed.groupBy("run", "final").agg((F.sum("events") / F.sum("rows")).alias("calibrated_probability"))
    return placed.join(share, ["run", "final"]).select(
        F.col("run").alias(run), F.col("score").alias(p), "rows", F.col("events").alias("high_risk"), "calibrated_probability")
