"""Labelled samples and a small optimiser for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 12_000
SAMPLE_CHARS = 100_000


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folder: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled texts, half of the room for each class, chosen by a hash of the id.

    Texts above ``SAMPLE_CHARS`` characters are not used for training.  The sample is written to
    ``folder`` and holds ``label`` and ``text``.  Only its ids, a bounded list, are broadcast.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
    known = known.dropDuplicates(["doc_id"]).withColumn("order", F.xxhash64("doc_id"))
    half = lambda value: known.where(F.col("label") == value).orderBy("order", "doc_id").limit(rows // 2)
    chosen = half(0).union(half(1)).select("doc_id", "label")
    (docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id")
     .select("label", "text").write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def minimize(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rate: float) -> np.ndarray:
    """Full-batch Adam from zero with a rate that falls to nothing."""
    x, mean, spread = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean = 0.9 * mean + 0.1 * g
        spread = 0.99 * spread + 0.01 * g * g
        scale = rate * (1 - (step - 1) / steps)
        x = x - scale * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return x


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
