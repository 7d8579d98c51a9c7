"""Importance resampling: draw the documents that look most like a target collection.

Texts are bags of word n-grams, hashed into a fixed number of buckets.  The gain of a bucket is
the log ratio of its share in the target texts to its share in all documents.  A document's
weight is the sum of its gains; Gumbel noise from a hash of its id turns the highest scores into
a random draw without replacement, which is the same in every run.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.radix_sort import BLOCK_ROWS, radix_ranks
from riskloom.llm.tables import read
from riskloom.llm.words import SLICE_BYTES, word_slices
from riskloom.session import run_folder

BUCKETS = 10_000


def feature_buckets(text: bytes | None, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and bucket of every run of 1 to 3 words, for each slice of a text."""
    before: list[bytes] = []
    for found in word_slices(text, size):
        words, old = before + found, len(before)
        spaced = [b" " + word for word in words[1:]]
        ones = list(map(crc32, words))
        twos = list(map(crc32, spaced, ones))
        threes = list(map(crc32, spaced[1:], twos))
        new = ones[old:] + twos[max(old - 1, 0):] + threes[max(old - 2, 0):]
        yield len(found), np.array(new, dtype=np.int64) % BUCKETS
        before = words[-2:]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            for _, found in feature_buckets(text.as_py()):
                counts += np.bincount(found, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all texts in each bucket; the result has ``BUCKETS`` numbers at any size."""
    counted = texts.select(F.col("text").cast("binary")).mapInArrow(_count_features, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of smoothed shares, rounded down."""
    in_raw, in_target = int(raw.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * in_raw / ((s + 1) * in_target)))
                     for s, t in zip(raw.tolist(), target.tolist())], dtype=np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """1000 times a standard Gumbel number drawn by a hash of the id, rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _score(gains: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, row = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for doc_id, text in zip(ids, batch.column(1)):
                n_words = n_features = weight = 0
                for words, found in feature_buckets(text.as_py()):
                    n_words, n_features = n_words + words, n_features + len(found)
                    weight += int(gains[found].sum())
                rows.append((n_words, n_features, weight, weight + gumbel_noise(doc_id, seed)))
            at = np.arange(row, row + len(ids))
            row += len(ids)
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *map(pa.array, columns), pa.array(first + at // BLOCK_ROWS), pa.array(at % BLOCK_ROWS)],
                ["doc_id", "n_words", "n_features", "weight", "score", "block", "place"])
    return run


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                        seed: int = 42) -> DataFrame:
    """Score every document against the target texts and draw ``percent`` of those with enough words.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored.
    Returns for each row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``,
    which counts the drawn documents from 1 by falling score, ties by ascending id, and is null for
    the others.  Null and empty texts have no features and weight 0.  Repeated rows are scored and
    ranked one by one; rows without an id share one noise value and come last among ties.  An empty
    ``docs`` gives an empty result, an empty ``target`` makes rare features weigh more than common ones.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "importance_resample")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
     .mapInArrow(_score(gains, seed), "doc_id long, n_words long, n_features long, weight long, score long, "
                                      "block long, place long").write.parquet(f"{folder}/scored"))
    scored = spark.read.parquet(f"{folder}/scored")
    enough = F.col("n_words") >= min_words
    known = scored.where(enough).agg(F.count("*").alias("n"), F.max("score").alias("best")).first()
    # Ids are ordered by sign first, so that the digits of negative ones need no shift.
    number = F.coalesce("doc_id", F.lit(2**63 - 1))
    (scored.where(enough).select(
        "*", (F.lit(known.best) - F.col("score")).alias("below_best"), (number >= 0).cast("long").alias("sign"),
        number.bitwiseAND(2**63 - 1).alias("number")).write.parquet(f"{folder}/eligible"))
    ranked = radix_ranks(spark.read.parquet(f"{folder}/eligible"), ["below_best", "sign", "number"], f"{folder}/passes")
    rank = F.when(F.col("rank") <= known.n * percent // 100, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).union(
        scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents table, those most like the benchmark texts."""
    return importance_resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
