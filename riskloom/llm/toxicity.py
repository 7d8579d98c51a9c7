"""Toxicity scores from character n-grams.

A text is described by which hashed character n-grams it contains.  Each n-gram is scaled by
its naive Bayes log-count ratio between toxic and clean training texts, and a logistic
regression weighs the scaled n-grams.  Few toxic words decide even in a long text, so only
n-grams whose presence tells the classes apart are used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.labelled import fold, labelled_sample, minimize, sigmoid
from riskloom.llm.tables import read
from riskloom.session import run_folder

BUCKET_BITS = 20
LENGTHS = (3, 4, 5)
FEATURES = 1500
BYTES_AT_ONCE = 200_000  # of a long text
CLEAN_WEIGHT = 0.8  # share of the training weight on clean texts, so that few of them are rejected
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_buckets(text: str) -> np.ndarray:
    """Bucket of every character n-gram of the lower-cased text, in bytes, with its edges padded."""
    return _byte_buckets(_padded(text))


def _padded(text: str) -> bytes:
    return b" " + text.lower().encode("utf-8", "surrogatepass") + b" "


def _byte_buckets(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint64)
    found, total = [], np.zeros(len(data), dtype=np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        if len(data) < length:
            break
        total = total[: len(data) - length + 1] * _FACTOR + data[length - 1:] + np.uint64(1)
        if length in LENGTHS:
            found.append((total * _FACTOR) >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, dtype=np.int64)


def _presence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, rows = np.zeros((2, 1 << BUCKET_BITS), dtype="<i4"), [0, 0]
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[label, np.unique(gram_buckets(text))] += 1
            rows[label] += 1
    yield pa.RecordBatch.from_pydict({"rows": [rows], "counts": [counts.tobytes()]},
                                     pa.schema([("rows", pa.list_(pa.int64())), ("counts", pa.binary())]))


def choose_features(counts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that separate the classes best, and the log-count ratio of each."""
    clean, toxic = counts.astype(float)
    total = clean + toxic
    share = rows[1] / max(rows.sum(), 1)
    surprise = (toxic - total * share) / np.sqrt(np.maximum(total * share * (1 - share), 1e-9))
    surprise[total < 4] = 0
    chosen = np.sort(np.argsort(-np.abs(surprise), kind="stable")[:FEATURES])
    chosen = chosen[np.abs(surprise[chosen]) > 6]
    ratio = np.log((toxic[chosen] + 1) / (toxic.sum() + len(toxic))) - np.log((clean[chosen] + 1) / (clean.sum() + len(clean)))
    return chosen, ratio


class ToxicityModel:
    """Weight of every bucket (0 for most) and an intercept."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, intercept: float):
        self.buckets, self.weights, self.intercept = buckets, weights, intercept
        self._table = None

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        if self._table is None:
            self._table = np.zeros(1 << BUCKET_BITS, dtype=np.int16)
            self._table[self.buckets] = np.arange(1, len(self.buckets) + 1)
        data, found = _padded(text or ""), np.zeros(len(self.buckets) + 1, dtype=bool)
        for start in range(0, len(data), BYTES_AT_ONCE):  # parts overlap, so that no n-gram is lost between them
            found[self._table[_byte_buckets(data[start:start + BYTES_AT_ONCE + max(LENGTHS) - 1])]] = True
        return float(sigmoid(self.intercept + self.weights[found[1:]].sum()))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Train on a bounded table of ``label`` and ``text``; without both classes it scores the base rate.

    The driver receives one count table per task of the sample and the few chosen n-grams of each text.
    """
    rows, counts = np.zeros(2), np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    for part in sample.select("label", "text").coalesce(8).mapInArrow(
            _presence_counts, "rows array<long>, counts binary").toLocalIterator():
        rows += part.rows
        counts += np.frombuffer(part.counts, dtype="<i4").reshape(2, -1)
    base = float(np.log((rows[1] + 0.5) / (rows[0] + 0.5)))
    if not rows.all():
        return ToxicityModel(np.empty(0, dtype=np.int64), np.empty(0), min(base, -1.0))
    chosen, ratio = choose_features(counts, rows)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [np.flatnonzero(np.isin(chosen, gram_buckets(t))).astype("<i4").tobytes()
                    for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hits, pa.binary())], ["label", "hits"])

    found = sample.select("label", "text").mapInArrow(present, "label int, hits binary").collect()
    hits = [np.frombuffer(r.hits, dtype="<i4") for r in found]
    labels = np.array([r.label for r in found], dtype=float)
    owner, feature = np.repeat(np.arange(len(hits)), list(map(len, hits))), np.concatenate(hits)
    weight = np.where(labels == 1, (1 - CLEAN_WEIGHT) / rows[1], CLEAN_WEIGHT / rows[0])

    def gradient(x: np.ndarray) -> np.ndarray:
        scores = x[-1] + np.bincount(owner, (x[:-1] * ratio)[feature], len(hits))
        error = weight * (sigmoid(scores) - labels)
        slope = np.bincount(feature, error[owner], len(chosen)) * ratio + 1e-3 * x[:-1]
        return np.append(slope, error.sum())

    x = minimize(gradient, len(chosen) + 1, 300, 0.05)
    return ToxicityModel(chosen, x[:-1] * ratio, float(x[-1]))


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below the limit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text.as_py()) < limit for text in batch.column("text")], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``toxicity`` of every row; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "toxicity"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, toxicity double")


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out fifth."""
    folder = run_folder(docs.sparkSession, "toxicity_sample")
    return fit_toxicity(labelled_sample(docs, labels.where(fold("doc_id", 5) != 0), "toxic", folder))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the documents marked whose labels were held out."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity(docs, read(spark, data_dir, "labels"))
    return toxicity_scores(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
