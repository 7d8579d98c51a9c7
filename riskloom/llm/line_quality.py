"""Document quality from a linear-chain conditional random field over lines.

Each line is labelled good or bad from features of itself and of the lines beside it, and
neighbouring labels influence each other.  Training takes every line's label from its
document.  The probability of "good" of each line, by the forward-backward algorithm, is
averaged over the document by line length, and a logistic curve turns it into the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.labelled import fold, labelled_sample, minimize, sigmoid
from riskloom.llm.tables import read
from riskloom.session import run_folder

_SYMBOLS = b"#*$%&|<>!=_~^{}[]\\/@"
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_STEPS = (0.02, 0.1, 0.3)


def line_features(line: str) -> list[float]:
    """Bias, length, and the steps that several shares of the line exceed."""
    data, words = line.encode("utf-8", "surrogatepass"), line.split()
    size, count = max(len(data), 1), max(len(words), 1)
    without = lambda kind: (len(data) - len(data.translate(None, kind))) / size
    capitals = without(_CAPITALS)
    shares = (without(_SYMBOLS), capitals / max(capitals + without(_SMALL), 1e-9), without(_DIGITS),
              sum(map(eq, words, words[1:])) / count, 1 - len(set(words)) / count)
    return [1.0, min(count, 100) / 100, float(count < 4), min(size / count, 20) / 20,
            *(float(share > step) for share in shares for step in _STEPS)]


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with a word, next to those of the lines around it; and line lengths."""
    lines = [line for line in (text or "").split("\n") if line.strip()] or [""]
    own = np.array([line_features(line) for line in lines], dtype=np.float32)
    edge = np.zeros((1, own.shape[1]), dtype=np.float32)
    beside = np.concatenate([edge, own, edge])
    return np.hstack([own, beside[:-2], beside[2:]]), np.array([len(line) + 1.0 for line in lines])


def forward_backward(scores: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of many chains at once.

    ``scores`` holds each line's log weight of "good" against "bad", chain after chain;
    ``change[i, j]`` is the log weight of label i before j.  Returns P(good) per line and the
    expected number of each pair of neighbouring labels.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sorted_lengths = lengths[order]
    emit = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=1)
    emit /= emit.sum(axis=1, keepdims=True)
    move = np.exp(change)
    ahead, behind = emit.copy(), np.full_like(emit, 0.5)
    active = [int(np.searchsorted(-sorted_lengths, -step, side="left")) for step in range(int(lengths.max()))]
    for step in range(1, len(active)):
        at = starts[:active[step]] + step
        value = (ahead[at - 1] @ move) * emit[at]
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    for step in range(len(active) - 1, 0, -1):
        at = starts[:active[step]] + step
        value = (behind[at] * emit[at]) @ move.T
        behind[at - 1] = value / value.sum(axis=1, keepdims=True)
    joint = ahead * behind
    good = joint[:, 1] / joint.sum(axis=1)
    later = np.setdiff1d(np.arange(len(scores)), starts)
    pairs = ahead[later - 1][:, :, None] * move * (emit[later] * behind[later])[:, None, :]
    return good, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


class LineQualityModel:
    """Line weights, label changes and the curve from averaged marginals to a score."""

    def __init__(self, weights: np.ndarray, change: np.ndarray, curve: tuple[float, float]):
        self.weights, self.change, self.curve = weights, change, curve

    def line_average(self, features: list[np.ndarray], lengths: list[np.ndarray]) -> np.ndarray:
        """Average P(good) of each document's lines, weighted by length."""
        counts = np.array([len(x) for x in lengths])
        good, _ = forward_backward(np.concatenate(features) @ self.weights, counts, self.change)
        owner, size = np.repeat(np.arange(len(counts)), counts), np.concatenate(lengths)
        return np.bincount(owner, good * size) / np.bincount(owner, size)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is of good quality."""
        features, lengths = zip(*map(document_features, texts))
        return sigmoid(self.curve[0] + self.curve[1] * self.line_average(features, lengths))


def fit_line_quality(sample: DataFrame) -> LineQualityModel:
    """Train on a bounded table of ``label`` and ``text``; without both classes it scores 0.5."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.astype("<f2").tobytes() for x, _ in found], pa.binary()),
                 pa.array([n.astype("<f4").tobytes() for _, n in found], pa.binary())], ["label", "features", "lengths"])

    rows = sample.select("label", "text").mapInArrow(run, "label int, features binary, lengths binary").collect()
    width = document_features("")[0].shape[1]
    labels = np.array([r.label for r in rows], dtype=float)
    if len(set(labels)) < 2:
        return LineQualityModel(np.zeros(width), np.zeros((2, 2)), (0.0, 0.0))
    features = [np.frombuffer(r.features, dtype="<f2").reshape(-1, width).astype(np.float32) for r in rows]
    lengths = [np.frombuffer(r.lengths, dtype="<f4") for r in rows]
    counts = np.array([len(x) for x in lengths])
    every, truth = np.concatenate(features), np.repeat(labels, counts)
    balance = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    weight = np.repeat(balance / counts, counts)
    same = np.array([((counts - 1) * (labels == k)).sum() for k in (0, 1)])

    def gradient(x: np.ndarray) -> np.ndarray:
        good, pairs = forward_backward(every @ x[:width], counts, x[width:].reshape(2, 2))
        moved = (pairs - np.diag(same)) / max(same.sum(), 1)
        return np.append(every.T @ (weight * (good - truth)) + 1e-4 * x[:width], moved.ravel() + 1e-2 * x[width:])

    x = minimize(gradient, width + 4, 150, 0.1)
    model = LineQualityModel(x[:width], x[width:].reshape(2, 2), (0.0, 1.0))
    average = model.line_average(features, lengths)

    def curve_gradient(c: np.ndarray) -> np.ndarray:
        error = sigmoid(c[0] + c[1] * average) - labels
        return np.array([error.mean(), (error * average).mean()])
    model.curve = tuple(minimize(curve_gradient, 2, 600, 0.2))
    return model


def quality_scores(docs: DataFrame, model: LineQualityModel) -> DataFrame:
    """``doc_id`` and ``quality`` of every row; null and empty texts count as one empty line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(part.column(1).to_pylist()))],
                                                 ["doc_id", "quality"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, quality double")


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with the documents marked whose labels were held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    sample = labelled_sample(docs, labels.where(fold("doc_id", 3) != 1), "quality", run_folder(spark, "quality_sample"))
    return quality_scores(docs, fit_line_quality(sample)).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"))
