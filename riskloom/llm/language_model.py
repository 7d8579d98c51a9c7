"""Scoring texts with a weighted backoff automaton.

Words and n-grams of the training texts are counted in Spark, and every n-gram that occurs at
least twice becomes an arc, whatever the size of the corpus.  A state remembers the last words,
an arc reads the next word and adds its log-probability, and a failure arc drops the oldest
word at a cost when no arc fits.  States and arcs are tables keyed by 64-bit hashes.

Which arcs a text takes depends on the n-grams at each place alone, so the weights are moved
along the paths: each n-gram carries what it changes in the total, and the score of a text is
the sum over its words and n-grams.  The most frequent ones are looked up in each task; the
others are joined to the texts.

Words are lower-cased (A-Z) runs outside ``[\\x20\\x09-\\x0D]``; every text ends with an end token.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.labelled import fold
from riskloom.llm.shingles import mix, word_hashes
from riskloom.llm.tables import freed_shuffles, read
from riskloom.llm.token_ids import text_slices
from riskloom.session import run_folder

ORDER = 3
LEAST_COUNT = 2
LOOKED_UP = 1 << 21  # words and n-grams that tasks look up themselves
DISCOUNT = 0.5
ADDED = ["known", "base", "weight"]
END = b"\n"  # no word can be a line break
_END_KEY = np.uint64(0x5851F42D4C957F2D)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 25
_COUNTED_AT_ONCE = 400_000
_PAIRS_AT_ONCE = 2_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text and the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    take = lambda: pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])
    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
            if len(counts) > _COUNTED_AT_ONCE:
                yield take()
                counts.clear()
    if counts:
        yield take()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (bytes) and its count ``n`` over all texts."""
    return texts.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def longer_keys(contexts: np.ndarray, rests: np.ndarray) -> np.ndarray:
    """Keys of n-grams from those of their parts without the last and without the first word."""
    return mix(contexts * _MULTIPLIER + rests)


def gram_keys(text: str | None, order: int) -> list[np.ndarray]:
    """Keys of the n-grams of a text at each place, for every length up to ``order``."""
    keys = [np.append(word_hashes(text or ""), _END_KEY)]
    for _ in range(1, order):
        keys.append(longer_keys(keys[-1][:-1], keys[-1][1:]))
    return keys


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(0).to_pylist()
        keys = np.full(len(words), _END_KEY)
        text = b" ".join(w for w in words if w != END)
        keys[[w != END for w in words]] = word_hashes(text.decode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(1)], ["key", "n"])


class KeyFilter:
    """Tells which keys may be in a table; keys it lets through by chance find no row there later."""

    def __init__(self, keys: DataFrame):
        at = F.shiftrightunsigned("key", 64 - _FILTER_BITS)
        rows = keys.groupBy(F.shiftright(at, 6).alias("at")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - _FILTER_BITS}) & 63 as int))")).alias("bits")
        ).toArrow()
        self.bits = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.uint64)
        self.bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - _FILTER_BITS)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_ngrams(texts: DataFrame, order: int, shorter: DataFrame) -> DataFrame:
    """``key``, ``context``, ``rest`` and count ``n`` of the n-grams that occur at least twice.

    ``context`` and ``rest`` are the keys of the n-gram without its last and without its first
    word; both are in ``shorter``, since a part occurs as often as the whole.
    """
    shared = texts.sparkSession.sparkContext.broadcast(KeyFilter(shorter))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def take() -> pa.RecordBatch:
            contexts, rests = (np.concatenate(x) for x in zip(*waiting))
            _, first, counts = np.unique(longer_keys(contexts, rests), return_index=True, return_counts=True)
            order = np.argsort(contexts[first])  # rows with one context side by side are compressed well in the shuffle
            first, counts = first[order], counts[order]
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (contexts[first], rests[first], counts)],
                                              ["context", "rest", "n"])

        for batch in batches:
            for text in batch.column(0):
                parts = gram_keys(text.as_py(), order - 1)[-1]
                frequent = shared.value.may_hold(parts)
                both = frequent[:-1] & frequent[1:]
                waiting.append((parts[:-1][both], parts[1:][both]))
                size += len(waiting[-1][0])
                if size > _PAIRS_AT_ONCE:
                    yield take()
                    waiting, size = [], 0
        if size:
            yield take()

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = longer_keys(*(batch.column(i).to_numpy().view(np.uint64) for i in (0, 1)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *batch.columns], ["key", "context", "rest", "n"])

    return (texts.select("text").mapInArrow(run, "context long, rest long, n long").groupBy("context", "rest")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
            .mapInArrow(with_keys, "key long, context long, rest long, n long"))


def build_automaton(training: DataFrame, words: DataFrame, total: int, types: int, folder: str) -> DataFrame:
    """What words, n-grams and states add to a text that holds them: ``key``, count ``n``, ``base`` and ``weight``.

    Absolute discounting: what the arcs of a state leave of its mass pays for its failure arc.
    An arc carries what it gains over the failure arc and the arc that reads its last word from
    there; a state carries its failure cost, in a row of its own with the key of its n-gram.
    ``base`` is the logarithm of a word's plain frequency, below 0, and 0 for all others.
    """
    spark = training.sparkSession
    words.mapInArrow(_word_keys, "key long, n long").select(
        "key", "n", F.log10((F.col("n") + 0.1) / (total + 0.1 * (types + 1))).alias("base"),
        F.log10(F.col("n") / (total + types)).alias("p")).write.parquet(f"{folder}/arcs1")
    shorter = spark.read.parquet(f"{folder}/arcs1")
    added, no_word = [shorter.withColumnRenamed("p", "weight")], F.lit(0.0).alias("base")
    for order in range(2, ORDER + 1):
        counted = count_ngrams(training, order, shorter.where(F.col("n") >= LEAST_COUNT))
        context = shorter.select(F.col("key").alias("context"), F.col("n").alias("context_n"))
        rest = shorter.select(F.col("key").alias("rest"), F.col("p").alias("lower"))
        # The join on the context comes last, so each file holds whole states and their sums move few rows.
        (counted.join(rest, "rest").drop("rest").join(context, "context")
         .withColumn("p", F.log10((F.col("n") - DISCOUNT) / F.col("context_n"))).write.parquet(f"{folder}/arcs{order}"))
        arcs = spark.read.parquet(f"{folder}/arcs{order}")
        left = lambda p: F.greatest(1 - F.sum(F.pow(F.lit(10.0), p)), F.lit(1e-9))
        arcs.groupBy("context").agg(F.max("context_n").alias("n"), F.log10(left("p") / left("lower")).alias("failure")
                                    ).write.parquet(f"{folder}/states{order}")
        states = spark.read.parquet(f"{folder}/states{order}")
        arcs.select("key", "n", "context", (F.col("p") - F.col("lower")).alias("gain")).join(
            states.select("context", "failure"), "context").select(
            "key", "n", (F.col("gain") - F.col("failure")).alias("weight")).write.parquet(f"{folder}/gains{order}")
        added.append(states.select(F.col("context").alias("key"), "n", no_word, F.col("failure").alias("weight")))
        added.append(spark.read.parquet(f"{folder}/gains{order}").select("key", "n", no_word, "weight"))
        shorter = arcs
    return reduce(DataFrame.union, added)


def most_frequent(table: DataFrame, most: int) -> Column:
    """Condition that takes rows by falling count ``n``, as many as fit in ``most``; like counts stay together."""
    size = F.floor(16 * F.log2("n"))
    least, taken = 1 << 20, 0
    for at, rows in sorted(table.groupBy(size).count().collect(), reverse=True):  # at most 1,024 sizes
        taken += rows
        if taken > most:
            break
        least = at
    return size >= least


def _lists(values: np.ndarray, owners: np.ndarray, rows: int) -> pa.ListArray:
    """The values of each row, from values in the order of the rows that own them."""
    ends = np.cumsum(np.bincount(owners, minlength=rows))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values.view(np.int64)))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text with counts and an automaton learned from the training texts.

    ``docs`` needs ``doc_id`` and ``text``, ``training`` needs ``text``.  Returns per row
    ``doc_id``, ``n_tokens`` (words and the end token), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-0.1 word frequencies) and ``score``, both log10 of the
    text's probability.  All words never seen in training share one unknown word.  Null texts
    count as empty.  Repeated rows are scored alike.  Without training texts nothing is known.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language_model")
    with freed_shuffles(spark):
        count_words(training).write.parquet(f"{folder}/words")
        counts = spark.read.parquet(f"{folder}/words")
        total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        weights = build_automaton(training, counts, total, types, folder)
    frequent = most_frequent(weights, LOOKED_UP)
    near = weights.where(frequent).drop("n").toArrow()
    keys, places = np.unique(near["key"].to_numpy().view(np.uint64), return_inverse=True)
    shared = spark.sparkContext.broadcast((
        keys, [np.bincount(places, near[c].to_numpy(), len(keys)) for c in ("base", "weight")],
        KeyFilter(weights.where(~frequent))))
    del near, keys, places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, added, others = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch, 1):
                found = [gram_keys(text.as_py(), ORDER) for text in part.column(1)]
                grams = np.concatenate([keys for text in found for keys in text])
                owners = np.repeat(np.arange(len(found)), [sum(map(len, text)) for text in found])
                order = np.argsort(grams)  # neighbouring keys are found fast one after another
                at = np.searchsorted(table, grams[order])
                here = np.append(table, np.uint64(0))[at] == grams[order] if len(table) else np.zeros(len(grams), bool)
                here &= at < len(table)
                holders, (base, weight) = owners[order[here]], (values[at[here]] for values in added)
                sums = [np.bincount(holders, values, len(found)) for values in (base < 0, base, weight)]
                left = np.ones(len(grams), dtype=bool)
                left[order[here]] = False
                left[left] = others.may_hold(grams[left])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(found))), part.column(0), pa.array([len(text[0]) for text in found], pa.int64()),
                     *(pa.array(x.astype(np.float64)) for x in sums), _lists(grams[left], owners[left], len(found))],
                    ["row", "doc_id", "n_tokens", *ADDED, "grams"])
                row += len(found)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, known double, base double, weight double, grams array<long>")
     .write.parquet(f"{folder}/read"))
    texts = spark.read.parquet(f"{folder}/read")
    more = (texts.select("row", F.explode("grams").alias("key")).join(weights.where(~frequent).drop("n"), "key")
            .withColumn("known", (F.col("base") < 0).cast("int")).groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in ADDED)))
    known, base, weight = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ADDED)
    unseen = F.col("n_tokens") - known
    # Unseen words share the weight of one per distinct word.
    return texts.join(more, "row", "left").select(
        "doc_id", "n_tokens", known.cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (base + unseen * log10(0.1 / (total + 0.1 * (types + 1)))).alias("base_score"),
        (weight + unseen * log10(max(types, 1) / (total + max(types, 1)))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of the nine tenths that are not held out."""
    docs = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 10) == 0
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
