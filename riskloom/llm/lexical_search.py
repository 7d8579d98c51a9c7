"""Ranked lexical search of a set of query items over all documents, scoring equal bags once.

1. Every document is reduced to its bag: how often it holds each term that some item uses.
2. Documents with the same bag and the same length factor score alike for every item, so they
   form one class.  Classes are found by a hash, and told apart by the whole bag.
3. Each class is scored once, through posting lists from terms to items.  Tasks pass on their
   best classes for each item only.
4. The best classes are expanded to their documents by ascending id.

Items are searched in blocks of a bounded text size, so only bounded vocabularies reach the tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import read
from riskloom.llm.words import word_slices
from riskloom.session import run_folder

ITEM_BYTES = 8 << 20
_CELLS_AT_ONCE = 250_000


class ItemIndex:
    """Terms of a block of items, with the items of each term."""

    def __init__(self, texts: list[bytes | None]):
        items_of: dict[bytes, list[int]] = {}
        for item, text in enumerate(texts):
            for term in {word for words in word_slices(text) for word in words}:
                items_of.setdefault(term, []).append(item)
        self.n_items = len(texts)
        self.terms = {term: number for number, term in enumerate(items_of)}
        self.lengths = np.array([len(x) for x in items_of.values()], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.items = np.array([i for x in items_of.values() for i in x], dtype=np.int64)
        self.weights = np.zeros(len(items_of), dtype=np.int64)

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Set the terms' weights from the number of documents and of those that hold each term."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1)))
                                 for t in range(len(self.terms))], dtype=np.int64)

    def scores(self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Score of each bag for each item; ``terms`` and ``counts`` hold the bags one after another."""
        bag = np.repeat(np.arange(len(sizes)), sizes)
        gains = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * factors[bag]))
        n = self.lengths[terms]
        posting = np.arange(n.sum()) + np.repeat(self.starts[terms] - np.cumsum(n) + n, n)
        found = np.zeros(len(sizes) * self.n_items, dtype=np.int64)
        np.add.at(found, np.repeat(bag * self.n_items, n) + self.items[posting], np.repeat(gains, n))
        return found.reshape(len(sizes), self.n_items)


def _bags(vocabulary: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                bag, length = Counter(), 0
                for words in word_slices(text.as_py()):
                    length += len(words)
                    bag.update(map(vocabulary.get, words))
                bag.pop(None, None)
                lengths.append(length)
                terms.append(sorted(bag))
                counts.append([bag[term] for term in terms[-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "length", "terms", "counts"])
    return run


def _best_classes(index: ItemIndex, top: int):
    """Best ``top`` classes of a task for each item, by score and then by their least document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((4, 0), dtype=np.int64)  # item, score, first document, class
        least = np.ones(index.n_items, dtype=np.int64)
        step = max(1, _CELLS_AT_ONCE // index.n_items)
        for part in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            class_id, first, factor = (part.column(i).to_numpy() for i in range(3))
            terms, counts = part.column(3), part.column(4)
            scores = index.scores(terms.value_lengths().to_numpy(), terms.flatten().to_numpy(),
                                  counts.flatten().to_numpy().astype(np.int64), factor)
            row, item = np.nonzero(scores >= least)
            best = np.concatenate((best, [item, scores[row, item], first[row], class_id[row]]), axis=1)
            best = best[:, np.lexsort((best[2], -best[1], best[0]))]
            starts = np.searchsorted(best[0], np.arange(index.n_items))
            best = best[:, np.arange(best.shape[1]) - starts[best[0]] < top]
            items, sizes = np.unique(best[0], return_counts=True)
            last = np.cumsum(sizes) - 1
            least[items[sizes == top]] = best[1, last[sizes == top]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "score", "first", "class_id"])
    return run


def _first_rows(rows: DataFrame, by: str, order: list, top: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= top)


def _search(docs: DataFrame, index: ItemIndex, top: int, folder: str) -> DataFrame:
    """``item``, ``rank``, ``number`` (of the document) and ``score`` for one block of items."""
    spark = docs.sparkSession
    docs.mapInArrow(_bags(index.terms), "number long, length long, terms array<int>, counts array<int>").write.parquet(
        f"{folder}/bags")
    bags = spark.read.parquet(f"{folder}/bags").where("length > 0")
    total = bags.agg(F.count("*").alias("documents"), F.sum("length").alias("length")).first()
    holding = bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    index.weigh(total.documents, {row.term: row["count"] for row in holding})

    relative = F.expr(f"(cast(length as decimal(20,0)) * {50 * total.documents}BD) div {total.length or 1}BD")
    members = (bags.where("size(terms) > 0").withColumn("factor", F.lit(50) + relative)
               .withColumn("bag", F.xxhash64("terms", "counts", "factor")))
    whole = ["bag", "factor", "terms", "counts"]
    (members.groupBy(*whole).agg(F.min("number").alias("first"))
     .select(F.monotonically_increasing_id().alias("class_id"), "first", *whole).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    found = classes.select("class_id", "first", "factor", "terms", "counts").mapInArrow(
        _best_classes(index, top), "item long, score long, first long, class_id long")
    _first_rows(found, "item", [F.desc("score"), "first"], top).drop("rank").write.parquet(f"{folder}/best")
    best = spark.read.parquet(f"{folder}/best")
    chosen = classes.join(best.select("class_id").distinct(), "class_id").select("class_id", *whole)
    expanded = _first_rows(members.join(chosen, whole).select("class_id", "number"), "class_id", ["number"], top)
    ranked = best.join(expanded.drop("rank"), "class_id")
    return _first_rows(ranked, "item", [F.desc("score"), "number"], top).select("item", "rank", "number", "score")


def _blocks(items: DataFrame) -> Iterator[list]:
    """Items in blocks of about ``ITEM_BYTES`` of text; the driver holds one block at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        size += len(row.text or b"") + 100
        if size >= ITEM_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best documents for every item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns
    are ignored.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Equal scores are
    ranked by ascending id.  Documents without a term of the item are not returned, so an item
    without text has no rows.  Repeated documents and items are ranked one by one; documents
    without an id come last among equal scores.  Empty tables give an empty result.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "search_documents")
    last = 2**63 - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)), F.col("text").cast("binary"))
    queries = items.select("item_id", F.col("text").cast("binary").alias("text"))
    ids = queries.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {ids}, rank int, doc_id long, score long")
    for number, block in enumerate(_blocks(queries)):
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"item long, item_id {ids}")
        ranked = _search(texts, ItemIndex([row.text for row in block]), top, f"{folder}/{number}")
        results = results.union(ranked.join(names, "item").select(
            "item_id", "rank", F.nullif("number", F.lit(last)).alias("doc_id"), "score"))
    return results


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents of the documents table that best match each benchmark text."""
    return search_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
