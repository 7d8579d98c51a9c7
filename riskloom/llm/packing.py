"""Packing documents into training sequences of a fixed length.

Best fit with bounded space: a fixed number of sequences is open; a piece goes to the open
sequence it fills best, and when none has room and no more may be opened, the fullest closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import read
from riskloom.llm.token_ids import map_token_ids, tokenizer_file
from riskloom.session import run_folder

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
PIECES_PER_TASK = 100_000
SEPARATOR_ID = 0


class OpenSequences:
    """Open sequences by free space; bit f of ``free`` is set when one has f tokens free."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free, self.count, self.started = 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_free[space].pop()
        self.free &= ~(0 if self.by_free[space] else 1 << space)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of at most ``capacity`` tokens."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.limit and length < self.capacity:
                self._take((self.free & -self.free).bit_length() - 1)
            space, sequence = self.capacity, self.started
            self.started += 1
        left = space - length
        if left:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.capacity - space


def _pieces(capacity: int, separator: int):
    end = np.uint32(separator).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids += end
                total = len(ids) // 4
                first = total % capacity or capacity
                cuts = [0, *range(first, total + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()])],
                ["doc_id", "piece", "start", "length", "ids"])
    return run


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids`` (32-bit little-endian).

    ``docs`` needs ``doc_id`` and ``text``.  Each document ends with the separator id, so null
    and empty texts give one piece of one token.  Only documents above ``capacity`` are cut; all
    their pieces but the first are full.
    """
    encode, cut = map_token_ids(tokenizer), _pieces(capacity, SEPARATOR_ID)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(lambda batches: cut(encode(batches)), "doc_id long, piece int, start long, length long, ids binary"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` of 1 to ``capacity``.

    The table is read twice, to count it and to pack it, so pass a written one.  Every task
    packs about ``PIECES_PER_TASK`` pieces on its own; other columns are carried along, except
    older ones of the two names, which are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [sequences.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in places], pa.int64()),
                 pa.array([o for _, o in places], pa.int64())], [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    order = ["doc_id", "piece"]
    return (pieces.repartition(tasks, *order).sortWithinPartitions(F.xxhash64(*order), *order)
            .mapInArrow(run, f"{schema}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Sequences of 2,048 tokens: one row per piece with its place and the CRC-32 of its ids."""
    folder = run_folder(docs.sparkSession, "packing")
    (cut_documents(docs, tokenizer_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
     .write.parquet(folder))
    return pack(docs.sparkSession.read.parquet(folder))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table packed into sequences."""
    return pack_documents(read(spark, data_dir, "documents"))
