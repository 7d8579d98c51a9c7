"""Token ids as compact binary blocks.

A block holds the ids of consecutive documents.  Its ids are renumbered by how often they
occur in the block, most frequent first, so most of them fit one byte.  Each number takes 1
to 4 bytes; the lengths stand apart in control bytes, four numbers to a byte, so a reader
looks up all offsets of a block at once.  A block carries its own table of ids, so it can be
read alone.  Blocks are rows of a Parquet table, which Spark commits as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import read
from riskloom.llm.token_ids import map_token_ids, tokenizer_file
from riskloom.session import run_folder

BLOCK_IDS = 1 << 20
END_ID = 2
BLOCK_SCHEMA = ("part int, number int, docs long, tokens long, without_id long, doc_ids binary, lengths binary, "
                "id_table binary, control binary, data binary")
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1  # byte lengths named by each control byte


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    sizes = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, dtype=np.uint8)
    codes[: len(numbers)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers again; byte lengths come from a table of all control bytes."""
    sizes = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").ravel()


def encode_block(doc_ids: list[int | None], ids: list[np.ndarray]) -> dict:
    """One block from documents' ids; documents without a doc_id come first and are counted apart."""
    every = np.concatenate(ids)
    counts = np.bincount(every)
    table = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), dtype=np.uint32)
    rank[table] = np.arange(len(table), dtype=np.uint32)
    control, data = pack_numbers(rank[every])
    return {"docs": len(ids), "tokens": len(every), "without_id": doc_ids.count(None),
            "doc_ids": np.array([i for i in doc_ids if i is not None], dtype="<i8").tobytes(),
            "lengths": np.array([len(x) for x in ids], dtype="<i8").tobytes(),
            "id_table": table.astype("<u4").tobytes(), "control": control, "data": data}


def decode_block(block: dict) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a block: (doc_id, ids)."""
    numbers = unpack_numbers(block["control"], block["data"], block["tokens"])
    ids = np.frombuffer(block["id_table"], dtype="<u4")[numbers]
    ends = np.cumsum(np.frombuffer(block["lengths"], dtype="<i8"))
    doc_ids = [None] * block["without_id"] + np.frombuffer(block["doc_ids"], dtype="<i8").tolist()
    for doc_id, end, start in zip(doc_ids, ends, np.append(0, ends)):
        yield doc_id, ids[start:end]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_ids, ids, size, number = [], [], 0, 0
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in BLOCK_SCHEMA.split(", "))])

    def block() -> pa.RecordBatch:
        place = {"part": TaskContext.get().partitionId(), "number": number}
        return pa.RecordBatch.from_pylist([place | encode_block(doc_ids, ids)], schema)

    for batch in batches:
        for doc_id, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            doc_ids.append(doc_id)
            ids.append(np.append(np.frombuffer(found, dtype="<u4"), np.uint32(END_ID)))
            size += len(ids[-1])
            if size >= BLOCK_IDS:
                yield block()
                doc_ids, ids, size, number = [], [], 0, number + 1
    if ids:
        yield block()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Write the ids of every document, each followed by the end id, in ascending doc_id order.

    ``docs`` needs ``doc_id`` and ``text``; null and empty texts hold only the end id.  Rows
    without an id come first.  Repeated rows are written each time, other columns are ignored, and
    a table without rows gives a folder without blocks.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    encode = map_token_ids(tokenizer)
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda batches: _blocks(encode(batches)), BLOCK_SCHEMA).write.parquet(folder))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            before = 0
            found = list(decode_block(block))
            for at in range(0, len(found), 1000):
                rows = found[at:at + 1000]
                sizes = np.array([len(ids) for _, ids in rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"]] * len(rows), pa.int32()), pa.array([block["number"]] * len(rows), pa.int32()),
                     pa.array([i for i, _ in rows], pa.int64()),
                     pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array([ids.tobytes() for _, ids in rows], pa.binary())],
                    ["part", "number", "doc_id", "place", "n_tokens", "ids"])
                before += int(sizes.sum())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of written blocks.

    ``part`` and ``number`` name the block, ``place`` counts its ids before the document, and
    ``ids`` holds the document's ``n_tokens`` ids as 32-bit little-endian bytes.
    """
    return spark.read.schema(BLOCK_SCHEMA).parquet(folder).mapInArrow(
        _documents, "part int, number int, doc_id long, place long, n_tokens long, ids binary")


def with_starts(documents: DataFrame, folder: str) -> DataFrame:
    """Add ``start``, the number of ids of all documents before, to rows of ``read_token_files``."""
    blocks = documents.sparkSession.read.schema(BLOCK_SCHEMA).parquet(folder).select("part", "number", "tokens")
    before = lambda column, window: F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))  # one row per written file
    parts = parts.select("part", F.coalesce(before("tokens", Window.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = blocks.join(parts, "part").select("part", "number", (F.col("part_start") + F.coalesce(
        before("tokens", Window.partitionBy("part").orderBy("number")), F.lit(0))).alias("block_start"))
    return documents.join(starts, ["part", "number"]).withColumn("start", F.col("block_start") + F.col("place")).drop(
        "block_start")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as token files and describe each document as read back from them."""
    folder = run_folder(spark, "token_files")
    write_token_files(read(spark, data_dir, "documents"), folder, tokenizer_file())
    found = read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(found, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
