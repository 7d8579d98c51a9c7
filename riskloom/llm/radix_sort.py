"""Ranks of all rows of a table by a distributed radix sort.

The sort makes one stable pass per digit of the key columns, from the least significant digit
to the most significant one.  In a pass every block of rows is counted by digit; a prefix sum
over (digit, block) tells where each block's rows of a digit go, and the rows are dealt to their
new blocks.  A task holds one block, whatever the keys look like, and every pass is a written
table, so a lost executor repeats part of one pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 15


def _digit_starts(counts: DataFrame) -> DataFrame:
    """Place of the first row of each (digit, block) in the new order.

    Only the totals per digit, at most ``2 ** DIGIT_BITS`` rows, are summed in one task.
    """
    totals = counts.groupBy("digit").agg(F.sum("count").alias("total"))
    smaller = F.sum("total").over(Window.orderBy("digit")) - F.col("total")
    earlier = F.sum("count").over(Window.partitionBy("digit").orderBy("block")) - F.col("count")
    return (counts.withColumn("earlier", earlier).join(totals.select("digit", smaller.alias("smaller")), "digit")
            .select(F.col("block").alias("of_block"), "digit", (F.col("earlier") + F.col("smaller")).alias("start")))


def _counting_pass(key: str, shift: int):
    def run(rows: pa.Table, starts: pa.Table) -> pa.Table:
        in_order = np.argsort(rows["place"].to_numpy())
        digits = (rows[key].to_numpy()[in_order] >> shift) & ((1 << DIGIT_BITS) - 1)
        stable = np.argsort(digits.astype(np.uint16), kind="stable")
        digits = digits[stable]
        first = np.flatnonzero(np.diff(digits, prepend=-1))
        start = np.zeros(1 << DIGIT_BITS, np.int64)
        start[starts["digit"].to_numpy()] = starts["start"].to_numpy()
        start[digits[first]] -= first
        target = start[digits] + np.arange(len(digits))
        moved = rows.take(pa.array(in_order[stable]))
        for name, value in (("block", target // BLOCK_ROWS), ("place", target % BLOCK_ROWS)):
            moved = moved.set_column(moved.schema.get_field_index(name), name, pa.array(value))
        return moved
    return run


def radix_ranks(rows: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """``rows`` with ``rank`` (1, 2, 3, ...) in ascending order of ``keys``, the first one weighing most.

    ``rows`` must be a written table, since it is read once for each pass.  Keys are longs of 0 or
    more.  The long columns ``block`` and ``place`` number the rows (no pair twice, at most
    ``BLOCK_ROWS`` rows a block); the result has no such columns.  Rows with equal keys get
    different ranks in the order of ``block`` and ``place``.
    """
    largest = rows.agg(*(F.max(key).alias(key) for key in keys)).first()
    digits = [(key, shift) for key in reversed(keys) for shift in range(0, int(largest[key] or 0).bit_length(), DIGIT_BITS)]
    for number, (key, shift) in enumerate(digits or [(keys[0], 0)]):
        digit = F.shiftright(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1).alias("digit")
        starts = _digit_starts(rows.groupBy("block", digit).count())
        (rows.groupBy("block").cogroup(starts.groupBy("of_block")).applyInArrow(_counting_pass(key, shift), rows.schema)
         .write.parquet(f"{folder}/{number}"))
        rows = rows.sparkSession.read.parquet(f"{folder}/{number}")
    return rows.withColumn("rank", F.col("block") * BLOCK_ROWS + F.col("place") + 1).drop("block", "place")
