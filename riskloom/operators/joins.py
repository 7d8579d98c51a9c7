"""Many-to-one left joins of transactions to customer-grain tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def assert_unique_key(df: DataFrame, key: str, name: str = "right-hand table") -> None:
    """Raise ``ValueError`` when ``key`` repeats in ``df`` (one aggregation pass)."""
    dupes = df.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"{name} repeats values of {key}")


def merge_transaction_features(transactions: DataFrame, aggregates: DataFrame, rfm: DataFrame,
                               key: str = "CustomerId", check_unique: bool = True) -> DataFrame:
    """Transactions left-joined to customer aggregates and RFM values by ``key``.

    The two customer tables are joined to each other first (customer-sized
    join), so the transaction table is shuffled once.  The joined customer table
    is checkpointed, so that adaptive execution can split a customer with many rows.
    """
    if check_unique:
        assert_unique_key(aggregates, key, "aggregate table")
        assert_unique_key(rfm, key, "RFM table")
    agg_cols = [c for c in aggregates.columns if c != key]
    rfm_cols = [c for c in ["Recency", "Frequency", "Monetary"] if c in rfm.columns]
    clash = set(agg_cols) & set(rfm_cols)
    if clash:
        raise ValueError(f"columns on both right-hand tables: {sorted(clash)}")
    right = aggregates.join(rfm.select(key, *rfm_cols), key, "full_outer").checkpoint()
    merged = transactions.join(right, key, "left")
    return merged.select(*transactions.columns, *agg_cols, *rfm_cols)


def attach_customer_table(transactions: DataFrame, customers: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Transactions left-joined to one customer-grain table (unique per key) in one shuffle join.

    Pass a written or checkpointed ``customers`` table: below an aggregation Spark cannot split a hot customer.
    """
    extra = [c for c in customers.columns if c != key]
    return transactions.join(customers, key, "left").select(*transactions.columns, *extra)


def null_cell_counts(df: DataFrame) -> DataFrame:
    """One row per column with its count of null cells (one aggregation pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                      for c in df.columns])
    return counts.select(F.inline(stack))
