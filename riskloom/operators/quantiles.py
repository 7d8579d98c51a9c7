"""Exact quantiles of many columns (or groups) without a single-task buffer.

Spark's ``percentile`` / ``median`` aggregates are exact but hold every
distinct value of a group in one task for the final merge.  At scale that is
the whole column in one task, so this module selects order statistics in a
distributed way instead:

1. Distinct values are counted per (key, value) with map-side partial
   aggregation, so a hot value collapses to one row.
2. ``percentile_approx`` over the distinct values gives, per key,
   ~``buckets`` split points (a small array per key: keys x buckets).
3. Each distinct value is placed in its bucket with a binary search built
   from ``element_at`` inside one ``aggregate`` expression (no Python).
4. Bucket sizes (keys x buckets rows) give each bucket's rank offset; a window
   partitioned by (key, bucket) gives each distinct value its rank range.
   Every window partition holds about 1/buckets of a key's distinct values.
5. The values whose rank range covers the wanted positions are kept and
   interpolated linearly: quantile q sits at position q (n - 1) of the sorted
   values (the pandas / NumPy default, DuckDB ``quantile_cont``).

The result is exact; only the work split comes from the approximation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _bucket_index(splits: Column, value: Column, n_splits: int) -> Column:
    """Number of ``splits`` elements <= ``value`` (``splits`` sorted), by binary search.

    One ``aggregate`` over the halving step sizes: log2(n_splits) comparisons
    per row and a constant-size expression.
    """
    steps = []
    step = 1 << max(0, math.ceil(math.log2(max(n_splits, 1))))
    while step >= 1:
        steps.append(step)
        step //= 2

    def probe(acc, s):
        nxt = acc + s
        return F.when((nxt <= F.size(splits)) & (F.element_at(splits, nxt) <= value), nxt).otherwise(acc)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), probe)


def _small(df: DataFrame, bounded: bool) -> DataFrame:
    """Broadcast hint only for tables whose size is bounded by construction."""
    return F.broadcast(df) if bounded else df


def exact_quantiles(long_df: DataFrame, keys: list[str], value: str, probs: list[float],
                    buckets: int = DEFAULT_BUCKETS, prefix: str = "q", bounded_keys: bool = True) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per ``keys``.

    ``long_df`` holds one row per observation; NULL values are ignored.
    ``bounded_keys`` says the number of keys is bounded (columns, clusters),
    which allows broadcasting the per-key split and offset tables; otherwise
    the planner chooses the joins.  Returns one row per key present with columns ``keys``, ``n`` (non-null
    count) and ``<prefix>0 .. <prefix>{len(probs)-1}`` (doubles).
    """
    v = F.col(value).cast("double")
    rows = long_df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    # distinct values first: repeated values (a hot value, a code column) collapse map-side
    distinct = rows.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))

    grid = [i / buckets for i in range(1, buckets)]
    # splits over distinct values balance the per-bucket windows, which sort distinct values
    splits = distinct.groupBy(*keys).agg(
        F.percentile_approx("_v", grid, 10 * buckets).alias("_splits"),
        F.sum("_c").alias("_n"))
    counts = (distinct.join(_small(splits.select(*keys, "_splits"), bounded_keys), keys)
              .withColumn("_b", _bucket_index(F.col("_splits"), F.col("_v"), len(grid))).drop("_splits"))
    sizes = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    by_key = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_b", F.coalesce(F.sum("_bc").over(by_key), F.lit(0)).alias("_off"))

    # target 0-based ranks per key: floor and ceil of q (n - 1)
    pos = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    targets = splits.select(
        *keys, "_n",
        F.array(*[F.floor(x).cast("long") for x in pos]).alias("_lo"),
        F.array(*[F.ceil(x).cast("long") for x in pos]).alias("_hi"),
        F.array(*[x - F.floor(x) for x in pos]).alias("_frac"))
    offsets = offsets.join(_small(targets, bounded_keys), keys)

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.join(_small(offsets, bounded_keys), keys + ["_b"])
              .withColumn("_end", F.col("_off") + F.sum("_c").over(in_bucket))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    wanted = F.array_union(F.col("_lo"), F.col("_hi"))
    hits = (ranked.where(F.exists(wanted, lambda r: (r >= F.col("_start")) & (r < F.col("_end"))))
            .select(*keys, "_n", "_lo", "_hi", "_frac", "_start", "_end", "_v"))

    aggs = []
    for i in range(len(probs)):
        lo, hi = F.col("_lo")[i], F.col("_hi")[i]
        v_lo = F.max(F.when((lo >= F.col("_start")) & (lo < F.col("_end")), F.col("_v")))
        v_hi = F.max(F.when((hi >= F.col("_start")) & (hi < F.col("_end")), F.col("_v")))
        aggs.append((v_lo, v_hi, i))
    stats = hits.groupBy(*keys, "_n").agg(
        F.first(F.col("_frac")).alias("_frac"),
        *[a.alias(f"_lo{i}") for a, _, i in aggs],
        *[b.alias(f"_hi{i}") for _, b, i in aggs])
    return stats.select(
        *keys, F.col("_n").alias("n"),
        *[(F.col(f"_lo{i}") + F.col("_frac")[i] * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"{prefix}{i}")
          for i in range(len(probs))])


def unpivot_numeric(df: DataFrame, columns: list[str], keys: list[str] | None = None,
                    name_col: str = "column_name", value_col: str = "x") -> DataFrame:
    """Long format (keys..., column_name, x double) of ``columns``; NaN becomes NULL."""
    keys = keys or []
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in columns])
    return (df.select(*keys, F.inline(entries))
            .select(*keys, F.col("k").alias(name_col),
                    F.when(~F.isnan("v"), F.col("v")).alias(value_col)))


def prefix_sums(rows: DataFrame, keys: list[str], order_col: str, sum_cols: list[str],
                buckets: int = DEFAULT_BUCKETS, bounded_keys: bool = True) -> DataFrame:
    """Add ``below_<c>``: the sum of ``c`` over rows of the same key with a smaller ``order_col``.

    ``rows`` should hold one row per (keys, order value).  The running sums
    are computed per approximate-quantile bucket (window partitions of about
    1/buckets of a key) plus broadcast bucket offsets, so a key holding most
    of the rows is still spread over many tasks.
    """
    grid = [i / buckets for i in range(1, buckets)]
    splits = rows.groupBy(*keys).agg(F.percentile_approx(order_col, grid, 10 * buckets).alias("_splits"))
    placed = (rows.join(_small(splits, bounded_keys), keys)
              .withColumn("_b", _bucket_index(F.col("_splits"), F.col(order_col), len(grid))).drop("_splits"))
    sizes = placed.groupBy(*keys, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                          for c in sum_cols])
    inside = Window.partitionBy(*keys, "_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = placed.join(_small(offsets, bounded_keys), keys + ["_b"])
    return out.select(*rows.columns, *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)))
                                       .alias(f"below_{c}") for c in sum_cols])


def distributed_rank(df: DataFrame, order: list, out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = 1-based position of each row in ``order`` over the whole table.

    Rows are range-partitioned and sorted by ``order`` and the layout is cut
    from its lineage (``checkpoint``), so partition ids stay fixed; partition
    row counts (one row per partition) give each partition's offset.  No task
    holds more than one range partition.
    """
    parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    laid_out = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    counts = laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(*order)
    ranked = laid_out.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(out, (F.col("_off") + F.row_number().over(inside)).cast("int")).drop("_pid", "_off")
