"""Table profiling: shape, missing values, moments, quantiles, outliers, histograms.

Each report is computed with as few passes as the statistic allows: all
column moments in one wide aggregation, exact quantiles through
:mod:`riskloom.operators.quantiles`, value counts with map-side partial
aggregation.  Only report-sized rows (one per column, bin or value) leave
the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.cleaning import spread_by
from riskloom.operators.quantiles import exact_quantiles, unpivot_numeric


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def _present(df: DataFrame, c: str) -> Column:
    """Cell holds a value: not NULL and, for floating columns, not NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if _is_double(df, c) else col.isNotNull()


def _stack(row_structs: list[Column]) -> Column:
    return F.inline(F.array(*row_structs))


def table_summary(df: DataFrame) -> DataFrame:
    """One row per column: position, stored type, non-null count, numeric or categorical."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_present(df, c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"),
                        F.lit("numeric" if _is_numeric(df, c) else "categorical").alias("kind"))
               for i, c in enumerate(cols)]
    return counts.select(_stack(structs), "_rows").select(
        "column_name", "position", "data_type", "non_null", "kind",
        F.col("_rows").alias("rows"), F.lit(len(cols)).alias("column_count"))


def null_profile(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Null (or NaN) count and share of every column; flagged when strictly above ``threshold``."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(~_present(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
               for i, c in enumerate(cols)]
    out = counts.select(_stack(structs), "_rows")
    share = F.try_divide(F.col("null_count"), F.col("_rows")).cast("double")
    return out.select("column_name", "null_count", share.alias("null_share"),
                      F.coalesce(share > F.lit(threshold), F.lit(False)).alias("flagged"))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with missing cells, worst first, with a suggested handling."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(~_present(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("missing_count"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.lit(_is_numeric(df, c)).alias("_numeric"))
               for i, c in enumerate(cols)]
    out = counts.select(_stack(structs), "_rows").where(F.col("missing_count") > 0)
    pct = F.round(F.lit(100.0) * F.col("missing_count") / F.col("_rows"), 2)
    out = out.withColumn("missing_percent", pct)
    strategy = (F.when(F.col("missing_percent") > 50, "drop_column")
                .when(F.col("missing_percent") > 10,
                      F.when(F.col("_numeric"), "median_with_indicator").otherwise("mode_with_indicator"))
                .otherwise(F.when(F.col("_numeric"), "median").otherwise("mode_or_unknown")))
    # one row per column: the ranking window runs over the report only
    rank = F.row_number().over(Window.orderBy(F.desc("missing_percent"), "column_name"))
    return out.select("column_name", "missing_count", "missing_percent", "data_type",
                      strategy.alias("strategy"), rank.cast("int").alias("rank"))


def duplicate_counts(df: DataFrame, id_col: str = "TransactionId") -> DataFrame:
    """Rows repeating an earlier whole row, and rows repeating an earlier id."""
    # equal rows have equal ids: both counts come from one spread of the rows by id
    groups = spread_by(df, id_col).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    ids = groups.groupBy(id_col).agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_d"))
    out = ids.agg(F.sum("_c").alias("rows"), F.sum("_d").alias("_distinct"), F.count(id_col).alias("_ids"))
    return out.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"),
        F.try_divide(F.lit(100.0) * (F.col("rows") - F.col("_distinct")), F.col("rows")).alias("duplicate_rows_percent"),
        (F.col("rows") - F.col("_ids")).cast("long").alias("duplicate_ids"))


def _moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long table of per-column count, mean, sample std, min, max, population skew / kurtosis."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.var_pop(x).alias(f"var{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
                 F.skewness(x).alias(f"skew{i}"), F.kurtosis(x).alias(f"kurt{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                        F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                        F.col(f"var{i}").alias("var_pop"), F.col(f"min{i}").alias("min"),
                        F.col(f"max{i}").alias("max"), F.col(f"skew{i}").alias("skew_pop"),
                        F.col(f"kurt{i}").alias("kurt_pop"))
               for i, c in enumerate(columns)]
    return wide.select(_stack(structs))


def _quartiles(df: DataFrame, columns: list[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    return exact_quantiles(unpivot_numeric(df, columns), ["column_name"], "x", list(probs))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column."""
    m = _moments(df, columns)
    q = _quartiles(df, columns)
    out = m.join(q.drop("n"), "column_name", "left")
    return out.select("column_name", F.col("n").alias("count"), "mean", "std", "min",
                      F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def approx_describe(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_numeric`, with quartiles from ``percentile_approx``."""
    m = _moments(df, columns)
    q = (unpivot_numeric(df, columns).groupBy("column_name")
         .agg(F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("_q")))
    out = m.join(q, "column_name", "left")
    return out.select("column_name", F.col("n").alias("count"), "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def skewness(df: DataFrame, columns: list[str]) -> DataFrame:
    """Bias-adjusted sample skewness; 0 for a constant column, NULL below 3 values."""
    m = _moments(df, columns)
    n = F.col("n").cast("double")
    adjusted = F.col("skew_pop") * F.sqrt(n * (n - 1)) / (n - 2)
    value = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
             .when(F.col("var_pop") == 0, F.lit(0.0)).otherwise(adjusted))
    return m.select("column_name", "n", value.alias("skewness")).withColumn(
        "highly_skewed", F.coalesce(F.abs("skewness") > 1, F.lit(False)))


def shape_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean, exact median, std, population skewness, excess kurtosis, CV and a shape label."""
    m = _moments(df, columns)
    q = _quartiles(df, columns, probs=(0.5,))
    out = m.join(q.drop("n"), "column_name", "left")
    constant = (F.col("var_pop") == 0) | F.col("var_pop").isNull()
    skew = F.when(~constant, F.col("skew_pop"))
    kurt = F.when(~constant, F.col("kurt_pop"))
    out = out.select("column_name", "mean", F.col("q0").alias("median"), "std",
                     skew.alias("skewness"), kurt.alias("kurtosis"),
                     F.when(F.col("mean") != 0, F.try_divide(F.col("std"), F.col("mean"))).alias("cv"))
    shape = (F.when(F.col("skewness").isNull(), F.lit(None).cast("string"))
             .when(F.abs("skewness") < 0.5, "symmetric")
             .when(F.col("skewness") > 0, "right_skewed").otherwise("left_skewed"))
    return out.withColumn("shape", shape)


def iqr_fences(df: DataFrame, columns: list[str], multiplier: float = 1.5) -> DataFrame:
    """Exact Q1, Q3 and the fences Q1 - m IQR, Q3 + m IQR per column (one row per column)."""
    q = _quartiles(df, columns, probs=(0.25, 0.5, 0.75))
    iqr = F.col("q2") - F.col("q0")
    return q.select("column_name", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                    F.col("q2").alias("q3"), iqr.alias("iqr"),
                    (F.col("q0") - F.lit(multiplier) * iqr).alias("lower_bound"),
                    (F.col("q2") + F.lit(multiplier) * iqr).alias("upper_bound"))


def iqr_outliers(df: DataFrame, columns: list[str], multiplier: float = 1.5,
                 keep: list[str] | None = None) -> DataFrame:
    """Per row, ``<column>_outlier`` flags for values strictly outside the IQR fences."""
    fences = iqr_fences(df, columns, multiplier)
    wide = fences.groupBy().agg(*[
        F.max(F.when(F.col("column_name") == c, F.struct("lower_bound", "upper_bound"))).alias(f"_f{i}")
        for i, c in enumerate(columns)])
    flagged = df.crossJoin(F.broadcast(wide))
    flags = {}
    for i, c in enumerate(columns):
        x = F.col(c)
        lo, hi = F.col(f"_f{i}.lower_bound"), F.col(f"_f{i}.upper_bound")
        flags[f"{c.lower()}_outlier"] = F.coalesce((x < lo) | (x > hi), F.lit(False))
    keep = keep if keep is not None else df.columns
    return flagged.select(*keep, *[e.alias(n) for n, e in flags.items()])


def _outside_counts(df: DataFrame, columns: list[str], fences: DataFrame) -> DataFrame:
    """Exact counts below / above each column's fences, plus whiskers, in one pass."""
    wide = fences.groupBy().agg(*[
        F.max(F.when(F.col("column_name") == c, F.struct("lower_bound", "upper_bound"))).alias(f"_f{i}")
        for i, c in enumerate(columns)])
    joined = df.crossJoin(F.broadcast(wide))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        lo, hi = F.col(f"_f{i}.lower_bound"), F.col(f"_f{i}.upper_bound")
        aggs += [F.count_if(x < lo).alias(f"lo{i}"), F.count_if(x > hi).alias(f"hi{i}"),
                 F.min(F.when(x >= lo, x)).alias(f"lw{i}"), F.max(F.when(x <= hi, x)).alias(f"uw{i}")]
    counts = joined.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("lower_outliers"),
                        F.col(f"hi{i}").alias("upper_outliers"), F.col(f"lw{i}").alias("lower_whisker"),
                        F.col(f"uw{i}").alias("upper_whisker"))
               for i, c in enumerate(columns)]
    return counts.select(_stack(structs), "_rows")


def outlier_summary(df: DataFrame, columns: list[str], multiplier: float = 1.5) -> DataFrame:
    """Fences, outlier counts and share per column, worst first, with a suggested handling."""
    fences = iqr_fences(df, columns, multiplier)
    counts = _outside_counts(df, columns, fences)
    out = counts.join(fences, "column_name", "left")
    total = F.col("lower_outliers") + F.col("upper_outliers")
    out = out.select("column_name", F.round("lower_bound", 2).alias("lower_bound"),
                     F.round("upper_bound", 2).alias("upper_bound"), "lower_outliers", "upper_outliers",
                     total.alias("total_outliers"),
                     F.round(F.lit(100.0) * total / F.col("_rows"), 2).alias("outlier_percent"))
    strategy = (F.when(F.col("outlier_percent") > 10, "log_or_winsorize")
                .when(F.col("outlier_percent") > 5, "winsorize")
                .when(F.col("outlier_percent") > 1, "keep_and_scale").otherwise("keep"))
    rank = F.row_number().over(Window.orderBy(F.desc("outlier_percent"), "column_name"))
    return out.withColumn("strategy", strategy).withColumn("rank", rank.cast("int"))


def approx_outlier_bounds(df: DataFrame, columns: list[str], multiplier: float = 1.5,
                          accuracy: int = 10000) -> DataFrame:
    """Fences from approximate quartiles; outlier counts against them are exact."""
    q = (unpivot_numeric(df, columns).groupBy("column_name")
         .agg(F.percentile_approx("x", [0.25, 0.75], accuracy).alias("_q")))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fences = q.select("column_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
                      (F.col("_q")[0] - F.lit(multiplier) * iqr).alias("lower_bound"),
                      (F.col("_q")[1] + F.lit(multiplier) * iqr).alias("upper_bound"))
    counts = _outside_counts(df, columns, fences)
    out = fences.join(counts, "column_name", "left")
    return out.select("column_name", "q1", "q3", "lower_bound", "upper_bound",
                      F.coalesce(F.col("lower_outliers") + F.col("upper_outliers"), F.lit(0)).alias("outliers"))


def box_stats(df: DataFrame, columns: list[str], multiplier: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whiskers and the points beyond them, per column."""
    fences = iqr_fences(df, columns, multiplier)
    counts = _outside_counts(df, columns, fences)
    out = fences.join(counts, "column_name", "left")
    outliers = F.col("lower_outliers") + F.col("upper_outliers")
    return out.select("column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                      outliers.alias("outliers"),
                      F.try_divide(F.lit(100.0) * outliers, F.col("n")).alias("outlier_percent"))


def equal_width_histogram(long_df: DataFrame, bins: int, name_col: str = "column_name",
                          value_col: str = "x") -> DataFrame:
    """Equal-width bins over each column's min..max (widened by 0.5 when constant).

    A value lands in ``floor((x - lo) / w)``, the maximum in the last bin.
    Every bin is reported, empty ones with count 0.
    """
    x = F.col(value_col)
    rows = long_df.where(x.isNotNull())
    ranges = rows.groupBy(name_col).agg(F.min(x).alias("_mn"), F.max(x).alias("_mx"))
    ranges = ranges.select(
        name_col,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    # one row per column: broadcast
    placed = rows.join(F.broadcast(ranges), name_col)
    b = F.least(F.floor((x - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int")
    counts = placed.groupBy(name_col, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(name_col, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [name_col, "bin"], "left")
    return out.select(name_col, F.col("bin").cast("int").alias("bin"),
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                      (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def histogram(df: DataFrame, columns: list[str], bins: int = 100) -> DataFrame:
    return equal_width_histogram(unpivot_numeric(df, columns), bins)


def log_histogram(df: DataFrame, columns: list[str], bins: int = 50) -> DataFrame:
    """Histogram of log10(x) over the positive values of each column."""
    long = unpivot_numeric(df, columns)
    long = long.where(F.col("x") > 0).withColumn("x", F.log10("x"))
    return equal_width_histogram(long, bins)


# A Gaussian term exp(-d^2 / (2 h^2)) is exactly 0.0 in double precision once
# d > h * sqrt(2 * 745.2); beyond 40 h nothing is lost by skipping it.
_KDE_REACH = 40.0


def density_curve(df: DataFrame, columns: list[str], points: int = 1000) -> DataFrame:
    """Gaussian kernel density on a fixed grid, bandwidth = sample std * n^(-1/5).

    Distinct values are counted first; each value then contributes only to
    the grid points within 40 bandwidths of it (all farther terms are exactly
    zero), which bounds the work per value by the grid size.
    """
    long = unpivot_numeric(df, columns).where(F.col("x").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count("x").alias("_n"), F.stddev_samp("x").alias("_sd"), F.min("x").alias("_mn"),
        F.max("x").alias("_mx"))
    stats = (stats.where(F.col("_mx") > F.col("_mn"))
             .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
             .withColumn("_g0", F.col("_mn") - 0.5 * (F.col("_mx") - F.col("_mn")))
             .withColumn("_g1", F.col("_mx") + 0.5 * (F.col("_mx") - F.col("_mn")))
             .withColumn("_step", (F.col("_g1") - F.col("_g0")) / F.lit(points - 1)))
    values = long.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("_c"))
    reach = F.lit(_KDE_REACH) * F.col("_h")
    first = F.greatest(F.lit(0), F.ceil((F.col("x") - reach - F.col("_g0")) / F.col("_step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("x") + reach - F.col("_g0")) / F.col("_step")).cast("int"))
    spread = (values.join(F.broadcast(stats), "column_name")
              .where(first <= last)
              .select("column_name", "x", "_c", "_h", "_g0", "_step",
                      F.explode(F.sequence(first, last)).alias("point")))
    g = F.col("_g0") + F.col("point") * F.col("_step")
    term = F.col("_c") * F.exp(-F.pow(g - F.col("x"), 2) / (2 * F.pow(F.col("_h"), 2)))
    sums = spread.groupBy("column_name", "point").agg(F.sum(term).alias("_s"))
    grid = stats.select("column_name", "_n", "_h", "_g0", "_step",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(sums, ["column_name", "point"], "left")
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return out.select("column_name", F.col("point").cast("int").alias("point"),
                      (F.col("_g0") + F.col("point") * F.col("_step")).alias("x"),
                      (F.coalesce(F.col("_s"), F.lit(0.0)) / norm).alias("density"))


def sign_distribution(df: DataFrame, amount: str = "Amount") -> DataFrame:
    """Debit (> 0), credit (< 0) and zero counts with their share of all rows."""
    a = F.col(amount)
    a = F.when(~F.isnan(a), a)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(a > 0).alias("d"),
                    F.count_if(a < 0).alias("c"), F.count_if(a == 0).alias("z"))
    structs = [F.struct(F.lit(name).alias("sign"), F.col(k).alias("count"))
               for name, k in [("debit", "d"), ("credit", "c"), ("zero", "z")]]
    out = counts.select(_stack(structs), "_rows")
    return out.select("sign", "count", F.try_divide(F.lit(100.0) * F.col("count"), F.col("_rows")).alias("percent"))


def _unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                        for c in columns])
    return df.select(F.inline(entries))


def _cardinality_class(distinct: Column) -> Column:
    return F.when(distinct < 10, "low").when(distinct < 50, "medium").otherwise("high")


def cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct and missing counts per text column, with a cardinality class."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count_distinct(c).alias(f"d{i}"), F.count_if(F.col(c).isNull()).alias(f"m{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct"),
                        F.col(f"m{i}").alias("missing")) for i, c in enumerate(columns)]
    out = wide.select(_stack(structs))
    return out.withColumn("class", _cardinality_class(F.col("distinct")))


def approx_cardinality(df: DataFrame, columns: list[str], lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct estimates (exact missing counts) per text column.

    Uses mergeable DataSketches HLL sketches: with ``lg_config_k = 14`` the
    relative standard error is about 0.8 %, and sketches of separate
    partitions or days can be unioned later without rescanning.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).alias(f"d{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"m{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("double").alias("distinct_estimate"),
                        F.col(f"m{i}").alias("missing")) for i, c in enumerate(columns)]
    out = wide.select(_stack(structs))
    return out.withColumn("class", _cardinality_class(F.col("distinct_estimate")))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, count) of every non-null value as exact text."""
    return (_unpivot_text(df, columns).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def top_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column (ties by text), with percent of all rows."""
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    counts = value_counts(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    # rank <= k becomes a per-partition group limit before the shuffle
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.crossJoin(F.broadcast(rows)).select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "count",
        (F.lit(100.0) * F.col("count") / F.col("_rows")).alias("percent"))


def dominant_value(df: DataFrame, columns: list[str], min_distinct: int = 50) -> DataFrame:
    """For columns with >= ``min_distinct`` values: distinct count, top value and its share.

    The top value is found with two aggregations (largest count, then the
    smallest text at that count), never by sorting a column's values in one task.
    """
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    counts = value_counts(df, columns)
    per_col = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"),
                                                F.max("count").alias("_top"))
    per_col = per_col.where(F.col("distinct") >= min_distinct)
    tops = (counts.join(F.broadcast(per_col), "column_name")
            .where(F.col("count") == F.col("_top"))
            .groupBy("column_name", "distinct", "_top").agg(F.min("value").alias("top_value")))
    return tops.crossJoin(F.broadcast(rows)).select(
        "column_name", "distinct", "top_value", (F.lit(100.0) * F.col("_top") / F.col("_rows")).alias("top_share"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over the rows where both are present (one pass)."""
    xs = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    aggs, pairs = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            both = xs[a].isNotNull() & xs[b].isNotNull()
            xa, xb = F.when(both, xs[a]), F.when(both, xs[b])
            aggs += [F.count(xa).alias(f"n_{i}_{j}"), F.covar_samp(xa, xb).alias(f"cv_{i}_{j}"),
                     F.stddev_samp(xa).alias(f"sa_{i}_{j}"), F.stddev_samp(xb).alias(f"sb_{i}_{j}")]
            pairs.append((i, j))
    wide = df.agg(*aggs)
    structs = []
    for i, j in pairs:
        n, cv, sa, sb = (F.col(f"{p}_{i}_{j}") for p in ("n", "cv", "sa", "sb"))
        defined = (n >= 2) & (sa > 0) & (sb > 0)
        r = F.when(defined, F.lit(1.0) if i == j else
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(cv, sa * sb))))
        structs.append(F.struct(F.lit(columns[i]).alias("column_a"), F.lit(columns[j]).alias("column_b"),
                                r.alias("r")))
        if i != j:
            structs.append(F.struct(F.lit(columns[j]).alias("column_a"), F.lit(columns[i]).alias("column_b"),
                                    r.alias("r")))
    return wide.select(_stack(structs))


def correlated_pairs(matrix: DataFrame, columns: list[str], threshold: float = 0.7,
                     fallback: int = 5) -> DataFrame:
    """Upper-triangle pairs with |r| > threshold, or the ``fallback`` highest r when none is."""
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    tri = (matrix.withColumn("_ia", order[F.col("column_a")]).withColumn("_ib", order[F.col("column_b")])
           .where((F.col("_ia") < F.col("_ib")) & F.col("r").isNotNull()))
    strong = F.abs("r") > threshold
    # at most k(k-1)/2 rows: small windows
    ordered = Window.orderBy(F.desc("r"), "_ia", "_ib")
    tri = tri.withColumn("_strong_any", F.max(strong.cast("int")).over(Window.partitionBy()))
    tri = tri.withColumn("_pos", F.row_number().over(ordered))
    kept = tri.where(F.when(F.col("_strong_any") == 1, strong).otherwise(F.col("_pos") <= fallback))
    return kept.select(F.row_number().over(ordered).cast("int").alias("rank"), "column_a", "column_b", "r")


def temporal_counts(df: DataFrame, ts: str = "TransactionStartTime") -> DataFrame:
    """Row counts by hour, weekday (Monday 0), month and year, from one grouping-sets pass."""
    t = F.col(ts)
    parts = df.where(t.isNotNull()).select(F.hour(t).alias("hour"), F.weekday(t).alias("weekday"),
                                           F.month(t).alias("month"), F.year(t).alias("year"))
    grains = ["hour", "weekday", "month", "year"]
    g = parts.groupingSets([[c] for c in grains], *grains).agg(
        F.count(F.lit(1)).alias("count"),
        *[F.grouping(c).alias(f"_g_{c}") for c in grains])
    grain = F.coalesce(*[F.when(F.col(f"_g_{c}") == 0, F.lit(c)) for c in grains])
    bucket = F.coalesce(*[F.when(F.col(f"_g_{c}") == 0, F.col(c)) for c in grains])
    return g.select(grain.alias("grain"), bucket.cast("int").alias("bucket"), "count")


def time_span(df: DataFrame, ts: str = "TransactionStartTime") -> DataFrame:
    """Earliest and latest event time and the whole days between them."""
    out = df.agg(F.min(ts).alias("first_time"), F.max(ts).alias("last_time"))
    return out.withColumn("days", F.timestamp_diff("DAY", F.col("first_time"), F.col("last_time")))
