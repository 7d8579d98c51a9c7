"""Fitted feature stages: calendar parts, customer aggregates, label codes,
one-hot indicators, z-scores and weight of evidence.

Each estimator fits once (one aggregation over the fitting table) and its
model applies unchanged to any other table.  State that can grow with the
data (customer aggregates, category maps) stays a DataFrame, is cut from its
lineage with ``checkpoint()`` at fit time, and is joined back; Spark picks the join
from the table's real size.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import calendar_columns
from riskloom.operators.stages import PersistentModel, PersistentStage, PersistentTransformer


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise fitted state in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


# ----------------------------------------------------------------- calendar

class CalendarFeatures(PersistentTransformer):
    """Adds hour, weekday (Monday 0), month, year, optional date, time period and weekend flag."""

    inputCol = Param(Params._dummy(), "inputCol", "event-time column", TypeConverters.toString)
    withDate = Param(Params._dummy(), "withDate", "also add transaction_date", TypeConverters.toBoolean)

    def __init__(self, inputCol: str = "TransactionStartTime", withDate: bool = False):
        super().__init__()
        self._setDefault(inputCol="TransactionStartTime", withDate=False)
        self._set(inputCol=inputCol, withDate=withDate)

    def _transform(self, df: DataFrame) -> DataFrame:
        col = self.getOrDefault("inputCol")
        if col not in df.columns:
            return df
        return df.withColumns(calendar_columns(col, with_date=self.getOrDefault("withDate")))


# ------------------------------------------------------- customer aggregates

AGGREGATE_COLUMNS = ["total_transaction_value", "avg_transaction_value", "std_transaction_value",
                     "min_transaction_value", "max_transaction_value", "transaction_count",
                     "value_range", "value_cv"]


# Output names of the standard value aggregates; any other function keeps its own name.
AGGREGATE_NAMES = {"sum": "total_transaction_value", "mean": "avg_transaction_value",
                   "std": "std_transaction_value", "min": "min_transaction_value",
                   "max": "max_transaction_value", "count": "transaction_count"}
DEFAULT_AGG_FUNCTIONS = ["sum", "mean", "std", "min", "max", "count"]


def _value_aggregate(name: str, v):
    exprs = {"sum": F.coalesce(F.sum(v), F.lit(0.0)), "mean": F.avg(v),
             "std": F.coalesce(F.stddev_samp(v), F.lit(0.0)), "min": F.min(v), "max": F.max(v),
             "count": F.count(v), "var": F.var_samp(v), "nunique": F.count_distinct(v)}
    if name not in exprs:
        raise ValueError(f"unsupported aggregate function: {name}")
    return exprs[name]


def customer_value_aggregates(df: DataFrame, key: str, value: str, functions: list[str]) -> DataFrame:
    """Per-key aggregates of ``value`` (NaN as null) named like the standard set; ``median`` is exact.

    ``value_range`` and ``value_cv`` are added when their inputs are present.
    """
    from riskloom.functions.columns import nan_to_null
    from riskloom.operators.quantiles import exact_quantiles
    v = nan_to_null(value)
    rows = df.where(F.col(key).isNotNull())
    plain = [f for f in functions if f != "median"]
    out = rows.groupBy(key).agg(*[_value_aggregate(f, v).alias(AGGREGATE_NAMES.get(f, f)) for f in plain]) \
        if plain else rows.select(key).distinct()
    if "median" in functions:
        med = exact_quantiles(rows.select(key, v.alias("_v")), [key], "_v", [0.5],
                              bounded_keys=False).select(key, F.col("q0").alias("median"))
        out = out.join(med, key, "left")
    cols = set(out.columns)
    if {"max_transaction_value", "min_transaction_value"} <= cols:
        out = out.withColumn("value_range", F.col("max_transaction_value") - F.col("min_transaction_value"))
    if {"std_transaction_value", "avg_transaction_value"} <= cols:
        out = out.withColumn("value_cv", F.when(F.col("avg_transaction_value") > 0, F.try_divide(
            F.col("std_transaction_value"), F.col("avg_transaction_value"))).otherwise(F.lit(0.0)))
    return out.select(key, *[AGGREGATE_NAMES.get(f, f) for f in functions],
                      *[c for c in ("value_range", "value_cv") if c in out.columns])


class CustomerAggregates(Estimator, PersistentStage):
    """Fits per-customer value aggregates; the model attaches the fit-time values to rows.

    Missing key or value columns make the stage a no-op, as does an unfitted model.
    """

    groupCol = Param(Params._dummy(), "groupCol", "customer key", TypeConverters.toString)
    valueCol = Param(Params._dummy(), "valueCol", "value column", TypeConverters.toString)
    aggFunctions = Param(Params._dummy(), "aggFunctions", "aggregate functions", TypeConverters.toListString)

    def __init__(self, groupCol: str = "CustomerId", valueCol: str = "Value",
                 aggFunctions: list[str] | None = None):
        super().__init__()
        self._setDefault(groupCol="CustomerId", valueCol="Value", aggFunctions=DEFAULT_AGG_FUNCTIONS)
        self._set(groupCol=groupCol, valueCol=valueCol, aggFunctions=aggFunctions or DEFAULT_AGG_FUNCTIONS)

    def _fit(self, df: DataFrame) -> "CustomerAggregatesModel":
        key, value = self.getOrDefault("groupCol"), self.getOrDefault("valueCol")
        model = CustomerAggregatesModel(groupCol=key)
        if key not in df.columns or value not in df.columns:
            return model
        table = customer_value_aggregates(df, key, value, self.getOrDefault("aggFunctions"))
        model.table = _cut_lineage(table)
        return model


class CustomerAggregatesModel(PersistentModel):
    groupCol = Param(Params._dummy(), "groupCol", "customer key", TypeConverters.toString)

    def __init__(self, groupCol: str = "CustomerId"):
        super().__init__()
        self._setDefault(groupCol="CustomerId")
        self._set(groupCol=groupCol)
        self.table: DataFrame | None = None

    def _table_state(self):
        return {"aggregates": self.table} if self.table is not None else {}

    def _json_state(self):
        return {"fitted": self.table is not None}


    def _restore(self, state, tables):
        self.table = tables.get("aggregates") if state.get("fitted") else None

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.table is None:
            return df
        key = self.getOrDefault("groupCol")
        extra = [c for c in self.table.columns if c != key]
        # customer-sized: a shuffle join; AQE splits a hot customer's partition
        return df.join(self.table, key, "left").select(*df.columns, *extra)


# ---------------------------------------------------------------- z-scores

class ZScoreScaler(Estimator, PersistentStage):
    """``<c>_scaled = (x - mean) / population std`` fitted in one aggregation; constant -> 0."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    suffix = Param(Params._dummy(), "suffix", "output suffix", TypeConverters.toString)

    def __init__(self, inputCols: list[str] | None = None, suffix: str = "_scaled"):
        super().__init__()
        self._setDefault(inputCols=[], suffix="_scaled")
        self._set(inputCols=inputCols or [], suffix=suffix)

    def _fit(self, df: DataFrame) -> "ZScoreScalerModel":
        cols = [c for c in self.getOrDefault("inputCols") if c in df.columns]
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        stats = {c: [row[f"m{i}"], row[f"s{i}"]] for i, c in enumerate(cols)}
        model = ZScoreScalerModel(suffix=self.getOrDefault("suffix"))
        model.stats = stats
        return model


class ZScoreScalerModel(PersistentModel):
    suffix = Param(Params._dummy(), "suffix", "output suffix", TypeConverters.toString)

    def __init__(self, suffix: str = "_scaled"):
        super().__init__()
        self._setDefault(suffix="_scaled")
        self._set(suffix=suffix)
        self.stats: dict[str, list] = {}

    def _json_state(self):
        return {"stats": self.stats}

    def _restore(self, state, tables):
        self.stats = state.get("stats", {})

    def _transform(self, df: DataFrame) -> DataFrame:
        suffix = self.getOrDefault("suffix")
        out = {}
        for c, (mean, std) in self.stats.items():
            if c not in df.columns:
                continue
            x = F.col(c).cast("double")
            if mean is None:
                out[c + suffix] = F.lit(None).cast("double")
            elif not std:
                out[c + suffix] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c + suffix] = (x - F.lit(mean)) / F.lit(std)
        return df.withColumns(out) if out else df


# -------------------------------------------------------------- label codes

def _as_level(c: str):
    """A category as exact text; null is its own level, the text 'None'."""
    return F.coalesce(F.col(c).cast("string"), F.lit("None"))


def _distributed_rank(levels: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """0-based rank of ``value`` within ``group`` (values distinct), without a per-group sort task.

    Levels are range-partitioned and sorted on (group, value) and the layout
    is cut from its lineage, so partition ids stay fixed; per-partition counts
    (partitions x groups rows) give each partition's offset within a group.
    """
    parts = max(1, levels.sparkSession.sparkContext.defaultParallelism)
    laid_out = _cut_lineage(levels.repartitionByRange(parts, group, value)
                            .sortWithinPartitions(group, value)
                            .withColumn("_pid", F.spark_partition_id()))
    counts = laid_out.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid", group).orderBy(value)
    ranked = laid_out.join(F.broadcast(offsets), ["_pid", group])
    return ranked.select(group, value, (F.col("_off") + F.row_number().over(inside) - 1).cast("int").alias(out))


class TextRankEncoder(Estimator, PersistentStage):
    """``<c><suffix>`` = 0-based rank of the value's text among the column's texts."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to encode", TypeConverters.toListString)
    suffix = Param(Params._dummy(), "suffix", "output suffix", TypeConverters.toString)

    def __init__(self, inputCols: list[str] | None = None, suffix: str = "_label"):
        super().__init__()
        self._setDefault(inputCols=[], suffix="_label")
        self._set(inputCols=inputCols or [], suffix=suffix)

    def _fit(self, df: DataFrame) -> "TextRankEncoderModel":
        cols = self.getOrDefault("inputCols")
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_level(c).alias("value")) for c in cols])
        levels = df.select(F.inline(entries)).distinct()
        table = _cut_lineage(_distributed_rank(levels, "column_name", "value", "code"))
        model = TextRankEncoderModel(suffix=self.getOrDefault("suffix"))
        model.columns, model.table = cols, table
        return model


class TextRankEncoderModel(PersistentModel):
    suffix = Param(Params._dummy(), "suffix", "output suffix", TypeConverters.toString)

    def __init__(self, suffix: str = "_label"):
        super().__init__()
        self._setDefault(suffix="_label")
        self._set(suffix=suffix)
        self.columns: list[str] = []
        self.table: DataFrame | None = None

    def _json_state(self):
        return {"columns": self.columns}

    def _table_state(self):
        return {"codes": self.table}


    def _restore(self, state, tables):
        self.columns, self.table = state["columns"], tables["codes"]

    def _transform(self, df: DataFrame) -> DataFrame:
        suffix, out = self.getOrDefault("suffix"), df
        for c in self.columns:
            codes = self.table.where(F.col("column_name") == c).select(
                F.col("value").alias(f"_lvl_{c}"), F.col("code").alias(f"_code_{c}"))
            out = out.withColumn(f"_lvl_{c}", _as_level(c))
            out = out.join(codes, f"_lvl_{c}", "left")
            unseen = F.raise_error(F.concat(F.lit(f"unseen value in {c}: "), F.col(f"_lvl_{c}")))
            out = out.withColumn(c + suffix, F.coalesce(F.col(f"_code_{c}"), unseen.cast("int"))) \
                     .drop(f"_lvl_{c}", f"_code_{c}")
        return out


# ----------------------------------------------------------------- one-hot

class OneHotLevels(Estimator, PersistentStage):
    """Boolean ``<prefix>_<level>`` per sorted non-null level, the first level dropped."""

    inputCol = Param(Params._dummy(), "inputCol", "category column", TypeConverters.toString)
    prefix = Param(Params._dummy(), "prefix", "output prefix", TypeConverters.toString)

    def __init__(self, inputCol: str = "ChannelId", prefix: str = "channel"):
        super().__init__()
        self._setDefault(inputCol="ChannelId", prefix="channel")
        self._set(inputCol=inputCol, prefix=prefix)

    def _fit(self, df: DataFrame) -> "OneHotLevelsModel":
        c = self.getOrDefault("inputCol")
        # each level becomes an output column
        found = df.where(F.col(c).isNotNull()).select(F.col(c).cast("string").alias("v")).distinct()
        levels = [r.v for r in found.collect()]
        model = OneHotLevelsModel(inputCol=c, prefix=self.getOrDefault("prefix"))
        model.levels = sorted(levels, key=lambda s: s.encode("utf-8"))
        return model


class OneHotLevelsModel(PersistentModel):
    inputCol = Param(Params._dummy(), "inputCol", "category column", TypeConverters.toString)
    prefix = Param(Params._dummy(), "prefix", "output prefix", TypeConverters.toString)

    def __init__(self, inputCol: str = "ChannelId", prefix: str = "channel"):
        super().__init__()
        self._setDefault(inputCol="ChannelId", prefix="channel")
        self._set(inputCol=inputCol, prefix=prefix)
        self.levels: list[str] = []

    def _json_state(self):
        return {"levels": self.levels}

    def _restore(self, state, tables):
        self.levels = state["levels"]

    def output_columns(self) -> list[str]:
        return [f"{self.getOrDefault('prefix')}_{lvl}" for lvl in self.levels[1:]]

    def _transform(self, df: DataFrame) -> DataFrame:
        c = F.col(self.getOrDefault("inputCol")).cast("string")
        cols = {name: F.coalesce(c == F.lit(lvl), F.lit(False))
                for name, lvl in zip(self.output_columns(), self.levels[1:])}
        return df.withColumns(cols)


# -------------------------------------------------------- weight of evidence

WOE_EPSILON = 1e-10


def _category_counts(df: DataFrame, features: list[str], label: str, copies: str | None = None) -> DataFrame:
    """(feature, value, events, non_events) over rows with a non-null value and a 0/1 label.

    A row counts as often as its column ``copies`` says, once without one.
    """
    n = F.col(copies) if copies else F.lit(1)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                        for f in features])
    rows = df.where(F.col(label).isin(0, 1)).select(F.col(label).alias("_y"), n.cast("long").alias("_n"), F.inline(entries))
    return (rows.where(F.col("value").isNotNull())
            .groupBy("feature", "value")
            .agg(F.sum(F.when(F.col("_y") == 1, F.col("_n")).otherwise(0)).alias("events"),
                 F.sum(F.when(F.col("_y") == 0, F.col("_n")).otherwise(0)).alias("non_events")))


def smoothed_woe_table(df: DataFrame, features: list[str], label: str, epsilon: float = WOE_EPSILON,
                       copies: str | None = None) -> DataFrame:
    """Per feature and value: ln(((e + eps) / E) / ((n + eps) / N)), its IV term and the feature IV.

    All features share one unpivot + aggregation; per-feature totals come
    from a second aggregation over the (small) category table.  ``copies`` names a
    column that tells how many equal rows each row stands for.
    """
    counts = _category_counts(df, features, label, copies)
    totals = counts.groupBy("feature").agg(F.sum("events").alias("_E"), F.sum("non_events").alias("_N"))
    t = counts.join(F.broadcast(totals), "feature")
    p1 = (F.col("events") + F.lit(epsilon)) / F.col("_E")
    p0 = (F.col("non_events") + F.lit(epsilon)) / F.col("_N")
    defined = (F.col("_E") > 0) & (F.col("_N") > 0)
    t = t.withColumn("woe", F.when(defined, F.ln(p1 / p0)).otherwise(F.lit(0.0)))
    t = t.withColumn("iv", F.when(defined, (p1 - p0) * F.col("woe")).otherwise(F.lit(0.0)))
    feature_iv = t.groupBy("feature").agg(F.sum("iv").alias("feature_iv"))
    return t.join(F.broadcast(feature_iv), "feature").select("feature", "value", "events", "non_events", "woe", "iv",
                                                             "feature_iv")


class WoEEncoder(Estimator, PersistentStage):
    """Fits the smoothed WoE map of ``features`` against a 0/1 ``labelCol``; adds ``<f>_woe``.

    Without a list of features every text column but the label is encoded.
    """

    features = Param(Params._dummy(), "features", "category columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 target", TypeConverters.toString)
    epsilon = Param(Params._dummy(), "epsilon", "smoothing", TypeConverters.toFloat)

    def __init__(self, features: list[str] | None = None, labelCol: str = "is_high_risk",
                 epsilon: float = WOE_EPSILON):
        super().__init__()
        self._setDefault(features=[], labelCol="is_high_risk", epsilon=WOE_EPSILON)
        self._set(labelCol=labelCol, epsilon=epsilon)
        if features is not None:
            self._set(features=features)

    def _fit(self, df: DataFrame) -> "WoEEncoderModel":
        texts = [name for name, kind in df.dtypes if kind == "string" and name != self.getOrDefault("labelCol")]
        wanted = self.getOrDefault("features") if self.isSet("features") else texts
        feats = [f for f in wanted if f in df.columns]
        model = WoEEncoderModel()
        model.features = feats
        if not feats:
            return model
        table = smoothed_woe_table(df, feats, self.getOrDefault("labelCol"), self.getOrDefault("epsilon"))
        model.table = _cut_lineage(table)
        return model


class WoEEncoderModel(PersistentModel):

    def __init__(self):
        super().__init__()
        self.features: list[str] = []
        self.table: DataFrame | None = None

    def _json_state(self):
        return {"features": self.features}

    def _table_state(self):
        return {"woe": self.table} if self.table is not None else {}


    def _restore(self, state, tables):
        self.features = state["features"]
        self.table = tables.get("woe")

    def _transform(self, df: DataFrame) -> DataFrame:
        out = df
        for f in self.features:
            if f not in df.columns:
                continue
            woe = self.table.where(F.col("feature") == f).select(
                F.col("value").alias(f"_v_{f}"), F.col("woe").alias(f"_w_{f}"))
            out = out.withColumn(f"_v_{f}", F.col(f).cast("string"))
            out = out.join(woe, f"_v_{f}", "left")
            out = out.withColumn(f"{f}_woe", F.coalesce(F.col(f"_w_{f}"), F.lit(0.0))).drop(f"_v_{f}", f"_w_{f}")
        return out


def woe_iv_table(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Unsmoothed WoE / IV per feature and value; p0 = 0 gives WoE 0, p1 = 0 gives -inf.

    Fails when the target has a single class.
    """
    classes = df.where(F.col(label).isNotNull()).select(label).distinct().limit(2).count()
    if classes < 2:
        raise ValueError(f"{label} has a single class")
    counts = _category_counts(df, features, label)
    totals = counts.groupBy("feature").agg(F.sum("events").alias("_E"), F.sum("non_events").alias("_N"))
    t = counts.join(F.broadcast(totals), "feature")
    p1 = F.try_divide(F.col("events").cast("double"), F.col("_E"))
    p0 = F.try_divide(F.col("non_events").cast("double"), F.col("_N"))
    t = t.withColumn("p1", p1).withColumn("p0", p0)
    woe = (F.when(F.col("p0") == 0, F.lit(0.0))
           .when(F.col("p1") == 0, F.lit(-math.inf))
           .otherwise(F.ln(F.col("p1") / F.col("p0"))))
    t = t.withColumn("woe", woe)
    iv = F.when(F.col("woe") == -math.inf, F.lit(math.inf)).otherwise((F.col("p1") - F.col("p0")) * F.col("woe"))
    return t.select("feature", "value", "events", "non_events", "p1", "p0", "woe", iv.alias("iv"))


def information_value(woe_table: DataFrame) -> DataFrame:
    """Total IV per feature (infinite if any term is) with its predictive-strength band."""
    total = woe_table.groupBy("feature").agg(
        F.when(F.max(F.col("iv") == math.inf), F.lit(math.inf)).otherwise(F.sum("iv")).alias("iv"))
    band = (F.when(F.col("iv") < 0.02, "Not predictive").when(F.col("iv") < 0.1, "Weak predictor")
            .when(F.col("iv") < 0.3, "Medium predictor").otherwise("Strong predictor"))
    return total.withColumn("band", band)
