"""Customer-grain aggregates: value summaries, RFM metrics, class counts.

Every aggregate is a single ``groupBy(key).agg(...)`` so Spark computes it
with map-side partial aggregation: a customer holding a large share of the
rows costs one partial row per input partition, not a skewed reducer.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import nan_to_null
from riskloom.operators.quantiles import exact_quantiles, unpivot_numeric


def require_columns(df: DataFrame, columns: list[str], check_rows: bool = True) -> None:
    """Raise ``ValueError`` for an empty table (checked first), ``KeyError`` for missing columns."""
    if check_rows and df.isEmpty():
        raise ValueError("table has no rows")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"missing required columns: {', '.join(missing)}")


def value_summary_columns(value: str = "Value") -> dict:
    """Aggregate expressions for a customer's non-null values (NaN counts as null)."""
    v = nan_to_null(value)
    return {
        "total_transaction_value": F.coalesce(F.sum(v), F.lit(0.0)),
        "avg_transaction_value": F.avg(v),
        "std_transaction_value": F.coalesce(F.stddev_samp(v), F.lit(0.0)),
        "min_transaction_value": F.min(v),
        "max_transaction_value": F.max(v),
        "transaction_count": F.count(v),
    }


def finish_value_summary(df: DataFrame) -> DataFrame:
    """Add ``value_range`` and ``value_cv`` to the output of :func:`value_summary_columns`."""
    return df.withColumns({
        "value_range": F.col("max_transaction_value") - F.col("min_transaction_value"),
        "value_cv": F.when(F.col("avg_transaction_value") > 0,
                           F.try_divide(F.col("std_transaction_value"), F.col("avg_transaction_value")))
                     .otherwise(F.lit(0.0)),
    })


def customer_aggregates(df: DataFrame, group_by: str = "CustomerId", value: str = "Value",
                        id_col: str = "TransactionId") -> DataFrame:
    """Per-customer total, mean, sample std, min, max, counts, range and CV of values.

    Rows with a null key are left out.  ``transaction_count`` counts non-null
    values; ``transaction_frequency`` counts rows with a non-null id.
    """
    require_columns(df, [group_by, value, id_col], check_rows=False)
    aggs = value_summary_columns(value)
    out = (df.where(F.col(group_by).isNotNull())
           .groupBy(group_by)
           .agg(*[e.alias(n) for n, e in aggs.items()],
                F.count(id_col).alias("transaction_frequency")))
    out = finish_value_summary(out)
    return out.select(group_by, "total_transaction_value", "avg_transaction_value",
                      "std_transaction_value", "min_transaction_value", "max_transaction_value",
                      "transaction_count", "transaction_frequency", "value_range", "value_cv")


def rfm_reference_time(df: DataFrame, date_col: str = "TransactionStartTime") -> DataFrame:
    """One row: the latest event time over all rows plus one day (``reference_time``)."""
    return df.agg((F.max(date_col) + F.expr("INTERVAL 1 DAY")).alias("reference_time"))


def rfm_metrics(df: DataFrame, customer_col: str = "CustomerId", date_col: str = "TransactionStartTime",
                value_col: str = "Value", with_reference: bool = False) -> DataFrame:
    """Recency (whole days to the reference time), Frequency and Monetary per customer.

    The reference time is the latest event time over *all* rows (null
    customers included) plus one day: a global max, partially aggregated per
    partition, whose one-row result is broadcast back.
    """
    require_columns(df, [customer_col, date_col, value_col], check_rows=False)
    v = nan_to_null(value_col)
    per_key = df.where(F.col(customer_col).isNotNull()).groupBy(customer_col).agg(
        F.max(date_col).alias("_last"),
        F.count(v).alias("Frequency"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("Monetary"))
    ref = rfm_reference_time(df, date_col)
    out = (per_key.crossJoin(F.broadcast(ref))
           .withColumn("Recency", F.timestamp_diff("DAY", F.col("_last"), F.col("reference_time"))))
    cols = [customer_col, "Recency", "Frequency", "Monetary"]
    if with_reference:
        cols.append("reference_time")
    return out.select(*cols)


def customer_value_and_rfm(df: DataFrame, customer_col: str = "CustomerId", date_col: str = "TransactionStartTime",
                           value: str = "Value", id_col: str = "TransactionId") -> DataFrame:
    """Customer aggregates and RFM values from a single aggregation.

    Frequency and Monetary are the count and sum of the customer's non-null
    values, the same quantities as ``transaction_count`` and
    ``total_transaction_value``, so one ``groupBy`` serves both tables.  The
    result is unique per customer by construction.
    """
    aggs = value_summary_columns(value)
    per_key = (df.where(F.col(customer_col).isNotNull()).groupBy(customer_col)
               .agg(*[e.alias(n) for n, e in aggs.items()], F.count(id_col).alias("transaction_frequency"),
                    F.max(date_col).alias("_last")))
    out = finish_value_summary(per_key).crossJoin(F.broadcast(rfm_reference_time(df, date_col)))
    return out.select(
        customer_col, "total_transaction_value", "avg_transaction_value", "std_transaction_value",
        "min_transaction_value", "max_transaction_value", "transaction_count", "transaction_frequency",
        "value_range", "value_cv",
        F.timestamp_diff("DAY", F.col("_last"), F.col("reference_time")).alias("Recency"),
        F.col("transaction_count").alias("Frequency"), F.col("total_transaction_value").alias("Monetary"))


def validate_rfm(rfm: DataFrame, allow_zero_frequency: bool = False) -> int:
    """Reject null and infinite values, ``Recency < 0`` and ``Frequency <= 0`` (one pass over the table).

    With ``allow_zero_frequency`` a customer whose every value is missing
    (Frequency 0) is accepted and counted; negative values always fail.
    Returns the number of zero-frequency customers.
    """
    values = [F.col(c).cast("double") for c in ("Recency", "Frequency", "Monetary")]
    unusable = reduce(or_, [v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")) for v in values])
    bad = rfm.agg(F.count_if(unusable).alias("unusable"), F.count_if(F.col("Recency") < 0).alias("r"),
                  F.count_if(F.col("Frequency") < 0).alias("neg"),
                  F.count_if(F.col("Frequency") == 0).alias("zero")).first()
    if bad["unusable"]:
        raise ValueError(f"{bad['unusable']} customers have a null or infinite Recency, Frequency or Monetary")
    if bad["r"]:
        raise ValueError(f"{bad['r']} customers have negative Recency")
    if bad["neg"] or (bad["zero"] and not allow_zero_frequency):
        raise ValueError(f"{bad['neg'] + bad['zero']} customers have non-positive Frequency")
    return bad["zero"]


def rfm_summary(rfm: DataFrame) -> DataFrame:
    """Customer count and mean / exact median of Recency, Frequency and Monetary."""
    cols = ["Recency", "Frequency", "Monetary"]
    means = rfm.agg(F.count(F.lit(1)).alias("customers"),
                    *[F.avg(c).cast("double").alias(f"{c.lower()}_mean") for c in cols])
    medians = exact_quantiles(unpivot_numeric(rfm, cols), ["column_name"], "x", [0.5])
    wide = medians.groupBy().agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("q0"))).alias(f"{c.lower()}_median") for c in cols])
    out = means.crossJoin(wide)
    return out.select("customers", "recency_mean", "recency_median", "frequency_mean",
                      "frequency_median", "monetary_mean", "monetary_median")


def class_weights(df: DataFrame, label: str = "FraudResult") -> DataFrame:
    """Balanced weight per class: n / (k * rows of the class)."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    # the class table has one row per label value: the unpartitioned window runs over k rows
    return counts.select(
        F.col("label").cast("int").alias("label"), "rows",
        (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"))


def class_balance(df: DataFrame, label: str = "FraudResult", customer_col: str = "CustomerId") -> DataFrame:
    """Count, percent and imbalance ratio per label, at transaction and customer grain."""
    txn = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count")) \
        .withColumn("grain", F.lit("transaction"))
    cust = (df.where(F.col(customer_col).isNotNull())
            .groupBy(customer_col).agg(F.max(F.when(F.col(label) == 1, 1).otherwise(0)).alias("label"))
            .groupBy("label").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("grain", F.lit("customer")))
    both = txn.unionByName(cust)
    g = Window.partitionBy("grain")
    # at most a few rows per grain: the window runs over the class table only
    ratio = F.max("count").over(g) / F.min("count").over(g)
    one_class = F.count(F.lit(1)).over(g) < 2
    return both.select(
        "grain", F.col("label").cast("int").alias("label"), "count",
        (F.lit(100.0) * F.col("count") / F.sum("count").over(g)).alias("percent"),
        F.when(one_class, F.lit(None).cast("double")).otherwise(ratio).alias("imbalance_ratio"),
    ).withColumn("imbalanced", F.coalesce(F.col("imbalance_ratio") > 3, F.lit(False)))
