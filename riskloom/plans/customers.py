"""Customer-grain jobs: value aggregates, RFM metrics, class balance, merged features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import aggregates as agg
from riskloom.operators.joins import attach_customer_table, null_cell_counts
from riskloom.plans import inputs
from riskloom.plans.sql_common import TYPED_TRANSACTIONS_SQL

log = logging.getLogger(__name__)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows (declared schema, NaN as null, parsed event time)."""
    return inputs.transactions(spark, data_dir)


READ_TRANSACTIONS_SQL = f"WITH {TYPED_TRANSACTIONS_SQL} SELECT * FROM typed"


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer value summary over every transaction row."""
    return agg.customer_aggregates(inputs.transactions(spark, data_dir))


CUSTOMER_AGGREGATES_SQL = f"""
WITH {TYPED_TRANSACTIONS_SQL},
a AS (
  SELECT CustomerId,
         coalesce(sum("Value"), 0) AS total_transaction_value,
         avg("Value") AS avg_transaction_value,
         coalesce(stddev_samp("Value"), 0) AS std_transaction_value,
         min("Value") AS min_transaction_value,
         max("Value") AS max_transaction_value,
         count("Value") AS transaction_count,
         count(TransactionId) AS transaction_frequency
  FROM typed WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
SELECT *, max_transaction_value - min_transaction_value AS value_range,
       CASE WHEN avg_transaction_value > 0 THEN std_transaction_value / avg_transaction_value ELSE 0 END
         AS value_cv
FROM a"""


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer against one reference time."""
    txn = inputs.transactions(spark, data_dir)
    return agg.rfm_metrics(txn)


RFM_METRICS_SQL = f"""
WITH {TYPED_TRANSACTIONS_SQL},
ref AS (SELECT max(TransactionStartTime) + INTERVAL 1 DAY AS ref FROM typed)
SELECT CustomerId,
       date_diff('microsecond', max(TransactionStartTime), ref.ref) // 86400000000 AS Recency,
       count("Value") AS Frequency,
       coalesce(sum("Value"), 0) AS Monetary
FROM typed, ref WHERE CustomerId IS NOT NULL GROUP BY CustomerId, ref.ref"""


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line overview of the RFM table: customers and mean / median of R, F and M."""
    return agg.rfm_summary(rfm_metrics(spark, data_dir))


RFM_SUMMARY_SQL = f"""
WITH r AS ({RFM_METRICS_SQL})
SELECT count(*) AS customers,
       avg(Recency) AS recency_mean, quantile_cont(Recency, 0.5) AS recency_median,
       avg(Frequency) AS frequency_mean, quantile_cont(Frequency, 0.5) AS frequency_median,
       avg(Monetary) AS monetary_mean, quantile_cont(Monetary, 0.5) AS monetary_median
FROM r"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weight of each fraud-flag value."""
    return agg.class_weights(inputs.raw_transactions(spark, data_dir))


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT FraudResult AS label, count(*) AS rows FROM transactions GROUP BY 1)
SELECT label, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts, shares and imbalance at transaction and customer grain."""
    return agg.class_balance(inputs.raw_transactions(spark, data_dir))


CLASS_BALANCE_SQL = """
WITH g AS (
  SELECT 'transaction' AS grain, FraudResult AS label, count(*) AS count FROM transactions GROUP BY 2
  UNION ALL
  SELECT 'customer', label, count(*) FROM (
    SELECT CustomerId, max(CASE WHEN FraudResult = 1 THEN 1 ELSE 0 END) AS label
    FROM transactions WHERE CustomerId IS NOT NULL GROUP BY 1) GROUP BY 2),
s AS (SELECT grain, sum(count) AS units, max(count) AS mx, min(count) AS mn, count(*) AS k FROM g GROUP BY 1)
SELECT g.grain, g.label, g.count, 100.0 * g.count / s.units AS percent,
       CASE WHEN s.k < 2 THEN NULL ELSE s.mx / s.mn END AS imbalance_ratio,
       coalesce(CASE WHEN s.k < 2 THEN NULL ELSE s.mx / s.mn END > 3, false) AS imbalanced
FROM g JOIN s USING (grain)"""


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its customer's aggregates and RFM values attached.

    Both customer tables come from one aggregation that is unique per
    customer by construction; :func:`riskloom.operators.joins.merge_transaction_features`
    merges separately supplied tables and checks that neither repeats a customer.
    """
    txn = inputs.transactions(spark, data_dir)
    # written before the join: Spark can then split the rows of a customer that holds many of them
    right = agg.customer_value_and_rfm(txn).checkpoint()
    merged = attach_customer_table(txn, right)
    for row in merged_null_counts(txn, right).where("null_count > 0").collect():
        log.warning("null cells after merge: %s = %d", row.column_name, row.null_count)
    return merged


def merged_null_counts(txn: DataFrame, right: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Null cells per column of ``txn`` left-joined to ``right``, without running the join.

    ``right`` is built from ``txn`` (every non-null key matches), so an added
    column is null on the rows of null keys plus, for each customer whose
    value is null, on that customer's rows: one narrow pass over the input and
    one over the customer table.
    """
    from pyspark.sql import functions as F
    inputs_nulls = null_cell_counts(txn).withColumnRenamed("null_count", "n")
    rows = txn.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    added = [c for c in right.columns if c != key]
    weighted = right.join(rows, key).agg(
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_rows"))), F.lit(0)).alias(c) for c in added])
    null_keys = txn.agg(F.count_if(F.col(key).isNull()).alias("_nk"))
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) + F.col("_nk")).alias("n")) for c in added])
    added_nulls = weighted.crossJoin(null_keys).select(F.inline(stack))
    return inputs_nulls.unionByName(added_nulls).withColumnRenamed("n", "null_count")


MERGE_FEATURES_SQL = f"""
WITH {TYPED_TRANSACTIONS_SQL},
a AS ({CUSTOMER_AGGREGATES_SQL}),
r AS ({RFM_METRICS_SQL})
SELECT typed.*, a.* EXCLUDE (CustomerId), r.Recency, r.Frequency, r.Monetary
FROM typed LEFT JOIN a ON typed.CustomerId = a.CustomerId LEFT JOIN r ON typed.CustomerId = r.CustomerId"""


CUSTOM_AGGREGATE_FUNCTIONS = ["sum", "mean", "median", "max", "count"]


def custom_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted per-customer aggregates with a chosen function list (sum, mean, exact median, max, count)."""
    from riskloom.operators.encoding import CustomerAggregates
    model = CustomerAggregates(aggFunctions=CUSTOM_AGGREGATE_FUNCTIONS).fit(inputs.transactions(spark, data_dir))
    return model.table


CUSTOM_AGGREGATES_SQL = f"""
WITH {TYPED_TRANSACTIONS_SQL}
SELECT CustomerId, coalesce(sum("Value"), 0) AS total_transaction_value, avg("Value") AS avg_transaction_value,
       median("Value") AS median, max("Value") AS max_transaction_value, count("Value") AS transaction_count
FROM typed WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the raw transactions as CSV with a header and reads them back with the declared schema."""
    import os
    from riskloom.session import run_folder
    from riskloom.sources import tables
    path = os.path.join(run_folder(spark, "write_table"), "transactions_csv")
    tables.write_table(inputs.raw_transactions(spark, data_dir), path, fmt="csv")
    return tables.read_raw_transactions(spark, path, fmt="csv")


WRITE_TABLE_SQL = "SELECT * FROM transactions"
