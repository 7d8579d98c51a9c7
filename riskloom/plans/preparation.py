"""Cleaning and encoding jobs over the transaction table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import calendar_columns, log_transform, parse_event_time
from riskloom.operators import cleaning, encoding
from riskloom.operators.aggregates import customer_aggregates as _customer_aggregates
from riskloom.operators.aggregates import require_columns
from riskloom.plans import inputs
from riskloom.plans.customers import MERGE_FEATURES_SQL
from riskloom.plans.sql_common import EVENT_TIME_SQL, TYPED_TRANSACTIONS_SQL
from riskloom.session import run_folder
from riskloom.sources.tables import TRANSACTION_COLUMNS, table_path, write_table

log = logging.getLogger(__name__)

NUMERIC = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]
WOE_IV_FEATURES = ["ProductCategory", "ProviderId", "ProductId", "ChannelId", "PricingStrategy"]
PIPELINE_WOE_FEATURES = ["ProductCategory", "ChannelId"]
LABEL_CODE_COLUMNS = ["ProductCategory", "ChannelId", "PricingStrategy"]
SCALED_COLUMNS = ["Value", "Amount", "total_transaction_value", "avg_transaction_value", "std_transaction_value"]

_ALL_COLS = ", ".join(f'"{c}"' for c in TRANSACTION_COLUMNS)


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id; the latest batch's (corrected) row wins."""
    return cleaning.dedupe_transactions(inputs.raw_transactions(spark, data_dir))


_TIE_BREAK = ", ".join(f'"{c}" DESC NULLS LAST' for c in TRANSACTION_COLUMNS
                       if c not in ("TransactionId", "Amount", "Value"))
DEDUPE_TRANSACTIONS_SQL = f"""
SELECT {_ALL_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY TransactionId ORDER BY
      TRY_CAST(regexp_extract(BatchId, '([0-9]+)$', 1) AS BIGINT) DESC NULLS LAST,
      Amount DESC NULLS LAST, "Value" DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM (SELECT DISTINCT * FROM transactions)) WHERE rn = 1"""


def quarantine_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows set aside from customer scoring, each with every broken rule.

    Writes the clean rows and the quarantined rows as two tables under
    ``out_dir`` (a fresh run folder by default) and returns the quarantined
    table as written.
    """
    out_dir = out_dir or run_folder(spark, "quarantine_transactions")
    clean, held = cleaning.split_quarantine(inputs.raw_transactions(spark, data_dir))
    write_table(clean, os.path.join(out_dir, "clean"))
    write_table(held, os.path.join(out_dir, "quarantined"))
    return spark.read.parquet(os.path.join(out_dir, "quarantined"))


QUARANTINE_TRANSACTIONS_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN CustomerId IS NULL THEN 'null_customer' END,
      CASE WHEN ({EVENT_TIME_SQL}) IS NULL THEN 'bad_time' END,
      CASE WHEN "Value" IS NULL OR isnan("Value") THEN 'null_value' END,
      CASE WHEN Amount IS NULL OR isnan(Amount) THEN 'null_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM transactions)
SELECT * FROM r WHERE len(reasons) > 0"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with a value in every column (NaN and unreadable times count as missing)."""
    return cleaning.drop_missing(inputs.transactions(spark, data_dir))


DROP_MISSING_SQL = f"WITH {TYPED_TRANSACTIONS_SQL} SELECT * FROM typed WHERE " + " AND ".join(
    f'"{c}" IS NOT NULL' for c in TRANSACTION_COLUMNS)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric nulls filled with the column mean."""
    return cleaning.impute_mean(inputs.transactions(spark, data_dir), NUMERIC)


def _impute_sql(stat: str) -> str:
    fills = ", ".join(f'{stat}(CAST("{c}" AS DOUBLE)) AS f_{c}' for c in NUMERIC)
    cols = ", ".join(f'coalesce(CAST("{c}" AS DOUBLE), f_{c}) AS "{c}"' if c in NUMERIC else f'"{c}"'
                     for c in TRANSACTION_COLUMNS)
    return f"WITH {TYPED_TRANSACTIONS_SQL}, f AS (SELECT {fills} FROM typed) SELECT {cols} FROM typed, f"


IMPUTE_MEAN_SQL = _impute_sql("avg")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric nulls filled with the exact column median."""
    return cleaning.impute_median(inputs.transactions(spark, data_dir), NUMERIC)


IMPUTE_MEDIAN_SQL = _impute_sql("median")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column's nulls filled with its most frequent value (ties to the smallest)."""
    return cleaning.impute_mode(inputs.transactions(spark, data_dir))


def _mode_sql() -> str:
    parts = []
    for c in TRANSACTION_COLUMNS:
        order = f'"{c}" COLLATE "C"' if c not in NUMERIC and c != "TransactionStartTime" else f'"{c}"'
        parts.append(f'(SELECT "{c}" FROM typed WHERE "{c}" IS NOT NULL GROUP BY "{c}" '
                     f'ORDER BY count(*) DESC, {order} LIMIT 1) AS m_{c}')
    cols = ", ".join(f'coalesce("{c}", m_{c}) AS "{c}"' for c in TRANSACTION_COLUMNS)
    return f"WITH {TYPED_TRANSACTIONS_SQL}, m AS (SELECT {', '.join(parts)}) SELECT {cols} FROM typed, m"


IMPUTE_MODE_SQL = _mode_sql()


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the low-cardinality columns by rank of their text."""
    txn = inputs.raw_transactions(spark, data_dir)
    model = encoding.TextRankEncoder(LABEL_CODE_COLUMNS, suffix="_label").fit(txn)
    model.write().save(os.path.join(run_folder(spark, "label_encode"), "label_codes"))
    out = model.transform(txn)
    return out.select("TransactionId", *LABEL_CODE_COLUMNS, *[f"{c}_label" for c in LABEL_CODE_COLUMNS])


def _rank_sql(c):
    return (f"(SELECT CAST(rank() OVER (ORDER BY v COLLATE \"C\") - 1 AS INTEGER) AS code, v FROM "
            f"(SELECT DISTINCT coalesce(CAST(\"{c}\" AS VARCHAR), 'None') AS v FROM transactions))")


LABEL_ENCODE_SQL = "SELECT t.TransactionId, " + ", ".join(f't."{c}"' for c in LABEL_CODE_COLUMNS) + ", " + \
    ", ".join(f"r{i}.code AS {c}_label" for i, c in enumerate(LABEL_CODE_COLUMNS)) + " FROM transactions t " + \
    " ".join(f"JOIN {_rank_sql(c)} r{i} ON r{i}.v = coalesce(CAST(t.\"{c}\" AS VARCHAR), 'None')"
             for i, c in enumerate(LABEL_CODE_COLUMNS))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel indicator columns, one per channel except the first."""
    txn = inputs.raw_transactions(spark, data_dir)
    model = encoding.OneHotLevels("ChannelId", "channel").fit(txn)
    return model.transform(txn).select("TransactionId", "ChannelId", *model.output_columns())


ONE_HOT_SQL = "SELECT TransactionId, ChannelId, " + ", ".join(
    f"coalesce(ChannelId = 'ChannelId_{i}', false) AS channel_ChannelId_{i}" for i in range(2, 6)) + \
    " FROM transactions"


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the money columns and customer value aggregates, fitted once."""
    from riskloom.operators.aggregates import customer_value_and_rfm
    from riskloom.operators.joins import attach_customer_table
    txn = inputs.transactions(spark, data_dir)
    merged = attach_customer_table(txn, customer_value_and_rfm(txn))
    model = encoding.ZScoreScaler(SCALED_COLUMNS).fit(merged)
    model.write().save(os.path.join(run_folder(spark, "standardize"), "scaler"))
    return model.transform(merged).select("TransactionId", *[f"{c}_scaled" for c in SCALED_COLUMNS])


STANDARDIZE_SQL = f"""WITH m AS ({MERGE_FEATURES_SQL}),
s AS (SELECT {', '.join(f'avg("{c}") AS m_{c}, stddev_pop("{c}") AS s_{c}' for c in SCALED_COLUMNS)} FROM m)
SELECT TransactionId, {', '.join(f'CASE WHEN "{c}" IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ("{c}" - m_{c}) / s_{c} END AS {c}_scaled' for c in SCALED_COLUMNS)}
FROM m, s"""


def woe_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Smoothed WoE map of ProductCategory and ChannelId against the fraud flag, saved for reuse."""
    txn = inputs.raw_transactions(spark, data_dir)
    model = encoding.WoEEncoder(PIPELINE_WOE_FEATURES, labelCol="FraudResult").fit(txn)
    model.write().save(os.path.join(out_dir or run_folder(spark, "woe_fit"), "woe_model"))
    return model.table


def _counts_sql(features, label, extra_where="TRUE"):
    return "c AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST(\"{f}\" AS VARCHAR) AS value, count(*) FILTER (WHERE {label} = 1) AS events, "
        f"count(*) FILTER (WHERE {label} = 0) AS non_events FROM src WHERE \"{f}\" IS NOT NULL AND {label} IN (0, 1) "
        f"AND {extra_where} GROUP BY 2" for f in features) + \
        "), t AS (SELECT feature, sum(events) AS e_tot, sum(non_events) AS n_tot FROM c GROUP BY 1)"


WOE_FIT_SQL = f"""WITH src AS (SELECT * FROM transactions), {_counts_sql(PIPELINE_WOE_FEATURES, 'FraudResult')},
w AS (SELECT c.*, CASE WHEN e_tot > 0 AND n_tot > 0
          THEN ln(((events + 1e-10) / e_tot) / ((non_events + 1e-10) / n_tot)) ELSE 0 END AS woe,
        CASE WHEN e_tot > 0 AND n_tot > 0 THEN ((events + 1e-10) / e_tot - (non_events + 1e-10) / n_tot) ELSE 0 END AS d
      FROM c JOIN t USING (feature))
SELECT feature, value, events, non_events, woe, d * woe AS iv, sum(d * woe) OVER (PARTITION BY feature) AS feature_iv
FROM w"""


def woe_iv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed WoE and IV of each category of the main categorical columns."""
    return encoding.woe_iv_table(inputs.raw_transactions(spark, data_dir), WOE_IV_FEATURES, "FraudResult")


WOE_IV_TABLE_SQL = f"""WITH src AS (SELECT * FROM transactions), {_counts_sql(WOE_IV_FEATURES, 'FraudResult')},
p AS (SELECT c.*, events / e_tot AS p1, non_events / n_tot AS p0 FROM c JOIN t USING (feature)),
w AS (SELECT *, CASE WHEN p0 = 0 THEN 0.0 WHEN p1 = 0 THEN '-inf'::DOUBLE ELSE ln(p1 / p0) END AS woe FROM p)
SELECT feature, value, events, non_events, p1, p0, woe,
       CASE WHEN woe = '-inf'::DOUBLE THEN 'inf'::DOUBLE ELSE (p1 - p0) * woe END AS iv FROM w"""


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total information value of each categorical column, with its strength band."""
    return encoding.information_value(woe_iv_table(spark, data_dir))


INFORMATION_VALUE_SQL = f"""WITH x AS ({WOE_IV_TABLE_SQL}),
s AS (SELECT feature, CASE WHEN max(iv) = 'inf'::DOUBLE THEN 'inf'::DOUBLE ELSE sum(iv) END AS iv FROM x GROUP BY 1)
SELECT feature, iv, CASE WHEN iv < 0.02 THEN 'Not predictive' WHEN iv < 0.1 THEN 'Weak predictor'
                         WHEN iv < 0.3 THEN 'Medium predictor' ELSE 'Strong predictor' END AS band FROM s"""


def prepare_transactions(typed: DataFrame) -> DataFrame:
    """Typed rows + calendar parts, time period, weekend flag and log columns."""
    return typed.withColumns(calendar_columns("TransactionStartTime", with_date=True)).withColumns({
        "Amount_log": log_transform("Amount"), "Value_log": log_transform("Value")})


PROCESSED_COLUMNS = TRANSACTION_COLUMNS + [
    "transaction_hour", "transaction_day", "transaction_month", "transaction_year", "transaction_date",
    "time_period", "is_weekend", "Amount_log", "Value_log"]


def run_processed_transactions(spark: SparkSession, source: str, out_dir: str) -> dict[str, str]:
    """Label-free preparation job: processed rows, customer aggregates and quarantine.

    Reads the raw table at ``source`` (fails on a missing table, no rows or
    a missing time column), writes ``processed``, ``customer_aggregates`` and
    ``quarantine`` (unreadable non-null times, with the reason) under
    ``out_dir`` and returns their paths.
    """
    from riskloom.sources.tables import read_raw_transactions, type_transactions
    raw = read_raw_transactions(spark, source, require_rows=True)
    require_columns(raw, ["TransactionStartTime"], check_rows=False)
    bad_time = F.col("TransactionStartTime").isNotNull() & parse_event_time("TransactionStartTime").isNull()
    tagged = raw.withColumn("_bad", bad_time)
    kept = type_transactions(tagged.where(~F.col("_bad")).drop("_bad"))
    processed = prepare_transactions(kept).select(*PROCESSED_COLUMNS)
    paths = {name: os.path.join(out_dir, name) for name in ("processed", "customer_aggregates", "quarantine")}
    write_table(processed, paths["processed"])
    write_table(_customer_aggregates(type_transactions(raw)), paths["customer_aggregates"])
    write_table(tagged.where(F.col("_bad")).drop("_bad").withColumn("reasons", F.array(F.lit("bad_time"))),
                paths["quarantine"])
    return paths


def processed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the preparation job into a fresh run folder and returns the processed table."""
    paths = run_processed_transactions(spark, table_path(data_dir, "transactions"),
                                       run_folder(spark, "processed_transactions"))
    return spark.read.parquet(paths["processed"])


_CALENDAR_SQL = """
       CAST(hour(TransactionStartTime) AS INTEGER) AS transaction_hour,
       CAST(isodow(TransactionStartTime) - 1 AS INTEGER) AS transaction_day,
       CAST(month(TransactionStartTime) AS INTEGER) AS transaction_month,
       CAST(year(TransactionStartTime) AS INTEGER) AS transaction_year,"""
_PERIOD_SQL = """
       CASE WHEN hour(TransactionStartTime) <= 6 THEN 'night' WHEN hour(TransactionStartTime) <= 12 THEN 'morning'
            WHEN hour(TransactionStartTime) <= 18 THEN 'afternoon' WHEN hour(TransactionStartTime) <= 23 THEN 'evening'
       END AS time_period,
       CASE WHEN isodow(TransactionStartTime) >= 6 THEN 1 ELSE 0 END AS is_weekend"""

PROCESSED_TRANSACTIONS_SQL = f"""WITH {TYPED_TRANSACTIONS_SQL.replace('FROM transactions', 'FROM transactions WHERE TransactionStartTime IS NULL OR (' + EVENT_TIME_SQL + ') IS NOT NULL')}
SELECT typed.*, {_CALENDAR_SQL}
       CAST(TransactionStartTime AS DATE) AS transaction_date, {_PERIOD_SQL},
       ln(abs(Amount) + 2) AS Amount_log, ln(abs("Value") + 2) AS Value_log
FROM typed"""


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide demonstration table: calendar parts, aggregates, label codes, channel
    indicators, z-scores and WoE columns (WoE against the fraud flag) for every transaction."""
    txn = inputs.transactions(spark, data_dir)
    feats = encoding.CalendarFeatures(withDate=False).transform(txn)
    feats = encoding.CustomerAggregates().fit(feats).transform(feats)
    feats = encoding.TextRankEncoder(LABEL_CODE_COLUMNS, suffix="_label").fit(feats).transform(feats)
    onehot = encoding.OneHotLevels("ChannelId", "channel").fit(feats)
    feats = onehot.transform(feats)
    feats = encoding.ZScoreScaler(SCALED_COLUMNS).fit(feats).transform(feats)
    feats = encoding.WoEEncoder(["ProductId", "ProviderId"], labelCol="FraudResult").fit(feats).transform(feats)
    return feats
