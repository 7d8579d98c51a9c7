"""Declared schemas and readers of the four raw tables.

Each table is read with a declared schema (never inferred).  Parquet and CSV
are supported; the readers check that the table exists, has every required
column and has at least one row, and they never scan more than Catalyst asks
for: a later ``select`` or ``filter`` is pruned / pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import nan_to_null, parse_event_time

# Raw transaction export: 16 columns as stored, event time still text.
RAW_TRANSACTION_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("BatchId", T.StringType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("SubscriptionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.IntegerType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.DoubleType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.IntegerType()),
    T.StructField("FraudResult", T.IntegerType()),
])

TRANSACTION_COLUMNS = [f.name for f in RAW_TRANSACTION_SCHEMA.fields]
NUMERIC_TRANSACTION_COLUMNS = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]
STRING_TRANSACTION_COLUMNS = [f.name for f in RAW_TRANSACTION_SCHEMA.fields
                              if isinstance(f.dataType, T.StringType)]

SCORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("batch_call_id", T.LongType()),
    T.StructField("TransactionId", T.StringType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.DoubleType()),
    T.StructField("transaction_hour", T.IntegerType()),
    T.StructField("transaction_day", T.IntegerType()),
    T.StructField("transaction_month", T.IntegerType()),
    T.StructField("transaction_year", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("total_transaction_value", T.DoubleType()),
    T.StructField("avg_transaction_value", T.DoubleType()),
    T.StructField("transaction_count", T.IntegerType()),
    T.StructField("Recency", T.IntegerType()),
    T.StructField("Frequency", T.IntegerType()),
    T.StructField("Monetary", T.DoubleType()),
])

MODEL_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_name", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("model_uri", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

HOLDOUT_SCORE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("TransactionId", T.StringType()),
    T.StructField("is_high_risk", T.IntegerType()),
    T.StructField("risk_probability", T.DoubleType()),
])

SERVED_SCORE_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("risk_probability", T.DoubleType()),
])

SCHEMAS = {
    "transactions": RAW_TRANSACTION_SCHEMA,
    "score_requests": SCORE_REQUEST_SCHEMA,
    "model_runs": MODEL_RUN_SCHEMA,
    "holdout_scores": HOLDOUT_SCORE_SCHEMA,
    "served_scores": SERVED_SCORE_SCHEMA,
}


# CSV settings that keep text exact: no trimming, RFC 4180 quoting, values may
# span lines, NULL written as \N so that empty text stays empty text.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "quote": '"', "escape": '"', "multiLine": "true", "nanValue": "NaN", "nullValue": "\\N"}
# Text that may span lines is read by one task per file, so files are kept small.
ROWS_PER_CSV_FILE = 500_000


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               required: list[str] | None = None, require_rows: bool = False) -> DataFrame:
    """Read ``path`` as ``fmt`` and cast it to the declared ``schema``.

    Raises ``FileNotFoundError`` when the path does not exist, ``KeyError``
    naming the missing columns, and ``ValueError`` for an empty table when
    ``require_rows`` is set.
    """
    try:
        if fmt == "csv":
            present = spark.read.options(**CSV_OPTIONS).csv(path).columns
            df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
        else:
            df = spark.read.format(fmt).load(path)
            present = df.columns
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"table not found: {path}") from exc
        raise
    needed = required if required is not None else [f.name for f in schema.fields]
    missing = [c for c in needed if c not in present]
    if missing:
        raise KeyError(f"missing required columns in {path}: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    typed = df.select(*cols)
    if require_rows and typed.isEmpty():
        raise ValueError(f"table has no rows: {path}")
    return typed


def read_raw_transactions(spark: SparkSession, path: str, fmt: str = "parquet",
                          require_rows: bool = False) -> DataFrame:
    """The transaction export exactly as stored (text times, NaN kept)."""
    return read_table(spark, path, RAW_TRANSACTION_SCHEMA, fmt, require_rows=require_rows)


def type_transactions(raw: DataFrame) -> DataFrame:
    """Raw rows -> typed rows: NaN Amount/Value become NULL, event time becomes ``timestamp_ntz``."""
    return raw.withColumns({
        "Amount": nan_to_null("Amount"),
        "Value": nan_to_null("Value"),
        "TransactionStartTime": parse_event_time("TransactionStartTime"),
    })


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet",
                      require_rows: bool = True) -> DataFrame:
    """Typed transactions: declared schema, NaN as NULL, event time parsed.

    Fails on a missing table, a missing column or (by default) an empty table.
    """
    return type_transactions(read_raw_transactions(spark, path, fmt, require_rows=require_rows))


def read_score_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SCORE_REQUEST_SCHEMA, fmt)


def read_model_runs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, MODEL_RUN_SCHEMA, fmt)


def read_holdout_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, HOLDOUT_SCORE_SCHEMA, fmt)


def read_served_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SERVED_SCORE_SCHEMA, fmt)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` (Parquet by default, CSV with a header in files of bounded length on request)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_CSV_FILE).csv(path)
    else:
        writer.format(fmt).save(path)
    return path
