"""Profiling reports of the raw transaction table.

Each job reads the table as stored (or typed, where event times matter) and
returns the rows behind a report.  The ``*_SQL`` constants state the same
report in DuckDB SQL over the raw ``transactions`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profile
from riskloom.plans import inputs
from riskloom.plans.sql_common import TYPED_TRANSACTIONS_SQL
from riskloom.sources.tables import (NUMERIC_TRANSACTION_COLUMNS, RAW_TRANSACTION_SCHEMA,
                                     STRING_TRANSACTION_COLUMNS, TRANSACTION_COLUMNS)

NUMERIC = NUMERIC_TRANSACTION_COLUMNS
MONEY = ["Amount", "Value"]
TOP_VALUE_COLUMNS = ["ProductCategory", "ChannelId", "ProviderId", "CurrencyCode", "PricingStrategy"]


def _raw(spark, data_dir):
    return inputs.raw_transactions(spark, data_dir)


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _q(c: str) -> str:
    return f'"{c}"'


# Raw rows with NaN read as NULL, for the numeric reports.
_NUMERIC_CTE = "nums AS (SELECT " + ", ".join(
    f"CASE WHEN isnan({_q(c)}) THEN NULL ELSE {_q(c)} END AS {_q(c)}" if c in MONEY else f"CAST({_q(c)} AS DOUBLE) AS {_q(c)}"
    for c in NUMERIC) + " FROM transactions)"


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the raw table: one row per column with type, non-null count and kind."""
    return profile.table_summary(_raw(spark, data_dir))


def _type_name(c):
    return RAW_TRANSACTION_SCHEMA[c].dataType.simpleString()


TABLE_SUMMARY_SQL = _union([
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{_type_name(c)}' AS data_type, "
    f"count(*) FILTER (WHERE {_q(c)} IS NOT NULL" + (f" AND NOT isnan({_q(c)})" if c in MONEY else "") + ") AS non_null, "
    f"'{'categorical' if _type_name(c) == 'string' else 'numeric'}' AS kind, "
    f"(SELECT count(*) FROM transactions) AS rows, {len(TRANSACTION_COLUMNS)} AS column_count FROM transactions"
    for i, c in enumerate(TRANSACTION_COLUMNS)])


def null_profile(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Share of missing cells per column, flagged above the threshold."""
    return profile.null_profile(_raw(spark, data_dir), threshold)


def _missing(c):
    return f"{_q(c)} IS NULL" + (f" OR isnan({_q(c)})" if c in MONEY else "")


NULL_PROFILE_SQL = "WITH p AS (" + _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS null_count, count(*) AS n FROM transactions"
    for c in TRANSACTION_COLUMNS]) + ") SELECT column_name, null_count, null_count / n AS null_share, " \
    "null_count / n > 0.5 AS flagged FROM p"


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values, worst first, each with a suggested handling."""
    return profile.missing_report(_raw(spark, data_dir))


MISSING_REPORT_SQL = "WITH p AS (" + _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS missing_count, count(*) AS n, "
    f"'{_type_name(c)}' AS data_type, {'false' if _type_name(c) == 'string' else 'true'} AS num FROM transactions"
    for c in TRANSACTION_COLUMNS]) + """),
q AS (SELECT *, round(100.0 * missing_count / n, 2) AS missing_percent FROM p WHERE missing_count > 0)
SELECT column_name, missing_count, missing_percent, data_type,
       CASE WHEN missing_percent > 50 THEN 'drop_column'
            WHEN missing_percent > 10 THEN CASE WHEN num THEN 'median_with_indicator' ELSE 'mode_with_indicator' END
            ELSE CASE WHEN num THEN 'median' ELSE 'mode_or_unknown' END END AS strategy,
       CAST(row_number() OVER (ORDER BY missing_percent DESC, column_name) AS INTEGER) AS rank
FROM q"""


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row exactly and rows repeating an earlier id."""
    return profile.duplicate_counts(_raw(spark, data_dir))


DUPLICATE_COUNTS_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS duplicate_rows,
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions))) / count(*)
         AS duplicate_rows_percent,
       count(*) - count(DISTINCT TransactionId) AS duplicate_ids
FROM transactions"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every numeric column."""
    return profile.describe_numeric(_raw(spark, data_dir), NUMERIC)


DESCRIBE_NUMERIC_SQL = f"WITH {_NUMERIC_CTE} " + _union([
    f"SELECT '{c}' AS column_name, count({_q(c)}) AS count, avg({_q(c)}) AS mean, stddev_samp({_q(c)}) AS std, "
    f"min({_q(c)}) AS min, quantile_cont({_q(c)}, 0.25) AS q25, quantile_cont({_q(c)}, 0.5) AS q50, "
    f"quantile_cont({_q(c)}, 0.75) AS q75, max({_q(c)}) AS max FROM nums" for c in NUMERIC])


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_numeric with approximate quartiles, for very large tables."""
    return profile.approx_describe(_raw(spark, data_dir), NUMERIC)


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted skewness of each numeric column, flagging |skew| > 1."""
    return profile.skewness(_raw(spark, data_dir), NUMERIC)


def _moment_sql(c):
    x = _q(c)
    return (f"SELECT '{c}' AS column_name, count({x}) AS n, avg({x}) AS mean, median({x}) AS median, "
            f"stddev_samp({x}) AS std, var_pop({x}) AS m2, "
            f"avg(power({x} - (SELECT avg({x}) FROM nums), 3)) AS m3, "
            f"avg(power({x} - (SELECT avg({x}) FROM nums), 4)) AS m4 FROM nums")


_MOMENTS_CTE = f"{_NUMERIC_CTE}, m AS (" + _union([_moment_sql(c) for c in NUMERIC]) + ")"

SKEWNESS_SQL = f"""WITH {_MOMENTS_CTE},
s AS (SELECT column_name, n,
        CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0
             ELSE m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skewness FROM m)
SELECT column_name, n, skewness, coalesce(abs(skewness) > 1, false) AS highly_skewed FROM s"""


def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, std, population skewness, excess kurtosis, CV and a shape label."""
    return profile.shape_stats(_raw(spark, data_dir), NUMERIC)


SHAPE_STATS_SQL = f"""WITH {_MOMENTS_CTE},
s AS (SELECT column_name, mean, median, std,
        CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
        CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
        CASE WHEN mean <> 0 THEN std / mean END AS cv FROM m)
SELECT *, CASE WHEN skewness IS NULL THEN NULL WHEN abs(skewness) < 0.5 THEN 'symmetric'
               WHEN skewness > 0 THEN 'right_skewed' ELSE 'left_skewed' END AS shape FROM s"""


def iqr_outliers(spark: SparkSession, data_dir: str, multiplier: float = 1.5) -> DataFrame:
    """Per transaction, whether its Amount / Value lies outside the IQR fences."""
    txn = inputs.transactions(spark, data_dir)
    return profile.iqr_outliers(txn, MONEY, multiplier, keep=["TransactionId", "Amount", "Value"])


IQR_OUTLIERS_SQL = f"""WITH {TYPED_TRANSACTIONS_SQL},
f AS (SELECT quantile_cont(Amount, 0.25) AS a1, quantile_cont(Amount, 0.75) AS a3,
             quantile_cont("Value", 0.25) AS v1, quantile_cont("Value", 0.75) AS v3 FROM typed)
SELECT TransactionId, Amount, "Value",
       coalesce(Amount < a1 - 1.5 * (a3 - a1) OR Amount > a3 + 1.5 * (a3 - a1), false) AS amount_outlier,
       coalesce("Value" < v1 - 1.5 * (v3 - v1) OR "Value" > v3 + 1.5 * (v3 - v1), false) AS value_outlier
FROM typed, f"""


def _fence_sql(c):
    x = _q(c)
    return (f"SELECT '{c}' AS column_name, count({x}) AS n, quantile_cont({x}, 0.25) AS q1, "
            f"quantile_cont({x}, 0.5) AS median, quantile_cont({x}, 0.75) AS q3, count(*) AS rows FROM nums")


def _outside_sql(c):
    x = _q(c)
    return (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {x} < lb) AS lower_outliers, "
            f"count(*) FILTER (WHERE {x} > ub) AS upper_outliers, min({x}) FILTER (WHERE {x} >= lb) AS lower_whisker, "
            f"max({x}) FILTER (WHERE {x} <= ub) AS upper_whisker "
            f"FROM nums, (SELECT lb, ub FROM b WHERE column_name = '{c}')")


_FENCES_CTE = (f"{_NUMERIC_CTE}, q AS (" + _union([_fence_sql(c) for c in NUMERIC]) + "), "
               "b AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lb, q3 + 1.5 * (q3 - q1) AS ub FROM q), "
               "o AS (" + _union([_outside_sql(c) for c in NUMERIC]) + ")")


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: IQR fences, outliers below / above, share and suggested handling."""
    return profile.outlier_summary(_raw(spark, data_dir), NUMERIC)


OUTLIER_SUMMARY_SQL = f"""WITH {_FENCES_CTE},
s AS (SELECT b.column_name, round(lb, 2) AS lower_bound, round(ub, 2) AS upper_bound,
             lower_outliers, upper_outliers, lower_outliers + upper_outliers AS total_outliers,
             round(100.0 * (lower_outliers + upper_outliers) / rows, 2) AS outlier_percent
      FROM b JOIN o USING (column_name))
SELECT *, CASE WHEN outlier_percent > 10 THEN 'log_or_winsorize' WHEN outlier_percent > 5 THEN 'winsorize'
               WHEN outlier_percent > 1 THEN 'keep_and_scale' ELSE 'keep' END AS strategy,
       CAST(row_number() OVER (ORDER BY outlier_percent DESC, column_name) AS INTEGER) AS rank FROM s"""


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences from approximate quartiles, with exact outlier counts."""
    return profile.approx_outlier_bounds(_raw(spark, data_dir), NUMERIC)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts behind a box plot of each numeric column."""
    return profile.box_stats(_raw(spark, data_dir), NUMERIC)


BOX_STATS_SQL = f"""WITH {_FENCES_CTE}
SELECT b.column_name, q1, median, q3, iqr, lower_whisker, upper_whisker,
       lower_outliers + upper_outliers AS outliers, 100.0 * (lower_outliers + upper_outliers) / n AS outlier_percent
FROM b JOIN o USING (column_name)"""


def _hist_sql(source: str, bins: int) -> str:
    return f"""r AS (SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
             FROM {source} WHERE x IS NOT NULL GROUP BY 1),
rw AS (SELECT *, (hi - lo) / {bins} AS w FROM r),
c AS (SELECT l.column_name, CAST(least(floor((x - lo) / w), {bins - 1}) AS INTEGER) AS bin, count(*) AS cnt
      FROM {source} l JOIN rw USING (column_name) WHERE x IS NOT NULL GROUP BY 1, 2),
g AS (SELECT column_name, lo, w, CAST(unnest(range(0, {bins})) AS INTEGER) AS bin FROM rw)
SELECT g.column_name, g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, coalesce(cnt, 0) AS count
FROM g LEFT JOIN c USING (column_name, bin)"""


def _long_sql(columns):
    return "lng AS (" + _union([f"SELECT '{c}' AS column_name, {_q(c)} AS x FROM nums" for c in columns]) + ")"


def histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram (100 bins) of every numeric column."""
    return profile.histogram(_raw(spark, data_dir), NUMERIC, bins)


HISTOGRAM_SQL = f"WITH {_NUMERIC_CTE}, {_long_sql(NUMERIC)}, {_hist_sql('lng', 100)}"


def log_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """50-bin histogram of log10 of the positive amounts and values."""
    return profile.log_histogram(_raw(spark, data_dir), MONEY, bins)


LOG_HISTOGRAM_SQL = (f"WITH {_NUMERIC_CTE}, {_long_sql(MONEY)}, "
                     f"lg AS (SELECT column_name, log10(x) AS x FROM lng WHERE x > 0), {_hist_sql('lg', 50)}")


def density_curve(spark: SparkSession, data_dir: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of Amount and Value on a 1,000-point grid."""
    return profile.density_curve(_raw(spark, data_dir), MONEY, points)


DENSITY_CURVE_SQL = f"""WITH {_NUMERIC_CTE}, {_long_sql(MONEY)},
s AS (SELECT column_name, count(x) AS n, stddev_samp(x) * power(count(x), -0.2) AS h,
             min(x) - 0.5 * (max(x) - min(x)) AS g0, max(x) + 0.5 * (max(x) - min(x)) AS g1
      FROM lng WHERE x IS NOT NULL GROUP BY 1 HAVING max(x) > min(x)),
g AS (SELECT column_name, n, h, CAST(unnest(range(0, 1000)) AS INTEGER) AS point, g0, g1 FROM s),
gx AS (SELECT *, g0 + point * ((g1 - g0) / 999) AS x FROM g)
SELECT gx.column_name, point, gx.x,
       sum(exp(-power(gx.x - l.x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM gx JOIN lng l ON l.column_name = gx.column_name AND l.x IS NOT NULL
GROUP BY gx.column_name, point, gx.x, n, h"""


def sign_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit, credit and zero amount counts with their share of all rows."""
    return profile.sign_distribution(_raw(spark, data_dir))


SIGN_DISTRIBUTION_SQL = """
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE Amount > 0 AND NOT isnan(Amount)) AS d,
                  count(*) FILTER (WHERE Amount < 0) AS cr, count(*) FILTER (WHERE Amount = 0) AS z FROM transactions)
SELECT 'debit' AS sign, d AS count, 100.0 * d / n AS percent FROM c
UNION ALL SELECT 'credit', cr, 100.0 * cr / n FROM c
UNION ALL SELECT 'zero', z, 100.0 * z / n FROM c"""


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct and missing counts of every text column."""
    return profile.cardinality(_raw(spark, data_dir), STRING_TRANSACTION_COLUMNS)


CARDINALITY_SQL = "WITH c AS (" + _union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {_q(c)}) AS \"distinct\", count(*) - count({_q(c)}) AS missing "
    f"FROM transactions" for c in STRING_TRANSACTION_COLUMNS]) + """)
SELECT *, CASE WHEN "distinct" < 10 THEN 'low' WHEN "distinct" < 50 THEN 'medium' ELSE 'high' END AS class FROM c"""


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct estimates of every text column."""
    return profile.approx_cardinality(_raw(spark, data_dir), STRING_TRANSACTION_COLUMNS)


def top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent values of the key categorical columns."""
    return profile.top_values(_raw(spark, data_dir), TOP_VALUE_COLUMNS, k)


TOP_VALUES_SQL = "WITH v AS (" + _union([
    f"SELECT '{c}' AS column_name, CAST({_q(c)} AS VARCHAR) AS value, count(*) AS count FROM transactions "
    f"WHERE {_q(c)} IS NOT NULL GROUP BY 2" for c in TOP_VALUE_COLUMNS]) + """),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C") AS rank FROM v)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count,
       100.0 * count / (SELECT count(*) FROM transactions) AS percent FROM r WHERE rank <= 10"""


def dominant_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and most common value's share of the high-cardinality text columns."""
    return profile.dominant_value(_raw(spark, data_dir), STRING_TRANSACTION_COLUMNS)


DOMINANT_VALUE_SQL = "WITH v AS (" + _union([
    f"SELECT '{c}' AS column_name, {_q(c)} AS value, count(*) AS count FROM transactions "
    f"WHERE {_q(c)} IS NOT NULL GROUP BY 2" for c in STRING_TRANSACTION_COLUMNS]) + """),
s AS (SELECT column_name, count(*) AS "distinct", max(count) AS top FROM v GROUP BY 1 HAVING count(*) >= 50)
SELECT s.column_name, s."distinct", min(v.value COLLATE "C") AS top_value,
       100.0 * s.top / (SELECT count(*) FROM transactions) AS top_share
FROM s JOIN v ON v.column_name = s.column_name AND v.count = s.top GROUP BY s.column_name, s."distinct", s.top"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return profile.correlation_matrix(_raw(spark, data_dir), NUMERIC)


def _corr_sql(a, b):
    x, y = _q(a), _q(b)
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    r = "1.0" if a == b else f"covar_samp({x}, {y}) FILTER (WHERE {both}) / (stddev_samp({x}) FILTER (WHERE {both}) * stddev_samp({y}) FILTER (WHERE {both}))"
    return (f"SELECT '{a}' AS column_name_a, '{b}' AS column_name_b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND stddev_samp({x}) FILTER (WHERE {both}) > 0 AND stddev_samp({y}) FILTER (WHERE {both}) > 0 "
            f"THEN {r} END AS r FROM nums")


CORRELATION_MATRIX_SQL = (f"WITH {_NUMERIC_CTE}, c AS (" + _union([_corr_sql(a, b) for a in NUMERIC for b in NUMERIC])
                          + ") SELECT column_name_a AS column_a, column_name_b AS column_b, r FROM c")


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with |r| > 0.7, or the five most positively correlated pairs."""
    return profile.correlated_pairs(correlation_matrix(spark, data_dir), NUMERIC)


_ORDER = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(NUMERIC))
CORRELATED_PAIRS_SQL = f"""WITH m AS ({CORRELATION_MATRIX_SQL}),
t AS (SELECT *, CASE column_a {_ORDER} END AS ia, CASE column_b {_ORDER} END AS ib FROM m),
u AS (SELECT * FROM t WHERE ia < ib AND r IS NOT NULL),
k AS (SELECT *, row_number() OVER (ORDER BY r DESC, ia, ib) AS pos FROM u),
f AS (SELECT * FROM k WHERE CASE WHEN (SELECT count(*) FROM u WHERE abs(r) > 0.7) > 0 THEN abs(r) > 0.7 ELSE pos <= 5 END)
SELECT CAST(row_number() OVER (ORDER BY r DESC, ia, ib) AS INTEGER) AS rank, column_a, column_b, r FROM f"""


def temporal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction counts by hour, weekday, month and year of the event time."""
    return profile.temporal_counts(inputs.transactions(spark, data_dir))


TEMPORAL_COUNTS_SQL = f"""WITH {TYPED_TRANSACTIONS_SQL}, t AS (SELECT TransactionStartTime AS ts FROM typed WHERE TransactionStartTime IS NOT NULL)
SELECT 'hour' AS grain, CAST(hour(ts) AS INTEGER) AS bucket, count(*) AS count FROM t GROUP BY 2
UNION ALL SELECT 'weekday', CAST(isodow(ts) - 1 AS INTEGER), count(*) FROM t GROUP BY 2
UNION ALL SELECT 'month', CAST(month(ts) AS INTEGER), count(*) FROM t GROUP BY 2
UNION ALL SELECT 'year', CAST(year(ts) AS INTEGER), count(*) FROM t GROUP BY 2"""


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last transaction time and the whole days between them."""
    return profile.time_span(inputs.transactions(spark, data_dir))


TIME_SPAN_SQL = f"""WITH {TYPED_TRANSACTIONS_SQL}
SELECT min(TransactionStartTime) AS first_time, max(TransactionStartTime) AS last_time,
       date_diff('microsecond', min(TransactionStartTime), max(TransactionStartTime)) // 86400000000 AS days
FROM typed"""
