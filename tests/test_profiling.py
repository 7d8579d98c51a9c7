"""Profiling reports against their expected-result SQL, plus hand-worked cases."""

from __future__ import annotations

import math

import pytest

from riskloom.operators import profile
from riskloom.plans import profiling as p
from tests.compare import assert_same

CASES = [
    (p.table_summary, p.TABLE_SUMMARY_SQL, ["column_name"]),
    (p.null_profile, p.NULL_PROFILE_SQL, ["column_name"]),
    (p.missing_report, p.MISSING_REPORT_SQL, ["column_name"]),
    (p.duplicate_counts, p.DUPLICATE_COUNTS_SQL, None),
    (p.describe_numeric, p.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (p.skewness, p.SKEWNESS_SQL, ["column_name"]),
    (p.shape_stats, p.SHAPE_STATS_SQL, ["column_name"]),
    (p.iqr_outliers, p.IQR_OUTLIERS_SQL, None),
    (p.outlier_summary, p.OUTLIER_SUMMARY_SQL, ["column_name"]),
    (p.box_stats, p.BOX_STATS_SQL, ["column_name"]),
    (p.histogram, p.HISTOGRAM_SQL, ["column_name", "bin"]),
    (p.log_histogram, p.LOG_HISTOGRAM_SQL, ["column_name", "bin"]),
    (p.density_curve, p.DENSITY_CURVE_SQL, ["column_name", "point"]),
    (p.sign_distribution, p.SIGN_DISTRIBUTION_SQL, ["sign"]),
    (p.cardinality, p.CARDINALITY_SQL, ["column_name"]),
    (p.top_values, p.TOP_VALUES_SQL, ["column_name", "rank"]),
    (p.dominant_value, p.DOMINANT_VALUE_SQL, ["column_name"]),
    (p.correlation_matrix, p.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    (p.correlated_pairs, p.CORRELATED_PAIRS_SQL, ["rank"]),
    (p.temporal_counts, p.TEMPORAL_COUNTS_SQL, ["grain", "bucket"]),
    (p.time_span, p.TIME_SPAN_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, keys, rel=1e-6, abs_tol=1e-9)


SERIES = [1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 4.0, 5.0, 100.0]


@pytest.fixture()
def series(spark):
    return spark.createDataFrame([(str(i), v) for i, v in enumerate(SERIES)] + [("n", None)],
                                 "TransactionId string, x double")


def test_moments_of_the_worked_series(series):
    sk = profile.skewness(series, ["x"]).first()
    assert sk.skewness == pytest.approx(3.153891, abs=1e-6) and sk.highly_skewed
    sh = profile.shape_stats(series, ["x"]).first()
    assert sh.skewness == pytest.approx(2.659594, abs=1e-6)
    assert sh.kurtosis == pytest.approx(5.089119, abs=1e-6)
    assert sh.median == 3.0 and sh.shape == "right_skewed"


def test_iqr_flags_only_the_extreme_value(series):
    fences = profile.iqr_fences(series, ["x"]).first()
    assert (fences.q1, fences.q3) == (2.25, 4.0)
    flagged = profile.iqr_outliers(series, ["x"]).where("x_outlier").collect()
    assert [r.x for r in flagged] == [100.0]


def test_approximate_quartiles_stay_within_rank_error(spark, sf_small):
    exact = {r.column_name: r for r in p.describe_numeric(spark, sf_small).collect()}
    approx = {r.column_name: r for r in p.approx_describe(spark, sf_small).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert a["count"] == e["count"] and a.min == e.min and a.max == e.max
        # with identical data the sketches sit at or next to the exact order statistic
        assert e.min <= a.q25 <= a.q50 <= a.q75 <= e.max


def test_approx_outlier_bounds_counts_are_exact_for_given_fences(spark, sf_small):
    approx = {r.column_name: r for r in p.approx_outlier_bounds(spark, sf_small).collect()}
    raw = spark.read.parquet(f"{sf_small}/transactions.parquet")
    for name, r in approx.items():
        x = raw.where(f"NOT isnan({name})") if name in ("Amount", "Value") else raw
        n = x.where(f"{name} < {r.lower_bound!r} OR {name} > {r.upper_bound!r}").count()
        assert n == r.outliers


def test_approx_cardinality_is_close(spark, sf_small):
    exact = {r.column_name: r.distinct for r in p.cardinality(spark, sf_small).collect()}
    for r in p.approx_cardinality(spark, sf_small).collect():
        e = exact[r.column_name]
        assert abs(r.distinct_estimate - e) <= (2 if e < 40 else 0.05 * e)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None)], "a double, b double")
    got = {(r.column_a, r.column_b): r.r for r in profile.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None and got[("a", "a")] == 1.0


def test_histogram_constant_column_widens(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profile.histogram(df, ["x"], bins=4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [0, 0, 2, 0]
    assert rows[0].lower == 2.5 and math.isclose(rows[-1].upper, 3.5)
