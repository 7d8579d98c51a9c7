"""Cleaning and encoding jobs against expected-result SQL, plus fitted-stage behaviour."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskloom.operators import encoding
from riskloom.plans import preparation as prep
from tests.compare import assert_same, duck

CASES = [
    (prep.dedupe_transactions, prep.DEDUPE_TRANSACTIONS_SQL, ["TransactionId"]),
    (prep.quarantine_transactions, prep.QUARANTINE_TRANSACTIONS_SQL, None),
    (prep.drop_missing, prep.DROP_MISSING_SQL, None),
    (prep.impute_mean, prep.IMPUTE_MEAN_SQL, None),
    (prep.impute_median, prep.IMPUTE_MEDIAN_SQL, None),
    (prep.impute_mode, prep.IMPUTE_MODE_SQL, None),
    (prep.label_encode, prep.LABEL_ENCODE_SQL, None),
    (prep.one_hot, prep.ONE_HOT_SQL, None),
    (prep.standardize, prep.STANDARDIZE_SQL, None),
    (prep.woe_fit, prep.WOE_FIT_SQL, ["feature", "value"]),
    (prep.woe_iv_table, prep.WOE_IV_TABLE_SQL, ["feature", "value"]),
    (prep.information_value, prep.INFORMATION_VALUE_SQL, ["feature"]),
    (prep.processed_transactions, prep.PROCESSED_TRANSACTIONS_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, keys, rel=1e-6, abs_tol=1e-9)


def test_woe_worked_example(spark):
    rows = ([("a", 1)] * 3 + [("a", 0)] + [("b", 1)] + [("b", 0)] * 3 + [("c", 1)] * 2 + [("d", 0)] * 2
            + [(None, 1)])
    df = spark.createDataFrame(rows, "cat string, y int")
    smooth = {r.value: r.woe for r in encoding.smoothed_woe_table(df, ["cat"], "y").collect()}
    assert smooth["a"] == pytest.approx(1.098612, abs=1e-6) and smooth["b"] == pytest.approx(-1.098612, abs=1e-6)
    assert smooth["c"] == pytest.approx(23.718998, abs=1e-5) and smooth["d"] == pytest.approx(-23.718998, abs=1e-5)
    raw = {r.value: r for r in encoding.woe_iv_table(df, ["cat"], "y").collect()}
    assert raw["c"].woe == 0.0 and raw["d"].woe == -math.inf and raw["d"].iv == math.inf
    iv = encoding.information_value(encoding.woe_iv_table(df, ["cat"], "y")).first()
    assert iv.iv == math.inf and iv.band == "Strong predictor"


def test_woe_one_class_and_unseen(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1), ("b", 1)], "cat string, y int")
    with pytest.raises(ValueError):
        encoding.woe_iv_table(df, ["cat"], "y")
    model = encoding.WoEEncoder(["cat"], labelCol="y").fit(df)
    assert {r.woe for r in model.table.collect()} == {0.0}
    path = os.path.join(scratch_dir, "woe")
    model.write().save(path)
    loaded = encoding.WoEEncoderModel.load(path)
    other = spark.createDataFrame([("a",), ("zzz",), (None,)], "cat string")
    assert [r.cat_woe for r in loaded.transform(other).collect()] == [0.0, 0.0, 0.0]


def test_label_codes_rank_as_text_and_reject_unseen(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,), (10,), (None,)], "p int")
    model = encoding.TextRankEncoder(["p"]).fit(df)
    got = {r.p: r.p_label for r in model.transform(df).collect()}
    assert got == {1: 0, 10: 1, 2: 2, None: 3}
    path = os.path.join(scratch_dir, "codes")
    model.write().save(path)
    loaded = encoding.TextRankEncoderModel.load(path)
    with pytest.raises(Exception, match="unseen"):
        loaded.transform(spark.createDataFrame([(7,)], "p int")).collect()


def test_zscore_example_and_constant(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0), (None, 4.0)], "a double, b double")
    out = encoding.ZScoreScaler(["a", "b"]).fit(df).transform(df).collect()
    assert [None if r.a_scaled is None else round(r.a_scaled, 6) for r in out] == [-1.224745, 0.0, 1.224745, None]
    assert {r.b_scaled for r in out} == {0.0}


def test_processed_job_writes_three_tables(spark, sf_small, scratch_dir):
    paths = prep.run_processed_transactions(spark, f"{sf_small}/transactions.parquet",
                                            os.path.join(scratch_dir, "out"))
    aggs = spark.read.parquet(paths["customer_aggregates"])
    assert aggs.count() == duck(sf_small, "SELECT count(DISTINCT CustomerId) AS n FROM transactions").n[0]
    assert spark.read.parquet(paths["quarantine"]).where(F.size("reasons") != 1).count() == 0
    with pytest.raises(FileNotFoundError):
        prep.run_processed_transactions(spark, f"{scratch_dir}/missing.parquet", os.path.join(scratch_dir, "o2"))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_encoded_features_hold_the_values_of_their_parts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = prep.encoded_features(spark, data_dir).checkpoint()
    for part, sql in ((prep.label_encode, prep.LABEL_ENCODE_SQL), (prep.one_hot, prep.ONE_HOT_SQL), (prep.standardize, prep.STANDARDIZE_SQL)):
        assert_same(out.select(*part(spark, data_dir).columns), data_dir, sql)
    woe = encoding.smoothed_woe_table(spark.read.parquet(f"{data_dir}/transactions.parquet"), ["ProductId", "ProviderId"], "FraudResult")
    expected = {(r.feature, r.value): r.woe for r in woe.collect()} | {("ProviderId", None): 0.0}
    for r in out.select("ProductId", "ProductId_woe", "ProviderId", "ProviderId_woe").distinct().collect():
        assert r.ProductId_woe == pytest.approx(expected["ProductId", r.ProductId])
        assert r.ProviderId_woe == pytest.approx(expected["ProviderId", r.ProviderId])
