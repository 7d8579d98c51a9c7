"""Customer-grain jobs against their expected-result SQL, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import aggregates as agg
from riskloom.operators.joins import merge_transaction_features
from riskloom.plans import customers
from riskloom.sources import tables
from tests.compare import assert_same

CASES = [
    (customers.read_transactions, customers.READ_TRANSACTIONS_SQL, None),
    (customers.customer_aggregates, customers.CUSTOMER_AGGREGATES_SQL, ["CustomerId"]),
    (customers.rfm_metrics, customers.RFM_METRICS_SQL, ["CustomerId"]),
    (customers.rfm_summary, customers.RFM_SUMMARY_SQL, None),
    (customers.class_weights, customers.CLASS_WEIGHTS_SQL, ["label"]),
    (customers.class_balance, customers.CLASS_BALANCE_SQL, ["grain", "label"]),
    (customers.merge_features, customers.MERGE_FEATURES_SQL, None),
    (customers.write_table, customers.WRITE_TABLE_SQL, None),
    (customers.custom_aggregates, customers.CUSTOM_AGGREGATES_SQL, ["CustomerId"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, keys)


def test_recency_counts_whole_days(spark):
    t = dt.datetime
    rows = [("a", t(2024, 1, 3, 1), 1.0), ("b", t(2024, 1, 2, 23), 2.0), ("c", t(2024, 1, 1, 23), 3.0),
            (None, t(2024, 1, 2), 4.0)]
    df = spark.createDataFrame(rows, "CustomerId string, TransactionStartTime timestamp_ntz, Value double")
    got = {r.CustomerId: r.Recency for r in agg.rfm_metrics(df).collect()}
    # reference time 01-04 01:00: 24h, 26h and 50h back
    assert got == {"a": 1, "b": 1, "c": 2}


def test_value_summary_single_and_pair(spark):
    df = spark.createDataFrame([("x", "t1", 10.0), ("x", "t2", 30.0), ("y", "t3", 5.0), ("z", "t4", float("nan"))],
                               "CustomerId string, TransactionId string, Value double")
    got = {r.CustomerId: r for r in agg.customer_aggregates(df).collect()}
    assert got["x"].std_transaction_value == pytest.approx(14.142136, abs=1e-6)
    assert got["x"].value_range == 20
    assert got["x"].value_cv == pytest.approx(0.707107, abs=1e-6)
    assert got["y"].std_transaction_value == 0 and got["y"].value_cv == 0
    assert got["z"].total_transaction_value == 0 and got["z"].avg_transaction_value is None
    assert got["z"].transaction_count == 0 and got["z"].transaction_frequency == 1


def test_class_weights_example(spark):
    df = spark.createDataFrame([(0,)] * 80 + [(1,)] * 20, "FraudResult int")
    got = {r.label: r.weight for r in agg.class_weights(df).collect()}
    assert got == {0: pytest.approx(0.625), 1: pytest.approx(2.5)}


def test_missing_column_and_empty_table(spark):
    df = spark.createDataFrame([("a", 1.0)], "CustomerId string, Value double")
    with pytest.raises(KeyError):
        agg.rfm_metrics(df)
    empty = spark.createDataFrame([], "CustomerId string, Value double")
    with pytest.raises(ValueError):
        agg.require_columns(empty, ["CustomerId"])


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    from riskloom.plans import inputs
    txn = inputs.transactions(spark, sf_small)
    a = sorted(agg.rfm_metrics(txn).collect())
    b = sorted(agg.rfm_metrics(txn.repartition(7)).collect())
    assert a == b


def test_rfm_summary_medians(spark):
    df = spark.createDataFrame([("a", 1, 2, 10.0), ("b", 3, 4, 20.0), ("c", 5, 6, 30.0), ("d", 7, 8, 41.0)],
                               "CustomerId string, Recency long, Frequency long, Monetary double")
    r = agg.rfm_summary(df).first()
    assert r.customers == 4 and r.recency_median == 4.0 and r.monetary_median == 25.0
    assert r.frequency_mean == 5.0


def test_merge_rejects_repeated_customers_and_keeps_null_keys(spark):
    from riskloom.operators.joins import merge_transaction_features, null_cell_counts
    txn = spark.createDataFrame([("t1", "a", 1), ("t2", "b", 2), ("t3", None, 3), ("t4", "z", 4)],
                                "TransactionId string, CustomerId string, Amount long")
    aggs = spark.createDataFrame([("a", 10), ("b", 20)], "CustomerId string, total_value long")
    rfm = spark.createDataFrame([("a", 1, 2, 3.0, 1), ("b", 4, 5, 6.0, 0)],
                                "CustomerId string, Recency long, Frequency long, Monetary double, is_high_risk long")
    merged = merge_transaction_features(txn, aggs, rfm)
    rows = {r.TransactionId: r for r in merged.collect()}
    assert rows["t1"].total_value == 10 and rows["t2"].Recency == 4
    assert rows["t3"].total_value is None and rows["t4"].Monetary is None
    nulls = {r.column_name: r.null_count for r in null_cell_counts(merged).collect()}
    assert nulls["total_value"] == 2 and nulls["CustomerId"] == 1
    with pytest.raises(ValueError):
        merge_transaction_features(txn, aggs.unionByName(aggs), rfm)


def test_null_report_without_join_equals_counting_the_join(spark, odd_dir):
    from riskloom.operators.joins import attach_customer_table, null_cell_counts
    from riskloom.plans import inputs
    txn = inputs.transactions(spark, odd_dir)
    right = agg.customer_value_and_rfm(txn)
    want = {r.column_name: r.null_count for r in null_cell_counts(attach_customer_table(txn, right)).collect()}
    got = {r.column_name: r.null_count for r in customers.merged_null_counts(txn, right).collect()}
    assert got == want


def test_a_customer_with_many_rows_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 300_000, 1, 8).selectExpr("uuid() as TransactionId", "if(id % 2 = 0, 'hot', 'c' || id) as CustomerId")
        customers_ = rows.groupBy("CustomerId").agg(F.count("*").alias("transaction_count"))
        merged = merge_transaction_features(rows, customers_, customers_.select("CustomerId", F.lit(1).alias("Recency")))
        assert merged.where("transaction_count = 150000").count() == 150_000
        merged.collect()
        assert "skew=true" in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_csv_files_hold_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_CSV_FILE", 10)
    path = tables.write_table(spark.range(25).coalesce(1), os.path.join(scratch_dir, "numbers"), fmt="csv")
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 3
    assert sorted(r.id for r in spark.read.options(**tables.CSV_OPTIONS).schema("id long").csv(path).collect()) == list(range(25))
