"""Segmentation invariants, segment statistics against SQL, and the modelling table."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskloom.operators import encoding
from riskloom.operators import segmentation as seg_ops
from riskloom.plans import inputs, modeling
from riskloom.plans import segmentation as segp
from tests.compare import assert_same


@pytest.fixture(scope="module")
def seg_small(spark, sf_small):
    return segp.segment(inputs.transactions(spark, sf_small))


def test_every_customer_is_nearest_its_own_centroid(seg_small):
    s = seg_small.segmenter
    rows = seg_small.customers.collect()
    assert {r.Cluster for r in rows} == {0, 1, 2}
    zs = {}
    for r in rows:
        z = [(v - m) / sd if sd else 0.0 for v, m, sd in zip((r.Recency, r.Frequency, r.Monetary), s.means, s.stds)]
        zs[r.CustomerId] = (r.Cluster, z)
        d = [sum((a - b) ** 2 for a, b in zip(z, c)) for c in s.centroids]
        assert d[r.Cluster] <= min(d) + 1e-9
    # the centroids are the member means, so each customer is nearest its own cluster's mean
    for k in range(3):
        members = [z for c, z in zs.values() if c == k]
        mean = [sum(v[i] for v in members) / len(members) for i in range(3)]
        assert mean == pytest.approx(s.centroids[k], abs=1e-9)


def test_exactly_one_high_risk_cluster(seg_small):
    flags = [r.is_high_risk_cluster for r in seg_small.scores.collect()]
    assert sum(flags) == 1
    hr = [r.Cluster for r in seg_small.scores.collect() if r.is_high_risk_cluster][0]
    labels = seg_small.customers.groupBy("Cluster").agg(F.max("is_high_risk").alias("m")).collect()
    assert {r.Cluster: r.m for r in labels}[hr] == 1 and sum(r.m for r in labels) == 1


def test_profiles_and_scores_match_sql_for_the_given_clusters(spark, seg_small, scratch_dir, sf_small):
    path = os.path.join(scratch_dir, "seg.parquet")
    seg_small.customers.write.parquet(path)
    view = f"seg AS (SELECT * FROM read_parquet('{path}/*.parquet'))"

    def over_seg(sql):
        sql = sql.strip()
        return f"WITH {view}, {sql[5:]}" if sql.startswith("WITH") else f"WITH {view} {sql}"
    assert_same(seg_small.profiles, sf_small, over_seg(segp.CLUSTER_PROFILES_SQL), ["Cluster"])
    assert_same(seg_small.scores, sf_small, over_seg(segp.HIGH_RISK_CLUSTER_SQL), ["Cluster"])


def test_worked_high_risk_example(spark):
    prof = spark.createDataFrame([(0, 38.0, 8.3, 47200.0), (1, 53.0, 15.9, 198400.0), (2, 41.0, 43.1, 421800.0)],
                                 "Cluster int, Recency_mean double, Frequency_mean double, Monetary_mean double")
    got = {r.Cluster: r for r in seg_ops.high_risk_scores(prof).collect()}
    assert got[0].risk_score == pytest.approx(0.0, abs=1e-6)
    assert got[1].risk_score == pytest.approx(0.378, abs=1e-3)
    assert got[2].risk_score == pytest.approx(-1.8, abs=1e-3)
    assert got[1].is_high_risk_cluster and not got[0].is_high_risk_cluster


def test_negative_recency_is_rejected(spark):
    df = spark.createDataFrame([("a", -1, 2, 3.0), ("b", 2, 1, 1.0), ("c", 3, 1, 2.0)],
                               "CustomerId string, Recency long, Frequency long, Monetary double")
    with pytest.raises(ValueError):
        seg_ops.RFMSegmenter(n_init=1).fit(df)


def test_zero_frequency_is_counted_or_rejected(spark):
    df = spark.createDataFrame([("a", 1, 0, 0.0), ("b", 2, 1, 1.0), ("c", 3, 1, 2.0), ("d", 9, 5, 9.0)],
                               "CustomerId string, Recency long, Frequency long, Monetary double")
    seg = seg_ops.RFMSegmenter(n_init=1).fit(df)
    assert seg.zero_frequency_customers == 1
    with pytest.raises(ValueError):
        seg_ops.RFMSegmenter(n_init=1, allow_zero_frequency=False).fit(df)


def test_planted_clusters_are_recovered(spark):
    rows = []
    for k, (r, f, m) in enumerate([(5, 50, 5000.0), (60, 5, 100.0), (30, 20, 20000.0)]):
        rows += [(f"c{k}_{i}", r + i % 3, f + i % 2, m + i) for i in range(20)]
    df = spark.createDataFrame(rows, "CustomerId string, Recency long, Frequency long, Monetary double")
    out = seg_ops.RFMSegmenter(n_init=3).fit(df).transform(df)
    groups = out.groupBy(F.substring("CustomerId", 1, 2).alias("g")).agg(F.countDistinct("Cluster").alias("n"))
    assert {r.n for r in groups.collect()} == {1}
    assert out.select("Cluster").distinct().count() == 3


def test_saved_segmenter_places_customers_alike(spark, sf_small, scratch_dir):
    out_dir = os.path.join(scratch_dir, "segments")
    customers = segp.run_rfm_segmentation(spark, sf_small, out_dir).customers
    again = segp.load_segmenter(spark, out_dir).transform(customers.drop("Cluster"))
    assert again.select("CustomerId", "Cluster").exceptAll(customers.select("CustomerId", "Cluster")).count() == 0


def test_missing_or_infinite_rfm_is_rejected(spark):
    for bad in (None, float("inf"), float("nan")):
        df = spark.createDataFrame([("a", 1, 2, bad), ("b", 2, 1, 1.0), ("c", 3, 1, 2.0)],
                                   "CustomerId string, Recency long, Frequency long, Monetary double")
        with pytest.raises(ValueError):
            seg_ops.RFMSegmenter(n_init=1).fit(df)


def test_weight_of_evidence_finds_text_columns(spark):
    df = spark.createDataFrame([("a", "x", 1.0, 1), ("b", "x", 2.0, 0), ("a", "y", 3.0, 1), ("a", "y", 4.0, 0)],
                               "first string, second string, amount double, is_high_risk int")
    assert encoding.WoEEncoder().fit(df).transform(df).columns == [*df.columns, "first_woe", "second_woe"]
    assert encoding.WoEEncoder([]).fit(df).transform(df).columns == df.columns


def test_modeling_table_and_saved_feature_model(spark, sf_small, scratch_dir):
    out_dir = os.path.join(scratch_dir, "model")
    table = modeling.run_modeling_table(spark, sf_small, out_dir)
    assert table.columns == modeling.ENGINEERED_COLUMNS + modeling.LABEL_COLUMNS
    assert table.where(F.col("is_high_risk").isNull() | F.col("CustomerId").isNull()).count() == 0
    labelled_customers = spark.read.parquet(os.path.join(out_dir, "engineered_features"))
    assert labelled_customers.count() == spark.read.parquet(f"{sf_small}/transactions.parquet").count()
    model = PipelineModel.load(os.path.join(out_dir, "feature_model"))
    again = model.transform(inputs.transactions(spark, sf_small)).select(*modeling.ENGINEERED_COLUMNS)
    first = labelled_customers.select(*modeling.ENGINEERED_COLUMNS)
    assert again.exceptAll(first).count() == 0


def test_engineered_woe_matches_formula(spark, sf_small, scratch_dir):
    feats, seg = modeling.run_engineered_features(spark, sf_small, os.path.join(scratch_dir, "fe"))
    lab = inputs.transactions(spark, sf_small).join(seg.customers.select("CustomerId", "is_high_risk"), "CustomerId")
    counts = (lab.where(F.col("ChannelId").isNotNull()).groupBy("ChannelId")
              .agg(F.sum("is_high_risk").alias("e"), F.count_if(F.col("is_high_risk") == 0).alias("n")).collect())
    E, N = sum(r.e for r in counts), sum(r.n for r in counts)
    import math
    want = {r.ChannelId: math.log(((r.e + 1e-10) / E) / ((r.n + 1e-10) / N)) for r in counts}
    got = {r.ChannelId: r.ChannelId_woe for r in feats.select("ChannelId", "ChannelId_woe").distinct().collect()}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    assert got.get(None, 0.0) == 0.0
