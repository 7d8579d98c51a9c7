"""Customer segmentation jobs: RFM k-means, segment profiles and the proxy risk label."""

from __future__ import annotations

import json
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import segmentation as seg_ops
from riskloom.operators.aggregates import rfm_metrics
from riskloom.plans import inputs
from riskloom.session import run_folder
from riskloom.sources.tables import write_table

log = logging.getLogger(__name__)

N_CLUSTERS = 3


@dataclass
class Segmentation:
    customers: DataFrame      # CustomerId, Recency, Frequency, Monetary, Cluster, is_high_risk
    profiles: DataFrame
    scores: DataFrame
    summary: DataFrame
    segmenter: seg_ops.RFMSegmenter
    set_aside: int


def segment(typed_transactions: DataFrame, n_clusters: int = N_CLUSTERS, n_init: int = 10,
            seed: int = 42) -> Segmentation:
    """RFM metrics -> z-scored k-means -> profiles -> high-risk cluster -> labels."""
    rfm = rfm_metrics(typed_transactions, with_reference=True)
    # customer-sized table read by the scaler, every k-means start and the labelling
    rfm = rfm.checkpoint(eager=True)
    ref = rfm.select("reference_time").limit(1)
    set_aside = rfm.where(F.col("Recency").isNull()).count()
    if set_aside:
        log.warning("%d customers without a readable event time are set aside", set_aside)
    usable = rfm.where(F.col("Recency").isNotNull()).drop("reference_time")
    segmenter = seg_ops.RFMSegmenter(n_clusters=n_clusters, n_init=n_init, seed=seed).fit(usable)
    clustered = segmenter.transform(usable).checkpoint(eager=True)
    # k rows: computed once and reused by the scores, the labels and the summary
    computed = seg_ops.cluster_profiles(clustered)
    profiles = clustered.sparkSession.createDataFrame(computed.collect(), computed.schema)
    scores = seg_ops.high_risk_scores(profiles)
    segmenter.high_risk_cluster = scores.where("is_high_risk_cluster").first().Cluster
    labelled = seg_ops.label_customers(clustered, scores).select(
        "CustomerId", "Recency", "Frequency", "Monetary", "Cluster", "is_high_risk")
    summary = seg_ops.cluster_summary(profiles, scores, ref, n_clusters)
    return Segmentation(labelled, profiles, scores, summary, segmenter, set_aside)


def write_segmentation(result: Segmentation, out_dir: str) -> None:
    """Write the labelled table, the summary and the fitted segmenter."""
    spark = result.customers.sparkSession
    write_table(result.customers, os.path.join(out_dir, "rfm_labels"))
    write_table(result.summary, os.path.join(out_dir, "cluster_summary"))
    state = {**result.segmenter.state(), "set_aside_customers": result.set_aside}
    spark.createDataFrame([(json.dumps(state),)], "segmenter string").coalesce(1) \
        .write.mode("errorifexists").text(os.path.join(out_dir, "segmenter"))


def run_rfm_segmentation(spark: SparkSession, data_dir: str, out_dir: str) -> Segmentation:
    """Segment customers and write the labelled table, the summary and the fitted segmenter."""
    result = segment(inputs.transactions(spark, data_dir))
    write_segmentation(result, out_dir)
    result.customers = spark.read.parquet(os.path.join(out_dir, "rfm_labels"))
    return result


def load_segmenter(spark: SparkSession, out_dir: str) -> seg_ops.RFMSegmenter:
    """The segmenter that ``write_segmentation`` saved, to place new customers in the same segments."""
    return seg_ops.RFMSegmenter.from_state(json.loads(spark.read.text(os.path.join(out_dir, "segmenter")).first()[0]))


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with R, F, M, their k-means segment and the proxy high-risk label."""
    return run_rfm_segmentation(spark, data_dir, run_folder(spark, "rfm_segmentation")).customers


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share and R/F/M statistics of each customer segment."""
    return segment(inputs.transactions(spark, data_dir)).profiles


def high_risk_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disengagement score of each segment and the one picked as high risk."""
    return segment(inputs.transactions(spark, data_dir)).scores


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment profiles with the segment count, the high-risk segment and the reference date."""
    return segment(inputs.transactions(spark, data_dir)).summary


# Profiles and scores of a given segmentation (a ``seg`` view with Cluster).
CLUSTER_PROFILES_SQL = """
SELECT CAST(Cluster AS INTEGER) AS Cluster,
       round_even(avg(Recency), 2) AS Recency_mean, round_even(median(Recency), 2) AS Recency_median,
       round_even(stddev_samp(Recency), 2) AS Recency_std,
       round_even(avg(Frequency), 2) AS Frequency_mean, round_even(median(Frequency), 2) AS Frequency_median,
       round_even(stddev_samp(Frequency), 2) AS Frequency_std,
       round_even(avg(Monetary), 2) AS Monetary_mean, round_even(median(Monetary), 2) AS Monetary_median,
       round_even(stddev_samp(Monetary), 2) AS Monetary_std,
       count(*) AS Size, round_even(100.0 * count(*) / (SELECT count(*) FROM seg), 2) AS Percentage
FROM seg GROUP BY Cluster"""

HIGH_RISK_CLUSTER_SQL = f"""
WITH p AS ({CLUSTER_PROFILES_SQL}),
s AS (SELECT Cluster,
        (Recency_mean - min(Recency_mean) OVER ()) / (max(Recency_mean) OVER () - min(Recency_mean) OVER () + 1e-10)
      - (Frequency_mean - min(Frequency_mean) OVER ()) / (max(Frequency_mean) OVER () - min(Frequency_mean) OVER () + 1e-10)
      - (Monetary_mean - min(Monetary_mean) OVER ()) / (max(Monetary_mean) OVER () - min(Monetary_mean) OVER () + 1e-10)
        AS risk_score FROM p)
SELECT Cluster, risk_score, row_number() OVER (ORDER BY risk_score DESC NULLS LAST, Cluster) = 1 AS is_high_risk_cluster
FROM s"""
