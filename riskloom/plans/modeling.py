"""Feature model and modelling table: calendar parts, customer aggregates and
weight of evidence against the proxy label, joined to the label and RFM values."""

from __future__ import annotations

import logging
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import encoding
from riskloom.operators.scorecard import WoEScorecard, WoEScorecardModel
from riskloom.plans import inputs
from riskloom.plans.segmentation import Segmentation, segment
from riskloom.session import run_folder
from riskloom.sources.tables import write_table

log = logging.getLogger(__name__)

WOE_FEATURES = ["ProductCategory", "ChannelId"]
ENGINEERED_COLUMNS = [
    "TransactionId", "CustomerId", "Amount", "Value", "TransactionStartTime", "ProductCategory", "ChannelId",
    "transaction_hour", "transaction_day", "transaction_month", "transaction_year", "time_period", "is_weekend",
    *encoding.AGGREGATE_COLUMNS, "ProductCategory_woe", "ChannelId_woe"]
SCORECARD_FEATURES = ["ProductCategory", "ProviderId", "ProductId", "ChannelId", "PricingStrategy"]
LABEL_COLUMNS = ["is_high_risk", "Cluster", "Recency", "Frequency", "Monetary"]


def feature_pipeline(woe_features: list[str] | None = None, label: str = "is_high_risk",
                     time_col: str = "TransactionStartTime", customer_col: str = "CustomerId",
                     value_col: str = "Value") -> Pipeline:
    """Calendar parts -> customer aggregates -> WoE encoding, as one ``pyspark.ml`` pipeline."""
    stages = [encoding.CalendarFeatures(inputCol=time_col, withDate=False),
              encoding.CustomerAggregates(groupCol=customer_col, valueCol=value_col)]
    feats = WOE_FEATURES if woe_features is None else woe_features
    if feats:
        stages.append(encoding.WoEEncoder(feats, labelCol=label))
    return Pipeline(stages=stages)


def attach_label(typed: DataFrame, labels: DataFrame) -> DataFrame:
    """Each transaction with its customer's proxy label (null when unlabelled)."""
    return typed.join(labels.select("CustomerId", "is_high_risk"), "CustomerId", "left") \
        .select(*typed.columns, "is_high_risk")


def fit_features(typed: DataFrame, seg: Segmentation, woe_features: list[str] | None = None) -> PipelineModel:
    """The fitted stages of ``feature_pipeline`` for the transactions and their customers' labels.

    Each stage is fitted on the columns it needs: the customer aggregates straight from the
    transactions, so a customer with many rows is pre-aggregated in every task, and only the
    encoded categories are joined to the labels.
    """
    features = WOE_FEATURES if woe_features is None else woe_features
    categories = attach_label(typed.select("CustomerId", *features), seg.customers)
    return PipelineModel([encoding.CalendarFeatures(withDate=False), encoding.CustomerAggregates().fit(typed),
                          encoding.WoEEncoder(features).fit(categories)])


def run_engineered_features(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, Segmentation]:
    """Fit and save the feature model; write every transaction's features (all input columns kept)."""
    typed = inputs.transactions(spark, data_dir)
    seg = segment(typed)
    model = fit_features(typed, seg)
    model.write().save(os.path.join(out_dir, "feature_model"))
    features = model.transform(typed)
    write_table(features, os.path.join(out_dir, "engineered_features"))
    return spark.read.parquet(os.path.join(out_dir, "engineered_features")), seg


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction's calendar, aggregate and WoE features from the fitted feature model."""
    features, _ = run_engineered_features(spark, data_dir, run_folder(spark, "engineered_features"))
    return features.select(*ENGINEERED_COLUMNS)


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of labelled customers, with the label columns."""
    right = labels.select("CustomerId", *LABEL_COLUMNS)
    return features.join(right, "CustomerId", "inner").select(*features.columns, *LABEL_COLUMNS)


def run_modeling_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Engineered features joined to the proxy label and RFM values, written as the modelling table."""
    features, seg = run_engineered_features(spark, data_dir, out_dir)
    write_table(join_labels(features.select(*ENGINEERED_COLUMNS), seg.customers), os.path.join(out_dir, "modeling_table"))
    table = spark.read.parquet(os.path.join(out_dir, "modeling_table"))
    # a customer has one label row, so the written row counts tell how many rows had none
    dropped = features.count() - table.count()
    write_table(spark.createDataFrame([(dropped,)], "dropped_rows long"), os.path.join(out_dir, "unlabelled_rows"))
    log.info("modelling table: %d rows dropped for lack of a label", dropped)
    return table


def modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled engineered transactions: the input of model training."""
    return run_modeling_table(spark, data_dir, run_folder(spark, "modeling_table"))


def run_woe_scorecard(spark: SparkSession, data_dir: str, out_dir: str) -> WoEScorecardModel:
    """Fit the scorecard of the proxy label on the transactions of labelled customers and save it in ``out_dir``."""
    typed = inputs.transactions(spark, data_dir)
    labelled = attach_label(typed.select("CustomerId", *SCORECARD_FEATURES), segment(typed).customers)
    card = WoEScorecard(SCORECARD_FEATURES).fit(labelled)
    card.write().save(os.path.join(out_dir, "scorecard"))
    return WoEScorecardModel.load(os.path.join(out_dir, "scorecard"))


def woe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each category of a transaction adds to its predicted log-odds of high risk."""
    return run_woe_scorecard(spark, data_dir, run_folder(spark, "woe_scorecard")).card
