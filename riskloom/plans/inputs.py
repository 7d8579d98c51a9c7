"""Table access for the jobs: one place that maps table names to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import tables


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_raw_transactions(spark, tables.table_path(data_dir, "transactions"))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_transactions(spark, tables.table_path(data_dir, "transactions"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_score_requests(spark, tables.table_path(data_dir, "score_requests"))


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_model_runs(spark, tables.table_path(data_dir, "model_runs"))


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_holdout_scores(spark, tables.table_path(data_dir, "holdout_scores"))


def served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_served_scores(spark, tables.table_path(data_dir, "served_scores"))
