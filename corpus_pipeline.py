"""From raw documents to training sequences: filter, deduplicate and pack a corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that stay, with all
their columns; the last one returns packed token pieces.  ``run`` writes every stage's rows to
the session's shared folder and reads them again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.exact_dedup import exact_duplicates
from riskloom.llm.jaccard_join import near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality_rules import quality_verdicts, trusted_documents
from riskloom.llm.tables import read
from riskloom.llm.toxicity import train_toxicity, without_toxic
from riskloom.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text does not look toxic; null texts stay."""
    return without_toxic(docs, train_toxicity(docs, read(spark, data_dir, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and short texts go."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return quality_verdicts(whole, trusted_documents(spark, data_dir)).where("kept").select("document.*")


def first_of_groups(spark: SparkSession, docs: DataFrame, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row of each group: the one with the least id; rows without an id only stay when no other has one.

    ``group`` gets a ``doc_id`` that numbers the rows and the ``text``, and returns ``doc_id`` and ``group``.
    The numbers are written first, so a repeated task cannot change them.
    """
    folder = run_folder(spark, "numbered_rows")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = group(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "group")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = groups.join(rows.select("row", "document.doc_id"), "row").groupBy("group").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each set of equal texts, the one with the least id."""
    return first_of_groups(spark, docs, lambda rows: exact_duplicates(rows).withColumnRenamed("keep_id", "group"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group (five-word shingles, similarity 0.8), the one with the least id."""
    return first_of_groups(spark, docs, lambda rows: near_duplicates(rows, words=5, percent=80).withColumnRenamed(
        "component_id", "group"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
