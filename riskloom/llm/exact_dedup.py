"""Exact duplicates by a stream with keyed, disk-backed state.

Each document is reduced to the SHA-256 of its normalised text.  A streaming aggregation
keeps one state entry per digest, in RocksDB and without expiry: the least document id, the
file that holds its content, and the number of rows seen.  The state lives under the shared
folder, so an executor that is lost is replaced from it.  A digest is only trusted after the
full texts behind it were compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import read
from riskloom.session import run_folder
from riskloom.streaming.sinks import read_batches, write_batch_once

WHITE_SPACE = r"\x20\x09-\x0D"
# State on disk; many small stores neither reserve space ahead nor upload whole snapshots per batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalized(text: str) -> Column:
    """The text with every run of white space as one space; null counts as empty.

    Single spaces stay as they are, so the pattern only matches what changes.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            rf"\x20[{WHITE_SPACE}]+|[\x09-\x0D][{WHITE_SPACE}]*", " ")


def _seen_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the digest stream to its end: one row per digest with its least id, file and row count."""
    arriving = spark.readStream.schema("doc_id long, text_sha256 string, file string").parquet(f"{folder}/digests")
    state = arriving.groupBy("text_sha256").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file"))
                                                .alias("first"), F.count("*").alias("group_size"))
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (state.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
         .foreachBatch(lambda changed, batch: write_batch_once(changed, f"{folder}/seen", batch))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    updates = read_batches(spark, f"{folder}/seen", state.schema)
    # Written, so that the join with it can split a digest with many copies over tasks.
    (updates.groupBy("text_sha256").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))
     .write.parquet(f"{folder}/groups"))
    return spark.read.parquet(f"{folder}/groups")


def exact_duplicates(docs: DataFrame, digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """One row per document with the document that stays for its text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``keep_id`` (least doc_id of the equal texts), ``group_size``, ``kept``, ``text_sha256`` and
    ``keep_file`` (where the text that stays was read from; empty for tables without files).
    Null and empty texts are equal.  Repeated ids each count as a row; rows without an id never
    stand for a group that has one, and a group without any id keeps its rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalized("text").alias("text"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest(normalized("text")).alias("text_sha256"),
                 F.input_file_name().alias("file")).write.parquet(f"{folder}/digests"))
    digests = spark.read.parquet(f"{folder}/digests")
    seen = _seen_digests(spark, folder)
    found = digests.select("doc_id", "text_sha256").join(seen, "text_sha256")

    # Copies collapse inside each task, so a text with many copies is moved once per task.
    different = texts.select(digest(F.col("text")).alias("text_sha256"), "text").distinct()
    clashing = different.groupBy("text_sha256").count().where("count > 1").select("text_sha256").checkpoint()
    if not clashing.isEmpty():
        clashes = texts.withColumn("text_sha256", digest(F.col("text"))).join(clashing, "text_sha256", "left_semi")
        groups = clashes.groupBy("text_sha256", "text").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.lit("").alias("file"))).alias("first"),
            F.count("*").alias("group_size"))
        apart = clashes.join(groups, ["text_sha256", "text"]).select("text_sha256", "doc_id", "first", "group_size")
        found = (found.join(clashing, "text_sha256", "left_anti")
                 .select("text_sha256", "doc_id", "first", "group_size").union(apart))
    return found.select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"), "text_sha256",
                        F.col("first.file").alias("keep_file"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the documents table."""
    return exact_duplicates(read(spark, data_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents),
g AS (SELECT body, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY body)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256
FROM t JOIN g USING (body)
"""
