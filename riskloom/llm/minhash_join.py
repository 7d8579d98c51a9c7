"""Near duplicates by an inverted join of min-hash signatures.

1. Every text becomes a set of word shingles and a signature of ``COORDINATES`` values; two texts
   agree on a coordinate with probability ``similarity ** HASHES``.  Equal sets form one class.
2. Linked sets agree on at least ``match_threshold`` coordinates, all but certainly.  Then they agree
   on one of the first ``COORDINATES - threshold + 1``, so sets are posted under these only.
3. The sets of a posting meet at its least set.  There, agreeing coordinates are counted; pairs
   above the threshold are compared on their full sets, pairs that are already connected are skipped.
4. The sets of a large meeting are cut into parts, each with the least set.  Only sets that their
   part did not connect to it are then compared with the other parts.
5. Connected components of the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import set_key
from riskloom.llm.shingles import is_linked, mix, shingle_set
from riskloom.llm.tables import read
from riskloom.session import run_folder

COORDINATES, HASHES = 64, 4
MISSED_LINKS = 1e-7
PART_SETS, PART_SHINGLES = 1000, 3_000_000
_MULTIPLIERS = np.random.default_rng(77).integers(0, 2**31, (COORDINATES * HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHINGLES_AT_ONCE = 2048


@lru_cache(maxsize=None)
def match_threshold(percent: int) -> int:
    """Coordinates on which two linked sets agree, except for a share of at most ``MISSED_LINKS`` of the links."""
    agree = (percent / 100) ** HASHES
    missed, threshold = 0.0, 0
    while threshold < COORDINATES:
        missed += comb(COORDINATES, threshold) * agree**threshold * (1 - agree) ** (COORDINATES - threshold)
        if missed > MISSED_LINKS:
            break
        threshold += 1
    return max(threshold, 1)


def signature(elements: np.ndarray) -> np.ndarray:
    """One 64-bit value per coordinate of a set with elements; values of different coordinates never mean the same."""
    short = (elements >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES * HASHES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(short), _SHINGLES_AT_ONCE):
        least = np.minimum(least, (short[at:at + _SHINGLES_AT_ONCE] * _MULTIPLIERS).min(axis=1))
    value = np.arange(1, COORDINATES + 1, dtype=np.uint64)
    for hashed in least.reshape(COORDINATES, HASHES).T:
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + hashed)
    return value


def _post(words: int, percent: int):
    posted = COORDINATES - match_threshold(percent) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, keys, values = [], [], []
            for text in batch.column(1):
                elements = shingle_set(text.as_py(), words)
                sizes.append(len(elements))
                keys.append(set_key(elements) if len(elements) else None)
                new = len(elements) and keys[-1] not in seen
                values.append(signature(elements)[:posted].view(np.int64) if new else None)
                seen.add(keys[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(values, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "postings"])
    return run


def links_of(keys: list[int], sets: list[np.ndarray], late: list[bool], percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect these sets as all their links would, and a group number for each set.

    If some sets are ``late``, the others have met before and are compared with the late ones only.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    signatures = np.array([signature(sets[i]) for i in order])
    sizes, waiting, threshold = sizes[order], np.array(late)[order], match_threshold(percent)
    group, links = np.arange(len(order)), []
    for row in range(len(order)):
        last = np.searchsorted(sizes, sizes[row] * 100 // percent, side="right")
        later = np.arange(row + 1, last)
        open_pair = group[later] != group[row]
        if waiting.any() and not waiting[row]:
            open_pair &= waiting[later]
        later = later[open_pair]
        later = later[(signatures[later] == signatures[row]).sum(axis=1) >= threshold]
        for other in later:
            if group[other] != group[row] and is_linked(sets[order[row]], sets[order[other]], percent):
                group[group == group[other]] = group[row]
                links.append((keys[order[row]], keys[order[other]]))
    return links, group[np.argsort(order)]


def _meet(words: int, percent: int):
    """Links of each meeting as (leader, a, b), and (leader, a, null) for sets it did not connect to the leader."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, sets, late = None, {}, {}

        def finish() -> pa.RecordBatch:
            keys, leader = list(sets), meeting[0]
            links, group = links_of(keys, [sets[k] for k in keys], [late[k] for k in keys], percent)
            apart = [(k, None) for k, g in zip(keys, group) if leader in sets and g != group[keys.index(leader)]]
            found = [(leader, a, b) for a, b in links + apart]
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], ["leader", "a", "b"])

        for batch in batches:
            for leader, part, against, key, is_late, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (leader, part, against) != meeting:
                    if len(sets) > 1:
                        yield finish()
                    meeting, sets, late = (leader, part, against), {}, {}
                elements = shingle_set(text, words) if key not in sets else sets[key]
                if len(elements) and set_key(elements) == key:
                    sets[key] = elements
                    late[key] = is_late or late.get(key, False)
        if len(sets) > 1:
            yield finish()
    return run


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("set_key"), F.col(parts))


def _links(texts: DataFrame, met: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """Links between the sets of every leader; ``met`` has leader, set_key, n_shingles and doc_id."""
    spark = texts.sparkSession

    def compare(placed: DataFrame, name: str) -> DataFrame:
        meetings = texts.join(placed, "doc_id").select("leader", "part", "against", "set_key", "late", "text")
        by = ["leader", "part", "against"]
        (meetings.repartition(*by).sortWithinPartitions(*by)
         .mapInArrow(_meet(words, percent), "leader long, a long, b long").write.parquet(f"{folder}/{name}"))
        return spark.read.parquet(f"{folder}/{name}")

    parts = F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("n_shingles") / PART_SHINGLES))
    met.groupBy("leader").agg(parts.alias("parts")).write.parquet(f"{folder}/parts")
    parted = met.join(spark.read.parquet(f"{folder}/parts"), "leader")
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    mine = F.when(F.col("set_key") == F.col("leader"), every).otherwise(F.array(_part("parts")))
    first = compare(parted.select("*", F.explode(mine).alias("part"), F.lit(-1).alias("against"), F.lit(False).alias("late")),
                    "first_links")

    apart = (first.where("b is null").select("leader", F.col("a").alias("set_key")).distinct()
             .join(parted.where("parts > 1"), ["leader", "set_key"]))
    apart.write.parquet(f"{folder}/apart")
    apart = spark.read.parquet(f"{folder}/apart")
    if apart.isEmpty():
        return first.where("b is not null")
    late_parts = apart.groupBy("leader").agg(parts.alias("late_parts"))
    late_parts.write.parquet(f"{folder}/late_parts")
    late_parts = spark.read.parquet(f"{folder}/late_parts")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("late_parts") - 1)).alias("against")
    columns = ["doc_id", "leader", "part", "against", "set_key", "late"]
    late = apart.join(late_parts, "leader").select("*", F.explode(every).alias("part"), _part("late_parts").alias("against"),
                                                   F.lit(True).alias("late")).select(*columns)
    rest = parted.join(late_parts, "leader").select("*", _part("parts").alias("part"), others, F.lit(False).alias("late")).select(*columns)
    return first.union(compare(late.union(rest), "late_links")).where("b is not null")


def minhash_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its near-duplicate group.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_shingles`` (set size), ``component_id`` (the least doc_id reachable over links) and ``kept``
    (whether the document is that one).  Two documents link when
    ``100 * intersection >= percent * union``.  Documents without words or text are groups of their
    own.  Repeated rows and repeated ids give one output row each.  A row without an id gets the group
    of its equal set, if one has an id, and is kept only when there is none.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "minhash_groups")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (texts.mapInArrow(_post(words, percent), "doc_id long, n_shingles long, set_key long, postings array<long>")
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    first = classes.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))

    # Leaders are written before they are joined back, so Spark can split a posting that many sets share.
    postings = classes.select(F.explode("postings").alias("posting"), "set_key")
    (postings.groupBy("posting").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("last"))
     .where("leader <> last").drop("last").write.parquet(f"{folder}/leaders"))
    followers = postings.join(spark.read.parquet(f"{folder}/leaders"), "posting").select("leader", "set_key").distinct()
    followers.join(first, "set_key").write.parquet(f"{folder}/met")
    links = _links(texts, spark.read.parquet(f"{folder}/met"), words, percent, folder)

    groups = connected_components(links, "a", "b")
    rooted = first.join(groups, first.set_key == groups.node, "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    named = (rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root")
             .select("set_key", "component_id"))
    component = F.coalesce("component_id", "doc_id")
    return classes.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def minhash_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: five-word shingles, similarity 0.85."""
    return minhash_groups(read(spark, data_dir, "documents"), words=5, percent=85)
