"""Near duplicates by exact Jaccard similarity of word shingles.

1. Every text becomes a sorted set of shingle hashes; texts with equal sets form one class.
2. Each class names its hash ranges (``shingles.signatures``).  Two classes that reach the
   threshold share a name, so classes without a shared name need no comparison.
3. The classes of a name meet in the tile of the least class of the upper size band.  A tile
   holds two neighbouring size bands; large tiles are cut into pairs of blocks.
4. In a tile, bitmaps of hashed elements are compared first: the bits in which two bitmaps
   differ bound the overlap from above.  Pairs within the bound are intersected exactly.
   Pairs that the tile has already connected are skipped, so it returns fewer links than members.
5. Connected components of the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.shingles import SizeBands, mix, shingle_set, signatures
from riskloom.llm.tables import freed_shuffles, read
from riskloom.session import run_folder

BLOCK_MEMBERS = 1000
_TEXTS_AT_ONCE = 200


def set_key(elements: np.ndarray) -> int:
    """Signed 64-bit hash of a whole set."""
    with np.errstate(over="ignore"):
        total = mix(np.add.reduce(mix(elements + np.uint64(1))) + np.uint64(len(elements)))
    return int(total.astype(np.int64))


def _classes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_key"])
    return run


def _named_ranges(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = SizeBands(percent), set()
        for batch in (b.slice(at, _TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, _TEXTS_AT_ONCE)):
            names, keys, native = [], [], []
            for text in batch.column(0):
                elements = shingle_set(text.as_py(), words)
                if len(elements) and (key := set_key(elements)) not in seen:
                    seen.add(key)
                    found, own = signatures(elements, bands)
                    names.append(found.view(np.int64))
                    keys.append(np.full(len(found), key))
                    native.append(np.arange(len(found)) < own)
            if names:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (names, keys, native)],
                                                 ["name", "set_key", "native"])
    return run


def tile_links(keys: list[int], sets: list[np.ndarray], blocks: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect the members of a tile as the threshold does, without redundant ones.

    With two different block numbers only members of different blocks are compared, since
    each block's own members meet in another tile.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    across = len(set(blocks)) > 1
    block = np.array(blocks)[order]
    bits = 64 << max(0, (2 * int(sizes[-1]) - 1).bit_length() - 6)
    maps = np.zeros((len(order), bits // 64), dtype=np.uint64)
    for row, i in enumerate(order):
        place = (sets[i] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits.bit_length() + 1)
        odd = (np.bincount(place.astype(np.int64), minlength=bits) & 1).astype(np.uint8)
        maps[row] = np.packbits(odd, bitorder="little").view(np.uint64)
    group, links = np.arange(len(order)), []
    for row in range(len(order)):
        last = np.searchsorted(sizes, sizes[row] * 100 // percent, side="right")
        later = np.arange(row + 1, last)
        later = later[group[later] != group[row]]
        if across:
            later = later[block[later] != block[row]]
        if not len(later):
            continue
        differ = np.bitwise_count(maps[later] ^ maps[row]).sum(axis=1, dtype=np.int64)
        both = sizes[later] + sizes[row]
        later = later[(both - differ) * (100 + percent) >= 2 * percent * both]
        for other in later:
            if group[other] == group[row]:
                continue
            a, b = sets[order[row]], sets[order[other]]
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            shared = int((b[at] == a).sum())
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                group[group == group[other]] = group[row]
                links.append((keys[order[row]], keys[order[other]]))
    return links


def _compare_tiles(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, members = None, {}

        def finish() -> pa.RecordBatch:
            keys = list(members)
            links = tile_links(keys, [members[k][0] for k in keys], [members[k][1] for k in keys], percent)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:3] != tile:
                    if len(members) > 1:
                        yield finish()
                    tile, members = row[:3], {}
                key, text, block = row[3:]
                elements = shingle_set(text, words)
                if key not in members and len(elements) and set_key(elements) == key:
                    members[key] = elements, block
        if len(members) > 1:
            yield finish()
    return run


def with_leaders(names: DataFrame, folder: str) -> DataFrame:
    """``leader`` and ``set_key`` for each set that shares a name with the least set of the name's own band.

    Leaders are written before they are joined back, so Spark can split a name that many sets share.
    """
    leader = F.min(F.when(F.col("native"), F.col("set_key"))).alias("leader")
    with freed_shuffles(names.sparkSession):  # all names are shuffled here and again in the join
        (names.groupBy("name").agg(leader, F.count("*").alias("n")).where("leader is not null and n > 1").drop("n")
         .write.parquet(f"{folder}/leaders"))
    leaders = names.sparkSession.read.parquet(f"{folder}/leaders")
    return names.join(leaders, "name").where("leader <> set_key").select("leader", "set_key").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its near-duplicate group.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_shingles`` (set size) and ``component_id``, the least doc_id reachable over links; two
    documents link when ``100 * intersection >= percent * union``.  Documents without words or
    text have no shingle and are their own group.  Repeated rows and repeated ids give one
    output row each.  A row without an id gets the group of its equal set, if one has an id.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    folder = run_folder(spark, "near_duplicates")
    (texts.withColumn("doc_id", F.col("doc_id").cast("long"))
     .mapInArrow(_classes(words), "doc_id long, n_shingles long, set_key long").write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    (texts.select("text").mapInArrow(_named_ranges(words, percent), "name long, set_key long, native boolean")
     .write.parquet(f"{folder}/names"))
    with freed_shuffles(spark):
        with_leaders(spark.read.parquet(f"{folder}/names"), folder).write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    (met.groupBy("leader").count().withColumn("blocks", F.ceil((F.col("count") + 1) / BLOCK_MEMBERS).cast("int"))
     .write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    first = classes.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    members = (met.join(counts, "leader").select("leader", "set_key", "blocks")
               .union(counts.select("leader", F.col("leader").alias("set_key"), "blocks")))
    placed = (members.join(first, "set_key")
              .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("doc_id", "leader", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                      "set_key", "block"))
    tiles = (texts.join(placed, "doc_id").select("leader", "i", "j", "set_key", "text", "block")
             .repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j"))
    links = tiles.mapInArrow(_compare_tiles(words, percent), "a long, b long")

    groups = connected_components(links, "a", "b")
    rooted = first.join(groups, first.set_key == groups.node, "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    named = (rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root")
             .select("set_key", "component_id"))
    return (classes.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: four-word shingles, similarity 0.85."""
    return near_duplicates(read(spark, data_dir, "documents"), words=4, percent=85)
