"""Ranked search against a plain Python ranking of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from riskloom.llm import lexical_search
from riskloom.llm.lexical_search import benchmark_matches, search_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top=50):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    held = Counter(term for _, bag in bags for term in bag)
    length = sum(bag.total() for _, bag in bags)
    found = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1))) for t in set(terms(text))}
        scored = []
        for doc_id, bag in bags:
            m = 50 + 50 * bag.total() * len(bags) // length
            score = sum(w * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t, w in weights.items())
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_ranking_equals_plain_python(spark, sf_small, monkeypatch):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").select("item_id", "text").collect()]
    docs += [(900_000 - i, items[0][1].upper()) for i in range(70)] + [(-1, None), (-2, ""), (-3, "é-É 7")]
    items += [(7001, None), (7002, "?"), (7003, "É"), (7004, "nowhere")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(5)
    wanted = spark.createDataFrame(items, "item_id int, text string").withColumn("doc_id", F.lit(0))
    expected = brute_force(docs, items)
    assert sorted(map(tuple, search_documents(frame, wanted).collect())) == expected
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 2000)
    monkeypatch.setattr(lexical_search, "_CELLS_AT_ONCE", 100)
    assert sorted(map(tuple, search_documents(frame, wanted).collect())) == expected


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (1, "a b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "a")], "item_id string, text string")
    rows = search_documents(docs, items, top=4).orderBy("rank").collect()
    assert [r.doc_id for r in rows] == [1, 1, 2, 2, 2, 2, None, None] and {r.item_id for r in rows} == {"x"}
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0


def test_registered_columns(spark, odd_dir):
    found = benchmark_matches(spark, odd_dir)
    assert dict(found.dtypes) | {"item_id": ""} == {"item_id": "", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert found.groupBy("item_id", "rank").count().where("count > 1 or rank > 50").count() == 0
