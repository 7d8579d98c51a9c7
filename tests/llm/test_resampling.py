"""Importance resampling and the radix sort against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import radix_sort
from riskloom.llm.resampling import importance_resample, resampled_documents
from riskloom.llm.words import word_slices


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def brute_force(docs, targets):
    bags = [(doc_id, *features(text)) for doc_id, text in docs]
    raw, wanted = Counter(b for _, _, bag in bags for b in bag), Counter(b for t in targets for b in features(t)[1])
    all_raw, all_wanted = sum(raw.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_raw + 10000) / ((raw[b] + 1) * (all_wanted + 10000))))
    rows = []
    for doc_id, n_words, bag in bags:
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, bag))
        rows.append([doc_id, len(bag), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    eligible = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[: 5 * len(eligible) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_draw_equals_plain_python(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()] + [(-5, None), (-6, ""), (-7, "ÉA-é_Z q 1\n2"), (-8, "long words " * 9000)]
    targets = [r.text for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = importance_resample(frame, spark.createDataFrame([(t,) for t in targets], "text string"))
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == brute_force(rows, targets)


def test_registered_columns(spark, odd_dir):
    found = resampled_documents(spark, odd_dir)
    assert dict(found.dtypes) == dict.fromkeys(["doc_id", "n_features", "weight", "score", "rank"], "bigint")
    assert found.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(25))
    frame = spark.createDataFrame([(1, text)] * 40 + [(None, text)] * 20, "doc_id long, text string")
    ranks = [r["rank"] for r in importance_resample(frame, frame).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3] and len(ranks) == 60
    assert importance_resample(frame.where("false"), frame).count() == 0
    assert importance_resample(frame, frame.where("false")).count() == 60


def test_slices_of_a_long_text_lose_no_word():
    text = " ".join(f"Word{i}" for i in range(3000)).encode()
    assert [w for part in word_slices(text, 50) for w in part] == text.lower().split()


@pytest.mark.parametrize("rows", [1, 500])
def test_radix_ranks_are_a_stable_order(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(radix_sort, "BLOCK_ROWS", 64)
    rng = random.Random(rows)
    data = [(i // 64, i % 64, rng.choice([0, 3, 2**40 + 1, 2**62]), rng.randrange(5000)) for i in range(rows)]
    spark.createDataFrame(data, "block long, place long, a long, b long").write.parquet(f"{tmp_path}/rows")
    found = radix_sort.radix_ranks(spark.read.parquet(f"{tmp_path}/rows"), ["a", "b"], f"{tmp_path}/passes")
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [
        (a, b, rank) for rank, (a, b) in enumerate(sorted(r[2:] for r in data), 1)]
