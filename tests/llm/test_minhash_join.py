"""Min-hash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.llm import minhash_join
from riskloom.llm.minhash_join import COORDINATES, HASHES, match_threshold, minhash_document_groups, minhash_groups, signature
from tests.llm.test_jaccard_join import brute_force, edited_copies


def groups(spark, rows, words, percent):
    found = minhash_groups(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)
    return {r.doc_id: (r.doc_id, r.n_shingles, r.component_id) for r in found}


@pytest.mark.parametrize(("words", "percent"), [(5, 85), (3, 60)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = edited_copies(words) + [(9001, None), (9002, ""), (9003, " \n "), (9004, "É é"), (9005, "é é")]
    assert groups(spark, rows, words, percent) == brute_force(rows, words, percent)


def test_parts_of_a_large_meeting_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(minhash_join, "PART_SETS", 3)
    rows = edited_copies(11)
    assert groups(spark, rows, 5, 85) == brute_force(rows, 5, 85)


def test_signatures_agree_as_often_as_the_sets_overlap():
    rng = np.random.default_rng(1)
    agreed = []
    for _ in range(60):
        pool = rng.integers(0, 2**64, 1100, dtype=np.uint64)
        agreed.append((signature(np.sort(pool[:1000])) == signature(np.sort(pool[100:]))).mean())
    assert np.mean(agreed) == pytest.approx((900 / 1100) ** HASHES, abs=0.03)
    assert match_threshold(50) <= match_threshold(85) < match_threshold(100) == COORDINATES


def test_odd_rows(spark):
    text = "one two three four five six"
    rows = [(5, text, "x"), (5, text, "x"), (None, text, None), (7, text, "y"), (None, "no twin has an id", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in minhash_groups(frame, 5, 85).collect())
    assert found == [(0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert minhash_groups(frame.where("false"), 5, 85).count() == 0


def test_registered_columns(spark, odd_dir):
    found = minhash_document_groups(spark, odd_dir)
    assert dict(found.dtypes) == {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint", "kept": "boolean"}
    assert found.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
