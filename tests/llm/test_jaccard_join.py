"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
import time

import pytest

from riskloom.llm.jaccard_join import near_duplicates, with_leaders


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(words, len(found))
        sets[doc_id] = {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {k: low if v == high else v for k, v in group.items()}
    return {i: (i, len(sets[i]), group[i]) for i in ids}


def edited_copies(seed):
    """Made-up texts: originals of many lengths with copies that have a few words changed."""
    rng = random.Random(seed)
    rows = []
    for length in [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 18, 25, 40, 60, 90, 150, 400, 1500]:
        base = [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(length)]
        for copy in range(7):
            words = list(base)
            for _ in range(rng.randrange(0, 2 + length // 40)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
            if copy % 3 == 2:
                words += [f"y{copy}"]
            rows.append(" ".join(words).upper() if copy == 4 else "\t".join(words))
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = edited_copies(words) + [(9001, None), (9002, ""), (9003, " \n "), (9004, "É é"), (9005, "é é")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert {r.doc_id: tuple(r) for r in found} == brute_force(rows, words, percent)
    assert len(found) == len(rows)


def test_blocks_of_a_large_tile_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("riskloom.llm.jaccard_join.BLOCK_MEMBERS", 3)
    rows = edited_copies(11)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: tuple(r) for r in found} == brute_force(rows, 4, 85)


def test_odd_rows(spark):
    text = "one two three four five six"
    rows = [(5, text, "x"), (5, text, "x"), (None, text, None), (7, text, "y"), (None, "no twin has an id", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates(frame, 4, 85).collect())
    assert found == [(0, 2, None), (0, 3, 5), (5, 3, 5), (5, 3, 5), (7, 3, 5)]
    assert near_duplicates(frame.where("false"), 4, 85).count() == 0


def test_a_name_of_many_sets_is_split_over_tasks(spark, tmp_path):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        names = spark.range(0, 400_000, 1, 8).selectExpr(
            "if(id % 2 = 0, -1, id) as name", "xxhash64(id) as set_key", "id % 4 = 0 as native")
        found = with_leaders(names, str(tmp_path))
        least = names.where("name = -1 and native").selectExpr("min(set_key)").first()[0]
        rows = found.collect()
        assert len(rows) == 199_999 and {r.leader for r in rows} == {least}
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_names_leave_no_shuffle_files_before_the_join(spark, tmp_path):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    with_leaders(spark.range(1000).selectExpr("id % 300 as name", "id as set_key", "true as native"), str(tmp_path))
    until = time.monotonic() + 20  # executors delete the files a moment later
    while (left := shuffle_files() - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
