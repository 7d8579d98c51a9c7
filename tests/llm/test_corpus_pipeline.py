"""Duplicate stages of the corpus pipeline on made-up rows with missing and repeated ids."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays(spark, stage):
    text = {name: " ".join(f"{name}{i}" for i in range(30)) for name in "abcde"}
    rows = [(7, text["a"], "x"), (3, text["a"], "y"), (None, text["a"], "z"),  # the least id stays
            (None, text["b"], "x"),  # unique, without an id
            (5, text["c"], "x"), (5, text["c"], "x"),  # sent twice
            (5, text["d"], "x"),  # another text under the same id
            (None, text["e"], "x"), (None, text["e"], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [
        (3, text["a"], "y"), (None, text["b"], "x"), (5, text["c"], "x"), (5, text["d"], "x"), (None, text["e"], "x")]
