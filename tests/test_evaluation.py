"""Run evaluation, request validation and credit scores against expected-result SQL."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from riskloom.operators import evaluation as ev
from riskloom.operators.calibration import calibrated_probabilities
from riskloom.operators.drift import score_drift


def test_score_examples(spark):
    ps = [0.0, 0.15, 0.23, 0.5, 1.0, None]
    df = spark.createDataFrame([(p,) for p in ps], "risk_probability double")
    got = [r.credit_score for r in ev.credit_scores(df).collect()]
    assert got == [850, 767, 723, 575, 300, None]
    ps = [0.1, 0.3, 0.35, 0.4, 0.5, 0.6, 0.65, 0.7, 0.9]
    df = spark.createDataFrame([(p,) for p in ps], "risk_probability double")
    got = [r.confidence for r in ev.credit_scores(df).collect()]
    assert got == ["high", "medium", "medium", "low", "low", "low", "medium", "medium", "high"]


def test_calibration_of_a_run_that_spans_tasks(spark, tmp_path):
    """Pools that start in one task and end in another are still one pool."""
    rnd = random.Random(3)
    rows = [("big", int(rnd.random() < 0.3 + 0.4 * abs(i / 3000 - 0.5)), i / 3000) for i in range(3000)]
    rows += [("example", y, p) for y, p in [(0, 0.1), (1, 0.2), (0, 0.3), (1, 0.4), (1, None), (0, float("nan"))]]
    frame = spark.createDataFrame(rows, "run_id string, is_high_risk int, risk_probability double").repartition(7)
    found = calibrated_probabilities(frame, str(tmp_path)).orderBy("run_id", "risk_probability").collect()
    assert [r.calibrated_probability for r in found if r.run_id == "example"] == [0, 0.5, 0.5, 1]
    labels = [y for run, y, _ in rows if run == "big"]
    # least concave-from-below fit: slopes of the lower hull of the running sums
    hull = [(0, 0)]
    for x, total in enumerate(itertools.accumulate(labels), 1):
        while len(hull) > 1 and (hull[-1][1] - hull[-2][1]) * (x - hull[-1][0]) >= (total - hull[-1][1]) * (hull[-1][0] - hull[-2][0]):
            hull.pop()
        hull.append((x, total))
    slopes = [(d - b) / (c - a) for (a, b), (c, d) in itertools.pairwise(hull) for _ in range(c - a)]
    assert [r.calibrated_probability for r in found if r.run_id == "big"] == pytest.approx(slopes)


def test_drift_with_equal_edges_and_missing_runs(spark):
    day = dt.datetime(2026, 1, 5, 23, 59)
    served = [(i, day, "a", 0.5) for i in range(10)] + [(0, day, "a", 0.5), (99, day, "a", None), (100, day, "new", 0.2)]
    served = spark.createDataFrame(served, "score_id long, scored_at timestamp_ntz, run_id string, risk_probability double")
    holdout = spark.createDataFrame([("a", 0.5)] * 8 + [("a", 0.9)] * 2, "run_id string, risk_probability double")
    found = {r.run_id: (r.scored, r.psi) for r in score_drift(served, holdout).collect()}
    # bin 0 holds 10 served and 8 holdout scores, bin 8 none and 2
    shares = [(10.5 / 15, 8.5 / 15), (0.5 / 15, 2.5 / 15)]
    assert found == {"a": (10, pytest.approx(sum((a - e) * math.log(a / e) for a, e in shares))), "new": (1, None)}


def test_auc_against_brute_force(spark):
    rnd = random.Random(7)
    rows = [("r1", rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(300)]
    rows += [("r2", 1, 0.5), ("r2", 0, 0.5), ("r3", 1, 0.2)]
    df = spark.createDataFrame(rows, "run_id string, is_high_risk int, risk_probability double")
    got = {r.run_id: r.roc_auc for r in ev.roc_auc(df).collect()}
    pos = [p for r, y, p in rows if r == "r1" and y == 1]
    neg = [p for r, y, p in rows if r == "r1" and y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert got["r1"] == pytest.approx(want, abs=1e-12)
    assert got["r2"] == 0.5 and got["r3"] is None
