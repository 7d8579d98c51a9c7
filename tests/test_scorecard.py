"""The scorecard against the optimality conditions of its regression, and after loading."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from riskloom.operators.scorecard import WoEScorecard, WoEScorecardModel
from riskloom.plans import inputs, modeling


def made_up_rows(seed: int) -> list[tuple]:
    rnd, rows = random.Random(seed), []
    for _ in range(800):
        product, channel = rnd.choice(["airtime", "tv", "tv ", None]), rnd.randrange(4)
        rows.append((product, channel, int(rnd.random() < 0.1 + 0.15 * channel + 0.3 * (product == "tv"))))
    return rows


def test_points_solve_the_regression_and_survive_saving(spark, scratch_dir):
    rows = made_up_rows(2)
    frame = spark.createDataFrame(rows + [("tv", 1, None)], "product string, channel int, is_high_risk int")
    WoEScorecard(["product", "channel"], C=0.5).fit(frame).write().save(f"{scratch_dir}/card")
    model = WoEScorecardModel.load(f"{scratch_dir}/card")
    card = {(r.feature, r.value): r for r in model.card.collect()}
    for (feature, value), row in card.items():
        if feature != "intercept":
            same = [y for p, c, y in rows if str(p if feature == "product" else c) == value]
            assert (row.events, row.non_events) == (sum(same), len(same) - sum(same))
            assert row.log_odds == pytest.approx(row.coefficient * row.woe)

    woe = np.array([[card[("product", p)].woe if p else 0.0, card[("channel", str(c))].woe] for p, c, _ in rows])
    points = np.array([[card[("product", p)].log_odds if p else 0.0, card[("channel", str(c))].log_odds] for p, c, _ in rows])
    y = np.array([r[2] for r in rows])
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    slope = weight * (1 / (1 + np.exp(-card[("intercept", None)].log_odds - points.sum(axis=1))) - y)
    coefficients = np.array([card[("product", "tv")].coefficient, card[("channel", "0")].coefficient])
    assert slope.sum() == pytest.approx(0, abs=1e-2)
    assert slope @ woe + coefficients / 0.5 == pytest.approx(np.zeros(2), abs=1e-2)


def test_the_table_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    frame = spark.createDataFrame(made_up_rows(4), "product string, channel int, is_high_risk int")
    WoEScorecard(["product", "channel"]).fit(frame.mapInArrow(seen, frame.schema))
    assert read.value == 800


def test_a_loaded_card_scores_other_tables(spark, scratch_dir):
    frame = spark.createDataFrame(made_up_rows(3), "product string, channel int, is_high_risk int")
    model = WoEScorecard(["product", "channel"]).fit(frame)
    card = {(r.feature, r.value): r.log_odds for r in model.card.collect()}
    others = spark.createDataFrame([("tv", 3, "x"), (None, 1, "y"), ("never seen", None, "z")], "product string, channel int, product_woe string")
    found = {r.product_woe: r for r in model.transform(others).collect()}
    base = card[("intercept", None)]
    assert found["x"].log_odds == pytest.approx(base + card[("product", "tv")] + card[("channel", "3")])
    assert found["y"].log_odds == pytest.approx(base + card[("channel", "1")])
    assert found["z"].log_odds == pytest.approx(base) and found["z"].risk_probability == pytest.approx(1 / (1 + math.exp(-base)))
    with pytest.raises(ValueError):
        WoEScorecard().fit(frame)


def test_card_of_the_transactions(spark, odd_dir):
    card = modeling.woe_scorecard(spark, odd_dir)
    assert card.columns == ["feature", "value", "events", "non_events", "woe", "coefficient", "log_odds"]
    rows, typed = card.collect(), inputs.transactions(spark, odd_dir)
    assert {r.feature for r in rows} == {*modeling.SCORECARD_FEATURES, "intercept"}
    assert len({(r.feature, r.value) for r in rows}) == len(rows)
    per_feature = sum(r.events + r.non_events for r in rows if r.feature == "ProductId")
    assert per_feature == typed.where("CustomerId is not null and ProductId is not null").count() - unreadable(typed)


def unreadable(typed) -> int:
    """Rows of customers without any readable time: they have no label."""
    return typed.groupBy("CustomerId").agg({"TransactionStartTime": "max", "ProductId": "count"}) \
        .where("CustomerId is not null and `max(TransactionStartTime)` is null").selectExpr("coalesce(sum(`count(ProductId)`), 0)").first()[0]
