"""Drift of served scores and of model inputs against the data that the model was trained and tested on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.quantiles import prefix_sums, unpivot_numeric

BINS = 10


def decile_edges(scores: DataFrame, by: str, p: str) -> DataFrame:
    """``by`` and ``edges``: for k = 1 to 9 the least score that at least k tenths of the scores do not exceed.

    Scores are counted per distinct value, and ranked in ranges, so no group is sorted in one task.
    """
    counts = scores.groupBy(by, p).agg(F.count("*").alias("rows"))
    ranked = prefix_sums(counts, [by], p, ["rows"], bounded_keys=False)
    reached = F.col("below_rows") + F.col("rows")
    total = scores.groupBy(by).agg(F.count("*").alias("total"))
    edges = [F.min(F.when(BINS * reached >= k * F.col("total"), F.col(p))) for k in range(1, BINS)]
    return ranked.join(total, by).groupBy(by).agg(F.array(*edges).alias("edges"))


def _bin_counts(p: str) -> Column:
    """Counts of the rows in each bin; a score's bin is the number of edges below it."""
    place = F.size(F.filter("edges", lambda edge: edge < F.col(p)))
    return F.array(*[F.count_if(place == k) for k in range(BINS)])


def stability_index(actual: Column, expected: Column) -> Column:
    """Population stability index of two arrays of bin counts; bins that are empty on both sides add nothing.

    Half a row is added to every bin, so a bin that is empty on one side gives a finite term.
    """
    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b) + 0.5 * BINS
        return F.transform(counts, lambda n: F.when(n > 0, (n + 0.5) / total).otherwise(-0.5 / total))

    # Empty bins carry a negative share, which tells them apart until both sides are known.
    def term(a: Column, e: Column) -> Column:
        return F.when((a < 0) & (e < 0), F.lit(0.0)).otherwise((F.abs(a) - F.abs(e)) * F.ln(F.abs(a) / F.abs(e)))

    return F.aggregate(F.zip_with(shares(actual), shares(expected), term), F.lit(0.0), lambda a, b: a + b)


def score_drift(served: DataFrame, holdout: DataFrame, p: str = "risk_probability") -> DataFrame:
    """Stability index of each day's served scores against the holdout scores of the same run.

    ``served`` has ``score_id``, ``scored_at``, ``run_id`` and ``p``; rows that repeat a score_id count
    once.  ``holdout`` has ``run_id`` and ``p``; its deciles are the bins.  Missing scores are left out.  Returns
    ``scored_date``, ``run_id``, ``scored`` (number of scores) and ``psi``, null for runs without holdout scores.
    """
    usable = F.col(p).isNotNull() & ~F.isnan(p)
    served = served.dropDuplicates(["score_id"]).where(usable)
    expected = holdout.where(usable).join(served.select("run_id").distinct(), "run_id", "left_semi")
    edges = decile_edges(expected, "run_id", p)
    in_holdout = expected.join(edges, "run_id").groupBy("run_id").agg(_bin_counts(p).alias("expected"))
    days = (served.join(edges, "run_id", "left").groupBy(F.to_date("scored_at").alias("scored_date"), "run_id")
            .agg(F.count("*").alias("scored"), _bin_counts(p).alias("actual")))
    return days.join(in_holdout, "run_id", "left").select(
        "scored_date", "run_id", "scored", stability_index(F.col("actual"), F.col("expected")).alias("psi"))


def feature_drift(actual: DataFrame, expected: DataFrame, features: list[str]) -> DataFrame:
    """Means and stability index of numeric ``features`` of two tables; the deciles of ``expected`` are the bins.

    Null and NaN are left out.  Returns ``feature``, ``training_mean`` (of ``expected``), ``request_mean`` and ``psi``.
    """
    actual, expected = (unpivot_numeric(df, features, name_col="feature").where("x is not null") for df in (actual, expected))
    edges = decile_edges(expected, "feature", "x").checkpoint()
    sides = [rows.join(F.broadcast(edges), "feature").groupBy("feature").agg(F.avg("x").alias(mean), _bin_counts("x").alias(counts))
             for rows, mean, counts in ((expected, "training_mean", "expected"), (actual, "request_mean", "actual"))]
    return sides[0].join(sides[1], "feature", "left").select(
        "feature", "training_mean", "request_mean", stability_index(F.col("actual"), F.col("expected")).alias("psi"))
