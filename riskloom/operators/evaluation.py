"""Evaluation of logged test predictions: confusion counts, exact ROC-AUC, run ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import as_text, confidence_level, credit_score, risk_category, safe_divide
from riskloom.operators.quantiles import distributed_rank, prefix_sums


def credit_scores(scores: DataFrame, p: str = "risk_probability") -> DataFrame:
    """Adds credit_score, risk_category and confidence from the probability of class 1."""
    return scores.withColumns({"credit_score": credit_score(p), "risk_category": risk_category(p),
                               "confidence": confidence_level(p)})


def classification_metrics(preds: DataFrame, run: str = "run_id", label: str = "is_high_risk",
                           p: str = "risk_probability", threshold: float = 0.5) -> DataFrame:
    """Per run: confusion counts, accuracy and class-1 precision, recall and F1 (0 on a zero denominator)."""
    rows = preds.where(F.col(p).isNotNull())
    pred = F.col(p) > threshold
    y = F.col(label) == 1
    out = rows.groupBy(run).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))
    out = out.withColumns({
        "accuracy": safe_divide(F.col("tp") + F.col("tn"), F.col("rows")),
        "precision": safe_divide(F.col("tp"), F.col("tp") + F.col("fp")),
        "recall": safe_divide(F.col("tp"), F.col("tp") + F.col("fn")),
    })
    f1 = safe_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1_score", f1.cast("double"))


def roc_auc(preds: DataFrame, run: str = "run_id", label: str = "is_high_risk",
            p: str = "risk_probability") -> DataFrame:
    """Exact ROC-AUC per run: the share of (positive, negative) pairs ranked correctly, ties half.

    Rows are first counted per (run, probability); each distinct probability
    then needs the number of negatives below it, a running sum computed per
    quantile bucket, so no run's predictions are ever sorted in one task.
    """
    rows = preds.where(F.col(p).isNotNull())
    counts = rows.groupBy(run, p).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                      F.count_if(F.col(label) == 0).alias("neg"))
    # runs grow with the data: the per-run tables are joined without a broadcast hint
    ranked = prefix_sums(counts, [run], p, ["neg"], bounded_keys=False)
    per_run = ranked.groupBy(run).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("below_neg") + 0.5 * F.col("neg"))).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return per_run.select(run, "positives", "negatives", auc.cast("double").alias("roc_auc"))


def approval_cutoffs(preds: DataFrame, p: str = "risk_probability") -> DataFrame:
    """Approvals, risk taken and good applicants lost at every credit score of each run, taken as the cutoff."""
    scored = preds.where(F.col(p).isNotNull() & ~F.isnan(p)).withColumn("cutoff", credit_score(p))
    counts = scored.groupBy("run_id", "cutoff").agg(F.count("*").alias("rows"), F.count_if(F.col("is_high_risk") == 1).alias("high"),
                                                    F.count_if(F.col("is_high_risk") == 0).alias("low"))
    # a run has at most 551 scores, so these windows are short
    every = Window.partitionBy("run_id")
    from_cutoff = every.orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, 0)
    below = every.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    approved, high = F.sum("rows").over(from_cutoff), F.sum("high").over(from_cutoff)
    return counts.select("run_id", "cutoff", approved.alias("approved"),
                         (100 * approved / F.sum("rows").over(every)).alias("approved_percent"),
                         high.alias("high_risk_approved"), (100 * high / approved).alias("high_risk_percent"),
                         F.coalesce(F.sum("low").over(below), F.lit(0)).alias("low_risk_rejected"))


def performance_by_segment(preds: DataFrame, transactions: DataFrame, columns: list[str], p: str = "risk_probability",
                           threshold: float = 0.5) -> DataFrame:
    """Error rates of every run within each value of the transactions' ``columns``.

    ``transactions`` has one row per TransactionId.  Predictions without a transaction, or whose value is
    null, form the segment with a null value.
    """
    segments = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in columns])
    rows = (preds.where(F.col(p).isNotNull() & ~F.isnan(p))
            .join(transactions.select("TransactionId", *columns), "TransactionId", "left")
            .select("run_id", p, "is_high_risk", F.inline(segments)))
    predicted, high, low = F.col(p) > threshold, F.col("is_high_risk") == 1, F.col("is_high_risk") == 0
    return rows.groupBy("run_id", "column_name", "value").agg(
        F.count("*").alias("rows"), F.count_if(high).alias("high_risk"),
        F.try_divide(F.count_if(low & predicted), F.count_if(low)).alias("false_positive_rate"),
        F.try_divide(F.count_if(high & ~predicted), F.count_if(high)).alias("false_negative_rate"))


def model_comparison(preds: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs ranked by exact ROC-AUC (desc, nulls last, ties by run id), metrics rounded half-even."""
    metrics = classification_metrics(preds).join(roc_auc(preds), "run_id", "full_outer")
    ids = preds.select("run_id").distinct()
    types = runs.select("run_id", "model_type")
    out = ids.join(metrics, "run_id", "left").join(types, "run_id", "left")
    # the runs table grows with the data: rank it without a single-task sort
    out = distributed_rank(out, [F.desc_nulls_last("roc_auc"), F.asc("run_id")], "rank")
    return out.select("run_id", "model_type",
                      *[F.bround(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1_score", "roc_auc")],
                      "rank")


def best_run(runs: DataFrame, experiment: str = "risk-scoring-main") -> DataFrame:
    """The FINISHED run of ``experiment`` with the highest roc_auc (nulls last, ties to the smallest id)."""
    cands = runs.where((F.col("experiment_name") == experiment) & (F.col("status") == "FINISHED"))
    return cands.orderBy(F.desc_nulls_last("roc_auc"), "run_id").limit(1)
