"""Evaluation of fraud scores: thresholds, confusion cells, ROC, AUC, AP.

Everything takes a table of ``(group..., score, is_fraud)`` rows, so the same
code grades logged model scores, freshly fitted models or a fixed rule
score. Confusion cells are conditional counts in one aggregation; the curve
measures first collapse rows to one per distinct score (combined map-side)
and then take running totals by descending score with
:func:`cardsentry.operators.prefix.running_totals`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.prefix import running_totals


def decision(score: Column, threshold: Column) -> Column:
    """1 when the score reaches the threshold (equality blocks), else 0."""
    return F.when(score >= threshold, 1).otherwise(0)


def verdict(label: Column, pred: Column) -> Column:
    return (
        F.when((label == 1) & (pred == 1), "TP")
        .when((label == 0) & (pred == 1), "FP")
        .when((label == 1) & (pred == 0), "FN")
        .otherwise("TN")
    )


def confusion_cells(scored: DataFrame, group_cols) -> DataFrame:
    """``tn, fp, fn, tp`` per group (needs ``is_fraud`` and ``pred``); empty cells are 0."""
    y, p = F.col("is_fraud"), F.col("pred")
    return scored.groupBy(*group_cols).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den with 0 for 0 / 0 (the convention of the fraud reports)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def rate_columns(tp="tp", fp="fp", fn="fn", tn="tn") -> dict:
    tp, fp, fn, tn = F.col(tp), F.col(fp), F.col(fn), F.col(tn)
    n = tp + fp + fn + tn
    return {
        "n": n.cast("bigint"),
        "accuracy": safe_ratio(tp + tn, n),
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }


def score_counts(scored: DataFrame, group_cols) -> DataFrame:
    """Frauds (``pos``) and legitimate rows (``neg``) per group and distinct score."""
    return scored.groupBy(*group_cols, "score").agg(
        F.sum(F.col("is_fraud").cast("long")).alias("pos"),
        F.sum((1 - F.col("is_fraud")).cast("long")).alias("neg"),
    )


def cells_from_counts(counts: DataFrame, group_cols, threshold="threshold") -> DataFrame:
    """Confusion cells at each group's threshold, from per-score counts."""
    hit = F.col("score") >= (F.col(threshold) if isinstance(threshold, str) else threshold)
    zero = F.lit(0).cast("long")
    return counts.groupBy(*group_cols).agg(
        F.coalesce(F.sum(F.when(~hit, F.col("neg"))), zero).alias("tn"),
        F.coalesce(F.sum(F.when(hit, F.col("neg"))), zero).alias("fp"),
        F.coalesce(F.sum(F.when(~hit, F.col("pos"))), zero).alias("fn"),
        F.coalesce(F.sum(F.when(hit, F.col("pos"))), zero).alias("tp"),
    )


def score_steps(scored: DataFrame, group_cols, ranges: int | None = None, few_groups: bool = True, counted: bool = False) -> DataFrame:
    """One row per group and distinct score, by descending score.

    Columns: ``pos``/``neg`` rows at that score, ``tp``/``fp`` rows with a
    score at least that high, ``k`` the step number (1 = highest score), and
    the group's totals ``P``/``N`` and step count ``m``. With ``counted`` the
    input already is :func:`score_counts` output.
    """
    g = list(group_cols)
    steps = (scored if counted else score_counts(scored, g)).withColumn("one", F.lit(1))
    cum = running_totals(steps, g, "score", ["pos", "neg", "one"], descending=True, ranges=ranges, few_groups=few_groups)
    totals = steps.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("one").alias("m"))
    cum = cum.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp").withColumnRenamed("cum_one", "k").drop("one")
    # One row per group: as many rows as models (or splits) being graded.
    return cum.join(F.broadcast(totals), g, "left")


def area_measures(steps: DataFrame, group_cols) -> DataFrame:
    """``roc_auc`` (trapezoids, ties count one half) and ``average_precision`` per group."""
    tp, fp, pos, neg = (F.col(c).cast("double") for c in ("tp", "fp", "pos", "neg"))
    trapezoid = neg * (tp + (tp - pos)) / 2.0
    ap_term = pos * tp / (tp + fp)
    return steps.groupBy(*group_cols).agg(
        F.sum(trapezoid).alias("_auc"), F.sum(ap_term).alias("_ap"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    ).select(
        *group_cols,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"),
    )


def roc_points(steps: DataFrame, group_cols, ranges: int | None = None, few_groups: bool = True) -> DataFrame:
    """ROC points: (0, 0) then each distinct score, dropping interior points whose
    step in true and false positives equals the next one's.

    ``steps`` should be materialised (it is read three times). The next
    step is found by joining on the step number, since a lead() over a whole
    group would be one window partition per group.
    """
    g = list(group_cols)
    nxt = steps.select(*g, (F.col("k") - 1).alias("k"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    joined = steps.join(nxt, g + ["k"], "left")
    keep = (F.col("k") == 1) | (F.col("k") == F.col("m")) | ~(
        (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    )
    kept = joined.filter(keep).withColumn("_one", F.lit(1))
    numbered = running_totals(kept, g, "score", ["_one"], descending=True, ranges=ranges, prefix="pt_", few_groups=few_groups)
    points = numbered.select(
        *g,
        F.col("pt__one").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    origin = steps.filter(F.col("k") == 1).select(
        *g, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)
