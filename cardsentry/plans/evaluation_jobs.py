"""Evaluation jobs over logged model scores.

Scored rows are the logged scores with exact repeats collapsed and failed
(NULL) scores left out, joined on ``transaction_id`` to the payments' label.
A model's decision threshold is the caller's, else the stored
``default_threshold``, else 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.operators import metrics as mt
from cardsentry.operators.quantiles import smallest_distinct
from cardsentry.sources.sinks import fresh_output, write_parquet
from cardsentry.sources.tables import read_table


def logged_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged scores, one row per model and payment, NULL scores left out."""
    scores = read_table(spark, base_dir, "model_scores").filter(F.col("score").isNotNull())
    # Rows equal in (model_name, transaction_id) are copies: distinct() collapses them.
    return scores.select("model_name", "transaction_id", "split", "score").distinct()


def model_thresholds(spark: SparkSession, base_dir: str, threshold: float | None = None) -> DataFrame:
    """``(model_name, threshold)`` of every registered model."""
    reg = read_table(spark, base_dir, "model_registry")
    value = F.lit(float(threshold)) if threshold is not None else F.coalesce(F.col("default_threshold"), F.lit(0.5))
    return reg.select("model_name", value.alias("threshold"))


def with_threshold(df: DataFrame, thresholds: DataFrame, threshold: float | None = None) -> DataFrame:
    # The registry holds one row per stored model: a handful of rows.
    joined = df.join(F.broadcast(thresholds), "model_name", "left")
    fallback = F.lit(float(threshold)) if threshold is not None else F.lit(0.5)
    return joined.withColumn("threshold", F.coalesce(F.col("threshold"), fallback))


def scored_rows(spark: SparkSession, base_dir: str, split: str | None = "test", threshold: float | None = None) -> DataFrame:
    """``model_name, transaction_id, split, score, is_fraud, threshold, pred``."""
    scores = logged_scores(spark, base_dir)
    if split is not None:
        scores = scores.filter(F.col("split") == split)
    labels = read_table(spark, base_dir, "payments").select("transaction_id", "is_fraud").distinct()
    rows = scores.join(labels, "transaction_id")
    rows = with_threshold(rows, model_thresholds(spark, base_dir, threshold), threshold)
    return rows.withColumn("pred", mt.decision(F.col("score"), F.col("threshold")))


def apply_threshold(spark: SparkSession, base_dir: str, threshold: float | None = None) -> DataFrame:
    """Block (1) or pass (0) for every logged score of both splits, at each model's threshold."""
    scores = with_threshold(logged_scores(spark, base_dir), model_thresholds(spark, base_dir, threshold), threshold)
    return scores.select(
        "model_name", "transaction_id", "split", "score", "threshold",
        mt.decision(F.col("score"), F.col("threshold")).alias("pred"),
    )


SCORED_SQL = """
s AS (SELECT DISTINCT model_name, transaction_id, split, score FROM model_scores WHERE score IS NOT NULL),
l AS (SELECT DISTINCT transaction_id, is_fraud FROM payments),
r AS (SELECT model_name, COALESCE(default_threshold, 0.5) AS threshold FROM model_registry),
x AS (
  SELECT s.model_name, s.transaction_id, s.split, s.score, l.is_fraud, COALESCE(r.threshold, 0.5) AS threshold,
    CASE WHEN s.score >= COALESCE(r.threshold, 0.5) THEN 1 ELSE 0 END AS pred
  FROM s JOIN l USING (transaction_id) LEFT JOIN r USING (model_name)),
t AS (SELECT * FROM x WHERE split = 'test')
"""

APPLY_THRESHOLD_SQL = """
WITH s AS (SELECT DISTINCT model_name, transaction_id, split, score FROM model_scores WHERE score IS NOT NULL),
r AS (SELECT model_name, COALESCE(default_threshold, 0.5) AS threshold FROM model_registry)
SELECT s.model_name, s.transaction_id, s.split, s.score, COALESCE(r.threshold, 0.5) AS threshold,
  CASE WHEN s.score >= COALESCE(r.threshold, 0.5) THEN 1 ELSE 0 END AS pred
FROM s LEFT JOIN r USING (model_name)
"""


def confusion_matrix(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """TN, FP, FN, TP of each model on its test payments at its threshold."""
    rows = scored_rows(spark, base_dir, split)
    return mt.confusion_cells(rows, ["model_name", "threshold"]).select("model_name", "threshold", "tn", "fp", "fn", "tp")


CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_SQL}
SELECT model_name, threshold,
  count(*) FILTER (WHERE is_fraud = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE is_fraud = 0 AND pred = 1) AS fp,
  count(*) FILTER (WHERE is_fraud = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE is_fraud = 1 AND pred = 1) AS tp
FROM t GROUP BY model_name, threshold
"""


def confusion_rates(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Each confusion cell as a percentage of its true class."""
    cells = confusion_matrix(spark, base_dir, split)
    def cell(t, p, count, n):
        return F.struct(F.lit(t).alias("true_class"), F.lit(p).alias("pred_class"), F.col(count).alias("count"), n.alias("_n"))

    neg, pos = F.col("tn") + F.col("fp"), F.col("fn") + F.col("tp")
    long = cells.select(
        "model_name",
        F.explode(F.array(cell(0, 0, "tn", neg), cell(0, 1, "fp", neg), cell(1, 0, "fn", pos), cell(1, 1, "tp", pos))).alias("c"),
    ).select("model_name", "c.*")
    return long.select(
        "model_name", "true_class", "pred_class", "count",
        F.when(F.col("_n") > 0, 100.0 * F.col("count") / F.col("_n")).alias("percent"),
    )


CONFUSION_RATES_SQL = f"""
WITH {SCORED_SQL},
c AS (SELECT model_name, is_fraud AS true_class, p.pred_class,
        count(*) FILTER (WHERE pred = p.pred_class) AS count, count(*) AS n
      FROM t, (VALUES (0), (1)) p(pred_class) GROUP BY model_name, is_fraud, p.pred_class),
g AS (SELECT DISTINCT model_name FROM t),
k AS (SELECT g.model_name, a.true_class, b.pred_class FROM g, (VALUES (0), (1)) a(true_class), (VALUES (0), (1)) b(pred_class))
SELECT k.model_name, k.true_class, k.pred_class, COALESCE(c.count, 0) AS count,
  CAST(CASE WHEN COALESCE(c.n, 0) > 0 THEN 100.0 * c.count / c.n END AS DOUBLE) AS percent
FROM k LEFT JOIN c USING (model_name, true_class, pred_class)
"""


def _metrics(rows: DataFrame, group_cols) -> DataFrame:
    """Cells and areas from one table of per-score counts (written once, read twice)."""
    g = list(group_cols)
    counts = write_parquet(mt.score_counts(rows, g), fresh_output(rows.sparkSession, "score_counts"))
    cells = mt.cells_from_counts(counts, g)
    areas = mt.area_measures(mt.score_steps(counts, g, counted=True), g)
    return cells.withColumns(mt.rate_columns()).join(areas, g, "left")


def binary_metrics(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Accuracy, precision, recall, F1, ROC-AUC and average precision per model."""
    out = _metrics(scored_rows(spark, base_dir, split), ["model_name", "threshold"])
    return out.select("model_name", "threshold", "n", "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision")


def classification_report(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted averages."""
    cells = confusion_matrix(spark, base_dir, split)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    c1 = {"p": mt.safe_ratio(tp, tp + fp), "r": mt.safe_ratio(tp, tp + fn), "f": mt.safe_ratio(2 * tp, 2 * tp + fp + fn), "s": tp + fn}
    c0 = {"p": mt.safe_ratio(tn, tn + fn), "r": mt.safe_ratio(tn, tn + fp), "f": mt.safe_ratio(2 * tn, 2 * tn + fn + fp), "s": tn + fp}

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("bigint").alias("support"))

    def wavg(k):
        return mt.safe_ratio(c0[k] * c0["s"] + c1[k] * c1["s"], n)

    rows = F.array(
        row("0", c0["p"], c0["r"], c0["f"], c0["s"]),
        row("1", c1["p"], c1["r"], c1["f"], c1["s"]),
        row("accuracy", F.lit(None), F.lit(None), mt.safe_ratio(tp + tn, n), n),
        row("macro avg", (c0["p"] + c1["p"]) / 2, (c0["r"] + c1["r"]) / 2, (c0["f"] + c1["f"]) / 2, n),
        row("weighted avg", wavg("p"), wavg("r"), wavg("f"), n),
    )
    return cells.select("model_name", F.explode(rows).alias("r")).select("model_name", "r.*")


def roc_curve(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """ROC points of each model, redundant points dropped, numbered by descending threshold."""
    rows = scored_rows(spark, base_dir, split)
    steps = write_parquet(mt.score_steps(rows, ["model_name"]), fresh_output(spark, "score_steps"))
    return mt.roc_points(steps, ["model_name"])


ROC_STEPS_SQL = f"""
st AS (SELECT model_name, score, sum(is_fraud) AS pos, count(*) - sum(is_fraud) AS neg FROM t GROUP BY model_name, score),
cu AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model_name) AS P,
         sum(neg) OVER (PARTITION BY model_name) AS N, row_number() OVER w AS k, count(*) OVER (PARTITION BY model_name) AS m,
         lead(pos) OVER w AS np, lead(neg) OVER w AS nn
       FROM st WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
"""

ROC_CURVE_SQL = f"""
WITH {SCORED_SQL}, {ROC_STEPS_SQL},
kept AS (SELECT * FROM cu WHERE k = 1 OR k = m OR NOT (pos = np AND neg = nn))
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS INTEGER) AS point,
  score AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM kept
UNION ALL
SELECT DISTINCT model_name, 0, CAST(NULL AS DOUBLE), CAST(0.0 AS DOUBLE), CAST(0.0 AS DOUBLE) FROM t
"""


def roc_auc(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Area under the ROC curve per model (ties count one half)."""
    rows = scored_rows(spark, base_dir, split)
    return mt.area_measures(mt.score_steps(rows, ["model_name"]), ["model_name"]).select("model_name", "roc_auc")


ROC_AUC_SQL = f"""
WITH {SCORED_SQL}, {ROC_STEPS_SQL}
SELECT model_name, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp + tp - pos) / 2.0) / (max(P) * max(N)) END AS roc_auc
FROM cu GROUP BY model_name
"""


def average_precision(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Average precision (sum of precision times recall step) per model."""
    rows = scored_rows(spark, base_dir, split)
    return mt.area_measures(mt.score_steps(rows, ["model_name"]), ["model_name"]).select("model_name", "average_precision")


AVERAGE_PRECISION_SQL = f"""
WITH {SCORED_SQL}, {ROC_STEPS_SQL}
SELECT model_name, CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision
FROM cu GROUP BY model_name
"""


def operating_point(spark: SparkSession, base_dir: str, target: float = 0.30, split: str = "test") -> DataFrame:
    """The ROC point whose threshold is nearest ``target`` (the higher threshold wins a tie)."""
    pts = roc_curve(spark, base_dir, split).filter(F.col("threshold").isNotNull())
    dist = F.abs(F.col("threshold") - F.lit(target))
    best = pts.groupBy("model_name").agg(F.min_by(F.struct("threshold", "fpr", "tpr"), F.struct(dist, -F.col("threshold"))).alias("b"))
    return best.select("model_name", "b.threshold", "b.fpr", "b.tpr")


OPERATING_POINT_SQL = f"""
WITH pts AS ({ROC_CURVE_SQL})
SELECT model_name, threshold, fpr, tpr FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY abs(threshold - 0.30), threshold DESC) AS rk
  FROM pts WHERE threshold IS NOT NULL) WHERE rk = 1
"""


def recall_f1_objective(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """0.6 * recall + 0.4 * F1 per model at its threshold."""
    cells = mt.confusion_cells(scored_rows(spark, base_dir, split), ["model_name", "threshold"])
    rates = mt.rate_columns()
    return cells.select(
        "model_name", "threshold", rates["recall"].alias("recall"), rates["f1"].alias("f1"),
        (0.6 * rates["recall"] + 0.4 * rates["f1"]).alias("objective"),
    )


def model_leaderboard(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Models ranked by F1 (ties by name) with the other headline metrics."""
    m = binary_metrics(spark, base_dir, split)
    # One row per model: ranking the handful of rows needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.col("f1").desc(), F.col("model_name").asc()))
    return m.select(rank.cast("int").alias("rank"), "model_name", "threshold", "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision")


def train_test_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary metrics per model and split, to spot overfitting."""
    out = _metrics(scored_rows(spark, base_dir, split=None), ["model_name", "split", "threshold"])
    return out.select("model_name", "split", "n", "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision")


def prediction_verdicts(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """TP / FP / FN / TN for every scored test payment."""
    rows = scored_rows(spark, base_dir, split)
    return rows.select("model_name", "transaction_id", "score", "is_fraud", "pred", mt.verdict(F.col("is_fraud"), F.col("pred")).alias("verdict"))


PREDICTION_VERDICTS_SQL = f"""
WITH {SCORED_SQL}
SELECT model_name, transaction_id, score, is_fraud, pred,
  CASE WHEN is_fraud = 1 AND pred = 1 THEN 'TP' WHEN is_fraud = 0 AND pred = 1 THEN 'FP'
       WHEN is_fraud = 1 AND pred = 0 THEN 'FN' ELSE 'TN' END AS verdict
FROM t
"""

SWEEP_THRESHOLDS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def threshold_sweep(spark: SparkSession, base_dir: str, thresholds=SWEEP_THRESHOLDS, split: str = "test") -> DataFrame:
    """Confusion cells and rates of each model at each threshold of a grid.

    The grid is a literal array exploded per row, so all thresholds are
    counted in one pass and one partial aggregation.
    """
    rows = scored_rows(spark, base_dir, split).drop("threshold", "pred")
    grid = F.array(*[F.lit(float(t)) for t in thresholds])
    # The grid is applied to per-score counts, not to every scored row.
    counts = mt.score_counts(rows, ["model_name"]).withColumn("threshold", F.explode(grid))
    cells = mt.cells_from_counts(counts, ["model_name", "threshold"])
    r = mt.rate_columns()
    return cells.select(
        "model_name", "threshold", "tp", "fp", "fn", "tn",
        r["precision"].alias("precision"), r["recall"].alias("recall"), r["f1"].alias("f1"),
        (0.6 * r["recall"] + 0.4 * r["f1"]).alias("objective"),
        mt.safe_ratio(F.col("tp") + F.col("fp"), r["n"]).alias("flag_rate"),
    )


def top_risky_payments(spark: SparkSession, base_dir: str, model_name: str = "gbt_tuned_v4", split: str = "test", k: int = 20) -> DataFrame:
    """The ``k`` highest-scored payments of a model and split, for manual review.

    Each partition keeps only its own ``k`` best distinct (score, id) pairs,
    so just those candidates are shuffled; labels are looked up for the ``k``
    chosen ids alone.
    """
    scores = read_table(spark, base_dir, "model_scores").filter(
        (F.col("model_name") == model_name) & (F.col("split") == split) & F.col("score").isNotNull()
    )
    top = smallest_distinct(scores, ["score", "transaction_id"], k, descending=("score",))
    # At most k ids: the broadcast side is bounded by the report size.
    labels = read_table(spark, base_dir, "payments").select("transaction_id", "is_fraud").join(
        F.broadcast(top.select("transaction_id")), "transaction_id", "left_semi"
    ).distinct()
    ranked = top.join(F.broadcast(labels), "transaction_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("transaction_id").asc()))
    return ranked.select(rank.cast("int").alias("rank"), "transaction_id", "score", "is_fraud")


TOP_RISKY_PAYMENTS_SQL = """
WITH s AS (SELECT DISTINCT model_name, transaction_id, split, score FROM model_scores
           WHERE score IS NOT NULL AND model_name = 'gbt_tuned_v4' AND split = 'test'),
l AS (SELECT DISTINCT transaction_id, is_fraud FROM payments)
SELECT CAST(row_number() OVER (ORDER BY score DESC, transaction_id) AS INTEGER) AS rank, transaction_id, score, is_fraud
FROM s LEFT JOIN l USING (transaction_id)
ORDER BY score DESC, transaction_id LIMIT 20
"""


CELLS_SQL = """
cells AS (
  SELECT model_name, threshold, count(*) AS n,
    count(*) FILTER (WHERE is_fraud = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE is_fraud = 0 AND pred = 1) AS fp,
    count(*) FILTER (WHERE is_fraud = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE is_fraud = 1 AND pred = 1) AS tp
  FROM t GROUP BY model_name, threshold),
rates AS (
  SELECT *, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM cells),
areas AS (
  SELECT model_name,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp + tp - pos) / 2.0) / (max(P) * max(N)) END AS roc_auc,
    CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision
  FROM cu GROUP BY model_name)
"""

BINARY_METRICS_SQL = f"""
WITH {SCORED_SQL}, {ROC_STEPS_SQL}, {CELLS_SQL}
SELECT model_name, threshold, n, accuracy, precision, recall, f1, roc_auc, average_precision
FROM rates JOIN areas USING (model_name)
"""

MODEL_LEADERBOARD_SQL = f"""
WITH {SCORED_SQL}, {ROC_STEPS_SQL}, {CELLS_SQL}
SELECT CAST(row_number() OVER (ORDER BY f1 DESC, model_name) AS INTEGER) AS rank, model_name, threshold,
  accuracy, precision, recall, f1, roc_auc, average_precision
FROM rates JOIN areas USING (model_name)
"""

RECALL_F1_OBJECTIVE_SQL = f"""
WITH {SCORED_SQL}, {ROC_STEPS_SQL}, {CELLS_SQL}
SELECT model_name, threshold, recall, f1, 0.6 * recall + 0.4 * f1 AS objective FROM rates
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_SQL}, {ROC_STEPS_SQL}, {CELLS_SQL},
c AS (SELECT *,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
  CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
  tn + fp AS s0, tp + fn AS s1 FROM rates)
SELECT model_name, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM c
UNION ALL SELECT model_name, '1', precision, recall, f1, s1 FROM c
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, accuracy, n FROM c
UNION ALL SELECT model_name, 'macro avg', (p0 + precision) / 2, (r0 + recall) / 2, (f0 + f1) / 2, n FROM c
UNION ALL SELECT model_name, 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + precision * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + recall * s1) / n END, CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SCORED_SQL},
g AS (SELECT CAST(round(0.05 * i, 2) AS DOUBLE) AS threshold FROM range(1, 20) r(i)),
c AS (
  SELECT model_name, g.threshold, count(*) AS n,
    count(*) FILTER (WHERE is_fraud = 1 AND score >= g.threshold) AS tp, count(*) FILTER (WHERE is_fraud = 0 AND score >= g.threshold) AS fp,
    count(*) FILTER (WHERE is_fraud = 1 AND score < g.threshold) AS fn, count(*) FILTER (WHERE is_fraud = 0 AND score < g.threshold) AS tn
  FROM t, g GROUP BY model_name, g.threshold),
rt AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c)
SELECT model_name, threshold, tp, fp, fn, tn, precision, recall, f1, 0.6 * recall + 0.4 * f1 AS objective,
  CASE WHEN n = 0 THEN 0.0 ELSE (tp + fp) / n END AS flag_rate FROM rt
"""

TRAIN_TEST_METRICS_SQL = f"""
WITH {SCORED_SQL.replace("t AS (SELECT * FROM x WHERE split = 'test')", "t AS (SELECT * FROM x)")},
st AS (SELECT model_name, split, score, sum(is_fraud) AS pos, count(*) - sum(is_fraud) AS neg FROM t GROUP BY model_name, split, score),
cu AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model_name, split) AS P,
         sum(neg) OVER (PARTITION BY model_name, split) AS N
       FROM st WINDOW w AS (PARTITION BY model_name, split ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
areas AS (SELECT model_name, split,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp + tp - pos) / 2.0) / (max(P) * max(N)) END AS roc_auc,
    CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision
  FROM cu GROUP BY model_name, split),
cells AS (SELECT model_name, split, count(*) AS n,
    count(*) FILTER (WHERE is_fraud = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE is_fraud = 0 AND pred = 1) AS fp,
    count(*) FILTER (WHERE is_fraud = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE is_fraud = 1 AND pred = 1) AS tp
  FROM t GROUP BY model_name, split)
SELECT model_name, split, n, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1, roc_auc, average_precision
FROM cells JOIN areas USING (model_name, split)
"""
