"""Keeping logged scores usable over time: monthly decision thresholds and calibrated probabilities.

Both learn from payments before a moment and are judged on those after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.time import parse_instant
from cardsentry.operators import metrics as mt
from cardsentry.operators.calibration import calibrate, fit_isotonic
from cardsentry.operators.prefix import running_totals
from cardsentry.plans.evaluation_jobs import logged_scores
from cardsentry.plans.sql import PARSED_PAYMENTS
from cardsentry.sources.sinks import fresh_output, write_parquet
from cardsentry.sources.tables import read_distinct_payments


def timed_scores(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """``model_name, transaction_id, score, is_fraud, time`` of scored payments whose time is known."""
    payments = read_distinct_payments(spark, base_dir, columns=["transaction_id", "is_fraud", "transaction_time"])
    payments = payments.select("transaction_id", "is_fraud", parse_instant(F.col("transaction_time")).alias("time"))
    scores = logged_scores(spark, base_dir).filter(F.col("split") == split).drop("split")
    return scores.join(payments.filter("time IS NOT NULL"), "transaction_id")


def thresholds_by_month(counts: DataFrame, max_blocked: float) -> DataFrame:
    """``model_name, month, threshold`` for every month of the table but the first, each from earlier months alone.

    ``counts`` has pos and neg rows by model_name, month and score. One pass by
    descending score carries a running count for each month, so the rows of a
    month aren't repeated for all later ones.
    """
    months = sorted(r.month for r in counts.select("month").distinct().collect())[1:]
    if not months:
        return counts.select("model_name", "month", F.col("score").alias("threshold")).limit(0)
    earlier = [F.sum(F.when(F.col("month") < m, F.col("neg")).otherwise(0)).alias(f"legit_{i}") for i, m in enumerate(months)]
    scores = counts.groupBy("model_name", "score").agg(F.min("month").alias("since"), *earlier)
    scores = running_totals(scores, ["model_name"], "score", [f"legit_{i}" for i in range(len(months))], descending=True, few_groups=True, materialize=True)
    totals = counts.groupBy("model_name").agg(*earlier)
    totals = totals.select("model_name", *[F.col(f"legit_{i}").alias(f"all_{i}") for i in range(len(months))])
    allowed = lambda i, m: (F.col("since") < m) & (mt.safe_ratio(F.col(f"cum_legit_{i}"), F.col(f"all_{i}")) <= max_blocked)
    lowest = [F.min(F.when(allowed(i, m), F.col("score"))).alias(f"at_{i}") for i, m in enumerate(months)]
    found = scores.join(F.broadcast(totals), "model_name").groupBy("model_name").agg(*lowest)  # one row for each model
    return found.select("model_name", F.inline(F.array(*[F.struct(F.lit(m).alias("month"), F.col(f"at_{i}").alias("threshold")) for i, m in enumerate(months)])))


def set_monthly_thresholds(spark: SparkSession, base_dir: str, max_blocked: float = 0.004) -> DataFrame:
    """Reset each model's threshold every month and check it on that month.

    It is the lowest earlier score at which at most ``max_blocked`` of the
    earlier legitimate payments would have been blocked. Null blocks nothing.
    """
    rows = timed_scores(spark, base_dir).withColumn("month", F.date_format("time", "yyyy-MM"))
    counts = write_parquet(mt.score_counts(rows, ["model_name", "month"]), fresh_output(spark, "monthly_scores"))
    first = counts.groupBy("model_name").agg(F.min("month").alias("first"))
    # One row for each model, and one for each model and month.
    judged = counts.join(F.broadcast(first), "model_name").filter("month > first").join(F.broadcast(thresholds_by_month(counts, max_blocked)), ["model_name", "month"], "left")
    cells = mt.cells_from_counts(judged, ["model_name", "month", "threshold"], F.coalesce("threshold", F.lit(float("inf"))))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return cells.select(
        "model_name", "month", "threshold", "tp", "fp", "fn", "tn",
        mt.safe_ratio(tp, tp + fn).alias("recall"), mt.safe_ratio(fp, fp + tn).alias("blocked_share"),
    )


SET_MONTHLY_THRESHOLDS_SQL = f"""
WITH {PARSED_PAYMENTS},
s AS (SELECT DISTINCT model_name, transaction_id, score FROM model_scores WHERE score IS NOT NULL AND split = 'test'),
x AS (SELECT model_name, strftime(timezone('UTC', ts), '%Y-%m') AS month, score, is_fraud FROM s JOIN u USING (transaction_id) WHERE ts IS NOT NULL),
m AS (SELECT DISTINCT model_name, month FROM x),
e AS (
  SELECT m.model_name, m.month, x.score, count(*) FILTER (WHERE x.is_fraud = 0) AS legit
  FROM m JOIN x ON x.model_name = m.model_name AND x.month < m.month GROUP BY ALL),
c AS (
  SELECT *, sum(legit) OVER (PARTITION BY model_name, month ORDER BY score DESC) AS above,
    sum(legit) OVER (PARTITION BY model_name, month) AS n
  FROM e),
h AS (SELECT model_name, month, min(score) FILTER (WHERE n = 0 OR above / n <= 0.004) AS threshold FROM c GROUP BY ALL),
k AS (
  SELECT model_name, month, threshold,
    count(*) FILTER (WHERE is_fraud = 1 AND hit) AS tp, count(*) FILTER (WHERE is_fraud = 0 AND hit) AS fp,
    count(*) FILTER (WHERE is_fraud = 1 AND NOT hit) AS fn, count(*) FILTER (WHERE is_fraud = 0 AND NOT hit) AS tn
  FROM (SELECT *, COALESCE(score >= threshold, false) AS hit FROM x JOIN h USING (model_name, month)) GROUP BY ALL)
SELECT *, COALESCE(tp / nullif(tp + fn, 0), 0.0) AS recall, COALESCE(fp / nullif(fp + tn, 0), 0.0) AS blocked_share FROM k
"""


def calibrate_fraud_scores(spark: SparkSession, base_dir: str, cutoff: str = "2024-10-01T00:00:00Z", output: str | None = None) -> DataFrame:
    """Each model's scores from ``cutoff`` on as fraud probabilities, learnt on its earlier scores.

    Under ``output`` it writes ``calibration``, the score ranges of each model
    with their probability, for use on new scores, ``scores``, the table that it
    returns, and ``report``, each model's mean squared error before and after.
    """
    output = output or fresh_output(spark, "calibration")
    rows = write_parquet(timed_scores(spark, base_dir), fresh_output(spark, "timed_scores"))
    late = F.col("time") >= F.lit(cutoff).cast("timestamp")
    ranges = write_parquet(fit_isotonic(mt.score_counts(rows.filter(~late), ["model_name"]), "model_name"), f"{output}/calibration")
    scored = calibrate(rows.filter(late), ranges, "model_name").select("model_name", "transaction_id", "score", "is_fraud", "calibrated")
    scored = write_parquet(scored, f"{output}/scores")
    error = lambda c: F.avg((F.col(c) - F.col("is_fraud")) ** 2)
    write_parquet(scored.groupBy("model_name").agg(error("score").alias("error_before"), error("calibrated").alias("error_after")), f"{output}/report")
    return scored
