"""Preparation jobs: imputation, scaling, baseline preprocessing, splits and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import encode, splits
from cardsentry.operators.features import BASELINE_CATEGORICAL, BASELINE_NUMERIC
from cardsentry.operators.preprocess import BaselinePreprocessor, exact_medians
from cardsentry.plans.feature_jobs import build_features_baseline
from cardsentry.sources.sinks import fresh_output
from cardsentry.sources.tables import read_table


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``(transaction_id, is_fraud)`` row per payment (copies collapse)."""
    return read_table(spark, base_dir, "payments").select("transaction_id", "is_fraud").distinct()


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline numeric columns as doubles, gaps filled with each column's median."""
    base = build_features_baseline(spark, base_dir)
    medians = exact_medians(base, BASELINE_NUMERIC)
    return encode.impute(base, medians, as_double=True).select("transaction_id", *BASELINE_NUMERIC)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline categorical columns with gaps filled by the most frequent value."""
    base = build_features_baseline(spark, base_dir)
    modes = encode.column_modes(base, BASELINE_CATEGORICAL)
    return encode.impute(base, modes).select("transaction_id", *BASELINE_CATEGORICAL)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-imputed numeric columns scaled to zero mean and unit population std."""
    filled = impute_median(spark, base_dir)
    stats = encode.standard_stats(filled, BASELINE_NUMERIC)
    return encode.standardize_columns(filled, stats).select("transaction_id", *BASELINE_NUMERIC)


def preprocess_features(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The fitted baseline preprocessing as one feature vector per payment.

    The fitted statistics, vocabularies and feature names are stored as a
    JSON artifact so a scorer applies exactly the same transformation.
    """
    base = build_features_baseline(spark, base_dir)
    prep = BaselinePreprocessor.fit(base)
    prep.save(spark, output or fresh_output(spark, "baseline_preprocessor"))
    return prep.transform(base)


def stratified_split(spark: SparkSession, base_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split per class with exactly round(0.2 n) test rows of each class."""
    df = labels(spark, base_dir)
    return splits.stratified_split(df, test_size, seed).select("transaction_id", "is_fraud", "split")


def stratified_folds(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five folds per class whose sizes differ by at most one."""
    df = labels(spark, base_dir)
    return splits.stratified_folds(df, k, seed).select("transaction_id", "is_fraud", "fold")


def positive_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legitimate over fraud count, the weight given to fraud rows."""
    return splits.positive_weight(labels(spark, base_dir))


POSITIVE_WEIGHT_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, is_fraud FROM payments)
SELECT count(*) FILTER (WHERE is_fraud = 0) AS n_neg, count(*) FILTER (WHERE is_fraud = 1) AS n_pos,
  CAST(CASE WHEN count(*) FILTER (WHERE is_fraud = 1) = 0 THEN 1.0
       ELSE count(*) FILTER (WHERE is_fraud = 0) / count(*) FILTER (WHERE is_fraud = 1) END AS DOUBLE) AS weight
FROM p
"""


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row weight of each class under each weighting scheme."""
    return splits.class_weights(labels(spark, base_dir))


CLASS_WEIGHTS_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, is_fraud FROM payments),
c AS (SELECT is_fraud, count(*) AS n_class, sum(count(*)) OVER () AS n FROM p GROUP BY is_fraud)
SELECT 'none' AS scheme, is_fraud, n_class, CAST(1.0 AS DOUBLE) AS weight FROM c
UNION ALL SELECT 'balanced', is_fraud, n_class, CAST(n AS DOUBLE) / (2.0 * n_class) FROM c
UNION ALL SELECT '0.3/0.7', is_fraud, n_class, CAST(CASE WHEN is_fraud = 1 THEN 0.7 ELSE 0.3 END AS DOUBLE) FROM c
UNION ALL SELECT '0.2/0.8', is_fraud, n_class, CAST(CASE WHEN is_fraud = 1 THEN 0.8 ELSE 0.2 END AS DOUBLE) FROM c
"""

IMPUTE_MEDIAN_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
t AS (SELECT *, CASE WHEN regexp_full_match(transaction_time,
        '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})')
      THEN TRY_CAST(transaction_time AS TIMESTAMPTZ) END AS ts FROM p),
b AS (SELECT transaction_id, CAST(account_age_days AS DOUBLE) AS account_age_days,
        CAST(total_transactions_user AS DOUBLE) AS total_transactions_user, avg_amount_user, amount, shipping_distance_km,
        CAST(hour(timezone('UTC', ts)) AS DOUBLE) AS tx_hour, CAST(isodow(timezone('UTC', ts)) - 1 AS DOUBLE) AS tx_dayofweek,
        CAST(month(timezone('UTC', ts)) AS DOUBLE) AS tx_month FROM t),
m AS (SELECT median(account_age_days) a, median(total_transactions_user) b, median(avg_amount_user) c, median(amount) d,
        median(shipping_distance_km) e, median(tx_hour) f, median(tx_dayofweek) g, median(tx_month) h FROM b)
SELECT transaction_id, COALESCE(account_age_days, a) AS account_age_days, COALESCE(total_transactions_user, b) AS total_transactions_user,
  COALESCE(avg_amount_user, c) AS avg_amount_user, COALESCE(amount, d) AS amount, COALESCE(shipping_distance_km, e) AS shipping_distance_km,
  COALESCE(tx_hour, f) AS tx_hour, COALESCE(tx_dayofweek, g) AS tx_dayofweek, COALESCE(tx_month, h) AS tx_month
FROM b, m
"""

IMPUTE_MODE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
m AS (SELECT
  (SELECT country FROM p WHERE country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS country,
  (SELECT bin_country FROM p WHERE bin_country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS bin_country,
  (SELECT channel FROM p WHERE channel IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS channel,
  (SELECT merchant_category FROM p WHERE merchant_category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS merchant_category,
  (SELECT promo_used FROM p WHERE promo_used IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS promo_used,
  (SELECT avs_match FROM p WHERE avs_match IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS avs_match,
  (SELECT cvv_result FROM p WHERE cvv_result IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS cvv_result,
  (SELECT three_ds_flag FROM p WHERE three_ds_flag IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS three_ds_flag)
SELECT p.transaction_id, COALESCE(p.country, m.country) AS country, COALESCE(p.bin_country, m.bin_country) AS bin_country,
  COALESCE(p.channel, m.channel) AS channel, COALESCE(p.merchant_category, m.merchant_category) AS merchant_category,
  COALESCE(p.promo_used, m.promo_used) AS promo_used, COALESCE(p.avs_match, m.avs_match) AS avs_match,
  COALESCE(p.cvv_result, m.cvv_result) AS cvv_result, COALESCE(p.three_ds_flag, m.three_ds_flag) AS three_ds_flag
FROM p, m
"""

_STD_COLS = ("account_age_days", "total_transactions_user", "avg_amount_user", "amount", "shipping_distance_km", "tx_hour", "tx_dayofweek", "tx_month")
STANDARDIZE_SQL = "WITH i AS (" + IMPUTE_MEDIAN_SQL + "), s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _STD_COLS
) + " FROM i)\nSELECT transaction_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in _STD_COLS
) + " FROM i, s"
