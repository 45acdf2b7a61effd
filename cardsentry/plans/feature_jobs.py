"""Feature jobs over the payments table.

Every job reads payments with its declared schema, collapses exact repeats to
one row per ``transaction_id`` and derives the features with built-in Spark
expressions and one user-history window pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import features as fe
from cardsentry.operators.encode import OneHotVocabulary
from cardsentry.operators.feature_store import FeatureStore
from cardsentry.operators.history import history_features, window_column_name
from cardsentry.plans.sql import PARSED_PAYMENTS, USER_ORDER, ZONE_CASE
from cardsentry.sources.schemas import CATEGORICAL_COLUMNS
from cardsentry.sources.sinks import fresh_output, write_parquet
from cardsentry.sources.tables import distinct_payments, nan_to_null, read_distinct_payments, read_table

SETTINGS = fe.FeatureSettings()


def serving_features(spark: SparkSession, base_dir: str, settings: fe.FeatureSettings = SETTINGS) -> DataFrame:
    """Serving features of the labelled payments (lazy, not written)."""
    return fe.build_serving(read_table(spark, base_dir, "payments"), settings)


def research_features(spark: SparkSession, base_dir: str, settings: fe.FeatureSettings = SETTINGS) -> DataFrame:
    """Research features of the labelled payments (lazy, not written)."""
    return fe.build_research(read_table(spark, base_dir, "payments"), settings)


def build_features_serving(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Build and write the serving feature table; returns the written table."""
    path = output or fresh_output(spark, "serving_features")
    return write_parquet(serving_features(spark, base_dir), path)


def update_feature_table(spark: SparkSession, base_dir: str, runs: int = 2, root: str | None = None) -> DataFrame:
    """Store the feature table of the labelled payments, then add the pending batches in ``runs`` runs.

    Accounts without new payments keep their stored rows. The order of the
    batches doesn't matter, and adding one again changes nothing.
    """
    store = FeatureStore(spark, root or fresh_output(spark, "feature_table"))
    store.add(read_table(spark, base_dir, "payments"))
    pending = read_table(spark, base_dir, "pending_payments")
    for run in range(runs):
        store.add(pending.filter(F.pmod(F.xxhash64("batch_id"), F.lit(runs)) == run))
    return store.features()


def build_features_research(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Build and write the research feature table; returns the written table."""
    path = output or fresh_output(spark, "research_features")
    return write_parquet(research_features(spark, base_dir), path)


def build_features_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline model input: raw columns and UTC time parts, gaps kept."""
    return fe.build_baseline(read_table(spark, base_dir, "payments"))


BUILD_FEATURES_BASELINE_SQL = f"""
WITH {PARSED_PAYMENTS}
SELECT transaction_id, is_fraud, account_age_days, total_transactions_user, avg_amount_user, amount, shipping_distance_km,
  CAST(hour(timezone('UTC', ts)) AS INTEGER) AS tx_hour, CAST(isodow(timezone('UTC', ts)) - 1 AS INTEGER) AS tx_dayofweek,
  CAST(month(timezone('UTC', ts)) AS INTEGER) AS tx_month,
  country, bin_country, channel, merchant_category, promo_used, avs_match, cvv_result, three_ds_flag
FROM u
"""


def feature_json_column(feats: DataFrame, settings: fe.FeatureSettings = SETTINGS):
    """One JSON object per row: every serving feature, plus each dummies key with value 1."""
    cols = fe.serving_feature_columns(settings)
    numbers = F.to_json(F.struct(*[F.col(c) for c in cols]))
    dummies = F.to_json(F.col("dummies"))
    # Join the two objects: '{a..}' and '{d..}' give '{a..,d..}'.
    return F.when(
        F.size("dummies") > 0,
        F.concat(F.substring(numbers, 1, F.length(numbers) - 1), F.lit(","), F.substring(dummies, 2, 1 << 30)),
    ).otherwise(numbers)


def feature_rows_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment's serving features as one JSON object (dummies as members of value 1)."""
    feats = serving_features(spark, base_dir)
    return feats.select("transaction_id", feature_json_column(feats).alias("features_json"))


def local_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wall-clock hour, weekday (Monday 0), day of month and night flag in the payment's country."""
    df = fe.with_parsed_time(read_distinct_payments(spark, base_dir, columns=["transaction_id", "country", "transaction_time"]))
    cols = fe.local_time_columns(F.col("_ts"), F.col("country"))
    return df.select("transaction_id", *[cols[c].alias(c) for c in ("hour_local", "dayofweek_local", "day_local", "is_night")])


LOCAL_TIME_FEATURES_SQL = f"""
WITH {PARSED_PAYMENTS}, l AS (SELECT transaction_id, timezone({ZONE_CASE}, ts) AS lt FROM u)
SELECT transaction_id, CAST(hour(lt) AS INTEGER) AS hour_local, CAST(isodow(lt) - 1 AS INTEGER) AS dayofweek_local,
  CAST(day(lt) AS INTEGER) AS day_local,
  CASE WHEN hour(lt) >= 22 OR hour(lt) <= 5 THEN 1 ELSE 0 END AS is_night
FROM l
"""


def utc_time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC hour, weekday (Monday 0) and month, as the baseline models use them."""
    df = fe.with_parsed_time(read_distinct_payments(spark, base_dir, columns=["transaction_id", "transaction_time"]))
    cols = fe.utc_time_columns(F.col("_ts"))
    return df.select("transaction_id", *[cols[c].alias(c) for c in ("tx_hour", "tx_dayofweek", "tx_month")])


UTC_TIME_PARTS_SQL = f"""
WITH {PARSED_PAYMENTS}, l AS (SELECT transaction_id, timezone('UTC', ts) AS lt FROM u)
SELECT transaction_id, CAST(hour(lt) AS INTEGER) AS tx_hour, CAST(isodow(lt) - 1 AS INTEGER) AS tx_dayofweek,
  CAST(month(lt) AS INTEGER) AS tx_month
FROM l
"""


def risk_flags(spark: SparkSession, base_dir: str, new_account_days: int = 30) -> DataFrame:
    """New account, failed card checks, card-country mismatch and distance per amount."""
    needed = ["transaction_id", "account_age_days", "avs_match", "cvv_result", "country", "bin_country",
              "shipping_distance_km", "amount"]
    df = read_distinct_payments(spark, base_dir, columns=needed)
    cols = fe.risk_columns(new_account_days)
    names = ("is_new_account", "security_mismatch_score", "country_bin_mismatch", "distance_amount_ratio")
    return df.select("transaction_id", *[cols[c].alias(c) for c in names])


RISK_FLAGS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT transaction_id,
  CASE WHEN account_age_days < 30 THEN 1 ELSE 0 END AS is_new_account,
  (CASE WHEN avs_match = 0 THEN 1 ELSE 0 END) + (CASE WHEN cvv_result = 0 THEN 1 ELSE 0 END) AS security_mismatch_score,
  CASE WHEN country = bin_country THEN 0 ELSE 1 END AS country_bin_mismatch,
  CASE WHEN amount = -1 THEN NULL ELSE shipping_distance_km / (amount + 1) END AS distance_amount_ratio
FROM p
"""


def _history(spark: SparkSession, base_dir: str, with_labels: bool = False) -> DataFrame:
    raw = read_table(spark, base_dir, "payments")
    needed = ["transaction_id", "user_id", "amount", "channel", "transaction_time"] + (["is_fraud"] if with_labels else [])
    df = fe.with_parsed_time(distinct_payments(raw.select(*needed))).withColumn("amount", nan_to_null(F.col("amount")))
    return history_features(
        df, SETTINGS.rolling_windows, with_labels=with_labels, segment_rows=SETTINGS.segment_rows, users=raw.select("user_id")
    )


def user_amount_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the user's earlier amounts, deviation from it, and change since the previous payment."""
    return _history(spark, base_dir).select(
        "transaction_id", "user_id", "avg_amount_user_past", "amount_diff_user_avg_past", "amount_delta_prev"
    )


USER_AMOUNT_HISTORY_SQL = f"""
WITH {PARSED_PAYMENTS},
h AS (
  SELECT transaction_id, user_id, amount,
    avg(amount) OVER (PARTITION BY user_id ORDER BY us NULLS LAST, transaction_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past,
    lag(amount) OVER ({USER_ORDER}) AS prev
  FROM u)
SELECT transaction_id, user_id, past AS avg_amount_user_past, amount - past AS amount_diff_user_avg_past,
  COALESCE(amount - prev, 0.0) AS amount_delta_prev
FROM h
"""


def channel_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when the channel differs from the user's previous payment (or either is missing)."""
    return _history(spark, base_dir).select("transaction_id", "user_id", "channel_changed")


CHANNEL_CHANGES_SQL = f"""
WITH {PARSED_PAYMENTS}
SELECT transaction_id, user_id,
  CASE WHEN channel = lag(channel) OVER ({USER_ORDER}) THEN 0 ELSE 1 END AS channel_changed
FROM u
"""


def time_since_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds since the user's previous payment; 0 on the first row or a missing time."""
    return _history(spark, base_dir).select("transaction_id", "user_id", "time_since_last")


TIME_SINCE_LAST_SQL = f"""
WITH {PARSED_PAYMENTS}
SELECT transaction_id, user_id,
  COALESCE((us - lag(us) OVER ({USER_ORDER})) / 1000000.0, 0.0) AS time_since_last
FROM u
"""


def rolling_tx_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier payments with an amount in the last 24 hours, 7 days and 30 days."""
    cols = [window_column_name(w) for w in SETTINGS.rolling_windows]
    return _history(spark, base_dir).select("transaction_id", "user_id", *cols)


def _rolling_sql(name: str, micros: int) -> str:
    return (
        f"CASE WHEN us IS NULL THEN 0 ELSE count(amount) OVER (PARTITION BY user_id ORDER BY us "
        f"RANGE BETWEEN {micros} PRECEDING AND 1 PRECEDING) END AS {name}"
    )


ROLLING_TX_COUNTS_SQL = f"""
WITH {PARSED_PAYMENTS}, v AS (SELECT * FROM u WHERE us IS NOT NULL)
SELECT p.transaction_id, p.user_id,
  COALESCE(v2.tx_last_24h, 0) AS tx_last_24h, COALESCE(v2.tx_last_7d, 0) AS tx_last_7d,
  COALESCE(v2.tx_last_30d, 0) AS tx_last_30d
FROM u p LEFT JOIN (
  SELECT transaction_id,
    {_rolling_sql('tx_last_24h', 86_400_000_000)},
    {_rolling_sql('tx_last_7d', 7 * 86_400_000_000)},
    {_rolling_sql('tx_last_30d', 30 * 86_400_000_000)}
  FROM v) v2 ON p.transaction_id = v2.transaction_id
"""


def user_tx_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of the user's earlier payments and the running count including this one."""
    return _history(spark, base_dir).select("transaction_id", "user_id", "user_tx_count", "transaction_count_cum")


USER_TX_POSITION_SQL = f"""
WITH {PARSED_PAYMENTS}
SELECT transaction_id, user_id, row_number() OVER ({USER_ORDER}) - 1 AS user_tx_count,
  row_number() OVER ({USER_ORDER}) AS transaction_count_cum
FROM u
"""


def user_fraud_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user's earlier frauds: count, any-fraud flag and share of earlier payments."""
    return _history(spark, base_dir, with_labels=True).select(
        "transaction_id", "user_id", "user_fraud_count", "user_has_fraud_history", "user_fraud_rate"
    )


USER_FRAUD_HISTORY_SQL = f"""
WITH {PARSED_PAYMENTS},
h AS (
  SELECT transaction_id, user_id,
    COALESCE(sum(is_fraud) OVER (PARTITION BY user_id ORDER BY us NULLS LAST, transaction_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS f,
    row_number() OVER ({USER_ORDER}) - 1 AS n
  FROM u)
SELECT transaction_id, user_id, CAST(f AS BIGINT) AS user_fraud_count,
  CASE WHEN f > 0 THEN 1 ELSE 0 END AS user_has_fraud_history,
  CASE WHEN n = 0 THEN 0.0 ELSE f / n END AS user_fraud_rate
FROM h
"""


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flag per category value seen anywhere in the input, as a map with every key."""
    df = read_distinct_payments(spark, base_dir, columns=["transaction_id", *CATEGORICAL_COLUMNS])
    vocab = OneHotVocabulary.fit(df, CATEGORICAL_COLUMNS)
    return df.select("transaction_id", vocab.as_map().alias("onehot"))


def one_hot_fitted(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Vocabulary learnt on the labelled history, applied to pending payments.

    The fitted vocabulary is stored (as JSON) so scoring reuses exactly it;
    unseen values and NULLs give 0 for every key of their column.
    """
    history = read_table(spark, base_dir, "payments")
    vocab = OneHotVocabulary.fit(history, CATEGORICAL_COLUMNS)
    path = vocabulary_path or fresh_output(spark, "onehot_vocabulary")
    vocab.save(spark, path)
    stored = OneHotVocabulary.load(spark, path)
    pending = read_distinct_payments(spark, base_dir, "pending_payments", columns=["transaction_id", *CATEGORICAL_COLUMNS])
    return pending.select("transaction_id", stored.as_map().alias("onehot"))
