"""Declared schemas of the payment tables.

Reading with a declared schema (never inferred types) makes a drifted export
fail loudly and lets Parquet prune columns at the scan.
"""

from pyspark.sql import types as T

PAYMENT_FIELDS = [
    T.StructField("transaction_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("account_age_days", T.IntegerType()),
    T.StructField("total_transactions_user", T.IntegerType()),
    T.StructField("avg_amount_user", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("bin_country", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("promo_used", T.IntegerType()),
    T.StructField("avs_match", T.IntegerType()),
    T.StructField("cvv_result", T.IntegerType()),
    T.StructField("three_ds_flag", T.IntegerType()),
    T.StructField("shipping_distance_km", T.DoubleType()),
    T.StructField("transaction_time", T.StringType()),
]

PAYMENTS = T.StructType(PAYMENT_FIELDS + [T.StructField("is_fraud", T.IntegerType())])
PENDING_PAYMENTS = T.StructType(PAYMENT_FIELDS + [T.StructField("batch_id", T.StringType())])

PAYMENT_SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SUBMISSION_LABELS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("labelled_at", T.TimestampType()),
    T.StructField("is_fraud", T.IntegerType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("model_kind", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("default_threshold", T.DoubleType()),
    T.StructField("base_margin", T.DoubleType()),
    T.StructField("feature_columns", T.ArrayType(T.StringType())),
    T.StructField("new_account_days", T.IntegerType()),
    T.StructField("rolling_windows", T.ArrayType(T.StringType())),
    T.StructField("trained_at", T.TimestampType()),
])

MODEL_TREES = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("split_value", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("leaf_value", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
])

TABLES = {
    "payments": PAYMENTS,
    "pending_payments": PENDING_PAYMENTS,
    "payment_submissions": PAYMENT_SUBMISSIONS,
    "submission_labels": SUBMISSION_LABELS,
    "model_scores": MODEL_SCORES,
    "model_registry": MODEL_REGISTRY,
    "model_trees": MODEL_TREES,
}

# The four text columns that are one-hot encoded, in output order.
CATEGORICAL_COLUMNS = ("country", "bin_country", "channel", "merchant_category")
