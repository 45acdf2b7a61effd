"""Profiling jobs over a payments export, plus quick looks and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.operators import profile as pf
from cardsentry.operators.features import dummy_values
from cardsentry.operators.quantiles import smallest_distinct
from cardsentry.sources.sinks import fresh_output, write_parquet
from cardsentry.sources.tables import read_payments

NUMERIC_SQL_COLUMNS = (
    "transaction_id", "user_id", "account_age_days", "total_transactions_user", "avg_amount_user", "amount",
    "promo_used", "avs_match", "cvv_result", "three_ds_flag", "shipping_distance_km", "is_fraud",
)
TEXT_SQL_COLUMNS = ("country", "bin_country", "channel", "merchant_category", "transaction_time")


def table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, and type and non-null count of every stored column."""
    return pf.table_info(read_payments(spark, base_dir))


_STORED_TYPES = (
    ("transaction_id", "bigint"), ("user_id", "bigint"), ("account_age_days", "int"), ("total_transactions_user", "int"),
    ("avg_amount_user", "double"), ("amount", "double"), ("country", "string"), ("bin_country", "string"),
    ("channel", "string"), ("merchant_category", "string"), ("promo_used", "int"), ("avs_match", "int"),
    ("cvv_result", "int"), ("three_ds_flag", "int"), ("shipping_distance_km", "double"), ("transaction_time", "string"),
    ("is_fraud", "int"),
)

TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count({c}) AS non_null, count(*) AS row_count FROM payments"
    for i, (c, t) in enumerate(_STORED_TYPES)
)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per column, plus a total row."""
    return pf.null_counts(read_payments(spark, base_dir))


ALL_SQL_COLUMNS = NUMERIC_SQL_COLUMNS[:-1] + TEXT_SQL_COLUMNS[:4] + ("shipping_distance_km", "transaction_time", "is_fraud")
_FLOATS = ("avg_amount_user", "amount", "shipping_distance_km")

NULL_COUNTS_SQL = "WITH c AS (\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in _FLOATS else "")
    + ") AS null_count FROM payments"
    for c in dict.fromkeys(ALL_SQL_COLUMNS)
) + ")\nSELECT * FROM c UNION ALL SELECT '__total__', CAST(sum(null_count) AS BIGINT) FROM c"


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric column."""
    return pf.describe_numeric(read_payments(spark, base_dir))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM payments"
    for c in NUMERIC_SQL_COLUMNS
)


def approx_describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """As describe_numeric, with quartiles from a mergeable sketch (rank error 0.01%)."""
    return pf.describe_numeric(read_payments(spark, base_dir), exact=False)


def describe_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values present, distinct values, most frequent value and its frequency per text column."""
    return pf.describe_text(read_payments(spark, base_dir))


DESCRIBE_TEXT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM payments) AS count,
  (SELECT count(DISTINCT {c}) FROM payments) AS distinct,
  (SELECT {c} FROM payments WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM payments WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq"""
    for c in TEXT_SQL_COLUMNS
)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of fraud and legitimate payments, repeats included."""
    return pf.class_balance(read_payments(spark, base_dir))


CLASS_BALANCE_SQL = """
SELECT is_fraud, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share FROM payments GROUP BY is_fraud
"""


def fraud_rate_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per value of the CVV, AVS and 3-D Secure check columns."""
    return pf.fraud_rate_by_value(read_payments(spark, base_dir))


FRAUD_RATE_BY_VALUE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count, avg(is_fraud) AS fraud_rate "
    f"FROM payments WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("cvv_result", "avs_match", "three_ds_flag")
)


def fraud_value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each check-column value among fraudulent payments."""
    return pf.fraud_value_shares(read_payments(spark, base_dir))


FRAUD_VALUE_SHARES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share "
    f"FROM payments WHERE is_fraud = 1 AND {c} IS NOT NULL GROUP BY {c}"
    for c in ("cvv_result", "avs_match", "three_ds_flag")
)


def box_stats_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of amount and shipping distance for each class."""
    return pf.box_stats(read_payments(spark, base_dir))


BOX_STATS_BY_CLASS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT is_fraud, {c} AS x FROM payments WHERE {c} IS NOT NULL),
  q AS (SELECT is_fraud, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
          quantile_cont(x, 0.75) AS q3 FROM v GROUP BY is_fraud),
  w AS (SELECT q.*, (SELECT min(x) FROM v WHERE v.is_fraud = q.is_fraud AND x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
          (SELECT max(x) FROM v WHERE v.is_fraud = q.is_fraud AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM q)
  SELECT '{c}' AS column_name, is_fraud, n, q1, median, q3, whisker_low, whisker_high,
    (SELECT count(*) FROM v WHERE v.is_fraud = w.is_fraud AND (x < whisker_low OR x > whisker_high)) AS outliers FROM w)"""
    for c in ("amount", "shipping_distance_km")
)


def mean_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean account age per class with a normal 95% interval."""
    return pf.mean_by_class(read_payments(spark, base_dir))


MEAN_BY_CLASS_SQL = """
SELECT 'account_age_days' AS column_name, is_fraud, count(account_age_days) AS n, avg(account_age_days) AS mean,
  CASE WHEN count(account_age_days) >= 2 THEN avg(account_age_days) - 1.96 * stddev_samp(account_age_days) / sqrt(count(account_age_days)) END AS ci_low,
  CASE WHEN count(account_age_days) >= 2 THEN avg(account_age_days) + 1.96 * stddev_samp(account_age_days) / sqrt(count(account_age_days)) END AS ci_high
FROM payments GROUP BY is_fraud
"""


def fraud_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty-bin histograms of amount, distance and account age over fraud rows."""
    frauds = read_payments(spark, base_dir).filter(F.col("is_fraud") == 1)
    return pf.histograms(frauds)


FRAUD_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT CAST({c} AS DOUBLE) AS x FROM payments WHERE is_fraud = 1 AND {c} IS NOT NULL),
  r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
  b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) END AS bin
        FROM v, r),
  g AS (SELECT i AS bin FROM range(1, 51) t(i))
  SELECT '{c}' AS column_name, CAST(g.bin AS INTEGER) AS bin,
    CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * (hi - lo) / 50 END AS bin_low,
    CASE WHEN hi = lo THEN lo ELSE lo + g.bin * (hi - lo) / 50 END AS bin_high,
    (SELECT count(*) FROM b WHERE b.bin = g.bin) AS row_count
  FROM g, r WHERE lo IS NOT NULL)"""
    for c in ("amount", "shipping_distance_km", "account_age_days")
)


def fraud_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian density curves of the same columns over fraud rows, scaled to bin counts."""
    frauds = read_payments(spark, base_dir).filter(F.col("is_fraud") == 1)
    return pf.densities(frauds)


FRAUD_DENSITY_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT CAST({c} AS DOUBLE) AS x FROM payments WHERE is_fraud = 1 AND {c} IS NOT NULL),
  r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) AS s FROM v),
  h AS (SELECT *, s * pow(n, -0.2) AS h FROM r WHERE n >= 2 AND s > 0),
  g AS (SELECT k, lo + k * (hi - lo) / 199 AS gx FROM range(0, 200) t(k), h)
  SELECT '{c}' AS column_name, CAST(k AS INTEGER) AS point, gx AS x,
    sum(exp(-0.5 * ((gx - x) / h) * ((gx - x) / h))) / (n * h * sqrt(2 * pi())) AS density,
    sum(exp(-0.5 * ((gx - x) / h) * ((gx - x) / h))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 50 AS expected_count
  FROM g, v, h GROUP BY k, gx, n, h, hi, lo)"""
    for c in ("amount", "shipping_distance_km", "account_age_days")
)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r between every pair of numeric columns on pairwise-complete rows."""
    return pf.correlation_matrix(read_payments(spark, base_dir))


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(regr_count({b}, {a}) AS BIGINT) AS n, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM payments"
    for a in NUMERIC_SQL_COLUMNS for b in NUMERIC_SQL_COLUMNS
)


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` payments with the smallest ids, every column unchanged."""
    df = read_payments(spark, base_dir)
    ids = smallest_distinct(df, ["transaction_id"], n)
    # At most n ids: the broadcast side is bounded by the preview size.
    return df.join(F.broadcast(ids), "transaction_id", "left_semi").distinct()


PREVIEW_ROWS_SQL = "SELECT DISTINCT * FROM payments ORDER BY transaction_id LIMIT 5"


def sample_payments(spark: SparkSession, base_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` distinct payments.

    Each payment gets a seeded 64-bit hash of its id as a random priority;
    the ``n`` lowest priorities are the sample, so the choice depends only
    on the seed and the set of ids, never on storage order.
    """
    df = read_payments(spark, base_dir).withColumn("_p", F.xxhash64(F.lit(seed), F.col("transaction_id")))
    chosen = smallest_distinct(df, ["_p", "transaction_id"], n).select("transaction_id")
    picked = df.join(F.broadcast(chosen), "transaction_id", "left_semi").distinct()
    return picked.select("transaction_id", "user_id", "amount", "is_fraud")


def _item(name, value):
    item = name if not isinstance(name, str) else F.lit(name)
    return F.struct(item.alias("item"), value.cast("double").alias("value"))


def profile_sections(spark: SparkSession, base_dir: str) -> dict:
    """The profiling tables in the long ``(section, column_name, item, value)`` form."""
    df = read_payments(spark, base_dir)
    info = pf.table_info(df)
    info_long = info.select("column_name", F.explode(F.array(
        _item("non_null", F.col("non_null")), _item("row_count", F.col("row_count")),
    )).alias("e")).select(F.lit("info").alias("section"), "column_name", "e.*")
    nulls = pf.null_counts(df).select(F.lit("nulls").alias("section"), "column_name", F.lit("null_count").alias("item"),
                                      F.col("null_count").cast("double").alias("value"))
    items = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
    desc = pf.describe_numeric(df)
    numeric = desc.select("column_name", F.explode(F.array(*[
        _item(i, F.col(i)) for i in items
    ])).alias("e")).select(F.lit("numeric").alias("section"), "column_name", "e.*")
    bal = pf.class_balance(df)
    balance = bal.select(F.explode(F.array(
        _item(F.concat(F.lit("count_"), F.col("is_fraud").cast("string")), F.col("row_count")),
        _item(F.concat(F.lit("share_"), F.col("is_fraud").cast("string")), F.col("share")),
    )).alias("e")).select(F.lit("balance").alias("section"), F.lit("is_fraud").alias("column_name"), "e.*")
    rate = pf.fraud_rate_by_value(df).select(
        F.lit("rate").alias("section"), "column_name", F.col("value").cast("string").alias("item"), F.col("fraud_rate").alias("value")
    )
    corr = pf.correlation_matrix(df).select(
        F.lit("corr").alias("section"), F.col("column_a").alias("column_name"), F.col("column_b").alias("item"), F.col("r").alias("value")
    )
    return {"info": info_long, "nulls": nulls, "numeric": numeric, "balance": balance, "rate": rate, "corr": corr}


def profile_payments(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The whole profiling job: each section written as its own table, returned as one long table."""
    root = output or fresh_output(spark, "payments_profile")
    written = [write_parquet(t, f"{root}/{name}") for name, t in profile_sections(spark, base_dir).items()]
    out = written[0]
    for t in written[1:]:
        out = out.unionByName(t)
    return out


def label_correlations(features: DataFrame, label: str = "is_fraud", exclude=("transaction_id",)) -> DataFrame:
    """Pearson r of every numeric feature (and every dummies key as 0/1) with the label."""
    numeric = [c for c, t in features.dtypes if t in pf.NUMERIC_TYPES and c not in exclude and c != label]
    keys = []
    if "dummies" in features.columns:
        key_rows = features.select(F.explode(F.map_keys("dummies")).alias("k")).distinct().collect()
        keys = sorted(r["k"] for r in key_rows)
    from cardsentry.operators.correlation import pearson_pairs

    cols = {**{c: F.col(c) for c in numeric}, "__label__": F.col(label)}
    dummies = {tuple(keys): dummy_values(keys)} if keys else {}
    pairs = pearson_pairs(features, cols, [(c, "__label__") for c in [*numeric, *keys]], dummies)
    return pairs.select(F.col("column_a").alias("feature"), "r").filter(F.col("r").isNotNull())


def top_label_correlations(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` research features most correlated with fraud, by |r|, sign kept."""
    from cardsentry.plans.feature_jobs import build_features_research
    feats = build_features_research(spark, base_dir)
    corr = label_correlations(feats)
    # One row per feature: ranking this short list needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.abs("r").desc(), F.col("feature").asc()))
    return corr.select(rank.cast("int").alias("rank"), "feature", "r").filter(F.col("rank") <= k)
