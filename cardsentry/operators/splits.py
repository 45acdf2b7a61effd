"""Stratified splits, folds and class weights.

A row's random position within its class is a seeded 64-bit hash of its id,
so the split depends only on the seed and the set of ids, never on storage
order or partitioning. Ranks within a class come from range-split running
counts, so a class holding most of the table is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.prefix import running_totals


def class_ranks(df: DataFrame, label: str = "is_fraud", key: str = "transaction_id", seed: int = 42) -> DataFrame:
    """Add ``_rank`` (1-based random position within the class) and ``_class_n``."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))).withColumn("_one", F.lit(1))
    ranked = running_totals(hashed, [label], "_h", ["_one"], tie_cols=[key], prefix="rank", few_groups=True, materialize=True)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    # One row per class value.
    return ranked.withColumnRenamed("rank_one", "_rank").drop("_one", "_h").join(F.broadcast(sizes), label)


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Add ``split``: exactly ``round(test_size * n)`` rows of each class are 'test'."""
    ranked = class_ranks(df, label, seed=seed)
    n_test = F.floor(F.lit(float(test_size)) * F.col("_class_n") + F.lit(0.5))
    return ranked.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train")).drop("_rank", "_class_n")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Add ``fold`` in 0..k-1; within a class fold sizes differ by at most one."""
    ranked = class_ranks(df, label, seed=seed)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % F.lit(k)).cast("int")).drop("_rank", "_class_n")


def class_counts(df: DataFrame, label: str = "is_fraud") -> tuple:
    row = df.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).first()
    return int(row["neg"]), int(row["pos"])


def positive_weight(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """``n_neg / n_pos`` (1.0 when there are no frauds) as one row."""
    agg = df.agg(F.count_if(F.col(label) == 0).alias("n_neg"), F.count_if(F.col(label) == 1).alias("n_pos"))
    return agg.select("n_neg", "n_pos", F.coalesce(F.try_divide(F.col("n_neg").cast("double"), F.col("n_pos")), F.lit(1.0)).alias("weight"))


WEIGHT_SCHEMES = ("none", "balanced", "0.3/0.7", "0.2/0.8")


def scheme_weight(scheme: str, n, n_class, label_col):
    """Weight expression of a scheme for one row of class ``label_col``."""
    if scheme == "none":
        return F.lit(1.0)
    if scheme == "balanced":
        return n.cast("double") / (F.lit(2.0) * n_class)
    w0, w1 = (float(x) for x in scheme.split("/"))
    return F.when(label_col == 1, F.lit(w1)).otherwise(F.lit(w0))


def class_weights(df: DataFrame, label: str = "is_fraud", schemes=WEIGHT_SCHEMES) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    # Two rows after the aggregation (one per class): the total is a tiny window.
    base = counts.withColumn("n", F.sum("n_class").over(Window.partitionBy(F.lit(0))))
    parts = [
        base.select(F.lit(s).alias("scheme"), F.col(label).cast("int").alias(label), "n_class",
                    scheme_weight(s, F.col("n"), F.col("n_class"), F.col(label)).alias("weight"))
        for s in schemes
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_weights(df: DataFrame, scheme: str, label: str = "is_fraud", column: str = "weight") -> DataFrame:
    """Attach a row weight column for a scheme (or a numeric fraud weight)."""
    if isinstance(scheme, (int, float)):
        return df.withColumn(column, F.when(F.col(label) == 1, F.lit(float(scheme))).otherwise(F.lit(1.0)))
    if scheme == "balanced":
        counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
        n = df.count()
        return df.join(F.broadcast(counts), label).withColumn(column, F.lit(float(n)) / (2.0 * F.col("_nc"))).drop("_nc")
    return df.withColumn(column, scheme_weight(scheme, None, None, F.col(label)))
