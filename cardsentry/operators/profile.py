"""Profiling operators for a payments table (the tables behind the charts).

Wide per-column statistics are computed by unpivoting to a long
``(column_name, value)`` form and aggregating once, so adding columns adds
rows, not passes over the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.quantiles import quantile_columns

NUMERIC_TYPES = ("bigint", "int", "double", "float", "smallint", "tinyint")


def numeric_columns(df: DataFrame) -> list:
    return [c for c, t in df.dtypes if t in NUMERIC_TYPES]


def string_columns(df: DataFrame) -> list:
    return [c for c, t in df.dtypes if t == "string"]


def long_values(df: DataFrame, columns, extra=(), as_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` to ``(column_name, value)`` rows, keeping ``extra`` columns."""
    cols = list(columns)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(as_type).alias("value")) for c in cols])
    return df.select(*extra, F.explode(entries).alias("_e")).select(*extra, "_e.column_name", "_e.value")


def missing(c: str, dtype: str):
    col = F.col(c)
    return col.isNull() | F.isnan(col) if dtype in ("double", "float") else col.isNull()


def table_info(df: DataFrame) -> DataFrame:
    row_count = F.count(F.lit(1))
    aggs = [row_count.alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(t).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, (c, t) in enumerate(df.dtypes)
    ])
    return one.select(F.explode(entries).alias("e"), F.col("_rows").alias("row_count")).select("e.*", "row_count")


def null_counts(df: DataFrame) -> DataFrame:
    types = dict(df.dtypes)
    one = df.agg(*[F.count_if(missing(c, types[c])).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    total = sum((F.col(f"_m{i}") for i in range(len(df.columns))), F.lit(0))
    entries.append(F.struct(F.lit("__total__").alias("column_name"), total.cast("bigint").alias("null_count")))
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def describe_numeric(df: DataFrame, columns=None, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per numeric column."""
    cols = columns or numeric_columns(df)
    long = long_values(df, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        *([] if exact else [F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_pq")]),
    )
    if exact:
        qs = quantile_columns(long, ["column_name"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    else:
        qs = basic.select("column_name", *[F.col("_pq")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
        basic = basic.drop("_pq")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(basic, "column_name", "left").join(qs, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def describe_text(df: DataFrame, columns=None) -> DataFrame:
    """Values present, distinct values, most frequent value (smallest on a tie) and its count."""
    cols = columns or string_columns(df)
    long = long_values(df, cols, as_type="string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    per = counts.groupBy("column_name").agg(
        F.sum("freq").alias("count"), F.count(F.lit(1)).alias("distinct"), F.max("freq").alias("_top")
    )
    # One row per text column: a handful of rows.
    top = counts.join(F.broadcast(per.select("column_name", "_top")), "column_name").filter(F.col("freq") == F.col("_top"))
    top = top.groupBy("column_name").agg(F.min("value").alias("top"), F.first("freq").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(per, "column_name", "left").join(top, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"), "top", F.col("freq").cast("bigint").alias("freq"),
    )


def class_balance(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    # At most two rows (one per class) after the aggregation.
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy(F.lit(0)))
    return counts.select(F.col(label).cast("int").alias(label), "row_count", share.alias("share"))


def fraud_rate_by_value(df: DataFrame, columns=("cvv_result", "avs_match", "three_ds_flag"), label: str = "is_fraud") -> DataFrame:
    long = long_values(df, columns, extra=[label], as_type="int").filter(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(F.col(label).cast("double")).alias("fraud_rate")
    )


def fraud_value_shares(df: DataFrame, columns=("cvv_result", "avs_match", "three_ds_flag"), label: str = "is_fraud") -> DataFrame:
    frauds = df.filter(F.col(label) == 1)
    long = long_values(frauds, columns, as_type="int").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    # One row per column value: the check columns hold 0/1.
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "row_count", share.alias("share"))


def box_stats(df: DataFrame, columns=("amount", "shipping_distance_km"), label: str = "is_fraud") -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts per class."""
    long = long_values(df, columns, extra=[F.col(label).cast("int").alias(label)]).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    g = ["column_name", label]
    qs = quantile_columns(long, g, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    qs = qs.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    # One row per column and class.
    joined = long.join(F.broadcast(qs.select(*g, "_lo", "_hi")), g)
    whiskers = joined.groupBy(*g).agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"),
    )
    with_w = long.join(F.broadcast(whiskers), g)
    outliers = with_w.groupBy(*g).agg(
        F.count_if((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high"))).alias("outliers")
    )
    return qs.join(whiskers, g).join(outliers, g).select(
        *g, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def mean_by_class(df: DataFrame, column: str = "account_age_days", label: str = "is_fraud") -> DataFrame:
    x = F.col(column).cast("double")
    agg = df.groupBy(F.col(label).cast("int").alias(label)).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("_s")
    )
    half = 1.96 * F.col("_s") / F.sqrt("n")
    return agg.select(
        F.lit(column).alias("column_name"), label, "n", "mean",
        F.when(F.col("n") >= 2, F.col("mean") - half).alias("ci_low"),
        F.when(F.col("n") >= 2, F.col("mean") + half).alias("ci_high"),
    )


def _ranges(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("value").alias("n"),
        F.stddev_samp("value").alias("s"),
    )


def histograms(df: DataFrame, columns=("amount", "shipping_distance_km", "account_age_days"), bins: int = 50) -> DataFrame:
    """Equal-width bins between min and max; the last bin also holds the maximum."""
    long = long_values(df, columns).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    rng = _ranges(long)
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    raw_bin = F.floor((F.col("value") - F.col("lo")) / w).cast("int") + 1
    binned = long.join(F.broadcast(rng), "column_name").withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("row_count"))
    grid = rng.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    same = F.col("hi") == F.col("lo")
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin",
        F.when(same, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(same, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )


def densities(df: DataFrame, columns=("amount", "shipping_distance_km", "account_age_days"), points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on a grid, bandwidth ``s * n^(-1/5)``, scaled to histogram counts.

    Every value contributes to every grid point: each row is expanded over
    the fixed grid with a generator and the terms are summed per point,
    combined map-side before the shuffle.
    """
    long = long_values(df, columns).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    rng = _ranges(long).filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    # One row per column: its range and bandwidth.
    expanded = long.join(F.broadcast(rng), "column_name").select(
        "column_name", "value", "lo", "hi", "h", "n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    z = (x - F.col("value")) / F.col("h")
    kern = F.exp(-0.5 * z * z)
    sums = expanded.groupBy("column_name", "point").agg(
        F.sum(kern).alias("_k"), F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.first("h").alias("h"), F.first("n").alias("n")
    )
    density = F.col("_k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return sums.select(
        "column_name", F.col("point").cast("int").alias("point"),
        (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("x"),
        density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("expected_count"),
    )


def pearson(x, y):
    """Pearson r from numerically stable co-moments; NULL when undefined."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, columns=None) -> DataFrame:
    """Pearson r for every ordered pair of columns on pairwise-complete rows."""
    from cardsentry.operators.correlation import pearson_pairs

    cols = columns or numeric_columns(df)
    return pearson_pairs(df, {c: F.col(c) for c in cols})
