"""Exact and approximate quantiles, and smallest-k selections, at scale.

Spark's exact ``percentile`` keeps every value of a group in one buffer;
for a whole-table column that is one task holding the column. Here exact
quantiles are a distributed selection instead: values are counted per
distinct value (combined map-side), running counts by value come from
range-split windows, and the two order statistics around each position
``(n - 1) q`` are picked by a join with a small table of wanted ranks.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.prefix import running_totals
from cardsentry.session import ship_package
from cardsentry.sources.sinks import fresh_output, write_parquet


def exact_quantiles(long: DataFrame, group_cols, value_col: str, qs) -> DataFrame:
    """Linear-interpolation quantiles (position ``(n - 1) q``) of non-null values.

    Returns ``(group..., q, value, n)``; groups with no values are absent.
    """
    g = list(group_cols)
    vals = long.filter(F.col(value_col).isNotNull()).select(*g, F.col(value_col).cast("double").alias("_x"))
    # Written once: the counts feed the sketch, the range totals, the window and n.
    counts = write_parquet(vals.groupBy(*g, "_x").agg(F.count(F.lit(1)).alias("_c")), fresh_output(long.sparkSession, "value_counts"))
    cum = running_totals(counts, g, "_x", ["_c"])  # adds cum__c (inclusive)
    n = counts.groupBy(*g).agg(F.sum("_c").alias("n"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    wanted = n.select(*g, "n", F.explode(qarr).alias("q")).withColumn("_pos", (F.col("n") - 1) * F.col("q"))
    wanted = wanted.select(
        *g, "n", "q", "_pos",
        F.explode(F.array(F.floor("_pos").cast("long"), F.ceil("_pos").cast("long"))).alias("_rank"),
    ).dropDuplicates(g + ["q", "_rank"])
    # One row per group, quantile and neighbouring rank: groups x |qs| x 2 rows.
    hit = cum.join(F.broadcast(wanted), g).filter(
        (F.col("cum__c") - F.col("_c") <= F.col("_rank")) & (F.col("_rank") < F.col("cum__c"))
    )
    lo_hi = hit.groupBy(*g, "q", "n", "_pos").agg(
        F.min_by("_x", "_rank").alias("_lo"), F.max_by("_x", "_rank").alias("_hi")
    )
    frac = F.col("_pos") - F.floor("_pos")
    return lo_hi.select(*g, "q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias("value"), "n")


def smallest_distinct(df: DataFrame, key_cols, n: int, descending=()) -> DataFrame:
    """The ``n`` smallest distinct key tuples of ``df`` (first key most significant).

    Each partition keeps only its own ``n`` smallest distinct keys, so at most
    ``n`` rows per partition reach the final ordering: repeated rows of one
    key, however many, never gather in one task, and nothing but the keys
    is shuffled. Keys listed in ``descending`` are ordered largest first.
    """
    ship_package(df.sparkSession)
    keys = list(key_cols)
    schema = df.select(*keys).schema
    desc = set(descending)

    candidates = df.select(*keys).mapInArrow(lambda it: _top_batches(it, keys, desc, n), schema)
    order = [F.col(k).desc() if k in desc else F.col(k).asc() for k in keys]
    return candidates.distinct().orderBy(*order).limit(n)


def _top_batches(batches, keys, desc, n):
    """Running top-n distinct keys of one partition, batch by batch."""
    ascending = [k not in desc for k in keys]
    best = None
    for batch in batches:
        pdf = batch.to_pandas()
        if best is not None:
            pdf = pd.concat([best, pdf], ignore_index=True)
        best = pdf.drop_duplicates().sort_values(keys, ascending=ascending, kind="mergesort").head(n)
    if best is not None and len(best):
        yield pa.RecordBatch.from_pandas(best, preserve_index=False)


def quantile_columns(long: DataFrame, group_cols, value_col: str, named_qs: dict) -> DataFrame:
    """Exact quantiles as one column per name, e.g. ``{"p25": 0.25, "p50": 0.5}``, plus ``n``."""
    g = list(group_cols)
    q = exact_quantiles(long, g, value_col, list(named_qs.values()))
    label = None
    for name, v in named_qs.items():
        label = F.when(F.col("q") == F.lit(float(v)), F.lit(name)) if label is None else label.when(F.col("q") == F.lit(float(v)), F.lit(name))
    return q.withColumn("_name", label).groupBy(*g, "n").pivot("_name", list(named_qs)).agg(F.first("value"))
