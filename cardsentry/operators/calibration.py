"""Scores as probabilities: isotonic regression over any number of rows.

The non-decreasing function closest to the labels follows the lower convex hull
of the points (rows so far, frauds so far) by ascending score: each edge of the
hull is a range of scores that share the edge's slope as value. Hulls merge, so
every task reduces its own points to a hull first and only corners are brought
together. Corners are few: N rows have at most about N^(2/3) of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.search import count_at_most, count_below
from cardsentry.operators.prefix import running_totals
from cardsentry.session import ship_package
from cardsentry.sources.sinks import fresh_output, write_parquet


def hull_corners(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Places of the lower hull's corners among points with ascending, distinct ``x``."""
    at = np.arange(len(x))
    while len(at) > 2:
        a, b, c = at[:-2], at[1:-1], at[2:]
        # A point on or above the line between two others is no corner, whichever of these stay.
        below = (y[b] - y[a]) * (x[c] - x[a]) < (y[c] - y[a]) * (x[b] - x[a])
        if below.all():
            break
        at = at[np.concatenate([[True], below, [True]])]
    return at


def _reduce(points: pd.DataFrame) -> pd.DataFrame:
    points = points.sort_values("cum_n", ignore_index=True)
    return points.iloc[hull_corners(points.cum_n.to_numpy(float), points.cum_pos.to_numpy(float))]


def fit_isotonic(counts: DataFrame, group: str) -> DataFrame:
    """``group, first, last, value``: ranges of scores with their calibrated value, for each of a few groups.

    ``counts`` has group, score, pos and neg: frauds and other rows by distinct score.
    """
    spark = counts.sparkSession
    ship_package(spark)
    counts = write_parquet(counts.select(group, "score", "pos", (F.col("pos") + F.col("neg")).alias("n")), fresh_output(spark, "calibration_counts"))
    points = running_totals(counts, [group], "score", ["pos", "n"], few_groups=True).select(
        group, "score", F.col("cum_pos").cast("double").alias("cum_pos"), F.col("cum_n").cast("double").alias("cum_n"))

    def reduce_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        for batch in batches:
            for name, rows in batch.groupby(group, sort=False):
                held[name] = _reduce(pd.concat([held[name], rows]) if name in held else rows)
        yield from held.values()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        origin = pd.DataFrame({group: rows[group].iloc[:1], "score": [-np.inf], "cum_pos": [0.0], "cum_n": [0.0]})
        return _reduce(pd.concat([origin, rows])).iloc[1:]

    corners = points.mapInPandas(reduce_task, points.schema).groupBy(group).applyInPandas(merge, points.schema)
    ends = write_parquet(corners.groupBy(group).agg(F.array_sort(F.collect_list("score")).alias("ends")), fresh_output(spark, "calibration_ends"))
    longest = ends.agg(F.max(F.size("ends"))).first()[0] or 1
    # One row for each group.
    dealt = counts.join(F.broadcast(ends), group).select(group, "score", "pos", "n", count_below(F.col("ends"), F.col("score"), longest).alias("range"))
    return dealt.groupBy(group, "range").agg(
        F.min("score").alias("first"), F.max("score").alias("last"), (F.sum("pos") / F.sum("n")).alias("value")).drop("range")


def calibrate(rows: DataFrame, ranges: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``calibrated``: the value of the score's range, linear between ranges, level beyond them; null for unknown groups."""
    known = ranges.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("first", "last", "value"))).alias("_ranges"))
    longest = ranges.groupBy(group).count().agg(F.max("count")).first()[0] or 1
    known = known.withColumn("_firsts", F.col("_ranges.first"))
    # One row for each group.
    met = rows.join(F.broadcast(known), group, "left").withColumn("_at", count_at_most(F.col("_firsts"), F.col("score"), longest))
    here, following = F.get("_ranges", F.greatest(F.col("_at") - 1, F.lit(0))), F.get("_ranges", F.col("_at"))
    part = (F.col("score") - here["last"]) / (following["first"] - here["last"])
    between = F.least(here["value"] + (following["value"] - here["value"]) * part, following["value"])
    level = (F.col("_at") == 0) | (F.col("score") <= here["last"]) | following.isNull()
    return met.withColumn("calibrated", F.when(level, here["value"]).otherwise(between)).drop("_ranges", "_firsts", "_at")
