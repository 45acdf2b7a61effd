"""Pearson correlations on pairwise-complete rows, for many column pairs at once.

One aggregate per pair (or four, for the co-moments) makes a plan whose
generated code grows with the square of the column count. Instead each
partition turns its rows into a matrix and emits, per column pair, the
count and the sums of shifted values, squares and cross products over the
rows where both values are present (three matrix products); the partial
sums are added per pair. Values are shifted by the column means from a
first, cheap pass, so the sums do not lose precision on large magnitudes
such as ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.session import ship_package

_SCHEMA = T.StructType([
    T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("sa", T.DoubleType()), T.StructField("sb", T.DoubleType()),
    T.StructField("saa", T.DoubleType()), T.StructField("sbb", T.DoubleType()), T.StructField("sab", T.DoubleType()),
])


def _partial_sums(x: np.ndarray, shift: np.ndarray, pairs):
    present = ~np.isnan(x)
    xs = np.where(present, x - shift, 0.0)
    m = present.astype(float)
    n = m.T @ m
    s = xs.T @ m            # s[a, b]: sum of shifted a where both present
    q = (xs * xs).T @ m     # q[a, b]: sum of squared shifted a where both present
    c = xs.T @ xs
    ia, ib = pairs[:, 0], pairs[:, 1]
    return n[ia, ib], s[ia, ib], s[ib, ia], q[ia, ib], q[ib, ia], c[ia, ib]


def _values(batch: pa.RecordBatch, d: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, d)


def _means(vec: DataFrame, d: int) -> np.ndarray:
    """Mean of the present values at each place of ``x``, 0 where there are none."""

    def run(batches):
        n, total = np.zeros(d, np.int64), np.zeros(d)
        for batch in batches:
            x = _values(batch, d)
            n += (~np.isnan(x)).sum(axis=0)
            total += np.nansum(x, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(d, dtype=np.int32)), pa.array(n), pa.array(total)], names=["i", "n", "total"])

    sums = vec.mapInArrow(run, "i int, n long, total double").groupBy("i").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("mean"))
    means = np.zeros(d)
    for r in sums.collect():
        means[r["i"]] = r["mean"] or 0.0
    return means


def pearson_pairs(df: DataFrame, exprs: dict, pairs=None, more: dict | None = None) -> DataFrame:
    """``(column_a, column_b, n, r)`` for the requested ordered pairs of named expressions.

    ``exprs`` maps a name to a numeric column expression, and ``more`` a tuple
    of names to one expression for the array of their values; ``pairs`` is a list
    of ``(name_a, name_b)`` (default: every ordered pair, diagonal included).
    NULL and NaN values are missing. ``r`` is NULL when fewer than two rows
    are complete or either side is constant on them.
    """
    ship_package(df.sparkSession)
    names = [*exprs, *(name for many in more or {} for name in many)]
    pos = {c: i for i, c in enumerate(names)}
    wanted = pairs if pairs is not None else [(a, b) for a in names for b in names]
    unordered = sorted({tuple(sorted((pos[a], pos[b]))) for a, b in wanted})
    pair_arr = np.array(unordered, dtype=np.int64).reshape(-1, 2)
    vec = df.select(F.concat(F.array(*[e.cast("double") for e in exprs.values()]), *(more or {}).values()).alias("x"))
    d = len(names)
    shift = _means(vec, d)

    def run(batches):
        acc = None
        for batch in batches:
            part = _partial_sums(_values(batch, d), shift, pair_arr)
            acc = part if acc is None else tuple(u + v for u, v in zip(acc, part))
        if acc is None:
            return
        yield pa.RecordBatch.from_arrays(
            [pa.array(pair_arr[:, 0].astype(np.int32)), pa.array(pair_arr[:, 1].astype(np.int32)),
             pa.array(acc[0].astype(np.int64)), *[pa.array(v) for v in acc[1:]]],
            names=["a", "b", "n", "sa", "sb", "saa", "sbb", "sab"],
        )

    sums = vec.mapInArrow(run, _SCHEMA).groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n").cast("double")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    # What rounding leaves of a constant column's variance counts as none.
    size = F.array(*[F.lit(abs(float(v))) for v in shift])
    noise = lambda side, squares: F.col(squares) * 1e-12 + n * F.pow(F.element_at(size, F.col(side) + 1) * 1e-13, F.lit(2))
    varies = (sxx > noise("a", "saa")) & (syy > noise("b", "sbb"))
    r = F.when((F.col("n") >= 2) & varies, sxy / F.sqrt(sxx * syy))
    # Clip rounding just outside [-1, 1]; a pair with itself is exactly 1.
    r = F.when(r.isNotNull() & (F.col("a") == F.col("b")), F.lit(1.0)).when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    stats = sums.select("a", "b", F.col("n").cast("bigint").alias("n"), r.alias("r"))
    lookup = df.sparkSession.createDataFrame(
        [(a, b, *sorted((pos[a], pos[b]))) for a, b in wanted], "column_a string, column_b string, a int, b int"
    )
    # One row per requested pair: the pair list is as long as the output.
    out = lookup.join(F.broadcast(stats), ["a", "b"], "left").select(
        "column_a", "column_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r"
    )
    return out
