"""Running totals over a large ordered group without one task per group.

A window with ``partitionBy(group)`` puts a whole group in one task; when a
group is a model's test scores or a whole class of payments that is most of
the table. Here each group is cut into value ranges by an approximate
quantile sketch (merged map-side), each range is a separate window
partition, and the totals of all earlier ranges come from a small
per-range summary. Rows with equal ordering values always share a range,
so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.search import count_at_most
from cardsentry.sources.sinks import fresh_output, write_parquet

# Broadcast a per-range table only below this many rows (groups x ranges).
BROADCAST_ROWS = 1_000_000
# Target rows per range: the largest group gets about this many per window partition.
RANGE_ROWS = 2_000_000
# The sketch's fractions are literals in the plan, so the range count is capped;
# beyond 3e10 rows in one group a range holds more than RANGE_ROWS rows.
MAX_RANGES = 16_384


def running_totals(
    df: DataFrame,
    group_cols,
    order_col: str,
    values,
    descending: bool = False,
    tie_cols=(),
    ranges: int | None = None,
    prefix: str = "cum_",
    few_groups: bool | None = None,
    materialize: bool = False,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over rows up to and including this one.

    Rows are ordered within each group by ``order_col`` (numeric; ascending
    unless ``descending``), then by ``tie_cols`` ascending. ``few_groups``
    states that the groups are a handful (models, classes, columns), so the
    per-range tables are broadcast without counting them first. ``ranges``
    defaults to enough ranges for about ``range_rows`` rows each in the
    largest group (at least 64); rows find their range by binary search
    over the sketch's bounds. The input
    is read three times (sketch, range totals, final window); with
    ``materialize`` it is written once first so an expensive input is not
    recomputed.
    """
    if materialize:
        df = write_parquet(df, fresh_output(df.sparkSession, "running_totals_input"))
    g = list(group_cols)
    if not g:
        df = df.withColumn("_all", F.lit(0))
        g = ["_all"]
    if ranges is None:
        largest = df.groupBy(*g).count().agg(F.max("count")).first()[0] or 0
        ranges = min(MAX_RANGES, max(64, -(-int(largest) // range_rows)))
    fractions = [i / ranges for i in range(1, ranges)]
    accuracy = max(10_000, 4 * ranges)
    bounds = df.groupBy(*g).agg(F.array_sort(F.percentile_approx(order_col, fractions, accuracy)).alias("_q"))
    small = True if few_groups or not list(group_cols) else bounds.count() * ranges <= BROADCAST_ROWS
    bounds = F.broadcast(bounds) if small else bounds
    v = F.col(order_col)
    if descending:
        rng = F.coalesce(F.size("_q"), F.lit(0)) - count_at_most(F.col("_q"), v, ranges)
    else:
        rng = count_at_most(F.col("_q"), v, ranges)
    ranged = df.join(bounds, g, "left").withColumn(
        "_r", F.coalesce(rng, F.lit(0))
    ).drop("_q")
    totals = ranged.groupBy(*g, "_r").agg(*[F.sum(c).alias(f"_t_{c}") for c in values])
    before = Window.partitionBy(*g).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_r", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in values])
    offsets = F.broadcast(offsets) if small else offsets
    order = [v.desc() if descending else v.asc()] + [F.col(c).asc() for c in tie_cols]
    upto = Window.partitionBy(*g, "_r").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(offsets, g + ["_r"], "left")
    for c in values:
        out = out.withColumn(f"{prefix}{c}", F.sum(c).over(upto) + F.col(f"_o_{c}"))
    return out.drop("_r", "_all", *[f"_o_{c}" for c in values])
