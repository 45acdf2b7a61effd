"""Per-user payment history features.

A user's history is ordered by parsed time (missing times last), then by
``transaction_id``; "earlier" always means earlier in that order, so tied
instants are ordered by id and results never depend on storage order or
partitioning.

All features of one user come from a single exchange on ``user_id`` and a
single sort: the running aggregates, the lags and the counts up to an instant share the
same window partitioning and compatible orderings, which Catalyst plans as
one ``Exchange`` + one ``Sort`` feeding the ``Window`` operators.

Very active accounts (one reseller may hold a large share of all rows) are
split into time-contiguous segments by :func:`segment_users`; each segment
is a separate window partition, and the running totals, previous-row values
and rolling counts that cross a segment edge are completed from small
per-segment summaries (see :func:`history_features`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.search import count_at_most
from cardsentry.functions.time import duration_micros
from cardsentry.sources.sinks import fresh_output, write_parquet

# Sort key standing for a missing time: after every real instant.
_NO_TIME = 9_223_372_036_854_775_807
# Upper bound on segments per user (bounds are binary-searched up to this length).
MAX_SEGMENTS = 4096


def window_column_name(spec: str) -> str:
    return f"tx_last_{spec}"


def _order_key(us: Column) -> Column:
    return F.coalesce(us, F.lit(_NO_TIME))


def busy_users(users: DataFrame, segment_rows: int) -> list:
    """Ids with more than ``segment_rows`` rows in a ``user_id`` column; at most one for each ``segment_rows`` rows of the table."""
    counts = users.filter("user_id IS NOT NULL").groupBy("user_id").count()
    return [r.user_id for r in counts.filter(F.col("count") > segment_rows).select("user_id").collect()]


def segment_users(df: DataFrame, segment_rows: int, max_segments: int = 128) -> DataFrame:
    """Time boundaries that split each very active user into segments.

    Returns ``(user_id, bounds array<bigint>)`` for users with more than
    ``segment_rows`` rows: about ``rows / segment_rows`` ascending epoch
    microsecond boundaries (at most ``max_segments - 1``), taken from an
    approximate quantile sketch of the user's times. A row belongs to segment
    ``#(bounds <= time)``; rows at one instant always share a segment, and
    rows with no time fall in the last one. Both aggregates combine map-side,
    so a user holding a third of all rows is still summarised by every task
    in parallel. The table has at most ``total rows / segment_rows`` rows.
    """
    per_user = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    hot = per_user.filter(F.col("_n") > F.lit(segment_rows))
    fractions = [i / max_segments for i in range(1, max_segments)]
    # At most (rows / segment_rows) busy users: the broadcast side is bounded.
    sketch = (
        df.join(F.broadcast(hot), "user_id", "left_semi")
        .filter(F.col("_us").isNotNull())
        .groupBy("user_id")
        .agg(F.percentile_approx("_us", fractions, 10_000).alias("_q"))
        .join(hot, "user_id")
    )
    pieces = F.least(F.ceil(F.col("_n") / F.lit(segment_rows)), F.lit(max_segments)).cast("int")
    bounds = F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.greatest(pieces - 1, F.lit(1))),
            lambda j: F.element_at("_q", (j * F.lit(max_segments) / pieces).cast("int")),
        )
    )
    return sketch.select("user_id", F.array_sort(bounds).alias("bounds"))


def _segment_of(bounds: Column, key: Column, max_segments: int = 128) -> Column:
    return count_at_most(bounds, key, max_segments)


def history_features(
    df: DataFrame,
    windows=("24h", "7d", "30d"),
    with_labels: bool = False,
    segment_rows: int = 2_000_000,
    max_segments: int = 128,
    broadcast_rows: int = 2_000_000,
    users: DataFrame | None = None,
) -> DataFrame:
    """Add the user-history columns to ``df``.

    ``df`` needs ``transaction_id``, ``user_id``, ``amount``, ``channel`` and
    ``_us`` (epoch microseconds of the parsed time, NULL when missing), plus
    ``is_fraud`` when ``with_labels``; one row per ``transaction_id``.

    Added columns (before any cleaning):

    * ``avg_amount_user_past``: mean of earlier non-null amounts (NULL if none)
    * ``amount_diff_user_avg_past``: amount minus that mean
    * ``amount_delta_prev``: amount minus the previous row's amount, 0 when
      there is no previous row or either amount is missing
    * ``channel_changed``: 0 only when the channel equals the previous one
    * ``time_since_last`` / ``time_since_last_raw``: seconds since the previous
      row (0 / NULL on the first row or when either time is missing)
    * ``tx_last_<w>``: earlier rows with a non-null amount and a time in
      ``[t - w, t)``; same-instant rows never count each other; 0 for rows
      with no time
    * ``user_tx_count``, ``transaction_count_cum``
    * with labels: ``user_fraud_count``, ``user_has_fraud_history``,
      ``user_fraud_rate``

    ``users`` is an optional ``user_id`` column to size users with (such as
    the raw table before repeats are collapsed, which Parquet reads as one
    column); by default ``df`` itself. Splitting a user never changes a
    value, so an overcount only costs time.
    """
    if max_segments > MAX_SEGMENTS:
        raise ValueError(f"max_segments must be at most {MAX_SEGMENTS}")
    key = _order_key(F.col("_us"))
    base = df.withColumn("_k", key)
    window_us = [(spec, duration_micros(spec)) for spec in windows]

    sizing = users if users is not None else df.select("user_id")
    busy, ids = None, busy_users(sizing, segment_rows)
    if ids:
        # Each split user has at most max_segments segments, so this bounds both
        # the boundary table and the per-segment summary joined back later.
        small = len(ids) * max_segments <= broadcast_rows
        # Unlike joins, these filters reach the scan, so each part parses and shuffles its own rows only.
        split = F.col("user_id").isin(ids)
        busy = write_parquet(base.filter(split), fresh_output(df.sparkSession, "busy_user_rows"))
        base = base.filter(~split | F.col("user_id").isNull())
        segments = write_parquet(segment_users(busy, segment_rows, max_segments), fresh_output(df.sparkSession, "busy_user_segments"))
        busy = busy.join(F.broadcast(segments) if small else segments, "user_id", "left")
        busy = busy.withColumn("_seg", _segment_of(F.col("bounds"), F.col("_k"), max_segments))

    whole = base.withColumn("bounds", F.lit(None).cast("array<bigint>")).withColumn("_seg", F.lit(0))
    out = _past_columns(_in_order(whole, window_us, with_labels), window_us, with_labels)
    if busy is not None:
        completed = _complete_segments(_in_order(busy, window_us, with_labels), busy, window_us, with_labels, small)
        out = out.unionByName(_past_columns(completed, window_us, with_labels))
    return out


def _in_order(base: DataFrame, window_us, with_labels: bool) -> DataFrame:
    """Running totals, previous values and recent counts within each segment of a user."""
    part = ["user_id", "_seg"]
    w = Window.partitionBy(*part).orderBy("_k", "transaction_id")
    past = w.rowsBetween(Window.unboundedPreceding, -1)
    # Every window expression is declared in one projection over one column of
    # countable amounts, so Catalyst plans one Window operator per ordering.
    base = base.withColumn("_va", F.when(F.col("_us").isNotNull(), F.col("amount")))
    exprs = [
        F.row_number().over(w).alias("_rn"),
        F.count("amount").over(past).alias("_n_amt"),
        F.coalesce(F.sum("amount").over(past), F.lit(0.0)).alias("_sum_amt"),
        F.lag("amount").over(w).alias("_prev_amount"),
        F.lag("channel").over(w).alias("_prev_channel"),
        F.lag("_us").over(w).alias("_prev_us"),
    ]
    if with_labels:
        exprs.append(F.coalesce(F.sum("is_fraud").over(past), F.lit(0)).cast("bigint").alias("_n_fraud"))
    # Rows up to an instant are counted in one pass over a user. A frame that
    # slides along would be counted anew for every row.
    up_to = lambda us: F.count("_va").over(Window.partitionBy(*part).orderBy("_k").rangeBetween(Window.unboundedPreceding, -us))
    for spec, us in window_us:
        exprs.append((up_to(1) - up_to(us + 1)).alias(f"_roll_{spec}"))
    return base.select("*", *exprs)


def _past_columns(out: DataFrame, window_us, with_labels: bool) -> DataFrame:
    """The history columns; what earlier segments add is 0 for users that were not split."""
    carried = ["_off_rows", "_off_amt_n", "_off_amt_sum", *(["_off_fraud"] if with_labels else []), *[f"_cross_{spec}" for spec, _ in window_us]]
    out = out.withColumns({c: F.lit(0.0 if c == "_off_amt_sum" else 0) for c in carried if c not in out.columns})
    n_before = (F.col("_rn") - 1 + F.col("_off_rows")).cast("bigint")
    amt_n = F.col("_n_amt") + F.col("_off_amt_n")
    past_mean = F.when(amt_n > 0, (F.col("_sum_amt") + F.col("_off_amt_sum")) / amt_n)
    gap = (F.col("_us") - F.col("_prev_us")) / F.lit(1_000_000.0)
    result = (
        out.withColumn("avg_amount_user_past", past_mean)
        .withColumn("amount_diff_user_avg_past", F.col("amount") - F.col("avg_amount_user_past"))
        .withColumn("amount_delta_prev", F.coalesce(F.col("amount") - F.col("_prev_amount"), F.lit(0.0)))
        .withColumn("channel_changed", F.when(F.col("channel") == F.col("_prev_channel"), 0).otherwise(1))
        .withColumn("time_since_last_raw", gap)
        .withColumn("time_since_last", F.coalesce(gap, F.lit(0.0)))
        .withColumn("user_tx_count", n_before)
        .withColumn("transaction_count_cum", n_before + 1)
    )
    for spec, _ in window_us:
        total = F.col(f"_roll_{spec}") + F.col(f"_cross_{spec}")
        result = result.withColumn(
            window_column_name(spec), F.when(F.col("_us").isNull(), F.lit(0)).otherwise(total).cast("bigint")
        )
    if with_labels:
        frauds = (F.col("_n_fraud") + F.col("_off_fraud")).cast("bigint")
        result = (
            result.withColumn("user_fraud_count", frauds)
            .withColumn("user_has_fraud_history", F.when(frauds > 0, 1).otherwise(0))
            .withColumn("user_fraud_rate", F.coalesce(F.try_divide(frauds, n_before), F.lit(0.0)).cast("double"))
        )
    return result.drop(*[c for c in result.columns if c.startswith("_") and c != "_us"], "bounds")


def _complete_segments(out: DataFrame, base: DataFrame, window_us, with_labels: bool, small: bool) -> DataFrame:
    """Carry running totals, previous-row values and rolling counts across segment edges.

    Only users that were split have more than one segment. For them a small
    table of per-segment totals gives each segment the totals of all earlier
    segments and the last row before it. A rolling window that reaches back
    past its segment's first instant needs the number of the user's rows in
    earlier segments at or after ``t - w``: that is answered by a probe row at
    ``t - w`` placed in the segment holding that instant, whose running count
    of the rows before it is exactly the rows earlier than ``t - w``.
    """
    hot_rows = base.filter(F.col("bounds").isNotNull())
    valid = F.when(F.col("_us").isNotNull() & F.col("amount").isNotNull(), 1).otherwise(0)
    aggs = [
        F.count(F.lit(1)).alias("s_rows"),
        F.count("amount").alias("s_amt_n"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("s_amt_sum"),
        F.sum(valid).alias("s_valid"),
        F.max_by(F.struct("amount", "channel", "_us"), F.struct("_k", "transaction_id")).alias("s_last"),
    ]
    if with_labels:
        aggs.append(F.coalesce(F.sum("is_fraud"), F.lit(0)).alias("s_fraud"))
    summary = hot_rows.groupBy("user_id", "_seg").agg(*aggs)
    earlier = Window.partitionBy("user_id").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    by_seg = Window.partitionBy("user_id").orderBy("_seg")
    offsets = summary.select(
        "user_id", "_seg",
        F.coalesce(F.sum("s_rows").over(earlier), F.lit(0)).alias("_off_rows"),
        F.coalesce(F.sum("s_amt_n").over(earlier), F.lit(0)).alias("_off_amt_n"),
        F.coalesce(F.sum("s_amt_sum").over(earlier), F.lit(0.0)).alias("_off_amt_sum"),
        F.coalesce(F.sum("s_valid").over(earlier), F.lit(0)).alias("_off_valid"),
        F.lag("s_last").over(by_seg).alias("_seg_prev"),
        *([F.coalesce(F.sum("s_fraud").over(earlier), F.lit(0)).alias("_off_fraud")] if with_labels else []),
    )
    # One row per non-empty segment of a split user, so at most
    # (split users x max_segments) rows: broadcast only under that bound.
    seg_side = F.broadcast(offsets) if small else offsets
    out = out.join(seg_side, ["user_id", "_seg"], "left")
    first = F.col("_rn") == 1
    out = (
        out.withColumn("_prev_amount", F.when(first, F.col("_seg_prev.amount")).otherwise(F.col("_prev_amount")))
        .withColumn("_prev_channel", F.when(first, F.col("_seg_prev.channel")).otherwise(F.col("_prev_channel")))
        .withColumn("_prev_us", F.when(first, F.col("_seg_prev._us")).otherwise(F.col("_prev_us")))
    )
    for c in ["_off_rows", "_off_amt_n", "_off_amt_sum", "_off_valid"] + (["_off_fraud"] if with_labels else []):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))

    seg_lo = F.element_at(F.col("bounds"), F.col("_seg"))
    probes = None
    for i, (spec, us) in enumerate(window_us):
        p = hot_rows.filter((F.col("_seg") > 0) & F.col("_us").isNotNull() & (F.col("_us") - F.lit(us) < seg_lo))
        p = p.select(
            "user_id", "bounds",
            (F.col("_us") - F.lit(us)).alias("_k"),
            F.col("transaction_id").alias("_origin"),
            F.lit(i).alias("_w"),
        )
        probes = p if probes is None else probes.unionByName(p)
    probes = probes.withColumn("_seg", _segment_of(F.col("bounds"), F.col("_k"), MAX_SEGMENTS))
    data = hot_rows.select(
        "user_id", "_seg", "_k", F.col("transaction_id").alias("_origin"), F.lit(-1).alias("_w"), valid.alias("_v")
    )
    both = data.unionByName(probes.drop("bounds").withColumn("_v", F.lit(0)))
    kind = F.when(F.col("_w") < 0, 1).otherwise(0)
    scan = Window.partitionBy("user_id", "_seg").orderBy("_k", kind, "_origin", "_w").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counted = both.withColumn("_before", F.coalesce(F.sum("_v").over(scan), F.lit(0))).filter(F.col("_w") >= 0)
    valid_offsets = offsets.select("user_id", "_seg", "_off_valid")
    counted = counted.join(F.broadcast(valid_offsets) if small else valid_offsets, ["user_id", "_seg"], "left")
    counted = counted.select(
        F.col("_origin").alias("transaction_id"), "_w",
        (F.col("_before") + F.coalesce(F.col("_off_valid"), F.lit(0))).alias("_c"),
    )
    crossing = counted.groupBy("transaction_id").pivot("_w", list(range(len(window_us)))).agg(F.first("_c"))
    for i, (spec, _) in enumerate(window_us):
        crossing = crossing.withColumnRenamed(str(i), f"_c_{spec}")
    out = out.join(crossing, "transaction_id", "left")
    for spec, _ in window_us:
        # Rows in earlier segments at or after t - w = earlier-segment valid rows - rows before t - w.
        out = out.withColumn(
            f"_cross_{spec}",
            F.when(F.col(f"_c_{spec}").isNull(), F.lit(0)).otherwise(F.col("_off_valid") - F.col(f"_c_{spec}")),
        )
    return out


def lone_history(df: DataFrame, windows=("24h", "7d", "30d"), with_labels: bool = False) -> DataFrame:
    """The history columns of rows scored as if each were the only payment on record.

    No earlier row exists, so the columns are constants and no shuffle is
    needed: no past mean, no change since a previous payment, a channel
    change (the first payment counts as one), no elapsed time, no recent
    payments.
    """
    out = df.withColumns({
        "avg_amount_user_past": F.lit(None).cast("double"),
        "amount_diff_user_avg_past": F.lit(None).cast("double"),
        "amount_delta_prev": F.lit(0.0),
        "channel_changed": F.lit(1),
        "time_since_last_raw": F.lit(None).cast("double"),
        "time_since_last": F.lit(0.0),
        "user_tx_count": F.lit(0).cast("bigint"),
        "transaction_count_cum": F.lit(1).cast("bigint"),
        **{window_column_name(w): F.lit(0).cast("bigint") for w in windows},
    })
    if with_labels:
        out = out.withColumns({
            "user_fraud_count": F.lit(0).cast("bigint"), "user_has_fraud_history": F.lit(0),
            "user_fraud_rate": F.lit(0.0),
        })
    return out
