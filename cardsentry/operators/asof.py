"""History of payments as of a given moment, for records that are no part of that history.

Every record sees the stored payments of its user up to its own time, and no
other record. A user's payments are cut into hours. What happened in earlier
hours comes from totals for each hour, what happened within the record's own
hour from a window over that hour alone, so a very busy account is spread over
as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.time import duration_micros
from cardsentry.operators.history import window_column_name
from cardsentry.sources.sinks import fresh_output, write_parquet

HOUR = 3_600_000_000
#: At an equal instant a count of payments before it comes first, then the payments, then the record itself.
BEFORE, PAYMENT, RECORD = 0, 1, 2
TOTALS = ("rows", "amounts", "amount_sum", "countable")


def history_as_of(records: DataFrame, payments: DataFrame, user: F.Column, windows=("24h", "7d", "30d")) -> DataFrame:
    """``records`` with the history columns that serving features need, from ``payments`` alone.

    ``records`` has transaction_id, amount, channel and ``_us`` (epoch
    microseconds); ``user`` is the account whose payments count, null for
    none. ``payments`` has transaction_id, user_id, amount, channel and
    ``_us``; rows without a time never count. Payments at the record's own
    instant come before it, but recent-payment counts leave that instant out.
    """
    records = write_parquet(records.withColumn("_who", user), fresh_output(records.sparkSession, "records"))
    spans = {w: duration_micros(w) for w in windows}
    asked = [F.struct(F.lit("own").alias("ask"), F.col("_us").alias("at"), F.lit(RECORD).alias("kind")), F.struct(F.lit("now").alias("ask"), F.col("_us").alias("at"), F.lit(BEFORE).alias("kind"))]
    asked += [F.struct(F.lit(w).alias("ask"), (F.col("_us") - us).alias("at"), F.lit(BEFORE).alias("kind")) for w, us in spans.items()]
    asks = records.where("_who IS NOT NULL AND _us IS NOT NULL").select("transaction_id", F.col("_who").alias("user_id"), F.explode(F.array(*asked)).alias("a"))
    asks = asks.select("transaction_id", "user_id", "a.ask", "a.at", "a.kind")
    known = payments.where("_us IS NOT NULL").join(asks.select("user_id").distinct(), "user_id", "left_semi")
    known = known.select("transaction_id", "user_id", F.lit(None).cast("string").alias("ask"), F.col("_us").alias("at"), F.lit(PAYMENT).alias("kind"), "amount", "channel")
    events = known.unionByName(asks, allowMissingColumns=True).withColumns({
        "hour": F.floor(F.col("at") / HOUR),
        "rows": F.when(F.col("kind") == PAYMENT, 1).otherwise(0),
        "payment": F.when(F.col("kind") == PAYMENT, F.struct("amount", "channel", F.col("at").alias("us"))),
    }).withColumns({"amounts": F.when(F.col("amount").isNotNull(), 1).otherwise(0), "amount_sum": F.coalesce("amount", F.lit(0.0))})
    events = events.withColumn("countable", F.col("amounts"))

    within = Window.partitionBy("user_id", "hour").orderBy("at", "kind", "transaction_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own_hour = events.select(
        "transaction_id", "user_id", "hour", "ask", *[F.sum(c).over(within).alias(c) for c in TOTALS], F.last("payment", True).over(within).alias("last"),
    ).where("ask IS NOT NULL")
    hours = events.groupBy("user_id", "hour").agg(*[F.sum(c).alias(c) for c in TOTALS], F.max_by("payment", F.when(F.col("kind") == PAYMENT, F.struct("at", "transaction_id"))).alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("user_id", "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"past_{c}") for c in TOTALS], F.last("last", True).over(earlier).alias("past_last"))
    seen = own_hour.join(hours, ["user_id", "hour"]).select(
        "transaction_id", "ask", *[(F.col(c) + F.col(f"past_{c}")).alias(c) for c in TOTALS], F.coalesce("last", "past_last").alias("last"),
    )
    own = lambda column, ask: F.max(F.when(F.col("ask") == ask, F.col(column)))
    seen = seen.groupBy("transaction_id").agg(
        *[own(c, "own").alias(f"_{c}") for c in TOTALS[:3]], F.max_by("last", F.when(F.col("ask") == "own", 1)).alias("_last"),
        *[(own("countable", "now") - own("countable", w)).alias(f"_{w}") for w in windows],
    )
    gap = (F.col("_us") - F.col("_last.us")) / 1_000_000.0
    mean = F.when(F.col("_amounts") > 0, F.col("_amount_sum") / F.col("_amounts"))
    count = F.coalesce("_rows", F.lit(0)).cast("bigint")
    return records.join(seen, "transaction_id", "left").withColumns({
        "avg_amount_user_past": mean,
        "amount_diff_user_avg_past": F.col("amount") - mean,
        "amount_delta_prev": F.coalesce(F.col("amount") - F.col("_last.amount"), F.lit(0.0)),
        "channel_changed": F.when(F.col("channel") == F.col("_last.channel"), 0).otherwise(1),
        "time_since_last_raw": gap,
        "time_since_last": F.coalesce(gap, F.lit(0.0)),
        "user_tx_count": count,
        "transaction_count_cum": count + 1,
        **{window_column_name(w): F.coalesce(F.col(f"_{w}"), F.lit(0)).cast("bigint") for w in windows},
    }).drop("_who", "_last", *[f"_{c}" for c in (*TOTALS[:3], *windows)])


def totals_before(moments: DataFrame, events: DataFrame, values) -> DataFrame:
    """For each ``user_id, at`` of ``moments`` the sums of ``values`` over the user's ``events`` with a smaller ``at``.

    ``at`` is in epoch microseconds. Events at one instant are summed before
    they travel; a busy account is spread over its hours.
    """
    asked = moments.select("user_id", "at").distinct()
    known = events.select("user_id", "at", *values).join(asked.select("user_id").distinct(), "user_id", "left_semi")
    points = known.unionByName(asked.select("*", *[F.lit(0).cast("long").alias(v) for v in values]))
    points = points.groupBy("user_id", "at").agg(*[F.sum(v).alias(v) for v in values]).withColumn("hour", F.floor(F.col("at") / HOUR))
    points = write_parquet(points, fresh_output(moments.sparkSession, "history_points"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    hours, hour = before(Window.partitionBy("user_id").orderBy("hour")), before(Window.partitionBy("user_id", "hour").orderBy("at"))
    past = points.groupBy("user_id", "hour").agg(*[F.sum(v).alias(v) for v in values])
    past = past.select("user_id", "hour", *[F.coalesce(F.sum(v).over(hours), F.lit(0)).alias(f"past_{v}") for v in values])
    within = points.select("user_id", "hour", "at", *[F.coalesce(F.sum(v).over(hour), F.lit(0)).alias(v) for v in values])
    totals = within.join(past, ["user_id", "hour"]).select("user_id", "at", *[(F.col(v) + F.col(f"past_{v}")).alias(v) for v in values])
    return totals.join(asked, ["user_id", "at"], "left_semi")
