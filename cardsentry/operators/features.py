"""Feature tables for the fraud models: serving, research and baseline presets.

* **serving**: raw numeric columns, country-local time parts, risk flags,
  user history and rolling counts, one-hot categories as a map, every gap
  set to 0. This is what a stored model scores.
* **research**: serving plus the user's earlier payment count and fraud
  history; history gaps with no definition stay NULL.
* **baseline**: raw numeric columns, UTC time parts and raw categories and
  flags, with gaps kept for later imputation.

Input order and partitioning never change a value: every per-user step is
ordered by (time, transaction_id).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import risk
from cardsentry.functions.time import epoch_micros, local_wall_clock, night_flag, parse_instant, weekday_monday0
from cardsentry.operators.asof import history_as_of
from cardsentry.operators.history import history_features, lone_history, window_column_name
from cardsentry.sources.schemas import CATEGORICAL_COLUMNS
from cardsentry.sources.tables import distinct_payments, nan_to_null, require_columns

RAW_NUMERIC = (
    "account_age_days", "total_transactions_user", "avg_amount_user", "amount",
    "promo_used", "avs_match", "cvv_result", "three_ds_flag", "shipping_distance_km",
)
FLAG_COLUMNS = ("promo_used", "avs_match", "cvv_result", "three_ds_flag")
BASELINE_NUMERIC = (
    "account_age_days", "total_transactions_user", "avg_amount_user", "amount", "shipping_distance_km",
    "tx_hour", "tx_dayofweek", "tx_month",
)
BASELINE_CATEGORICAL = CATEGORICAL_COLUMNS + FLAG_COLUMNS
RESEARCH_EXTRA = ("user_tx_count", "transaction_count_cum", "user_fraud_count", "user_has_fraud_history", "user_fraud_rate")
# History features whose gaps stay NULL in the research preset.
RESEARCH_KEEP_NULL = ("avg_amount_user_past", "amount_diff_user_avg_past", "time_since_last")


@dataclass(frozen=True)
class FeatureSettings:
    """Settings stored with a model and reused when it scores."""

    new_account_days: int = 30
    rolling_windows: tuple = ("24h", "7d", "30d")
    categorical_columns: tuple = CATEGORICAL_COLUMNS
    segment_rows: int = 2_000_000

    @classmethod
    def from_registry(cls, new_account_days, rolling_windows) -> "FeatureSettings":
        return cls(
            new_account_days=int(new_account_days) if new_account_days is not None else 30,
            rolling_windows=tuple(rolling_windows) if rolling_windows else ("24h", "7d", "30d"),
        )

    def to_dict(self) -> dict:
        return {
            "new_account_days": self.new_account_days,
            "rolling_windows": list(self.rolling_windows),
            "categorical_columns": list(self.categorical_columns),
        }


def serving_feature_columns(settings: FeatureSettings = FeatureSettings()) -> list:
    """Numeric feature columns of the serving table, in output order."""
    return list(RAW_NUMERIC) + [
        "hour_local", "dayofweek_local", "day_local", "is_night",
        "avg_amount_user_past", "amount_diff_user_avg_past", "amount_delta_prev",
        "is_new_account", "security_mismatch_score", "country_bin_mismatch", "distance_amount_ratio",
        "channel_changed", "time_since_last",
    ] + [window_column_name(w) for w in settings.rolling_windows]


def with_parsed_time(df: DataFrame, column: str = "transaction_time") -> DataFrame:
    """Add ``_ts`` (UTC instant) and ``_us`` (epoch microseconds) from the time text."""
    require_columns(df, [column], "payments")
    ts = parse_instant(F.col(column)) if dict(df.dtypes)[column] == "string" else F.col(column).cast("timestamp")
    return df.withColumn("_ts", ts).withColumn("_us", epoch_micros(F.col("_ts")))


def local_time_columns(ts: Column, country: Column) -> dict:
    local = local_wall_clock(ts, country)
    hour = F.hour(local)
    return {
        "hour_local": hour,
        "dayofweek_local": weekday_monday0(local),
        "day_local": F.dayofmonth(local),
        "is_night": night_flag(hour),
    }


def utc_time_columns(ts: Column) -> dict:
    return {"tx_hour": F.hour(ts), "tx_dayofweek": weekday_monday0(ts), "tx_month": F.month(ts)}


def risk_columns(new_account_days: int = 30) -> dict:
    return {
        "is_new_account": risk.is_new_account(F.col("account_age_days"), new_account_days),
        "security_mismatch_score": risk.security_mismatch_score(F.col("avs_match"), F.col("cvv_result")),
        "country_bin_mismatch": risk.country_bin_mismatch(F.col("country"), F.col("bin_country")),
        "distance_amount_ratio": risk.distance_amount_ratio(
            nan_to_null(F.col("shipping_distance_km")), nan_to_null(F.col("amount"))
        ),
    }


def dummies_map(columns=CATEGORICAL_COLUMNS) -> Column:
    """``'<column>_<value>' -> 1`` for each non-null category value of the row."""
    entries = F.array(*[F.struct(F.concat(F.lit(f"{c}_"), F.col(c)).alias("k"), F.lit(1).alias("v")) for c in columns])
    return F.map_from_entries(F.filter(entries, lambda e: e["k"].isNotNull()))


def dummy_values(names) -> Column:
    """Array with the ``dummies`` entry of each name, 0 where absent.

    One expression for all names: a lookup for each would make generated code
    that is too long to be compiled, and run many times slower.
    """
    return F.transform(F.array(*[F.lit(n) for n in names]), lambda n: F.coalesce(F.col("dummies")[n], F.lit(0)).cast("double"))


def _core(df: DataFrame, settings: FeatureSettings, with_labels: bool, alone: bool = False, past: DataFrame | None = None) -> DataFrame:
    require_columns(df, ["transaction_id", "user_id", "transaction_time"], "payments")
    if with_labels:
        require_columns(df, ["is_fraud"], "payments")
    users = df.select("user_id")
    parsed = with_parsed_time(distinct_payments(df))
    parsed = parsed.withColumn("amount", nan_to_null(F.col("amount")))
    local = local_time_columns(F.timestamp_micros("_us"), F.col("country"))
    flags = risk_columns(settings.new_account_days)
    own = {**local, **flags, "dummies": dummies_map(settings.categorical_columns)}
    if alone:
        return lone_history(parsed.withColumns(own), settings.rolling_windows, with_labels=with_labels)
    if past is not None:
        known = distinct_payments(past.select("transaction_id", "user_id", "amount", "channel", "transaction_time"))
        known = with_parsed_time(known).withColumn("amount", nan_to_null(F.col("amount")))
        user = F.when(F.col("has_user"), F.col("user_id")) if "has_user" in df.columns else F.col("user_id")
        return history_as_of(parsed, known, user, settings.rolling_windows).withColumns(own)
    # What a payment says by itself is added last, so that it is not shuffled with the user's history.
    return history_features(
        parsed, settings.rolling_windows, with_labels=with_labels, segment_rows=settings.segment_rows, users=users
    ).withColumns(own)


def build_serving(df: DataFrame, settings: FeatureSettings = FeatureSettings(), keep=(), alone: bool = False, past: DataFrame | None = None) -> DataFrame:
    """Serving features: one row per ``transaction_id`` (exact repeats collapse).

    ``is_fraud`` is carried through unchanged when present; every feature
    that is NULL, NaN or infinite becomes 0. ``keep`` names extra input
    columns to carry along unchanged (such as ``batch_id``). With ``alone``
    each row is featurised as the only payment on record (no history). With
    ``past``, a table of payments, each row is featurised as if it alone had
    been added to them; rows whose ``has_user`` is false have no history.
    """
    labelled = "is_fraud" in df.columns
    core = _core(df, settings, with_labels=False, alone=alone, past=past)
    ids = ["transaction_id", "user_id"] + (["is_fraud"] if labelled else [])
    feats = serving_feature_columns(settings)
    return core.select(
        *ids,
        *[risk.finite_or_zero(F.col(c)).alias(c) for c in feats],
        "dummies",
        *[F.col(c) for c in keep],
    )


def build_research(df: DataFrame, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """Research features (one row per ``transaction_id``): serving plus earlier-payment and fraud history."""
    core = _core(df, settings, with_labels=True).withColumn("time_since_last", F.col("time_since_last_raw"))
    feats = serving_feature_columns(settings)
    cleaned = []
    for c in feats:
        expr = risk.finite_or_null(F.col(c)) if c in RESEARCH_KEEP_NULL else risk.finite_or_zero(F.col(c))
        cleaned.append(expr.alias(c))
    extra = [risk.finite_or_zero(F.col(c)).alias(c) for c in RESEARCH_EXTRA]
    return core.select("transaction_id", "user_id", "is_fraud", *cleaned, "dummies", *extra)


def build_baseline(df: DataFrame) -> DataFrame:
    """Baseline model input: raw columns and UTC time parts, gaps kept."""
    require_columns(df, ["transaction_id", "transaction_time", "is_fraud"], "payments")
    parsed = with_parsed_time(distinct_payments(df))
    parts = utc_time_columns(F.col("_ts"))
    return parsed.select(
        "transaction_id", "is_fraud",
        "account_age_days", "total_transactions_user", "avg_amount_user", "amount", "shipping_distance_km",
        *[parts[c].alias(c) for c in ("tx_hour", "tx_dayofweek", "tx_month")],
        *CATEGORICAL_COLUMNS, *FLAG_COLUMNS,
    )
