import pytest

from cardsentry.plans import feature_jobs as fj
from tests.conftest import assert_frames_match, data_dir, duck, spark_rows

CASES = [
    (fj.local_time_features, fj.LOCAL_TIME_FEATURES_SQL, ["transaction_id"]),
    (fj.utc_time_parts, fj.UTC_TIME_PARTS_SQL, ["transaction_id"]),
    (fj.risk_flags, fj.RISK_FLAGS_SQL, ["transaction_id"]),
    (fj.user_amount_history, fj.USER_AMOUNT_HISTORY_SQL, ["transaction_id"]),
    (fj.channel_changes, fj.CHANNEL_CHANGES_SQL, ["transaction_id"]),
    (fj.time_since_last, fj.TIME_SINCE_LAST_SQL, ["transaction_id"]),
    (fj.rolling_tx_counts, fj.ROLLING_TX_COUNTS_SQL, ["transaction_id"]),
    (fj.user_tx_position, fj.USER_TX_POSITION_SQL, ["transaction_id"]),
    (fj.user_fraud_history, fj.USER_FRAUD_HISTORY_SQL, ["transaction_id"]),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_job_matches_sql(spark, scale, job, sql, key):
    base = data_dir(scale)
    assert_frames_match(spark_rows(job(spark, base)), duck(base, sql), key)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_baseline_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_frames_match(spark_rows(fj.build_features_baseline(spark, base)), duck(base, fj.BUILD_FEATURES_BASELINE_SQL), ["transaction_id"])


def _serving_oracle(base):
    parts = [fj.LOCAL_TIME_FEATURES_SQL, fj.RISK_FLAGS_SQL, fj.USER_AMOUNT_HISTORY_SQL, fj.CHANNEL_CHANGES_SQL,
             fj.TIME_SINCE_LAST_SQL, fj.ROLLING_TX_COUNTS_SQL]
    frames = [duck(base, sql).drop(columns=["user_id"], errors="ignore").set_index("transaction_id") for sql in parts]
    raw = duck(base, "SELECT DISTINCT * FROM payments").set_index("transaction_id")
    out = raw[["user_id", "is_fraud", "account_age_days", "total_transactions_user", "avg_amount_user", "amount",
               "promo_used", "avs_match", "cvv_result", "three_ds_flag", "shipping_distance_km"]].join(frames)
    feats = [c for c in out.columns if c not in ("user_id", "is_fraud")]
    out[feats] = out[feats].astype(float).fillna(0.0)
    return out.reset_index()


def test_serving_table_equals_components_with_gaps_zeroed(spark):
    base = data_dir("odd")
    got = spark_rows(fj.build_features_serving(spark, base).drop("dummies"))
    want = _serving_oracle(base)[got.columns]
    assert_frames_match(got, want, ["transaction_id"])
    assert got.drop(columns=["transaction_id", "user_id", "is_fraud"]).isna().sum().sum() == 0


def test_dummies_and_one_hot(spark):
    base = data_dir("odd")
    raw = duck(base, "SELECT DISTINCT transaction_id, country, bin_country, channel, merchant_category FROM payments")
    cats = ["country", "bin_country", "channel", "merchant_category"]
    vocab = sorted({f"{c}_{v}" for c in cats for v in raw[c].dropna().unique()})
    onehot = {r["transaction_id"]: r["onehot"] for r in fj.one_hot_encode(spark, base).collect()}
    dummies = {r["transaction_id"]: r["dummies"] for r in fj.serving_features(spark, base).select("transaction_id", "dummies").collect()}
    for r in raw.itertuples(index=False):
        present = {f"{c}_{getattr(r, c)}" for c in cats if getattr(r, c) is not None and getattr(r, c) == getattr(r, c)}
        assert sorted(onehot[r.transaction_id]) == vocab
        assert {k for k, v in onehot[r.transaction_id].items() if v == 1} == present
        assert set(dummies[r.transaction_id]) == present and set(dummies[r.transaction_id].values()) <= {1}


def test_fitted_one_hot_adds_no_keys(spark):
    base = data_dir("odd")
    fit = duck(base, "SELECT country, bin_country, channel, merchant_category FROM payments")
    cats = list(fit.columns)
    vocab = {f"{c}_{v}" for c in cats for v in fit[c].dropna().unique()}
    pending = duck(base, "SELECT DISTINCT transaction_id, country, bin_country, channel, merchant_category FROM pending_payments")
    got = {r["transaction_id"]: r["onehot"] for r in fj.one_hot_fitted(spark, base).collect()}
    assert set(got) == set(pending["transaction_id"])
    for r in pending.itertuples(index=False):
        m = got[r.transaction_id]
        assert set(m) == vocab
        want = {f"{c}_{getattr(r, c)}" for c in cats if getattr(r, c) is not None} & vocab
        assert {k for k, v in m.items() if v == 1} == want
