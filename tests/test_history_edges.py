import pytest
from pyspark.sql import functions as F

from cardsentry.operators import features as fe
from cardsentry.operators.history import history_features

# Made-up payments for the test: first rows, exact window edges, tied instants,
# a missing amount, time and channel, a clock change and an unknown country.
ROWS = [
    (1, 1, "2024-03-30T00:30:00Z", 10.0, "FR", "web", 0),
    (2, 1, "2024-03-31T00:30:00Z", 30.0, "FR", "web", 1),
    (3, 1, "2024-03-31T04:00:00Z", 50.0, "FR", "app", 0),
    (4, 1, "2024-03-31T04:00:00Z", None, "FR", "app", 0),
    (5, 1, "2024-04-07T04:00:00Z", 110.0, "FR", "web", 0),
    (6, 2, "2024-01-01T03:00:00Z", -1.0, "US", "web", 0),
    (7, 2, None, 21.0, "US", None, 0),
    (8, 3, "2024-01-01T05:59:59Z", 5.0, "BR", "app", 1),
]
# hour, weekday, day, night, past mean, delta, changed, seconds, 24h, 7d, 30d, earlier rows, earlier frauds
EXPECTED = {
    1: (1, 5, 30, 1, None, 0, 1, 0, 0, 0, 0, 0, 0),
    2: (1, 6, 31, 1, 10, 20, 0, 86400, 1, 1, 1, 1, 0),
    3: (6, 6, 31, 0, 20, 20, 1, 12600, 1, 2, 2, 2, 1),
    4: (6, 6, 31, 0, 30, 0, 0, 0, 1, 2, 2, 3, 1),
    5: (6, 6, 7, 0, 30, 0, 1, 604800, 0, 1, 3, 4, 1),
    6: (22, 6, 31, 1, None, 0, 1, 0, 0, 0, 0, 0, 0),
    7: (None, None, None, 0, -1, 22, 1, 0, 0, 0, 0, 1, 0),
    8: (5, 0, 1, 1, None, 0, 1, 0, 0, 0, 0, 0, 0),
}


@pytest.mark.parametrize("segment_rows", [2_000_000, 1])
def test_edge_rows(spark, segment_rows):
    df = spark.createDataFrame(
        ROWS, "transaction_id long, user_id long, transaction_time string, amount double, country string, channel string, is_fraud int"
    )
    parsed = fe.with_parsed_time(df)
    local = fe.local_time_columns(F.col("_ts"), F.col("country"))
    out = history_features(parsed.withColumns(local), with_labels=True, segment_rows=segment_rows)
    got = {r["transaction_id"]: r for r in out.collect()}
    for tid, exp in EXPECTED.items():
        r = got[tid]
        row = (r["hour_local"], r["dayofweek_local"], r["day_local"], r["is_night"], r["avg_amount_user_past"],
               r["amount_delta_prev"], r["channel_changed"], r["time_since_last"], r["tx_last_24h"], r["tx_last_7d"],
               r["tx_last_30d"], r["user_tx_count"], r["user_fraud_count"])
        assert row == pytest.approx(exp), (tid, row, exp)


def test_splitting_busy_users_changes_no_value(spark):
    import math
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(f"{base}/payments.parquet")
    plain = {r["transaction_id"]: r for r in fe.build_research(raw).drop("dummies").collect()}
    split = {r["transaction_id"]: r for r in fe.build_research(raw, fe.FeatureSettings(segment_rows=150)).drop("dummies").collect()}
    assert plain.keys() == split.keys()
    for tid, a in plain.items():
        b = split[tid]
        for c in a.asDict():
            x, y = a[c], b[c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (tid, c, x, y)


def test_no_row_counts_its_window_anew(spark):
    import re

    df = spark.createDataFrame([(1, 1, 5.0, "web", 10), (2, 1, 6.0, "web", 20)], "transaction_id long, user_id long, amount double, channel string, _us long")
    plan = history_features(df)._jdf.queryExecution().analyzed().toString()
    starts = re.findall(r"RangeFrame, ([^,]+),", plan)
    # A frame with a moving start costs a busy account the square of its payments.
    assert starts and all(s.startswith("unboundedpreceding") for s in starts)


def test_splitting_busy_users_reads_the_others_once(spark):
    rows = [(i, 1 if i < 8 else i, 5.0, "web", i * 10) for i in range(12)]
    df = spark.createDataFrame(rows, "transaction_id long, user_id long, amount double, channel string, _us long")
    out = history_features(df, segment_rows=3)
    # Users that are not split must not pay for those that are.
    assert out._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
    assert {r.transaction_id: r.user_tx_count for r in out.collect()} == {i: i if i < 8 else 0 for i in range(12)}


def test_only_history_inputs_are_shuffled_by_user(spark, monkeypatch):
    from tests.conftest import data_dir

    seen = []
    monkeypatch.setattr(fe, "history_features", lambda df, *args, **named: seen.extend(df.columns) or history_features(df, *args, **named))
    fe.build_serving(spark.read.parquet(f"{data_dir('sf0.001')}/payments.parquet"))
    assert "user_id" in seen and not {"dummies", "hour_local", "is_new_account"} & set(seen)
