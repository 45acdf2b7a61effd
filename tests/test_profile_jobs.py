import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardsentry.operators import profile as pf
from cardsentry.operators.quantiles import exact_quantiles, smallest_distinct
from cardsentry.plans import profile_jobs as pj
from tests.conftest import assert_frames_match, data_dir, duck, spark_rows

CASES = [
    (pj.table_info, pj.TABLE_INFO_SQL, ["column_name"]),
    (pj.null_counts, pj.NULL_COUNTS_SQL, ["column_name"]),
    (pj.describe_numeric, pj.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (pj.describe_text, pj.DESCRIBE_TEXT_SQL, ["column_name"]),
    (pj.class_balance, pj.CLASS_BALANCE_SQL, ["is_fraud"]),
    (pj.fraud_rate_by_value, pj.FRAUD_RATE_BY_VALUE_SQL, ["column_name", "value"]),
    (pj.fraud_value_shares, pj.FRAUD_VALUE_SHARES_SQL, ["column_name", "value"]),
    (pj.box_stats_by_class, pj.BOX_STATS_BY_CLASS_SQL, ["column_name", "is_fraud"]),
    (pj.mean_by_class, pj.MEAN_BY_CLASS_SQL, ["column_name", "is_fraud"]),
    (pj.fraud_histograms, pj.FRAUD_HISTOGRAMS_SQL, ["column_name", "bin"]),
    (pj.fraud_density, pj.FRAUD_DENSITY_SQL, ["column_name", "point"]),
    (pj.correlation_matrix, pj.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    (pj.preview_rows, pj.PREVIEW_ROWS_SQL, ["transaction_id"]),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_job_matches_sql(spark, scale, job, sql, key):
    base = data_dir(scale)
    assert_frames_match(spark_rows(job(spark, base)), duck(base, sql), key, tol=1e-6)


def test_exact_quantiles_known(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 10)] + [(None,)], "x double").withColumn("g", F.lit("a"))
    q = {r["q"]: r["value"] for r in exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75]).collect()}
    assert q[0.5] == pytest.approx(2.5)
    assert q[0.25] == pytest.approx(1.75)
    assert q[0.75] == pytest.approx(4.75)


def test_approx_quartiles_within_one_percent_rank(spark):
    base = data_dir("odd")
    got = {r["column_name"]: r for r in pj.approx_describe_numeric(spark, base).collect()}
    exact = {r["column_name"]: r for r in pj.describe_numeric(spark, base).collect()}
    df = duck(base, "SELECT amount FROM payments WHERE amount IS NOT NULL ORDER BY amount")
    vals = df["amount"].tolist()
    n = len(vals)
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        v = got["amount"][name]
        ranks = [i for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n
    for c in ("count", "mean", "min", "max"):
        assert got["amount"][c] == pytest.approx(exact["amount"][c])


def test_smallest_distinct_ignores_repeats(spark):
    rows = [(5,)] * 50 + [(3,)] * 40 + [(9,), (1,), (7,)]
    df = spark.createDataFrame(rows, "k long").repartition(4)
    assert [r["k"] for r in smallest_distinct(df, ["k"], 3).collect()] == [1, 3, 5]


def test_sample_is_repeatable_and_distinct(spark):
    base = data_dir("odd")
    a = sorted(r["transaction_id"] for r in pj.sample_payments(spark, base, n=10, seed=7).collect())
    b = sorted(r["transaction_id"] for r in pj.sample_payments(spark, base, n=10, seed=7).collect())
    c = sorted(r["transaction_id"] for r in pj.sample_payments(spark, base, n=10, seed=8).collect())
    assert a == b and len(set(a)) == 10 and a != c


def test_profile_sections_cover_every_part(spark):
    base = data_dir("odd")
    out = pj.profile_payments(spark, base)
    counts = {r["section"]: r["count"] for r in out.groupBy("section").count().collect()}
    assert counts["info"] == 17 * 2 and counts["nulls"] == 18 and counts["numeric"] == 12 * 8
    assert counts["balance"] == 4 and counts["corr"] == 144 and counts["rate"] == 6


def test_density_without_spread_gives_no_rows(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "amount double")
    assert pf.densities(df, ["amount"]).count() == 0


def test_label_correlations_pass_over_all_columns_at_once(spark, monkeypatch):
    rows = [(i, i % 3 == 0, float(i % 7) if i % 5 else None, {f"c_{i % 30}": 1}) for i in range(300)]
    feats = spark.createDataFrame([(i, int(y), x, d) for i, y, x, d in rows], "transaction_id long, is_fraud int, amount double, dummies map<string,int>")
    seen, select = [], type(feats).select
    monkeypatch.setattr(type(feats), "select", lambda self, *cols: seen.append(select(self, *cols)) or seen[-1])
    got = {r["feature"]: r["r"] for r in pj.label_correlations(feats).collect()}
    want = pd.DataFrame({"amount": [x for _, _, x, _ in rows], **{f"c_{k}": [float(i % 30 == k) for i in range(300)] for k in range(30)}}, dtype=float)
    want = want.corrwith(pd.Series([float(y) for _, y, _, _ in rows]))
    assert got == pytest.approx(want.to_dict())
    # A lookup for each category makes code that is too long to be compiled.
    assert max(df._jdf.queryExecution().optimizedPlan().toString().count("dummies") for df in seen) < 10
