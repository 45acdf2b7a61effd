import math

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import splits
from cardsentry.plans import prep_jobs as pp
from tests.conftest import assert_frames_match, data_dir, duck, spark_rows

CASES = [
    (pp.impute_median, pp.IMPUTE_MEDIAN_SQL, ["transaction_id"]),
    (pp.impute_mode, pp.IMPUTE_MODE_SQL, ["transaction_id"]),
    (pp.standardize, pp.STANDARDIZE_SQL, ["transaction_id"]),
    (pp.positive_weight, pp.POSITIVE_WEIGHT_SQL, ["n_neg"]),
    (pp.class_weights, pp.CLASS_WEIGHTS_SQL, ["scheme", "is_fraud"]),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_prep_job_matches_sql(spark, scale, job, sql, key):
    base = data_dir(scale)
    assert_frames_match(spark_rows(job(spark, base)), duck(base, sql), key)


def test_weights_known_answers(spark):
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(10)], "transaction_id long, is_fraud int")
    assert splits.positive_weight(df).first()["weight"] == pytest.approx(4.0)
    w = {(r["scheme"], r["is_fraud"]): r["weight"] for r in splits.class_weights(df).collect()}
    assert w[("balanced", 0)] == pytest.approx(0.625) and w[("balanced", 1)] == pytest.approx(2.5)
    assert splits.positive_weight(df.filter("is_fraud = 0")).first()["weight"] == 1.0


def test_split_sizes_and_independence_from_partitioning(spark):
    base = data_dir("odd")
    a = pp.stratified_split(spark, base)
    rows = {r["transaction_id"]: (r["is_fraud"], r["split"]) for r in a.collect()}
    for cls in (0, 1):
        n = sum(1 for y, _ in rows.values() if y == cls)
        t = sum(1 for y, s in rows.values() if y == cls and s == "test")
        assert t == math.floor(0.2 * n + 0.5)
    df = spark.createDataFrame([(k, v[0]) for k, v in rows.items()], "transaction_id long, is_fraud int")
    again = splits.stratified_split(df.repartition(7), 0.2, 42).collect()
    assert {r["transaction_id"]: r["split"] for r in again} == {k: v[1] for k, v in rows.items()}


def test_folds_balanced(spark):
    base = data_dir("odd")
    rows = pp.stratified_folds(spark, base).groupBy("is_fraud", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in rows if r["is_fraud"] == cls]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
