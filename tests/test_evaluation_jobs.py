import pytest
from pyspark.sql import functions as F

from cardsentry.operators import metrics as mt
from cardsentry.plans import evaluation_jobs as ev
from tests.conftest import assert_frames_match, data_dir, duck, spark_rows

CASES = [
    (ev.apply_threshold, ev.APPLY_THRESHOLD_SQL, ["model_name", "transaction_id"]),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL, ["model_name"]),
    (ev.confusion_rates, ev.CONFUSION_RATES_SQL, ["model_name", "true_class", "pred_class"]),
    (ev.binary_metrics, ev.BINARY_METRICS_SQL, ["model_name"]),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL, ["model_name", "row_label"]),
    (ev.roc_curve, ev.ROC_CURVE_SQL, ["model_name", "point"]),
    (ev.roc_auc, ev.ROC_AUC_SQL, ["model_name"]),
    (ev.average_precision, ev.AVERAGE_PRECISION_SQL, ["model_name"]),
    (ev.operating_point, ev.OPERATING_POINT_SQL, ["model_name"]),
    (ev.recall_f1_objective, ev.RECALL_F1_OBJECTIVE_SQL, ["model_name"]),
    (ev.model_leaderboard, ev.MODEL_LEADERBOARD_SQL, ["model_name"]),
    (ev.train_test_metrics, ev.TRAIN_TEST_METRICS_SQL, ["model_name", "split"]),
    (ev.prediction_verdicts, ev.PREDICTION_VERDICTS_SQL, ["model_name", "transaction_id"]),
    (ev.threshold_sweep, ev.THRESHOLD_SWEEP_SQL, ["model_name", "threshold"]),
    (ev.top_risky_payments, ev.TOP_RISKY_PAYMENTS_SQL, ["rank"]),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_job_matches_sql(spark, scale, job, sql, key):
    base = data_dir(scale)
    assert_frames_match(spark_rows(job(spark, base)), duck(base, sql), key)


def six_rows(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]
    return spark.createDataFrame([("m", s, y) for s, y in rows], "model_name string, score double, is_fraud int")


def test_known_areas(spark):
    steps = mt.score_steps(six_rows(spark), ["model_name"], ranges=3)
    got = mt.area_measures(steps, ["model_name"]).first()
    assert got["roc_auc"] == pytest.approx(13 / 18)
    assert got["average_precision"] == pytest.approx(34 / 45)


def test_known_cells_at_030(spark):
    rows = six_rows(spark).withColumn("pred", mt.decision(F.col("score"), F.lit(0.30)))
    c = mt.confusion_cells(rows, ["model_name"]).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (3, 2, 0, 1)
    r = mt.confusion_cells(rows, ["model_name"]).select(*[v.alias(k) for k, v in mt.rate_columns().items()]).first()
    assert r["precision"] == pytest.approx(0.6) and r["recall"] == 1.0 and r["f1"] == pytest.approx(0.75)
    assert 0.6 * r["recall"] + 0.4 * r["f1"] == pytest.approx(0.9)


def test_curve_ranges_do_not_change_points(spark):
    steps_a = mt.score_steps(six_rows(spark), ["model_name"], ranges=2).cache()
    steps_b = mt.score_steps(six_rows(spark), ["model_name"], ranges=64).cache()
    a = sorted(tuple(r) for r in mt.roc_points(steps_a, ["model_name"], ranges=2).collect())
    b = sorted(tuple(r) for r in mt.roc_points(steps_b, ["model_name"], ranges=64).collect())
    assert a == b
    assert [p[1] for p in a] == list(range(len(a)))
