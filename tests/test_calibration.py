"""Monthly thresholds against SQL, calibration against pooling neighbours one by one."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardsentry.operators.calibration import calibrate, fit_isotonic
from cardsentry.plans import calibration_jobs as cj
from tests.conftest import assert_frames_match, data_dir, duck, spark_rows


def test_monthly_thresholds_match_sql(spark):
    for scale in ("odd", "sf0.01"):
        got = spark_rows(cj.set_monthly_thresholds(spark, data_dir(scale)))
        assert_frames_match(got, duck(data_dir(scale), cj.SET_MONTHLY_THRESHOLDS_SQL), ["model_name", "month"])
        assert len(got) and got.threshold.notna().any()


def test_threshold_of_a_month_uses_earlier_months_only(spark):
    # Made up: in February one of four legitimate payments scores above 0.5, in March none does.
    rows = [("m", "01", 0.2, 0, 3), ("m", "01", 0.6, 0, 1), ("m", "01", 0.7, 1, 0), ("m", "02", 0.1, 0, 4), ("m", "03", 0.9, 1, 0)]
    counts = spark.createDataFrame(rows, "model_name string, month string, score double, pos long, neg long")
    found = lambda share: {r.month: r.threshold for r in cj.thresholds_by_month(counts, share).collect()}
    assert found(0.125) == {"02": 0.7, "03": 0.6} and found(0.0) == {"02": 0.7, "03": 0.7} and found(1.0) == {"02": 0.2, "03": 0.1}
    none = spark.createDataFrame([("m", "01", 0.5, 0, 2), ("m", "02", 0.5, 0, 2)], counts.schema)
    assert [r.threshold for r in cj.thresholds_by_month(none, 0.1).collect()] == [None]
    assert cj.thresholds_by_month(none.limit(0), 0.1).count() == 0


def pooled(scores, labels):
    """Values by distinct score: neighbours out of order are pooled until none is left."""
    table = pd.DataFrame({"s": scores, "y": labels}).groupby("s").y.agg(["sum", "count"])
    blocks = []
    for s, (pos, n) in zip(table.index, table.to_numpy()):
        blocks.append([pos, n, [s]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            pos, n, own = blocks.pop()
            blocks[-1] = [blocks[-1][0] + pos, blocks[-1][1] + n, blocks[-1][2] + own]
    return table.index.to_numpy(), np.concatenate([[pos / n] * len(own) for pos, n, own in blocks])


def test_calibration_matches_pooling(spark, tmp_path):
    base, cutoff = data_dir("sf0.01"), "2024-10-01T00:00:00Z"
    got = spark_rows(cj.calibrate_fraud_scores(spark, base, cutoff, str(tmp_path / "out")))
    rows = spark_rows(cj.timed_scores(spark, base))
    late = rows.time >= pd.Timestamp(cutoff).tz_localize(None)
    assert len(got) == late.sum() > 0
    for model, new in got.groupby("model_name"):
        old = rows[~late & (rows.model_name == model)]
        x, y = pooled(old.score, old.is_fraud)
        assert np.allclose(new.calibrated, np.interp(new.score, x, y), atol=1e-12)
        assert (np.diff(new.sort_values("score").calibrated) >= 0).all() and new.calibrated.between(0, 1).all()
        assert np.interp(old.score, x, y).mean() == pytest.approx(old.is_fraud.mean())
    report = spark.read.parquet(str(tmp_path / "out/report")).collect()
    assert {r.model_name for r in report} == set(got.model_name)


def test_calibration_of_ties_and_unknown_models(spark):
    # Made up: the first model's labels fall with the score, so one value holds everywhere; the second rises.
    counts = spark.createDataFrame([("flat", 0.1, 2, 0), ("flat", 0.9, 0, 2), ("up", 0.2, 0, 5), ("up", 0.6, 3, 1)], "m string, score double, pos long, neg long")
    rows = spark.createDataFrame([("flat", 0.5), ("up", 0.0), ("up", 0.4), ("up", 0.6), ("up", 1.0), ("new", 0.5)], "m string, score double")
    out = {(r.m, r.score): r.calibrated for r in calibrate(rows, fit_isotonic(counts, "m"), "m").collect()}
    assert out == {("flat", 0.5): 0.5, ("up", 0.0): 0.0, ("up", 0.4): pytest.approx(0.375), ("up", 0.6): 0.75, ("up", 1.0): 0.75, ("new", 0.5): None}
    nothing = calibrate(rows, fit_isotonic(counts.filter(F.lit(False)), "m"), "m").collect()
    assert len(nothing) == 6 and all(r.calibrated is None for r in nothing)
