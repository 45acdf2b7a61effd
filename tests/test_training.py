import json
from dataclasses import replace

import numpy as np
import pytest
from cardsentry.plans import training_jobs as tj
from cardsentry.plans.prep_jobs import preprocess_features
from tests.conftest import data_dir


def test_logistic_reaches_the_unique_optimum(spark):
    base = data_dir("odd")
    coef = {r["term_index"]: r["coefficient"] for r in tj.fit_logistic(spark, base, c=1.0).collect()}
    rows = preprocess_features(spark, base).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["is_fraud"] for r in rows], dtype=float)
    b, beta = coef[-1], np.array([coef[i] for i in range(x.shape[1])])
    p = 1 / (1 + np.exp(-(x @ beta + b)))
    grad = np.concatenate([[np.sum(p - y)], x.T @ (p - y) + beta / 1.0])
    xa = np.hstack([np.ones((len(x), 1)), x])
    h = xa.T @ (xa * (p * (1 - p))[:, None])
    h[1:, 1:] += np.eye(x.shape[1]) / 1.0
    step = np.linalg.solve(h, grad)
    theta = np.concatenate([[b], beta])
    assert np.max(np.abs(step) / np.maximum(np.abs(theta), 1e-3)) < 1e-4


def test_training_command_refuses_missing_label(spark, tmp_path):
    src = spark.read.parquet(f"{data_dir('odd')}/payments.parquet").drop("is_fraud").limit(10)
    path = str(tmp_path)
    src.write.parquet(f"{path}/payments.parquet")
    with pytest.raises(ValueError, match="is_fraud"):
        tj.train_fraud_model(spark, path)


def test_grids_and_trials():
    grid = tj.baseline_grids(40.0)
    fams = [f for f, _ in grid]
    assert len(grid) == 216 and fams.count("logistic") == 16 and fams.count("forest") == 72 and fams.count("boosted") == 128
    assert len({(f, json.dumps(p, sort_keys=True)) for f, p in grid}) == 216
    a, b = tj.draw_trials(150, 42), tj.draw_trials(150, 42)
    assert a == b and len(a) == 150
    for p in a:
        for name, (lo, hi) in tj.SEARCH_SPACE.items():
            assert lo <= p[name] <= hi


def test_small_grid_search_ranks_within_family(spark):
    base = data_dir("odd")
    grid = [("logistic", {"C": 1, "class_weight": "none"}), ("logistic", {"C": 0.01, "class_weight": "balanced"})]
    out = tj.select_baseline_model(spark, base, folds=2, grid=grid, parallelism=2).collect()
    assert sorted(r["rank"] for r in out) == [1, 2]
    assert all(r["cv_average_precision"] is not None for r in out)
