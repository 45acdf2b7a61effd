"""Training jobs: single model fits, the training command, rebalanced final model,
candidate comparison, grid search and random search.

Every fit reads written feature tables (the lineage is cut before the
iterative jobs) and is scored on the untouched test split.
"""

from __future__ import annotations

import itertools
import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.operators import features as fe
from cardsentry.operators import metrics as mt
from cardsentry.operators import models as md
from cardsentry.operators import splits
from cardsentry.operators import trees as tr
from cardsentry.operators.boosting import BoostingSettings, fit_boosted, fit_randomised
from cardsentry.operators.encode import impute
from cardsentry.operators.neighbours import vector_table
from cardsentry.operators.preprocess import BaselinePreprocessor, exact_medians
from cardsentry.session import checkpoint_dir
from cardsentry.sources.artifacts import write_json
from cardsentry.sources.sinks import fresh_output, read_csv, write_csv, write_parquet
from cardsentry.sources.tables import distinct_payments, read_table, read_transactions, require_columns, table_path

HAND_TUNED = BoostingSettings(400, 0.05, 4, 0.7, 0.7, min_child_weight=12, min_split_gain=3, fraud_weight=12)
TUNED = BoostingSettings(360, 0.0899, 3, 0.999, 0.542, min_child_weight=16, min_split_gain=6.83)


def split_vectors(payments: DataFrame, seed: int = 42) -> tuple[DataFrame, list]:
    """Serving features as model vectors with their split, written once, and the vectors' feature names."""
    spark = payments.sparkSession
    checkpoint_dir(spark)
    # Category names, the split and the vectors each read the features: written once, they are built once.
    feats = write_parquet(fe.build_serving(payments), fresh_output(spark, "serving_features"))
    vec, names = vector_table(feats, fe.serving_feature_columns())
    split = splits.stratified_split(vec.select("transaction_id", "is_fraud"), 0.2, seed).select("transaction_id", "split")
    return write_parquet(vec.join(split, "transaction_id"), fresh_output(spark, "split_serving")), names


def split_serving(spark: SparkSession, base_dir: str, seed: int = 42) -> tuple[DataFrame, list]:
    return split_vectors(read_table(spark, base_dir, "payments"), seed)


def training_rows(data: DataFrame, scheme="none") -> DataFrame:
    """Rows of the training split with their class weight."""
    return splits.with_weights(data.filter(F.col("split") == "train"), scheme)


def split_research(spark: SparkSession, base_dir: str, seed: int = 42) -> tuple[DataFrame, list]:
    """Research features, gaps filled with training medians, as vectors with their split."""
    checkpoint_dir(spark)
    feats = fe.build_research(read_table(spark, base_dir, "payments"))
    split = splits.stratified_split(feats.select("transaction_id", "is_fraud"), 0.2, seed).select("transaction_id", "split")
    feats = write_parquet(feats.join(split, "transaction_id"), fresh_output(spark, "split_research"))
    numeric = fe.serving_feature_columns() + list(fe.RESEARCH_EXTRA)
    medians = exact_medians(feats.filter(F.col("split") == "train"), numeric)
    filled = impute(feats, {c: v for c, v in medians.items() if v is not None})
    vec, names = vector_table(filled, numeric)
    return write_parquet(vec.join(filled.select("transaction_id", "split"), "transaction_id"), fresh_output(spark, "split_research_vec")), names


def _test_scores(model, data: DataFrame) -> DataFrame:
    test = md.model_input(data.filter(F.col("split") == "test"))
    return md.fraud_scores(model, test)


def fit_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hand-tuned boosted trees, fitted on training rows, scoring the test rows."""
    data, names = split_serving(spark, base_dir)
    return _test_scores(fit_boosted(training_rows(data), HAND_TUNED, names), data)


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """300 class-balanced trees of depth at most 12, square-root feature sampling."""
    data, _ = split_serving(spark, base_dir)
    model = md.fit_forest(md.model_input(data.filter(F.col("split") == "train")), 300, 12, "balanced")
    return _test_scores(model, data)


def fit_extra_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """300 class-balanced trees with random thresholds, grown on all training rows without resampling."""
    data, names = split_serving(spark, base_dir)
    return _test_scores(fit_randomised(training_rows(data, "balanced"), names, 300), data)


HIST = BoostingSettings(100, 0.1, 10, l2=1.0, max_bins=255)
DEPTH6 = BoostingSettings(400, 0.05, 6)


def fit_hist_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosting on features binned into at most 255 bins: 100 trees of depth at most 10, rate 0.1, L2 leaf penalty 1."""
    data, names = split_serving(spark, base_dir)
    return _test_scores(fit_boosted(training_rows(data), HIST, names), data)


def fit_depth6_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """400 boosting rounds of depth 6 with rate 0.05 on the one-hot encoded features."""
    data, names = split_serving(spark, base_dir)
    return _test_scores(fit_boosted(training_rows(data), DEPTH6, names), data)


def fit_logistic(spark: SparkSession, base_dir: str, c: float = 1.0, scheme: str = "none") -> DataFrame:
    """L2 logistic regression on the baseline preprocessing: one row per coefficient."""
    from cardsentry.plans.prep_jobs import preprocess_features

    prep = write_parquet(preprocess_features(spark, base_dir), fresh_output(spark, "logistic_input"))
    data = splits.with_weights(md.model_input(prep, "features"), scheme)
    model = md.fit_logistic(data.drop("weight"), c, scheme)
    beta, b = md.polish_logistic(data, model.coefficients.toArray(), model.intercept, c)
    rows = [(-1, float(b))] + [(i, float(v)) for i, v in enumerate(beta)]
    return spark.createDataFrame(rows, "term_index int, coefficient double")


def _report(scores: DataFrame, threshold: float) -> DataFrame:
    # Several measures read the scores: written once, the model runs once.
    scores = write_parquet(scores, fresh_output(scores.sparkSession, "test_scores"))
    rows = scores.withColumn("model_name", F.lit("model")).withColumn("pred", mt.decision(F.col("score"), F.lit(threshold)))
    cells = mt.confusion_cells(rows, ["model_name"])
    areas = mt.area_measures(mt.score_steps(rows, ["model_name"]), ["model_name"])
    return cells.withColumns(mt.rate_columns()).join(areas, "model_name")


TRAINED = BoostingSettings(450, 0.05, 4, 0.9, 0.9)


def train_from_file(spark: SparkSession, path: str, output: str | None = None, threshold: float = 0.5, settings: BoostingSettings = TRAINED) -> tuple[tr.ModelBundle, str, DataFrame]:
    """The training command on a named file of labelled payments (CSV with a header, or Parquet).

    Builds serving features, splits them, weights frauds by the class ratio,
    fits boosted trees on the training rows and stores the model, with the
    classification report of the test rows, under ``output``. Returns the
    model, its folder and the test results.
    """
    payments = read_transactions(spark, path)
    require_columns(payments, ["transaction_time", "is_fraud"], "training data")
    data, names = split_vectors(payments)
    n_neg, n_pos = splits.class_counts(data.filter(F.col("split") == "train"))
    settings = replace(settings, fraud_weight=n_neg / n_pos if n_pos else 1.0)
    bundle = fit_boosted(training_rows(data), settings, names)
    bundle.default_threshold = threshold
    root = tr.save_model(spark, bundle, output or fresh_output(spark, "fraud_model"), {"boosting": settings.to_dict()})
    report = _report(_test_scores(bundle, data), threshold)
    write_parquet(classification_rows(report), f"{root}/classification_report")
    n_test = data.filter(F.col("split") == "test").agg(F.count(F.lit(1)).alias("n"), F.sum("is_fraud").alias("f")).first()
    report = report.select(
        F.lit(n_neg + n_pos).cast("bigint").alias("n_train"), F.lit(int(n_test["n"])).cast("bigint").alias("n_test"),
        F.lit(int(n_test["f"] or 0)).cast("bigint").alias("test_frauds"),
        "roc_auc", "average_precision", "precision", "recall", "f1",
    )
    return bundle, root, report


def train_fraud_model(spark: SparkSession, base_dir: str, output: str | None = None, threshold: float = 0.5) -> DataFrame:
    """The training command: features, split, fraud weight, 450 boosted trees, test report, stored model."""
    return train_from_file(spark, table_path(base_dir, "payments"), output, threshold)[2]


def score_file(spark: SparkSession, path: str, model: str, output: str | None = None, threshold: float | None = None) -> DataFrame:
    """Score a named file of payments with the stored model in folder ``model``; write CSV with a header and read it back.

    Features come from the scored file alone, with the model's settings; its
    inputs are found by name. All columns of the file come back unchanged,
    except a label, which plays no part. Repeats collapse to one row.
    """
    bundle = tr.load_model(spark, model)
    payments = read_transactions(spark, path)
    payments = distinct_payments(payments.drop(bundle.target))
    scored = tr.with_margin(fe.build_serving(payments, bundle.settings), bundle).select("transaction_id", "fraud_proba")
    flagged = F.when(F.col("fraud_proba") >= bundle.threshold(threshold), 1).otherwise(0)
    out = payments.join(scored, "transaction_id").select(*payments.columns, "fraud_proba", flagged.alias("fraud_pred"))
    return read_csv(spark, write_csv(out, output or fresh_output(spark, "scored_file")), out.schema)


def train_and_score_files(spark: SparkSession, base_dir: str, threshold: float | None = None) -> DataFrame:
    """Train on the file of labelled payments, store the model, and score the file of pending payments with it."""
    _, model, _ = train_from_file(spark, table_path(base_dir, "payments"))
    return score_file(spark, table_path(base_dir, "pending_payments"), model, threshold=threshold)


def classification_rows(report: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p0, r0, f0 = mt.safe_ratio(tn, tn + fn), mt.safe_ratio(tn, tn + fp), mt.safe_ratio(2 * tn, 2 * tn + fn + fp)
    p1, r1, f1 = F.col("precision"), F.col("recall"), F.col("f1")
    s0, s1 = tn + fp, tp + fn

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("bigint").alias("support"))

    return report.select(F.explode(F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), F.col("accuracy"), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", mt.safe_ratio(p0 * s0 + p1 * s1, n), mt.safe_ratio(r0 * s0 + r1 * s1, n), mt.safe_ratio(f0 * s0 + f1 * s1, n), n),
    )).alias("r")).select("r.*")


def train_rebalanced_model(spark: SparkSession, base_dir: str, output: str | None = None, threshold: float = 0.30) -> DataFrame:
    """Tuned boosted trees on the rebalanced training rows, judged on untouched test rows at 0.30."""
    from cardsentry.plans.resample_jobs import rebalance

    checkpoint_dir(spark)
    out = rebalance(spark, base_dir)
    n_neg, n_pos = splits.class_counts(out["train"])
    settings = replace(TUNED, fraud_weight=n_neg / n_pos if n_pos else 1.0)
    bundle = fit_boosted(splits.with_weights(out["train"], "none"), settings, out["names"])
    bundle.default_threshold = threshold
    tr.save_model(spark, bundle, output or fresh_output(spark, "final_model"), {"boosting": settings.to_dict(), "medians": out["medians"]})
    # The test rows keep their feature columns; the model finds its inputs by name.
    scores = tr.with_margin(out["test"], bundle).select("transaction_id", F.col("fraud_proba").alias("score"))
    report = _report(scores.join(out["test"].select("transaction_id", "is_fraud"), "transaction_id"), threshold)
    return report.select(
        F.col("n").alias("n_test"), (F.col("tp") + F.col("fn")).alias("test_frauds"), "tp", "fp", "fn", "tn",
        "recall", "precision", "roc_auc", "average_precision",
    )


def backtest_fraud_model(spark: SparkSession, base_dir: str, settings: BoostingSettings = TRAINED, threshold: float = 0.5) -> DataFrame:
    """Test the training recipe on the future: fit on all payments before a quarter, judge on that quarter's.

    Features look back only, so they are built once. The model's inputs are
    those categories that its training rows hold, so later payments play no
    part in a quarter's row. Quarters are fitted side by side. A quarter whose
    training rows hold one class only has counts but no measures.
    """
    feats = fe.build_serving(read_table(spark, base_dir, "payments"), keep=["_us"]).filter("_us IS NOT NULL")
    quarter = F.trunc(F.timestamp_micros("_us"), "quarter").alias("quarter")
    feats = write_parquet(feats.select("*", quarter).drop("_us"), fresh_output(spark, "backtest_features"))
    counts = {r.quarter: (r.n, r.frauds) for r in feats.groupBy("quarter").agg(F.count("*").alias("n"), F.sum("is_fraud").alias("frauds")).collect()}
    quarters = sorted(counts)
    before = {q: tuple(sum(counts[p][i] for p in quarters if p < q) for i in (0, 1)) for q in quarters}

    def judge(q):
        n, frauds = before[q]
        rows, names = vector_table(feats.filter(F.col("quarter") < F.lit(q)), fe.serving_feature_columns())
        own = replace(settings, fraud_weight=(n - frauds) / frauds)
        bundle = fit_boosted(splits.with_weights(rows, "none"), own, names)
        test = feats.filter(F.col("quarter") == F.lit(q))
        scores = tr.with_margin(test, bundle).select("transaction_id", F.col("fraud_proba").alias("score"))
        return _report(scores.join(test.select("transaction_id", "is_fraud"), "transaction_id"), threshold).first()

    able = [q for q in quarters[1:] if 0 < before[q][1] < before[q][0]]
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = dict(zip(able, pool.map(judge, able)))
    measures = ("roc_auc", "average_precision", "precision", "recall", "f1")
    rows = [(q, *map(int, before[q] + counts[q]), *(found[q][m] if q in found else None for m in measures)) for q in quarters[1:]]
    schema = "quarter date, n_train bigint, train_frauds bigint, n_test bigint, test_frauds bigint, " + ", ".join(f"{m} double" for m in measures)
    return spark.createDataFrame(rows, schema)


def retrain_on_judged_payments(
    spark: SparkSession, base_dir: str, cutoff: str = "2025-01-25T00:00:00Z", model_name: str = "gbt_tuned_v4",
    output: str | None = None, settings: BoostingSettings = TRAINED,
) -> DataFrame:
    """Fit the training recipe on payments and on the posted records judged before ``cutoff``; compare it with the stored model.

    Both are tested on the judged records received from the cutoff on. The new
    model is written to ``retrained`` under ``output``, and ``in_use`` there names
    the better one; the stored model stays as it is.
    """
    from cardsentry.plans.ingest_jobs import submissions

    output, start = output or fresh_output(spark, "retrained_model"), F.lit(cutoff).cast("timestamp")
    payments, labels = read_table(spark, base_dir, "payments"), read_table(spark, base_dir, "submission_labels")
    records = write_parquet(submissions(spark, base_dir), fresh_output(spark, "posted_records"))

    def judged(rows: DataFrame, judgements: DataFrame) -> DataFrame:
        latest = judgements.groupBy("submission_id").agg(F.max_by("is_fraud", F.struct("labelled_at", "is_fraud")).alias("is_fraud"))
        return rows.join(latest, "submission_id").drop("submission_id", "received_at")

    early = judged(records.filter(F.col("received_at") < start), labels.filter(F.col("labelled_at") < start))
    late = write_parquet(judged(records.filter(F.col("received_at") >= start), labels), fresh_output(spark, "test_records"))
    train = write_parquet(fe.build_serving(payments).unionByName(fe.build_serving(early, past=payments)), fresh_output(spark, "retraining_features"))
    n_neg, n_pos = splits.class_counts(train)
    rows, names = vector_table(train, fe.serving_feature_columns())
    settings = replace(settings, fraud_weight=n_neg / n_pos if n_pos else 1.0)
    models = {"stored": tr.load_bundle(spark, base_dir, model_name), "retrained": fit_boosted(splits.with_weights(rows, "none"), settings, names)}
    tr.save_model(spark, models["retrained"], f"{output}/retrained", {"boosting": settings.to_dict(), "cutoff": cutoff})

    scores = [
        tr.with_margin(fe.build_serving(late, m.settings, past=payments), m).select("transaction_id", F.round("fraud_proba", 6).alias("score"), F.lit(name).alias("candidate"))
        for name, m in models.items()
    ]
    scored = write_parquet(scores[0].unionByName(scores[1]).join(late.select("transaction_id", "is_fraud"), "transaction_id"), fresh_output(spark, "candidate_scores"))
    areas = {r.candidate: r for r in mt.area_measures(mt.score_steps(scored, ["candidate"]), ["candidate"]).collect()}
    n_test, frauds = late.agg(F.count(F.lit(1)), F.coalesce(F.sum("is_fraud"), F.lit(0))).first()
    precision = {name: areas[name].average_precision if name in areas else None for name in models}
    best = "retrained" if (precision["retrained"] or 0.0) > (precision["stored"] or 0.0) else "stored"
    write_json(spark, f"{output}/in_use", {"candidate": best, "model": f"{output}/retrained" if best == "retrained" else model_name})
    out = [
        (name, int(n_neg + n_pos) if name == "retrained" else None, int(n_test), int(frauds), areas[name].roc_auc if name in areas else None, precision[name], int(name == best))
        for name in models
    ]
    return spark.createDataFrame(out, "candidate string, n_train bigint, n_test bigint, test_frauds bigint, roc_auc double, average_precision double, in_use int")


CANDIDATES = ("random_forest", "extra_trees", "hist_boosting", "depth6_boosting", "boosted_trees")


def compare_candidate_models(spark: SparkSession, base_dir: str, threshold: float = 0.5, parallelism: int = 5) -> DataFrame:
    """Fit five model families on research features and rank them by test F1."""
    data, names = split_research(spark, base_dir)
    train = training_rows(data)
    fits = {
        "random_forest": lambda: md.fit_forest(md.model_input(train.drop("weight")), 300, 12, "balanced"),
        "extra_trees": lambda: fit_randomised(training_rows(data, "balanced"), names, 300),
        "hist_boosting": lambda: fit_boosted(train, HIST, names),
        "depth6_boosting": lambda: fit_boosted(train, DEPTH6, names),
        "boosted_trees": lambda: fit_boosted(train, HAND_TUNED, names),
    }
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = dict(zip(fits, pool.map(lambda f: f(), fits.values())))
    scored = None
    for name, model in models.items():
        s = _test_scores(model, data).withColumn("candidate", F.lit(name))
        scored = s if scored is None else scored.unionByName(s)
    scored = write_parquet(scored, fresh_output(spark, "candidate_scores"))
    rows = scored.withColumn("pred", mt.decision(F.col("score"), F.lit(threshold)))
    cells = mt.confusion_cells(rows, ["candidate"]).withColumns(mt.rate_columns())
    areas = mt.area_measures(mt.score_steps(rows, ["candidate"]), ["candidate"])
    # Five rows, one per candidate.
    rank = F.row_number().over(Window.orderBy(F.col("f1").desc(), F.col("candidate").asc()))
    return cells.join(areas, "candidate").select(
        "candidate", rank.cast("int").alias("rank"), "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision"
    )


# ------------------------------------------------------------------ searches


def baseline_grids(pos_weight: float) -> list:
    """The 216 settings of the baseline study: (family, params)."""
    grid = []
    for c, w in itertools.product((0.01, 0.1, 1, 10), ("none", "balanced", "0.3/0.7", "0.2/0.8")):
        grid.append(("logistic", {"C": c, "class_weight": w}))
    for n, d, split, leaf, w in itertools.product((200, 400), (None, 10, 20), (2, 10), (1, 5), ("none", "balanced", "0.3/0.7")):
        grid.append(("forest", {"trees": n, "depth": d, "min_split": split, "min_leaf": leaf, "class_weight": w}))
    for n, d, lr, rs, cs, fw in itertools.product((300, 600), (3, 5), (0.05, 0.1), (0.8, 1.0), (0.8, 1.0), ("1", "0.7", "1.0", "1.3")):
        weight = 1.0 if fw == "1" else round(pos_weight * float(fw), 6)
        grid.append(("boosted", {"trees": n, "depth": d, "learning_rate": lr, "row_sample": rs, "column_sample": cs,
                                 "fraud_weight": weight, "weight_rule": fw}))
    return grid


def _fit_setting(family: str, p: dict, train: DataFrame):
    if family == "logistic":
        return md.fit_logistic(train, p["C"], p["class_weight"], max_iter=200, tol=1e-8)
    if family == "forest":
        # MLlib has no minimum rows to split; the minimum rows per leaf is kept.
        return md.fit_forest(train, p["trees"], p["depth"] or 30, p["class_weight"], features="sqrt", min_leaf=p["min_leaf"])
    s = BoostingSettings(p["trees"], p["learning_rate"], p["depth"], p["row_sample"], p["column_sample"], fraud_weight=p["fraud_weight"])
    rows = train.select("transaction_id", "is_fraud", vector_to_array("features").alias("vec"))
    names = [str(i) for i in range(len((rows.first() or {"vec": []})["vec"]))]
    return fit_boosted(splits.with_weights(rows, "none"), s, names)


def select_baseline_model(spark: SparkSession, base_dir: str, folds: int = 5, grid=None, parallelism: int = 4) -> DataFrame:
    """Grid search with stratified folds on average precision; preprocessing refitted per fold.

    Returns one row per setting with its mean fold average precision and its
    rank within the family; the best setting of each family is refitted on
    all training rows and a test leaderboard of the three is written.
    """
    from cardsentry.plans.feature_jobs import build_features_baseline

    checkpoint_dir(spark)
    base = build_features_baseline(spark, base_dir)
    split = splits.stratified_split(base.select("transaction_id", "is_fraud"), 0.2, 42).select("transaction_id", "split")
    data = write_parquet(base.join(split, "transaction_id"), fresh_output(spark, "baseline_search"))
    train = data.filter(F.col("split") == "train")
    fold_of = splits.stratified_folds(train.select("transaction_id", "is_fraud"), folds, 42).select("transaction_id", "fold")
    train = write_parquet(train.join(fold_of, "transaction_id"), fresh_output(spark, "baseline_folds"))
    n_neg, n_pos = splits.class_counts(train)
    settings = grid if grid is not None else baseline_grids(n_neg / n_pos if n_pos else 1.0)
    fold_data = []
    for f in range(folds):
        fit_rows, val_rows = train.filter(F.col("fold") != f), train.filter(F.col("fold") == f)
        prep = BaselinePreprocessor.fit(fit_rows)
        fit_vec = write_parquet(prep.transform(fit_rows), fresh_output(spark, f"baseline_fold{f}_fit"))
        val_vec = write_parquet(prep.transform(val_rows), fresh_output(spark, f"baseline_fold{f}_val"))
        fold_data.append((md.model_input(fit_vec, "features"), md.model_input(val_vec, "features")))

    def evaluate(item):
        family, p = item
        aps = []
        for fit_vec, val_vec in fold_data:
            model = _fit_setting(family, p, fit_vec)
            s = md.fraud_scores(model, val_vec).withColumn("model_name", F.lit("m"))
            aps.append(mt.area_measures(mt.score_steps(s, ["model_name"]), ["model_name"]).first()["average_precision"])
        valid = [a for a in aps if a is not None]
        return family, json.dumps(p, sort_keys=True), (sum(valid) / len(valid)) if valid else None

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(evaluate, settings))
    table = spark.createDataFrame(results, "family string, params string, cv_average_precision double")
    rank = F.row_number().over(Window.partitionBy("family").orderBy(F.col("cv_average_precision").desc_nulls_last(), "params"))
    ranked = table.withColumn("rank", rank.cast("int"))
    best = {r["family"]: json.loads(r["params"]) for r in ranked.filter(F.col("rank") == 1).collect()}
    prep = BaselinePreprocessor.fit(train)
    train_vec = md.model_input(prep.transform(train), "features")
    test_vec = md.model_input(prep.transform(data.filter(F.col("split") == "test")), "features")
    board = None
    for family, p in best.items():
        s = md.fraud_scores(_fit_setting(family, p, train_vec), test_vec).withColumn("model_name", F.lit(family))
        board = s if board is None else board.unionByName(s)
    if board is not None:
        rows = board.withColumn("pred", mt.decision(F.col("score"), F.lit(0.5)))
        cells = mt.confusion_cells(rows, ["model_name"]).withColumns(mt.rate_columns())
        areas = mt.area_measures(mt.score_steps(rows, ["model_name"]), ["model_name"])
        write_parquet(cells.join(areas, "model_name"), fresh_output(spark, "baseline_leaderboard"))
    return ranked


SEARCH_SPACE = {
    "trees": (200, 1500), "learning_rate": (0.01, 0.3), "depth": (2, 10), "row_sample": (0.5, 1.0),
    "column_sample": (0.5, 1.0), "min_split_gain": (0.0, 10.0), "min_child_weight": (1, 20), "fraud_weight": (5.0, 50.0),
}


def draw_trials(n: int, seed: int = 42) -> list:
    """Seeded random settings over the eight boosting parameters (Bergstra and Bengio, 2012)."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        p = {}
        for name, (lo, hi) in SEARCH_SPACE.items():
            p[name] = rng.randint(lo, hi) if isinstance(lo, int) and isinstance(hi, int) else rng.uniform(lo, hi)
        out.append(p)
    return out


def tune_boosted_model(spark: SparkSession, base_dir: str, trials: int = 150, seed: int = 42, parallelism: int = 2) -> DataFrame:
    """Random search scored by 0.6 recall + 0.4 F1 at 0.5 on a validation split of the training rows."""
    data, names = split_research(spark, base_dir)
    train = data.filter(F.col("split") == "train")
    inner = splits.stratified_split(train.select("transaction_id", "is_fraud"), 0.2, seed).select(
        "transaction_id", F.col("split").alias("inner")
    )
    train = write_parquet(train.join(inner, "transaction_id"), fresh_output(spark, "tuning_rows"))
    fit_rows = splits.with_weights(train.filter(F.col("inner") == "train"), "none")
    val_rows = train.filter(F.col("inner") == "test")
    params = draw_trials(trials, seed)

    def run(i):
        p = params[i]
        s = BoostingSettings(p["trees"], p["learning_rate"], p["depth"], p["row_sample"], p["column_sample"],
                                p["min_child_weight"], p["min_split_gain"], p["fraud_weight"], seed=seed)
        scores = md.fraud_scores(fit_boosted(fit_rows, s, names), val_rows)
        rows = scores.withColumn("g", F.lit(0)).withColumn("pred", mt.decision(F.col("score"), F.lit(0.5)))
        c = mt.confusion_cells(rows, ["g"]).withColumns(mt.rate_columns()).first()
        return i, json.dumps(p, sort_keys=True), 0.6 * c["recall"] + 0.4 * c["f1"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, range(trials)))
    best = max(results, key=lambda r: (r[2], -r[0]))[0] if results else None
    rows = [(i, p, o, 1 if i == best else 0) for i, p, o in results]
    return spark.createDataFrame(rows, "trial int, params string, objective double, is_best int")
