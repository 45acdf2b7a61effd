"""Stored tree ensembles: loading, scoring and exact contributions.

A model bundle is a row of ``model_registry`` (feature list, threshold,
feature settings, base margin) and its nodes in ``model_trees``. Trees are
model-sized, so they are read to the driver once and compiled:

* **Scoring** compiles the trees into padded node arrays; each Arrow batch
  walks all its rows down every tree at once with NumPy, so the cost per
  row is a few array lookups per tree level.
* **Contributions** (path-dependent TreeSHAP values) use the fact that the
  value of a feature set ``S`` restricted to one leaf is a product over the
  features on that leaf's path: a feature in ``S`` contributes its branch
  indicator, any other feature the cover share of the branch. The Shapley
  value of such a product game has a closed form in its elementary
  symmetric polynomials, evaluated with NumPy over Arrow batches in
  ``mapInArrow``; only the compiled leaves travel with the tasks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators.features import FeatureSettings, dummy_values
from cardsentry.session import ship_package
from cardsentry.sources.artifacts import read_json, write_json
from cardsentry.sources.schemas import MODEL_TREES
from cardsentry.sources.tables import read_table


@dataclass(slots=True)
class Node:
    node_id: int
    feature: str | None
    split: float | None
    left: int | None
    right: int | None
    leaf: float | None
    gain: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.left is None and self.right is None


@dataclass
class ModelBundle:
    """A stored model: its registry entry and, for tree ensembles, its trees."""

    model_name: str
    model_kind: str
    target: str
    default_threshold: float | None
    base_margin: float | None
    feature_columns: list
    settings: FeatureSettings
    trees: dict = field(default_factory=dict)

    def threshold(self, override: float | None = None) -> float:
        if override is not None:
            return float(override)
        return float(self.default_threshold) if self.default_threshold is not None else 0.5

    @property
    def has_trees(self) -> bool:
        return bool(self.trees)


def read_trees(spark, base_dir: str) -> DataFrame:
    """Tree nodes with repeated copies collapsed."""
    return read_table(spark, base_dir, "model_trees").dropDuplicates(["model_name", "tree_id", "node_id"])


def load_bundles(spark, base_dir: str, names=None) -> dict:
    """All (or the named) stored models with their trees, keyed by name."""
    reg = read_table(spark, base_dir, "model_registry")
    if names is not None:
        reg = reg.filter(F.col("model_name").isin(list(names)))
    bundles = {}
    for r in reg.collect():
        bundles[r["model_name"]] = ModelBundle(
            model_name=r["model_name"], model_kind=r["model_kind"], target=r["target"],
            default_threshold=r["default_threshold"], base_margin=r["base_margin"],
            feature_columns=list(r["feature_columns"] or []),
            settings=FeatureSettings.from_registry(r["new_account_days"], r["rolling_windows"]),
        )
    trees = read_trees(spark, base_dir)
    if names is not None:
        trees = trees.filter(F.col("model_name").isin(list(names)))
    add_trees(bundles, trees)
    return bundles


def add_trees(bundles: dict, nodes: DataFrame) -> None:
    """Put the stored nodes of the named models in place; a model's size bounds what is read."""
    for r in nodes.collect():
        if r["model_name"] in bundles:
            bundles[r["model_name"]].trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
                int(r["node_id"]), r["feature"], r["split_value"], r["left_child"], r["right_child"],
                r["leaf_value"], r["gain"], float(r["cover"]),
            )


def save_model(spark, bundle: ModelBundle, path: str, report: dict | None = None) -> str:
    """Store a model in a new folder: its trees as a table, and inputs, label name, threshold and feature settings as JSON."""
    rows = [(bundle.model_name, t, n.node_id, n.feature, n.split, n.left, n.right, n.leaf, n.gain, float(n.cover))
            for t, nodes in bundle.trees.items() for n in nodes.values()]
    spark.createDataFrame(rows, MODEL_TREES).coalesce(1).write.mode("errorifexists").parquet(f"{path}/trees")
    about = {
        "model_name": bundle.model_name, "model_kind": bundle.model_kind, "target": bundle.target, "default_threshold": bundle.default_threshold,
        "base_margin": bundle.base_margin, "feature_columns": bundle.feature_columns, "feature_settings": bundle.settings.to_dict(),
    }
    write_json(spark, f"{path}/manifest", {**about, "report": report or {}})
    return path


def load_model(spark, path: str) -> ModelBundle:
    """What ``save_model`` stored."""
    about = read_json(spark, f"{path}/manifest")
    about.pop("report")
    settings = about.pop("feature_settings")
    bundle = ModelBundle(**about, settings=FeatureSettings(
        settings["new_account_days"], tuple(settings["rolling_windows"]), tuple(settings["categorical_columns"])))
    add_trees({bundle.model_name: bundle}, spark.read.schema(MODEL_TREES).parquet(f"{path}/trees"))
    return bundle


def load_bundle(spark, base_dir: str, model_name: str) -> ModelBundle:
    bundles = load_bundles(spark, base_dir, [model_name])
    if model_name not in bundles:
        raise ValueError(f"no stored model named {model_name!r}")
    return bundles[model_name]


def input_vector(features: DataFrame, feature_columns) -> Column:
    """The model input in ``feature_columns`` order: a feature column, else its dummies entry, else 0."""
    present = set(features.columns) - {"transaction_id", "user_id", "is_fraud", "dummies"}
    parts = []
    for own, names in itertools.groupby(feature_columns, lambda name: name in present):
        if own:
            parts.append(F.array(*[F.col(name).cast("double") for name in names]))
        elif "dummies" in features.columns:
            parts.append(dummy_values(names))
        else:
            parts.append(F.array(*[F.lit(0.0) for _ in names]))
    return F.concat(*parts) if parts else F.array().cast("array<double>")


def fixed_side(n: Node, known_features) -> str | None:
    """The side every row takes at a node that cannot test a row, else None.

    A node with no feature or no split value sends every row right; a
    feature outside the model's inputs has value 0, so its branch is fixed.
    """
    if n.feature is None or n.split is None:
        return "right"
    if n.feature not in known_features:
        return "left" if 0.0 < n.split else "right"
    return None


@dataclass
class CompiledTrees:
    """Node arrays of every tree, padded to a common size, for vectorised descent."""

    feature: np.ndarray   # trees x nodes; index into the input matrix (d = constant 0 column)
    split: np.ndarray
    left: np.ndarray      # -1 at leaves
    right: np.ndarray
    value: np.ndarray
    depth: int


def compile_trees(bundle: ModelBundle) -> CompiledTrees:
    idx = {name: i for i, name in enumerate(bundle.feature_columns)}
    d = len(bundle.feature_columns)
    ids = sorted(bundle.trees)
    # The last place of every tree is the empty leaf that a missing child stands for.
    empty = max((max(t) + 1 for t in bundle.trees.values()), default=0)
    width = empty + 1
    shape = (len(ids), width)
    feature, split = np.full(shape, d), np.full(shape, np.inf)
    left, right, value = np.full(shape, -1), np.full(shape, -1), np.zeros(shape)
    depth = 0
    for row, tid in enumerate(ids):
        nodes = bundle.trees[tid]

        def visit(node_id, level):
            nonlocal depth
            n = nodes[node_id]
            depth = max(depth, level)
            if n.is_leaf:
                value[row, node_id] = float(n.leaf or 0.0)
                return
            left[row, node_id], right[row, node_id] = (empty if c is None else c for c in (n.left, n.right))
            side = fixed_side(n, idx)
            if side is not None:
                # Always the same child: compare the constant-0 column with +/-inf.
                feature[row, node_id], split[row, node_id] = d, (np.inf if side == "left" else -np.inf)
            else:
                feature[row, node_id], split[row, node_id] = idx[n.feature], float(n.split)
            depth = max(depth, level + 1)
            for child in (n.left, n.right):
                if child is not None:
                    visit(child, level + 1)

        visit(0, 0)
    return CompiledTrees(feature, split, left, right, value, depth)


def tree_margins(x: np.ndarray, trees: CompiledTrees, base_margin: float) -> np.ndarray:
    """Margin of every row: base margin plus the leaf reached in each tree.

    A row goes left when its value is strictly less than the split value; a
    missing (NaN) value goes right.
    """
    n = x.shape[0]
    xz = np.concatenate([x, np.zeros((n, 1))], axis=1)
    rows = np.arange(n)
    total = np.full(n, float(base_margin))
    for t in range(trees.feature.shape[0]):
        node = np.zeros(n, dtype=np.int64)
        f, s, lft, rgt = trees.feature[t], trees.split[t], trees.left[t], trees.right[t]
        for _ in range(trees.depth):
            inner = lft[node] >= 0
            if not inner.any():
                break
            go_left = xz[rows, f[node]] < s[node]
            node = np.where(inner, np.where(go_left, lft[node], rgt[node]), node)
        total += trees.value[t][node]
    return total


MARGIN_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("margin", T.DoubleType()),
])


def with_margin(features: DataFrame, bundle: ModelBundle) -> DataFrame:
    """``transaction_id, margin, fraud_proba`` = sigmoid(margin) for a tree ensemble.

    The compiled node arrays travel with the task; each Arrow batch is
    scored by walking all rows down each tree at once.
    """
    ship_package(features.sparkSession)
    compiled = compile_trees(bundle)
    d = len(bundle.feature_columns)
    base = float(bundle.base_margin or 0.0)
    inputs = features.select("transaction_id", input_vector(features, bundle.feature_columns).alias("x"))

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            margin = tree_margins(_matrix(batch, d), compiled, base)
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("transaction_id")), pa.array(margin)],
                names=["transaction_id", "margin"],
            )

    return inputs.mapInArrow(run, MARGIN_SCHEMA).withColumn("fraud_proba", probability(bundle))


def probability(bundle: ModelBundle) -> F.Column:
    """Fraud probability by ``margin``: log-odds of boosted trees, but a forest's sum is a share already."""
    margin = F.col("margin")
    return F.least(F.greatest(margin, F.lit(0.0)), F.lit(1.0)) if bundle.model_kind == "random_forest" else F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def vector_scores(rows: DataFrame, bundle: ModelBundle, keep=("transaction_id", "is_fraud")) -> DataFrame:
    """``keep`` columns plus ``score`` for rows whose ``vec`` holds the model's inputs in order."""
    ship_package(rows.sparkSession)
    compiled, width, base = compile_trees(bundle), len(bundle.feature_columns), float(bundle.base_margin or 0.0)
    inputs = rows.select(*keep, F.col("vec").alias("x"))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                margin = pa.array(tree_margins(_matrix(batch, width), compiled, base))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], margin], names=[*keep, "margin"])

    schema = T.StructType([*inputs.schema.fields[:-1], T.StructField("margin", T.DoubleType())])
    return inputs.mapInArrow(run, schema).select(*keep, probability(bundle).alias("score"))


# ---------------------------------------------------------------- contributions


@dataclass
class Leaf:
    value: float
    features: list          # model feature indices on the path (distinct)
    conditions: list        # per feature: [(split, go_left), ...]
    shares: list            # per feature: product of cover shares along the path


def compile_leaves(bundle: ModelBundle) -> list:
    idx = {name: i for i, name in enumerate(bundle.feature_columns)}
    leaves = []
    for tid in sorted(bundle.trees):
        nodes = bundle.trees[tid]

        def walk(node_id, path):
            if node_id is None:  # a missing child: a leaf that adds nothing
                return
            n = nodes[node_id]
            if n.is_leaf:
                feats, conds, shares = [], {}, {}
                for f, split, left, share in path:
                    if f not in conds:
                        feats.append(f)
                        conds[f], shares[f] = [], 1.0
                    conds[f].append((split, left))
                    shares[f] *= share
                leaves.append(Leaf(float(n.leaf or 0.0), feats, [conds[f] for f in feats], [shares[f] for f in feats]))
                return
            side = fixed_side(n, idx)
            if side is not None:
                walk(n.left if side == "left" else n.right, path)
                return
            f = idx[n.feature]
            cover = n.cover if n.cover else 1.0
            for child, other, left in ((n.left, n.right, True), (n.right, n.left, False)):
                # With one child missing, the other's rows are those that its own cover counts.
                share = nodes[child].cover / cover if child is not None else 1.0 - nodes[other].cover / cover
                walk(child, path + [(f, float(n.split), left, share)])

        walk(0, [])
    return leaves


def _weights(m: int) -> list:
    """Shapley weights |S|! (m - |S| - 1)! / m! for |S| = 0..m-1."""
    return [math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m) for s in range(m)]


def _sym_poly(avecs, bvals, n: int) -> list:
    """Coefficients of prod_f (b_f + a_f t) as row vectors: coef[k] = sum over |S| = k."""
    coef = [np.ones(n)]
    for a, b in zip(avecs, bvals):
        nxt = [coef[0] * b]
        for k in range(1, len(coef)):
            nxt.append(coef[k] * b + coef[k - 1] * a)
        nxt.append(coef[-1] * a)
        coef = nxt
    return coef


def base_value(bundle: ModelBundle, leaves=None) -> float:
    leaves = leaves if leaves is not None else compile_leaves(bundle)
    return float(bundle.base_margin or 0.0) + sum(l.value * float(np.prod(l.shares)) for l in leaves)


#: Up to so many features on a leaf's path, its effects are worked out once for every combination of branches.
TABLED_FEATURES = 10


def leaf_effects(leaf: Leaf, a: list, n: int) -> list:
    """Contribution of each feature on the leaf's path, for ``n`` rows whose branch indicators are ``a``."""
    m, b = len(leaf.features), leaf.shares
    w = _weights(m)
    out = []
    for i in range(m):
        coef = _sym_poly(a[:i] + a[i + 1:], b[:i] + b[i + 1:], n)
        out.append(leaf.value * (a[i] - b[i]) * sum(w[k] * coef[k] for k in range(m)))
    return out


def leaf_interactions(leaf: Leaf, a: list, n: int) -> list:
    """Interaction index of each pair ``(i, j)``, i < j, of features on the leaf's path."""
    m, b = len(leaf.features), leaf.shares
    w = [math.factorial(s) * math.factorial(m - s - 2) / math.factorial(m - 1) for s in range(m - 1)]
    out = []
    for i, j in itertools.combinations(range(m), 2):
        rest = [k for k in range(m) if k not in (i, j)]
        coef = _sym_poly([a[k] for k in rest], [b[k] for k in rest], n)
        out.append(leaf.value * (a[i] - b[i]) * (a[j] - b[j]) * sum(w[k] * coef[k] for k in range(m - 1)))
    return out


def effect_tables(leaves, effects) -> list:
    """For each leaf ``effects`` of all combinations of its branch indicators; None when they are too many."""
    tables = []
    for leaf in leaves:
        m = len(leaf.features)
        combinations = np.arange(1 << m) if m <= TABLED_FEATURES else None
        tables.append(None if combinations is None else effects(leaf, [(combinations >> i & 1).astype(float) for i in range(m)], len(combinations)))
    return tables


def _leaf_rows(x: np.ndarray, leaves, tables, effects) -> Iterator[tuple]:
    """Each leaf with a path, whether rows reach it, and its ``effects`` on every row of ``x``."""
    columns, n = np.ascontiguousarray(x.T), x.shape[0]
    sides: dict = {}
    for leaf, table in zip(leaves, tables):
        if not leaf.features:
            continue
        met = []
        for f, conds in zip(leaf.features, leaf.conditions):
            here = None
            for split, left in conds:
                if (f, split) not in sides:
                    below = columns[f] < split
                    sides[f, split] = ~below, below
                side = sides[f, split][left]
                here = side if here is None else here & side
            met.append(here)
        if table is None:
            yield leaf, np.logical_and.reduce(met), effects(leaf, [s.astype(float) for s in met], n)
            continue
        cell = np.zeros(n, np.int64)
        for i, s in enumerate(met):
            cell += s * np.int64(1 << i)
        yield leaf, cell == (1 << len(met)) - 1, [t[cell] for t in table]


def shap_matrix(x: np.ndarray, leaves, d: int, base: float, tables=None):
    """Per-row contributions ``phi`` (n x d) and margin for input matrix ``x``."""
    phi, margin = np.zeros((d, x.shape[0])), np.full(x.shape[0], base)
    for leaf, reached, effects in _leaf_rows(x, leaves, tables or effect_tables(leaves, leaf_effects), leaf_effects):
        margin += leaf.value * (reached - float(np.prod(leaf.shares)))
        for f, effect in zip(leaf.features, effects):
            phi[f] += effect
    return phi.T, margin


def interaction_sums(x: np.ndarray, leaves, d: int, tables=None) -> dict:
    """Each row's Shapley interaction index for each co-occurring feature pair."""
    acc: dict = {}
    for leaf, _, effects in _leaf_rows(x, leaves, tables or effect_tables(leaves, leaf_interactions), leaf_interactions):
        for (i, j), effect in zip(itertools.combinations(leaf.features, 2), effects):
            key = (min(i, j), max(i, j))
            if key in acc:
                acc[key] += effect
            else:
                acc[key] = effect
    return acc


SHAP_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("base_value", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("phi", T.ArrayType(T.DoubleType())),
])


def _matrix(batch: pa.RecordBatch, d: int) -> np.ndarray:
    vec = batch.column(batch.schema.get_field_index("x"))
    values = vec.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.nan_to_num(values, nan=np.nan).reshape(len(vec), d)


def shap_values(features: DataFrame, bundle: ModelBundle, with_inputs: bool = False) -> DataFrame:
    """``transaction_id, base_value, margin, phi`` for every row of ``features``, and on demand its model inputs ``x``."""
    ship_package(features.sparkSession)
    leaves = compile_leaves(bundle)
    d = len(bundle.feature_columns)
    base = base_value(bundle, leaves)
    inputs = features.select("transaction_id", input_vector(features, bundle.feature_columns).alias("x"))

    def run(batches):
        tables = effect_tables(leaves, leaf_effects)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, d)
            phi, margin = shap_matrix(x, leaves, d, base, tables)
            phi = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * d), pa.array(phi.ravel()))
            columns = {"transaction_id": batch.column("transaction_id"), "base_value": pa.array(np.full(batch.num_rows, base)), "margin": pa.array(margin), "phi": phi}
            yield pa.RecordBatch.from_pydict({**columns, "x": batch.column("x")} if with_inputs else columns)

    schema = T.StructType([*SHAP_SCHEMA.fields, inputs.schema["x"]]) if with_inputs else SHAP_SCHEMA
    return inputs.mapInArrow(run, schema)


INTERACTION_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("abs_sum", T.DoubleType()), T.StructField("rows", T.LongType()),
])


def interaction_batches(features: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Per-batch sums of |interaction| per feature pair (to be summed by the caller)."""
    ship_package(features.sparkSession)
    leaves = compile_leaves(bundle)
    d = len(bundle.feature_columns)
    inputs = features.select(input_vector(features, bundle.feature_columns).alias("x"))

    def run(batches):
        tables = effect_tables(leaves, leaf_interactions)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, d)
            acc = interaction_sums(x, leaves, d, tables)
            if not acc:
                continue
            keys = sorted(acc)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array([float(np.abs(acc[k]).sum()) for k in keys]), pa.array([batch.num_rows] * len(keys), pa.int64())],
                names=["i", "j", "abs_sum", "rows"],
            )

    return inputs.mapInArrow(run, INTERACTION_SCHEMA)
