import itertools
import json
import math
import random

import numpy as np
import pytest

from cardsentry.operators import trees as tr
from cardsentry.operators.features import FeatureSettings
from cardsentry.plans import feature_jobs as fj
from tests.conftest import data_dir


def bundle_from(trees, features, base=0.0):
    b = tr.ModelBundle("m", "boosted_trees", "is_fraud", 0.5, base, list(features), FeatureSettings())
    for t, nodes in trees.items():
        b.trees[t] = {n.node_id: n for n in nodes}
    return b


def inner(i, f, s, l, r, cover):
    return tr.Node(i, f, s, l, r, None, 1.0, cover)


def leaf(i, v, cover):
    return tr.Node(i, None, None, None, None, v, None, cover)


def value_of_set(nodes, x, names, S, node=0):
    if node is None:  # a missing child is a leaf without a value
        return 0.0
    n = nodes[node]
    if n.left is None and n.right is None:
        return n.leaf or 0.0
    if n.feature is None or n.split is None:
        return value_of_set(nodes, x, names, S, n.right)
    if n.feature in S:
        nxt = n.left if x[names.index(n.feature)] < n.split else n.right
        return value_of_set(nodes, x, names, S, nxt)
    left = nodes[n.left].cover if n.left is not None else n.cover - nodes[n.right].cover
    right = nodes[n.right].cover if n.right is not None else n.cover - nodes[n.left].cover
    return (left * value_of_set(nodes, x, names, S, n.left) + right * value_of_set(nodes, x, names, S, n.right)) / n.cover


def brute_shap(bundle, x):
    names = bundle.feature_columns
    d = len(names)

    def v(S):
        return sum(value_of_set(t, x, names, S) for t in bundle.trees.values())

    phi = []
    for i, f in enumerate(names):
        others = [g for g in names if g != f]
        total = 0.0
        for k in range(d):
            for S in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                total += w * (v(set(S) | {f}) - v(set(S)))
        phi.append(total)
    return phi, bundle.base_margin + v(set()), bundle.base_margin + v(set(names))


def random_tree(rng, names, depth, start_cover=100.0):
    nodes, counter = [], [0]

    def grow(level, cover):
        i = counter[0]
        counter[0] += 1
        if level == depth or rng.random() < 0.2:
            nodes.append(leaf(i, rng.uniform(-2, 2), cover))
            return i
        nodes.append(None)
        share = rng.uniform(0.1, 0.9)
        left = grow(level + 1, cover * share)
        right = grow(level + 1, cover * (1 - share))
        nodes[i] = inner(i, rng.choice(names), rng.uniform(0, 1), left, right, cover)
        return i

    grow(0, start_cover)
    return nodes


def test_single_split_known_answer():
    b = bundle_from({0: [inner(0, "a", 0.5, 1, 2, 100.0), leaf(1, -1.0, 75.0), leaf(2, 3.0, 25.0)]}, ["a", "b"])
    x = np.array([[0.0, 7.0], [1.0, 7.0]])
    leaves = tr.compile_leaves(b)
    base = tr.base_value(b, leaves)
    phi, margin = tr.shap_matrix(x, leaves, 2, base)
    assert base == pytest.approx(0.0)
    assert phi[:, 0].tolist() == pytest.approx([-1.0, 3.0])
    assert phi[:, 1].tolist() == pytest.approx([0.0, 0.0])
    assert margin.tolist() == pytest.approx([-1.0, 3.0])


def pruned(rng, nodes):
    """The tree with some children and features missing."""
    for n in nodes:
        if n.left is not None and rng.random() < 0.3:
            setattr(n, rng.choice(["left", "right", "feature"]), None)
    return nodes


@pytest.mark.parametrize("whole", [True, False])
def test_contributions_match_brute_force_shapley(whole):
    rng = random.Random(3)
    names = ["a", "b", "c", "d"]
    trees = {t: random_tree(rng, names, depth=4) for t in range(4 if whole else 30)}
    if not whole:
        trees = {t: pruned(rng, nodes) for t, nodes in trees.items()}
    b = bundle_from(trees, names, base=-1.5)
    leaves = tr.compile_leaves(b)
    base = tr.base_value(b, leaves)
    xs = np.array([[rng.random() for _ in names] for _ in range(6)])
    phi, margin = tr.shap_matrix(xs, leaves, len(names), base)
    for row, x in enumerate(xs):
        want, want_base, want_margin = brute_shap(b, list(x))
        assert phi[row].tolist() == pytest.approx(want, abs=1e-9)
        assert base == pytest.approx(want_base)
        assert margin[row] == pytest.approx(want_margin)
        assert base + phi[row].sum() == pytest.approx(margin[row])
    assert tr.tree_margins(xs, tr.compile_trees(b), b.base_margin).tolist() == pytest.approx(margin.tolist())


def walk(nodes, values, node=0):
    # A node without a feature or split value sends the row right.
    # A missing child is a leaf, and a leaf without a value adds nothing.
    while node is not None:
        n = nodes[node]
        if n.left is None and n.right is None:
            return n.leaf or 0.0
        blind = n.feature is None or n.split is None
        node = n.right if blind or not values.get(n.feature, 0.0) < n.split else n.left
    return 0.0


def test_feature_json_round_trip(spark):
    base = data_dir("odd")
    feats = {r["transaction_id"]: r for r in fj.serving_features(spark, base).limit(200).collect()}
    js = {r["transaction_id"]: r["features_json"] for r in fj.feature_rows_json(spark, base).collect()}
    for tid, r in feats.items():
        obj = json.loads(js[tid])
        want = {c: r[c] for c in r.asDict() if c not in ("transaction_id", "user_id", "is_fraud", "dummies")}
        want.update({k: 1 for k in (r["dummies"] or {})})
        assert obj.keys() == want.keys()
        assert all(obj[k] == pytest.approx(want[k]) for k in want)


def test_interaction_index_matches_brute_force():
    rng = random.Random(11)
    names = ["a", "b", "c", "d"]
    b = bundle_from({t: random_tree(rng, names, depth=3) for t in range(3)}, names)
    leaves = tr.compile_leaves(b)
    x = np.array([[rng.random() for _ in names]])

    def v(S):
        return sum(value_of_set(t, list(x[0]), names, S) for t in b.trees.values())

    n = len(names)
    got = tr.interaction_sums(x, leaves, n)
    for i in range(n):
        for j in range(i + 1, n):
            others = [f for k, f in enumerate(names) if k not in (i, j)]
            total = 0.0
            for size in range(n - 1):
                for S in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(n - size - 2) / math.factorial(n - 1)
                    S = set(S)
                    total += w * (v(S | {names[i], names[j]}) - v(S | {names[i]}) - v(S | {names[j]}) + v(S))
            assert abs(got.get((i, j), np.zeros(1))[0]) == pytest.approx(abs(total), abs=1e-9), (i, j)


def test_tabled_effects_equal_those_worked_out_for_each_row():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 4))
    leaves = [tr.Leaf(0.7, [0, 2, 3], [[(0.1, True)], [(0.5, False), (1.5, True)], [(-0.2, False)]], [0.4, 0.3, 0.6]), tr.Leaf(-1.2, [1, 0], [[(0.0, True)], [(0.1, False)]], [0.5, 0.6])]
    by_row = [None] * len(leaves)
    for got, want in zip(tr.shap_matrix(x, leaves, 4, 0.25), tr.shap_matrix(x, leaves, 4, 0.25, by_row)):
        assert np.allclose(got, want, atol=1e-12)
    got, want = tr.interaction_sums(x, leaves, 4), tr.interaction_sums(x, leaves, 4, by_row)
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k], atol=1e-12) for k in want)
    assert all(len(t[0]) == 2 ** len(leaf.features) for t, leaf in zip(tr.effect_tables(leaves, tr.leaf_effects), leaves))


def test_contributions_come_with_the_model_inputs(spark):
    b = bundle_from({0: [inner(0, "a", 0.5, 1, 2, 100.0), leaf(1, -1.0, 75.0), leaf(2, 3.0, 25.0)]}, ["a", "b"])
    rows = spark.createDataFrame([(1, 0.0, 7.0), (2, 1.0, 8.0)], "transaction_id long, a double, b double")
    got = {r.transaction_id: (r.phi, r.x) for r in tr.shap_values(rows, b, with_inputs=True).collect()}
    assert got == {1: ([-1.0, 0.0], [0.0, 7.0]), 2: ([3.0, 0.0], [1.0, 8.0])}


def test_model_inputs_come_in_order_from_one_lookup(spark):
    rows = spark.createDataFrame([(1, 2.5, {"c_1": 1, "c_30": 1}), (2, None, {}), (3, 1.0, None)], "transaction_id long, amount double, dummies map<string,int>")
    names = ["c_30", "amount", *[f"c_{i}" for i in range(30)], "unknown"]
    got = rows.select("transaction_id", tr.input_vector(rows, names).alias("x"))
    assert {r.transaction_id: r.x for r in got.collect()} == {
        1: [1.0, 2.5, 0.0, 1.0, *[0.0] * 29], 2: [0.0, None, *[0.0] * 31], 3: [0.0, 1.0, *[0.0] * 31],
    }
    # A lookup for each name makes code that is too long to be compiled.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("dummies") < 10
    plain = rows.drop("dummies")
    assert plain.select(tr.input_vector(plain, ["c_1", "amount"]).alias("x")).first().x == [0.0, 2.5]
