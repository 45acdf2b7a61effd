import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.operators import neighbours
from cardsentry.operators.neighbours import nearest_neighbours


def brute(ids, x, k):
    out = {}
    for i, a in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        order = sorted((d[j], ids[j]) for j in range(len(ids)) if j != i)[:k]
        out[a] = [(n, dist) for dist, n in order]
    return out


def as_df(spark, ids, x, labels=None):
    rows = [(int(i), [float(v) for v in row]) + ((int(labels[n]),) if labels is not None else ()) for n, (i, row) in enumerate(zip(ids, x))]
    schema = "transaction_id long, vec array<double>" + (", is_fraud int" if labels is not None else "")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("block_rows", [3, 7, 1000])
def test_exact_neighbours_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 4)) * np.array([100.0, 1.0, 1.0, 0.1])
    x[10] = x[11]  # identical vectors are neighbours at distance 0
    x[20:23, 0] = 5.0  # ties along the split axis
    ids = np.arange(100, 160)
    got = nearest_neighbours(as_df(spark, ids, x), k=5, block_rows=block_rows).collect()
    want = brute(ids, x, 5)
    table = {}
    for r in got:
        table.setdefault(r["transaction_id"], []).append((r["rank"], r["neighbour_id"], r["distance"]))
    for tid, exp in want.items():
        rows = sorted(table[tid])
        assert [n for _, n, _ in rows] == [n for n, _ in exp]
        assert [d for _, _, d in rows] == pytest.approx([d for _, d in exp])


def test_compared_pairs_grow_far_slower_than_their_number():
    rng = np.random.default_rng(3)
    share = []
    for rows in (2_000, 32_000):
        x = rng.normal(size=(rows, 6)) * np.array([1000.0, 300.0, 50.0, 1.0, 1.0, 0.1])
        tree = neighbours._cuts(x[::4], rows // 50)
        block = tree.blocks_of(x)
        for node in range(len(tree.dim) - 1, -1, -1):
            if tree.left[node] < 0:
                own = x[block == tree.block[node]]
                tree.low[node], tree.high[node] = own.min(axis=0), own.max(axis=0)
            else:
                ends = [tree.left[node], tree.right[node]]
                tree.low[node], tree.high[node] = tree.low[ends].min(axis=0), tree.high[ends].max(axis=0)
        some = x[:200]
        radius = np.array([np.partition(((x - q) ** 2).sum(axis=1), 6)[6] ** 0.5 for q in some])
        seen = np.bincount(block)[tree.within(some, radius)[1]].sum()
        share.append(seen / (len(some) * rows))
    assert share[1] < share[0] / 5 and share[1] < 0.02


def test_vectors_look_up_all_categories_at_once(spark):
    rows = [(i, float(i), {f"c_{i:02}": 1}) for i in range(30)]
    feats = spark.createDataFrame(rows, "transaction_id long, amount double, dummies map<string,int>")
    table, names = neighbours.vector_table(feats, ["amount"])
    assert names == ["amount", *[f"c_{i:02}" for i in range(30)]]
    assert all(r.vec == [float(r.transaction_id), *[float(i == r.transaction_id) for i in range(30)]] for r in table.collect())
    assert table._jdf.queryExecution().optimizedPlan().toString().count("dummies") < 10
