"""Exact k-nearest neighbours in feature space without comparing all pairs.

Rows are dealt into blocks of about ``block_rows`` rows by a tree: each node
cuts the feature with the widest spread at its median. Every block, and every
branch of the tree, knows the box that its rows fill. A query starts in its own
block, which bounds how far its k-th neighbour can be. It then visits the
nearest other blocks, which tightens the bound, and last whatever blocks still
lie within it. The tree finds these blocks branch by branch, so a query never
looks at all of them, and no row carries more than its block's number.

Equal vectors are searched for once, and only the smallest ids among them can
be neighbours, so many copies of one vector cost no more than a few.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.features import dummy_values
from cardsentry.session import ship_package
from cardsentry.sources.sinks import fresh_output, write_parquet

CANDIDATE_SCHEMA = "transaction_id long, neighbour_id long, distance double"
NEIGHBOUR_SCHEMA = "transaction_id long, rank int, neighbour_id long, distance double"
#: The tree and its boxes travel with every task, so there is a limit to them; beyond it blocks get larger.
MAX_BLOCKS = 16_384
#: The tree's cuts are medians of about so many rows for each block; the boxes hold all rows.
SAMPLE_PER_BLOCK = 16
NEAREST_BLOCKS = 4


def vector_table(features: DataFrame, numeric_columns, label: str = "is_fraud") -> tuple:
    """``(transaction_id, label, vec)`` and the vector's column names.

    The vector is the numeric feature columns in order, then one 0/1 entry
    per dummies key seen anywhere in the input (code point order).
    """
    keys = []
    if "dummies" in features.columns:
        keys = sorted(r["k"] for r in features.select(F.explode(F.map_keys("dummies")).alias("k")).distinct().collect())
    vec = F.array(*[F.col(c).cast("double") for c in numeric_columns])
    vec = F.concat(vec, dummy_values(keys)) if keys else vec
    cols = [label] if label in features.columns else []
    return features.select("transaction_id", *cols, vec.alias("vec")), list(numeric_columns) + keys


def _block_top_k(queries: pd.DataFrame, refs: pd.DataFrame, k: int) -> pd.DataFrame:
    if queries.empty or refs.empty:
        return pd.DataFrame({"transaction_id": pd.Series(dtype="int64"), "neighbour_id": pd.Series(dtype="int64"),
                             "distance": pd.Series(dtype="float64")})
    refs = refs.drop_duplicates("transaction_id")
    q = np.stack(queries["vec"].to_numpy())
    r = np.stack(refs["vec"].to_numpy())
    qid = queries["transaction_id"].to_numpy()
    rid = refs["transaction_id"].to_numpy()
    centre = r.mean(axis=0)
    qc, rc = q - centre, r - centre
    out_q, out_n, out_d = [], [], []
    for start in range(0, len(q), 256):
        qs, ids = qc[start:start + 256], qid[start:start + 256]
        sq_q = (qs * qs).sum(1)[:, None]
        sq_r = (rc * rc).sum(1)[None, :]
        approx = np.maximum(sq_q + sq_r - 2.0 * qs @ rc.T, 0.0)
        take = min(k, len(rid))
        kth = np.partition(approx, take - 1, axis=1)[:, take - 1:take]
        slack = 1e-9 * (sq_q + sq_r.max()) + 1e-12
        for i in range(len(qs)):
            keep = approx[i] <= kth[i, 0] + slack[i, 0]
            cand = np.nonzero(keep)[0]
            if len(cand) == 0:
                continue
            diff = r[cand] - q[start + i]
            exact = np.sqrt((diff * diff).sum(1))
            order = np.lexsort((rid[cand], exact))[:take]
            out_q.append(np.full(len(order), ids[i]))
            out_n.append(rid[cand][order])
            out_d.append(exact[order])
    if not out_q:
        return _block_top_k(queries.iloc[0:0], refs.iloc[0:0], k)
    return pd.DataFrame({"transaction_id": np.concatenate(out_q).astype("int64"),
                         "neighbour_id": np.concatenate(out_n).astype("int64"),
                         "distance": np.concatenate(out_d)})


@dataclass
class BlockTree:
    """Cuts and boxes of a tree of blocks; node 0 is the root, and leaves have a block number."""

    dim: np.ndarray
    cut: np.ndarray
    left: np.ndarray  # -1 at leaves
    right: np.ndarray
    block: np.ndarray  # -1 at inner nodes
    low: np.ndarray  # nodes x dimensions: the smallest box around a node's rows
    high: np.ndarray

    def blocks_of(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        while True:
            going = np.flatnonzero(self.left[node] >= 0)
            if not len(going):
                return self.block[node]
            at = node[going]
            node[going] = np.where(x[going, self.dim[at]] < self.cut[at], self.left[at], self.right[at])

    def within(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, block) for all blocks whose box lies within a row's radius, nearest first for each row."""
        row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        found = []
        while len(row):
            away = np.concatenate([
                np.sqrt((np.maximum(np.maximum(self.low[n] - x[r], x[r] - self.high[n]), 0.0) ** 2).sum(axis=1))
                for r, n in zip(np.array_split(row, len(row) // 20_000 + 1), np.array_split(node, len(row) // 20_000 + 1))
            ])
            near = away <= radius[row] * (1 + 1e-9) + 1e-12
            row, node, away = row[near], node[near], away[near]
            leaf = self.left[node] < 0
            found.append((row[leaf], self.block[node[leaf]], away[leaf]))
            row, node = np.repeat(row[~leaf], 2), np.stack([self.left[node[~leaf]], self.right[node[~leaf]]], axis=1).ravel()
        row, block, away = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((block, away, row))
        return row[order], block[order]


def _cuts(sample: np.ndarray, blocks: int) -> BlockTree:
    """A tree with about ``blocks`` leaves that deals ``sample`` evenly; its boxes are still empty."""
    nodes: list = [[0, 0.0, -1, -1]]
    waiting = [(0, sample, blocks)]
    while waiting:
        node, x, leaves = waiting.pop()
        if leaves < 2 or len(x) < 2:
            continue
        for dim in np.argsort(-x.std(axis=0), kind="stable").tolist():
            values = np.unique(x[:, dim])
            if len(values) < 2:
                break  # no later dimension has more spread
            cut = np.median(x[:, dim])
            cut = cut if cut > values[0] else values[1]
            below = x[:, dim] < cut
            nodes[node] = [dim, cut, len(nodes), len(nodes) + 1]
            nodes += [[0, 0.0, -1, -1], [0, 0.0, -1, -1]]
            waiting += [(len(nodes) - 2, x[below], leaves // 2), (len(nodes) - 1, x[~below], leaves - leaves // 2)]
            break
    dim, cut, left, right = (np.array(c) for c in zip(*nodes))
    leaf = left < 0
    empty = np.full((len(nodes), sample.shape[1]), np.inf)
    return BlockTree(dim, cut, left, right, np.where(leaf, np.cumsum(leaf) - 1, -1), empty, -empty)


def _vectors(batch: pa.RecordBatch, column: int, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, width)


def block_tree(points: DataFrame, width: int, block_rows: int) -> BlockTree:
    """The tree for ``points`` (transaction_id, vec): cuts from a sample, boxes from all rows."""
    rows = points.count()
    blocks = min(-(-rows // block_rows), MAX_BLOCKS)
    every = max(1, rows // (SAMPLE_PER_BLOCK * blocks))
    chosen = points if every == 1 else points.where(F.pmod(F.xxhash64("transaction_id"), F.lit(every)) == 0)
    tree = _cuts(np.array([r.vec for r in chosen.select("vec").collect()], float).reshape(-1, width), blocks)

    def boxes(batches):
        low, high = np.full((len(tree.dim), width), np.inf), np.full((len(tree.dim), width), -np.inf)
        for batch in batches:
            x = _vectors(batch, 0, width)
            block = tree.blocks_of(x)
            np.minimum.at(low, block, x)
            np.maximum.at(high, block, x)
        used = np.flatnonzero(low[:, 0] <= high[:, 0])
        at = np.tile(np.arange(width), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width)), pa.array(at), pa.array(low[used].ravel()), pa.array(high[used].ravel())], names=["block", "dim", "low", "high"])

    leaf = np.flatnonzero(tree.left < 0)
    sides = points.select("vec").mapInArrow(boxes, "block long, dim long, low double, high double").groupBy("block", "dim").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    for r in sides.collect():
        tree.low[leaf[r.block], r.dim], tree.high[leaf[r.block], r.dim] = r.low, r.high
    for node in range(len(tree.dim) - 1, -1, -1):  # children come after their parent
        if tree.left[node] >= 0:
            ends = [tree.left[node], tree.right[node]]
            tree.low[node], tree.high[node] = tree.low[ends].min(axis=0), tree.high[ends].max(axis=0)
    return tree


def _visits(queries: DataFrame, tree: BlockTree, width: int, first: int, last: int | None) -> DataFrame:
    """(_blk, transaction_id, vec) of the ``first`` to ``last`` nearest blocks within each query's radius, its own left out."""

    def visit(batches):
        for batch in batches:
            x, radius = _vectors(batch, 1, width), batch.column(2).to_numpy(zero_copy_only=False)
            row, block = tree.within(x, radius)
            other = block != tree.blocks_of(x)[row]
            row, block = row[other], block[other]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            chosen = (place >= first) & (place < (len(tree.dim) if last is None else last))
            rows = pa.array(row[chosen])
            yield pa.RecordBatch.from_arrays([pa.array(block[chosen]), batch.column(0).take(rows), batch.column(1).take(rows)], names=["_blk", "transaction_id", "vec"])

    return queries.select("transaction_id", "vec", "_radius").mapInArrow(visit, "_blk long, transaction_id long, vec array<double>")


def _in_blocks(rows: DataFrame, tree: BlockTree, width: int) -> DataFrame:
    def deal(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(tree.blocks_of(_vectors(batch, 1, width))), *batch.columns], names=["_blk", "transaction_id", "vec"])

    return rows.select("transaction_id", "vec").mapInArrow(deal, "_blk long, transaction_id long, vec array<double>")


def _cogroup_top_k(queries: DataFrame, refs: DataFrame, k: int) -> DataFrame:
    def run(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        return _block_top_k(q, r, k)

    return queries.groupBy("_blk").cogroup(refs.groupBy("_blk")).applyInPandas(run, CANDIDATE_SCHEMA)


def nearest_neighbours(
    queries: DataFrame, refs: DataFrame | None = None, k: int = 5, block_rows: int = 2000, exact: bool = True,
    exclude_self: bool = True,
) -> DataFrame:
    """``(transaction_id, rank, neighbour_id, distance)``: each query's k nearest refs, ties to the smaller id.

    ``queries`` and ``refs`` have ``transaction_id`` and ``vec``; by default
    the queries are their own references and a row is never its own
    neighbour. With ``exact=False`` only the nearest few blocks are visited,
    an approximate search for very large inputs. Repeated rows count once.
    Without queries or references the result is empty.
    """
    spark = queries.sparkSession
    ship_package(spark)
    refs = queries if refs is None else refs
    wanted = k + exclude_self
    # Of equal vectors only the smallest ids can be among a query's neighbours.
    same = Window.partitionBy("vec").orderBy("transaction_id")
    points = refs.select("transaction_id", "vec").distinct().withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= wanted).drop("_n")
    points = write_parquet(points, fresh_output(spark, "neighbour_points"))
    one = points.first()
    if one is None:
        return spark.createDataFrame([], NEIGHBOUR_SCHEMA)
    width = len(one.vec)
    tree = block_tree(points, width, block_rows)
    points = write_parquet(_in_blocks(points, tree, width), fresh_output(spark, "neighbour_blocks"))
    asked = queries.select("transaction_id", "vec").distinct()
    kinds = write_parquet(asked.groupBy("vec").agg(F.min("transaction_id").alias("transaction_id")), fresh_output(spark, "neighbour_queries"))

    found = write_parquet(_cogroup_top_k(_in_blocks(kinds, tree, width), points, wanted), fresh_output(spark, "neighbours_found"))
    for first, last in ((0, NEAREST_BLOCKS), (NEAREST_BLOCKS, None)) if exact else ((0, NEAREST_BLOCKS),):
        # A query's radius is the distance of its last neighbour so far; with too few of them all blocks are near.
        reach = found.groupBy("transaction_id").agg(F.count("*").alias("_c"), F.max("distance").alias("_d")).where(F.col("_c") >= wanted)
        bounded = kinds.join(reach, "transaction_id", "left").withColumn("_radius", F.coalesce("_d", F.lit(float("inf"))))
        more = _cogroup_top_k(_visits(bounded, tree, width, first, last), points, wanted)
        best = Window.partitionBy("transaction_id").orderBy("distance", "neighbour_id")
        found = found.unionByName(more).withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= wanted).drop("_n")
        found = write_parquet(found, fresh_output(spark, "neighbours_found"))

    answers = asked.join(kinds.select("vec", F.col("transaction_id").alias("_kind")), "vec").select("transaction_id", "_kind")
    answers = answers.join(found.withColumnRenamed("transaction_id", "_kind"), "_kind")
    if exclude_self:
        answers = answers.where("neighbour_id <> transaction_id")
    rank = F.row_number().over(Window.partitionBy("transaction_id").orderBy("distance", "neighbour_id")).cast("int")
    return answers.select("transaction_id", rank.alias("rank"), "neighbour_id", "distance").where(F.col("rank") <= k)
