"""A small convolutional text classifier in NumPy.

Symbols (bytes, or hashed words) are embedded; filters of several widths slide
over the whole text, and each filter's strongest answer anywhere goes into one
logistic score. Training follows the gradient through those answers only.
"""

from __future__ import annotations

import copy
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import BROADCAST_IDS, row_blocks, text_bytes, written

LEAST_STEPS = 500
#: How often all labelled documents are gone through after the first fit, and how fast the model then moves.
ROUNDS, LATER_RATE = 2, 0.002
#: Numbers of a vector that are added up in one piece.
SLICE = 1 << 16


class ConvNet:
    """``step`` symbols make a block; a filter covers ``width`` blocks and moves by one."""

    def __init__(self, symbols: int, dims: int, widths: tuple[int, ...], filters: int, step: int = 1, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.step, self.widths, self.filters = step, widths, filters
        self.parts = {"embedding": rng.normal(0, 0.5, (symbols, dims)), "out": rng.normal(0, 0.3, filters * len(widths)), "prior": np.zeros(1)}
        for w in widths:
            self.parts[f"filter{w}"] = rng.normal(0, (w * step * dims) ** -0.5, (w, step * dims, filters))
            self.parts[f"bias{w}"] = np.zeros(filters)
        self.parts = {k: v.astype(np.float32) for k, v in self.parts.items()}

    def with_parts(self, parts: dict[str, np.ndarray]) -> ConvNet:
        """A model of the same shape with copies of ``parts``."""
        other = copy.copy(self)
        other.parts = {k: v.copy() for k, v in parts.items()}
        return other

    def _blocks(self, ids: np.ndarray) -> np.ndarray:
        """Symbol numbers in rows of one block, padded with symbol 0 to the widest filter."""
        n = max(max(self.widths), -(-len(ids) // self.step))
        padded = np.zeros(n * self.step, np.int64)
        padded[: len(ids)] = ids
        return padded.reshape(n, self.step)

    def _pooled(self, blocks: np.ndarray, most: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer and where it is; long texts are taken in overlapping chunks."""
        best = np.full((len(self.widths), self.filters), -np.inf, np.float32)
        where = np.zeros(best.shape, np.int64)
        reach = max(self.widths) - 1
        for at in range(0, len(blocks) - reach, most):
            chunk = blocks[at : at + most + reach]
            x = self.parts["embedding"][chunk].reshape(len(chunk), -1)
            for i, w in enumerate(self.widths):
                kernel = self.parts[f"filter{w}"]
                answers = x[: len(x) - w + 1] @ kernel[0]
                for j in range(1, w):
                    answers += x[j : len(x) - w + 1 + j] @ kernel[j]
                top = answers.argmax(axis=0)
                value = answers[top, np.arange(self.filters)]
                better = value > best[i]
                best[i][better], where[i][better] = value[better], top[better] + at
        return np.maximum(best + np.array([self.parts[f"bias{w}"] for w in self.widths]), 0).ravel(), where

    def score(self, ids: np.ndarray) -> float:
        """Probability of label 1."""
        pooled, _ = self._pooled(self._blocks(ids))
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.parts["out"] + self.parts["prior"][0], -30, 30))))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 4, batch: int = 16, rate: float = 0.01, seed: int = 2, least_steps: int = LEAST_STEPS) -> ConvNet:
        """Minimise the logistic loss: Adam for the filters, Adagrad for the embeddings that a batch touches.

        Few texts are gone through more often, to make ``least_steps`` steps.
        """
        epochs = max(epochs, -(-least_steps * batch // max(len(texts), 1)))
        rng = np.random.default_rng(seed)
        dense = [k for k in self.parts if k != "embedding"]
        moments = {k: (np.zeros_like(self.parts[k]), np.zeros_like(self.parts[k])) for k in dense}
        squares = np.full(len(self.parts["embedding"]), 1e-4, np.float32)
        steps = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                grads = {k: np.zeros_like(self.parts[k]) for k in dense}
                touched = [x for row in order[at : at + batch] for x in self._backward(texts[row], float(labels[row]), grads)]
                steps += 1
                slow = rate * (1 - (epoch * len(order) + at) / (epochs * len(order)))
                for k, g in grads.items():
                    first, second = moments[k]
                    g /= batch
                    first += 0.1 * (g - first)
                    second += 0.001 * (g * g - second)
                    self.parts[k] -= slow * (first / (1 - 0.9**steps)) / (np.sqrt(second / (1 - 0.999**steps)) + 1e-7)
                if touched:
                    symbols, place = np.unique(np.concatenate([s for s, _ in touched]), return_inverse=True)
                    g = np.zeros((len(symbols), self.parts["embedding"].shape[1]), np.float32)
                    np.add.at(g, place, np.concatenate([x for _, x in touched]) / batch)
                    squares[symbols] += (g * g).mean(axis=1)
                    self.parts["embedding"][symbols] -= slow * g / np.sqrt(squares[symbols, None])
        return self

    def _backward(self, ids: np.ndarray, label: float, grads: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Add one text's gradients to ``grads``; yields symbols with the gradients of their embeddings."""
        blocks = self._blocks(ids)
        pooled, where = self._pooled(blocks)
        error = 1 / (1 + np.exp(-np.clip(pooled @ self.parts["out"] + self.parts["prior"][0], -30, 30))) - label
        grads["out"] += error * pooled
        grads["prior"] += error
        back = (error * self.parts["out"] * (pooled > 0)).reshape(where.shape).astype(np.float32)
        for i, w in enumerate(self.widths):
            used = np.flatnonzero(back[i])
            if not len(used):
                continue
            seen = blocks[where[i][used, None] + np.arange(w)]  # filter, block, symbol
            x = self.parts["embedding"][seen].reshape(len(used), w, -1)
            grads[f"filter{w}"][:, :, used] += (x * back[i][used, None, None]).transpose(1, 2, 0)
            grads[f"bias{w}"] += back[i]
            through = self.parts[f"filter{w}"][:, :, used].transpose(2, 0, 1) * back[i][used, None, None]
            yield seen.ravel(), through.reshape(seen.size, -1)


def labelled_documents(docs: DataFrame, labels: DataFrame, column: str, folds: int, held_out: int) -> DataFrame:
    """All labelled documents (doc_id, text, lang, label), written once.

    Documents whose crc32(doc_id) leaves ``held_out`` by ``folds`` are never
    among them. Of several labels of a document the most frequent counts, 1 in
    a tie; missing labels are ignored.
    """
    votes = labels.where(F.col(column).isin(0, 1)).groupBy("doc_id").agg(F.avg(column).alias("share"))
    votes = votes.where(F.crc32(F.col("doc_id").cast("string")) % folds != held_out).select("doc_id", (F.col("share") >= 0.5).cast("int").alias("label"))
    few = votes.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return written(docs.select("doc_id", "text", "lang").join(F.broadcast(votes) if few else votes, "doc_id"), "labelled")


def first_documents(labelled: DataFrame, rows: int) -> list:
    """Up to ``rows`` documents (text, lang, label) to start a model from, as many of either label as there are."""
    order = [F.xxhash64("doc_id"), "doc_id", "text"]
    halves = [labelled.where(f"label = {k}").orderBy(*order).limit(rows // 2) for k in (0, 1)]
    return halves[0].union(halves[1]).orderBy(*order).select("text", "lang", "label").collect()


def added_up(rows: DataFrame, vectors: Callable[[Iterator[pa.RecordBatch]], np.ndarray], last: Callable[[np.ndarray], np.ndarray] = np.asarray) -> np.ndarray | None:
    """Sum of the pairs of vectors (2, n) that ``vectors`` makes of each task's rows.

    Executors add them slice by slice and apply ``last`` to each sum, so the
    driver holds the result once, however many tasks there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (b for b in batches if b.num_rows)
        first = next(filled, None)
        if first is not None:
            found = vectors(itertools.chain([first], filled)).astype(np.float32)
            for at in range(0, found.shape[1], SLICE):
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([found[:, at : at + SLICE].tobytes()], pa.binary())], names=["at", "part"])

    slices = rows.mapInArrow(run, "at long, part binary").rdd.map(lambda r: (r.at, np.frombuffer(r.part, np.float32).reshape(2, -1)))
    sums = sorted(slices.reduceByKey(np.add).mapValues(last).collect(), key=lambda x: x[0])
    return np.concatenate([part for _, part in sums], axis=-1) if sums else None


def fit_on_all(model: ConvNet, labelled: DataFrame, encode: Callable[[], Callable[[np.ndarray, np.ndarray], list[np.ndarray]]]) -> ConvNet:
    """Go on fitting ``model`` with every row of ``labelled``, in parallel.

    Each task moves its own copy of the model along its documents, block by
    block. The copies' changes are averaged; the embedding of a symbol changes
    by the average over the tasks that have seen it.
    """
    empty = model.with_parts({})
    for _ in range(ROUNDS):
        sent = labelled.sparkSession.sparkContext.broadcast(model.parts)

        def changes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            own, symbols_of, rows = empty.with_parts(sent.value), encode(), 0
            for batch in batches:
                for part in row_blocks(batch, "text"):
                    rows += part.num_rows
                    own.fit(symbols_of(*text_bytes(part.column(0))), part.column(1).to_numpy(), epochs=1, rate=LATER_RATE, least_steps=0)
            change = np.concatenate([(own.parts[k] - sent.value[k]).ravel() for k in sent.value])
            moved = np.concatenate([np.repeat((own.parts[k] != sent.value[k]).any(axis=1), own.parts[k].shape[1]) if k == "embedding" else np.ones(own.parts[k].size, bool) for k in sent.value])
            return np.stack([change * rows, moved * np.float32(rows)])

        change = added_up(labelled.select("text", "label"), changes, lambda both: both[0] / np.maximum(both[1], 1))
        sent.destroy()
        at = 0
        for part in model.parts.values():
            part += change[at : at + part.size].reshape(part.shape)
            at += part.size
    return model
