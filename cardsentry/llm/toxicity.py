"""Toxicity classifier: a convolutional network over hashed word embeddings.

One score serves all languages; what counts as toxic is decided by a threshold
calibrated for each language on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import WordHasher, byte_set, documents, mix, row_blocks, text_bytes
from cardsentry.llm.convnet import ConvNet, added_up, first_documents, fit_on_all, labelled_documents

#: Labelled documents that a model starts from, before all of them are used.
FIRST_ROWS = 4000
FOLDS, HELD_OUT = 3, 1
FLAGGED = 0.7
BUCKETS = 1 << 19
LEAST_LABELS = 30
#: Thresholds are multiples of one part in so many.
CUTS = 10_000
#: Letters A-Z and a-z and every byte of a non-ASCII character.
WORD_BYTES = byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def word_hashers() -> list[WordHasher]:
    """For whole words and for their first 4 and 6 bytes: inflected and compound words share those."""
    return [WordHasher(WORD_BYTES), WordHasher(WORD_BYTES, 4), WordHasher(WORD_BYTES, 6)]


def word_buckets(data: np.ndarray, offsets: np.ndarray, hashers: list[WordHasher]) -> list[np.ndarray]:
    """Per text, for each word in turn, the buckets of its hashes; bucket 0 is padding."""
    values = []
    for k, hasher in enumerate(hashers):
        _, _, value, first = hasher.words(data, offsets)
        values.append(mix(value + np.uint64(k)) % np.uint64(BUCKETS - 1) + np.uint64(1))
    bucket = np.stack(values, axis=1).astype(np.int64)
    return [bucket[a:b].ravel() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = FIRST_ROWS) -> tuple[ConvNet, dict[str, float]]:
    """The model and its thresholds by language ('' for all others).

    Fits on all labelled documents outside the held-out fold; the first
    ``rows`` of them give a model to start from. A fifth of all is kept aside
    for the thresholds: per language the one with the fewest mistakes.
    """
    labelled = labelled_documents(docs, labels, "toxic", FOLDS, HELD_OUT)
    model = ConvNet(symbols=BUCKETS, dims=4, widths=(1, 2, 3), filters=8, step=3)
    n = labelled.count()
    if not n:
        model.parts["out"][:] = 0
        return model, {"": FLAGGED}
    kept_aside = F.pmod(F.xxhash64(F.lit("aside"), "doc_id"), F.lit(5)) == 0
    fit, aside = (labelled.where(~kept_aside), labelled.where(kept_aside)) if n >= 50 else (labelled, labelled)
    start_from_log_odds(model, fit)
    first = first_documents(fit, rows)
    model.fit(word_buckets(*text_bytes(pa.array([r.text for r in first], pa.string())), word_hashers()), np.array([r.label for r in first]))
    if fit.count() > len(first):
        model = fit_on_all(model, fit, lambda: partial(word_buckets, hashers=word_hashers()))
    cut = F.least(F.floor(F.col("score") * CUTS), F.lit(CUTS - 1)).cast("int")
    scored = toxicity_scores(aside.select(F.col("label").alias("doc_id"), "lang", "text"), model)
    counts = scored.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), cut.alias("cut"), F.col("doc_id").alias("label")).count().toPandas()
    # Move the scores so that the standard cut is the best one over all languages.
    best = min(max(best_threshold(counts), 0.02), 0.98)
    shift = np.log(FLAGGED / (1 - FLAGGED)) - np.log(best / (1 - best))
    model.parts["prior"] += shift
    thresholds = {"": best_threshold(counts)}
    for lang, own in counts.groupby("lang"):
        if lang and own["count"].sum() >= LEAST_LABELS:
            thresholds[str(lang)] = best_threshold(own)
    return model, {lang: float(1 / (1 + np.exp(-np.log(t / (1 - t)) - shift))) for lang, t in thresholds.items()}


def start_from_log_odds(model: ConvNet, labelled: DataFrame) -> None:
    """Let the first dimension of each embedding say how much more often toxic texts have the word.

    Only the strongest words of a text get a gradient. Without this start they
    would be random ones, and the few that matter would hardly ever be seen.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen, hashers = np.zeros((2, BUCKETS + 1)), word_hashers()
        for batch in batches:
            for part in row_blocks(batch, "text"):
                for words, label in zip(word_buckets(*text_bytes(part.column(0)), hashers), part.column(1).to_pylist()):
                    seen[label, np.unique(words)] += 1
                    seen[label, BUCKETS] += 1
        return seen

    counts = added_up(labelled.select("text", "label"), count)
    counts = np.zeros((2, BUCKETS + 1)) if counts is None else counts.astype(float)
    seen, total = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS] + 1.0
    odds = np.log(seen[1] / total[1]) - np.log(seen[0] / total[0])
    odds = odds / np.sqrt(1 / seen[0] + 1 / seen[1]) * (seen[0] + seen[1] > 1)
    model.parts["embedding"] *= 0.1
    model.parts["embedding"][:, 0] = odds
    for width in model.widths:
        kernel = model.parts[f"filter{width}"]
        kernel[:, :: kernel.shape[1] // model.step] = np.abs(kernel[:, :: kernel.shape[1] // model.step]) + 0.2


def best_threshold(counts: pd.DataFrame) -> float:
    """Cut with the fewest mistakes, the middle one among equals, from the ``count`` of documents by ``cut`` and ``label``."""
    by = [np.bincount(own["cut"], own["count"], CUTS) for own in (counts[counts["label"] == k] for k in (0, 1))]
    mistakes = np.cumsum(by[1])[:-1] + by[0].sum() - np.cumsum(by[0])[:-1]
    equal = np.flatnonzero(mistakes == mistakes.min()) + 1
    return float(equal[len(equal) // 2] / CUTS)


def toxicity_scores(docs: DataFrame, model: ConvNet) -> DataFrame:
    """``doc_id``, ``lang`` and ``score`` (0 to 1) of every document; null and blank texts have no words."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = word_hashers()
        for batch in batches:
            for part in row_blocks(batch, "text"):
                scores = [sent.value.score(x) for x in word_buckets(*text_bytes(part.column(2)), hashers)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(scores, pa.float64())], names=["doc_id", "lang", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", "text").mapInArrow(run, f"doc_id {kind}, lang string, score double")


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; ``flagged`` applies its language's threshold."""
    docs = documents(spark, base_dir)
    model, thresholds = train_toxicity_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    by_lang = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))
    return toxicity_scores(docs, model).select(
        "doc_id",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= FLAGGED).cast("int").alias("predicted"),
        (F.col("score") >= F.coalesce(by_lang[F.coalesce("lang", F.lit(""))], F.lit(thresholds[""]))).alias("flagged"),
    )
