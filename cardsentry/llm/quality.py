"""Quality classifier: a convolutional network over the bytes of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.common import documents, text_bytes
from cardsentry.llm.convnet import ConvNet, first_documents, fit_on_all, labelled_documents

#: Labelled documents that a model starts from, before all of them are used.
FIRST_ROWS = 4000
FOLDS, HELD_OUT = 4, 2
ACCEPTED = 0.7


def text_symbols(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The bytes of each text."""
    return [data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = FIRST_ROWS) -> ConvNet:
    """Fit on all labelled documents outside the held-out fold; without any, every score is 0.5.

    The first ``rows`` of them give a model to start from. If there are more,
    all of them then shape it further.
    """
    labelled = labelled_documents(docs, labels, "quality", FOLDS, HELD_OUT)
    first = first_documents(labelled, rows)
    model = ConvNet(symbols=256, dims=8, widths=(2, 4), filters=16, step=4)
    if not first:
        model.parts["out"][:] = 0
        return model
    model.fit(text_symbols(*text_bytes(pa.array([r.text for r in first], pa.string()))), np.array([r.label for r in first]))
    return fit_on_all(model, labelled, lambda: text_symbols) if labelled.count() > len(first) else model


def with_quality(docs: DataFrame, model: ConvNet, keep_text: bool = True) -> DataFrame:
    """All rows of ``docs`` with ``quality_score``, 0 to 1. Null and empty texts are scored as no bytes."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name != "quality_score" and (keep_text or f.name != "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.schema.get_field_index("text")))
            scores = [sent.value.score(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], names=[*(f.name for f in kept), "quality_score"])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("quality_score", T.DoubleType())]))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier takes for good ones, unchanged."""
    return with_quality(docs, train_quality_model(docs, labels)).where(F.col("quality_score") >= ACCEPTED).drop("quality_score")


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, with the fold that no model has seen marked."""
    docs = documents(spark, base_dir)
    model = train_quality_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return with_quality(docs.select("doc_id", "text"), model, keep_text=False).select(
        "doc_id",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"),
    )
