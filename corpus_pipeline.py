"""From raw documents to packed training sequences, one written table per stage.

``run(spark, base_dir)`` takes the tables ``documents``, ``labels`` and
``benchmark`` under ``base_dir``. Every stage reads what the one before wrote:

1. documents that the quality classifier rejects go
2. of each group of near duplicates one document stays
3. documents with passages of the benchmark go
4. secrets inside texts are replaced by markers
5. what is left is packed into sequences of 1024 tokens
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm import credentials, decontamination, near_duplicates, packing, quality
from cardsentry.llm.common import written
from cardsentry.session import ship_package


def accept_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones, unchanged. A null text is judged like an empty one; repeated rows share their verdict."""
    ship_package(spark)
    return quality.accepted(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, unchanged. Blank texts and rows without a doc_id all stay; of rows repeated with the same doc_id and text one stays."""
    ship_package(spark)
    return near_duplicates.deduplicated(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark, unchanged. Null and empty texts have no words and stay; repeated rows share their verdict."""
    ship_package(spark)
    return decontamination.decontaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with a marker in the place of each secret. Null and empty texts stay as they are, and so do all other columns."""
    ship_package(spark)
    return credentials.redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    ship_package(spark)
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of the cleaned corpus's pieces in training sequences."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
