"""Readers for the payment tables, by declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.session import utc
from cardsentry.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema.

    A stored column of another type makes the scan fail, instead of letting
    an inferred type drift silently into the features.
    """
    utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled payments exactly as stored (repeats included)."""
    return read_table(spark, base_dir, "payments")


def distinct_payments(df: DataFrame) -> DataFrame:
    """Collapse exact repeats to one row per payment id.

    Rows that share a ``transaction_id`` are identical copies, so a
    ``distinct()`` over the row is one row per id. It plans as a hash
    aggregate with no buffer (a ``dropDuplicates`` on the id keeps a
    ``first()`` of every text column and falls back to sorting twice), and
    its partial aggregation collapses copies inside each task before the
    shuffle, so even one id repeated across a third of the table sends at
    most one row per task.
    """
    return df.distinct()


def read_distinct_payments(spark: SparkSession, base_dir: str, name: str = "payments", columns=None) -> DataFrame:
    """A payment table with repeats collapsed to one row per transaction_id.

    With ``columns`` (which must include ``transaction_id``) only those are
    read: copies are identical, so collapsing the projection is the same and
    Parquet reads only the needed columns.
    """
    df = read_table(spark, base_dir, name)
    if columns is not None:
        df = df.select(*columns)
    return distinct_payments(df)


def stored_columns(spark: SparkSession, base_dir: str, name: str) -> list:
    """Column names as stored in the table's files (a declared-schema read would
    show absent columns as all-NULL instead)."""
    return spark.read.parquet(table_path(base_dir, name)).columns


def require_columns(df, columns, what: str = "input") -> None:
    """Raise ``ValueError`` naming every required column absent from ``df`` (or a list of names)."""
    names = df if isinstance(df, (list, tuple)) else df.columns
    missing = [c for c in columns if c not in names]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def nan_to_null(col):
    """Treat a floating NaN as missing: in Spark ``NaN >= x`` is true."""
    return F.when(~F.isnan(col), col)


def read_transactions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a file of payments: CSV with a header, or Parquet.

    ``fmt`` defaults to the file extension. The file decides which columns
    there are; known ones get their declared type, others are text in CSV and
    stay as they are in Parquet. CSV fields that do not fit their type become
    null instead of failing the whole read.
    """
    from cardsentry.sources.schemas import PAYMENTS, PENDING_PAYMENTS
    from cardsentry.sources.sinks import CSV_OPTIONS, read_csv

    utc(spark)
    declared = {f.name: f for f in [*PAYMENTS.fields, *PENDING_PAYMENTS.fields]}
    if (fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")) == "csv":
        names = spark.read.options(**CSV_OPTIONS).csv(path).columns
        return read_csv(spark, path, T.StructType([declared.get(n, T.StructField(n, T.StringType())) for n in names]))
    stored = spark.read.parquet(path).schema.fields
    return spark.read.schema(T.StructType([declared.get(f.name, f) for f in stored])).parquet(path)
