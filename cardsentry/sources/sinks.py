"""Sinks: written tables land in fresh folders, never over existing data."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from cardsentry.session import checkpoint_dir


def fresh_output(spark, name: str, root: str | None = None) -> str:
    """A new, unused folder for table ``name`` under ``root``.

    ``root`` defaults to ``<spark.checkpoint.dir>/cardsentry``, the shared
    folder every executor can reach. Each call gets its own sub-folder, so a
    job never overwrites or deletes data it did not create.
    """
    base = root or os.path.join(checkpoint_dir(spark), "cardsentry")
    return os.path.join(base, name, uuid.uuid4().hex)


def write_parquet(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` as Parquet at a new path and return the table read back.

    Reading the written table back cuts the lineage, so later steps restart
    from durable files if an executor is lost.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Text survives unchanged: blanks at either end, quotes (doubled inside quotes), line breaks, empty text.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header into a new folder (created by the writer)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read what ``write_csv`` wrote; quoted empty text is read by a marker, as it would be null otherwise."""
    return spark.read.options(**CSV_OPTIONS, emptyValue="\0").schema(schema).csv(path).replace("\0", "")
