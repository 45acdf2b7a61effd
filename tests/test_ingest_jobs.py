import json

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir


def test_read_transactions_csv_round_trip(spark, tmp_path):
    from cardsentry.sources.sinks import write_csv
    from cardsentry.sources.tables import read_transactions

    src = spark.read.parquet(f"{data_dir('odd')}/payments.parquet").limit(50)
    path = str(tmp_path / "tx.csv")
    # A line break and quotes, made up for the test.
    src = src.withColumn("channel", F.when(F.col("transaction_id") % 2 == 0, F.lit('a "b"\nc')).otherwise(F.col("channel")))
    write_csv(src, path)
    back = read_transactions(spark, path, fmt="csv")
    assert back.schema == src.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, src.collect()))
