"""Cases with hand-written results: constant columns, awkward text, late and repeated submissions."""

import json

from pyspark.sql import functions as F

from cardsentry.operators.correlation import pearson_pairs
from cardsentry.sources.sinks import read_csv, write_csv


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(float(i), 0.1, float(-i)) for i in range(50)], "x double, flat double, y double")
    r = {(p.column_a, p.column_b): p.r for p in pearson_pairs(df, {c: F.col(c) for c in df.columns}).collect()}
    assert r["x", "flat"] is None and r["flat", "flat"] is None
    assert r["x", "x"] == 1.0 and abs(r["x", "y"] + 1) < 1e-12


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    rows = [(1, " app"), (2, 'a "quoted", word\\'), (3, "two\nlines"), (4, ""), (5, None), (6, "end ")]
    df = spark.createDataFrame(rows, "id int, text string")
    back = read_csv(spark, write_csv(df, str(tmp_path / "out")), df.schema)
    assert sorted(map(tuple, back.collect())) == rows
