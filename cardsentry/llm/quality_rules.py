"""Rule-based cleaning, line by line first.

Every line is held against punctuation, navigation and boilerplate rules, with
the lines next to it; lines that fail are removed, and a document that loses too much of its text is
rejected. Statistics of the whole text decide the clear cases beforehand. All
of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_KEPT_PERCENT = 50
#: Notices and calls to action, as a line starts with them.
BOILERPLATE = (
    r"(?i)^\W*(all rights reserved\b|copyright\b.{0,40}\b\d{4}\b|©|(licensed|released|distributed) under the\b|this work is licensed\b"
    r"|(we|this (web)?site|our (web)?site) uses? cookies\b|accept (all )?cookies\b|(cookie|privacy) (policy|settings|notice)\b"
    r"|(click here|read more|subscribe|sign (in|up)|log ?in)( (now|here|today|to|for|about|or)\b.{0,60})?\W*$)"
)
#: Entries of site menus.
MENU_WORDS = r"(?i)(?<![^\W_])(home|news|sports?|weather|login|log in|sign in|register|contact|about( us)?|search|menu|help|faq|blog|shop|cart|account|privacy|terms|sitemap|next|previous|share)(?![^\W_])"
SENTENCE_ENDS = (".", "!", "?", "…", ":", ";", ",", "。", "！", "？")


def _size(array: Column) -> Column:
    return F.size(array).cast("long")


def ends_sentence(line: Column) -> Column:
    """Whether a line ends like prose: with punctuation, which quotes and brackets may follow."""
    return F.substring(F.rtrim(F.translate(line, "\"'»”’)]\t\r", "")), -1, 1).isin(*SENTENCE_ENDS)


def decorated(line: Column) -> Column:
    """Whether several symbols or shouting marks crowd a line; a single one, as in "R&D" or "What?", is normal."""
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    marks = F.length(line) - F.length(F.translate(line, "!?", ""))
    return ((symbols >= 3) & (symbols * 25 > F.length(line))) | ((marks >= 3) & (marks * 12 > F.length(line)))


def menu_like(line: Column, beside_prose: Column) -> Column:
    """Whether a line without closing punctuation has two of three signs of a menu.

    They are: three or more words that nearly all start with a capital; names of
    menu entries for half of its words; no prose in the lines next to it. So a
    heading above its text stays.
    """
    words = F.regexp_count(line, F.lit(r"\S+"))
    capitals = F.regexp_count(line, F.lit(r"(?<!\S)\p{Lu}"))
    titled, entries = (words >= 3) & (capitals * 5 >= words * 4), F.regexp_count(line, F.lit(MENU_WORDS)) * 2 >= words
    return (titled & entries) | (~beside_prose & (titled | entries))


def failing_lines(lines: Column, prose: Column) -> Column:
    """For each line whether it looks like junk; ``prose`` tells which ones end like a sentence."""
    none, others = F.array(F.lit(False)), F.greatest(F.size(prose) - 1, F.lit(0))
    beside = F.zip_with(F.concat(none, F.slice(prose, 1, others)), F.concat(F.slice(prose, 2, others), none), lambda before, after: before | after)
    signs = F.zip_with(prose, beside, lambda ends, near: F.struct(ends.alias("ends"), near.alias("near")))
    fails = lambda line, sign: decorated(line) | line.rlike(BOILERPLATE) | (~sign.ends & menu_like(line, sign.near))
    return F.zip_with(lines, F.slice(signs, 1, F.size(lines)), fails)


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Replace ``windows``, the hashes of all word windows in text order, by ``n_repeat_words``.

    That is the number of words inside windows that occur at least twice. Each
    step is a column of its own, so Spark works it out once; texts without a
    repeated window skip them all.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.when(repeats, F.array_sort(F.transform("windows", lambda hash, at: F.struct(hash.alias("h"), at.alias("at")))))
    size = F.size("_ordered")
    pairs = F.zip_with(F.slice("_ordered", 1, size - 1), F.slice("_ordered", 2, size - 1), lambda a, b: F.when(a.h == b.h, F.array(a["at"], b["at"])))
    places = F.when(F.col("_ordered").isNotNull(), F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda x: x.isNotNull())))))
    # Each window adds what lies beyond the one before it, at most its whole width.
    last = F.size("_places") - 1
    gaps = F.zip_with(F.slice("_places", 1, last), F.slice("_places", 2, last), lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW)))
    covered = F.when(F.col("_places").isNotNull(), F.aggregate(gaps, F.lit(REPEAT_WINDOW).cast("long"), lambda total, gap: total + gap))
    staged = df.withColumn("_ordered", ordered).drop("windows").withColumn("_places", places).drop("_ordered")
    return staged.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_places")


def text_rules(docs: DataFrame) -> DataFrame:
    """Per document the statistics of its text, the verdict ``kept`` and ``clean_text``, the text without the lines that fail.

    Null and blank texts have no words and fail. Blank lines stay in
    ``clean_text``, except those after a removed line. Repeated rows each get
    the same result, and an empty table gives an empty one.
    """
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = whole.select(
        "doc_id", "text",
        F.filter(F.split("text", BLANK), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    split = split.withColumn("prose", F.transform("lines", ends_sentence)).withColumn("fails", failing_lines(F.col("lines"), F.col("prose")))
    clean_chars = F.aggregate(F.zip_with("lines", "fails", lambda line, fails: F.when(fails, 0).otherwise(F.length(line))), F.lit(0), lambda total, n: total + n)
    # Every line with the blank ones after it; blank lines at the start are a part of their own.
    split = split.withColumn("parts", F.split("text", r"\n(?=[^\S\n]*\S)"))
    part_fails = F.when(F.size("parts") > F.size("fails"), F.concat(F.array(F.lit(False)), "fails")).otherwise(F.col("fails"))
    measured = split.select(
        "doc_id",
        _size(F.col("words")).alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("windows"),
        F.length(F.array_join("lines", "")).cast("long").alias("line_chars"),
        clean_chars.cast("long").alias("clean_chars"),
        F.array_join(F.zip_with("parts", part_fails, lambda part, fails: F.when(~fails, part)), "\n").alias("clean_text"),
    )
    # Hashes of one word, then of 2, 4 and 8 in a row, each from two of the step before.
    for width in (1, 2, 4):
        n = F.greatest(F.size("windows") - width, F.lit(0))
        measured = measured.withColumn("windows", F.zip_with(F.slice("windows", 1, n), F.slice("windows", width + 1, n), lambda a, b: F.xxhash64(a, b)))
    counted = with_repeated_words(measured)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (100 * F.col("clean_chars") >= LEAST_KEPT_PERCENT * F.col("line_chars"))).alias("kept"),
        "clean_text",
    )


def apply_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and rule verdict of every document."""
    return text_rules(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("clean_text")
