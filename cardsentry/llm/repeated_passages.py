"""Removal of passages of many words that occur more than once, by a compacted De Bruijn graph.

Every run of ``window`` words is an edge of a De Bruijn graph, leading from
its first words to its last ones. A passage that repeats is a path along edges
that occur more than once. Most such paths don't branch: wherever they occur,
the same words follow. So edges are compacted before anything is shuffled:
edges that follow each other and share an anchor, their lowest-hashed short
run of words, form one path. Joins then count the paths. A path that occurs
twice repeats as a whole. Only where paths meet at an anchor and differ, at
the ends of passages and around edits, are they taken apart into edges again,
read from the text at the path's coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import BLANKS, WordHasher, byte_set, documents, mix, row_blocks, text_bytes, written

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: A key with more than one in so many of all rows is broadcast, so there are fewer such keys than this.
HOT_SHARE = 1000
DOC = ["doc", "text_key"]


def chained(value: np.ndarray, words: int) -> np.ndarray:
    """Hash of the ``words`` words from each place on, doubled from shorter runs."""
    width = 1
    while width < words and len(value):
        step = min(width, words - width)
        value = mix(value[:-step] * np.uint64(0x2545F4914F6CDD1D) + value[step:])
        width += step
    return value


def lowest(value: np.ndarray, reach: int) -> np.ndarray:
    """Place of the lowest of the next ``reach`` values from each place on; of equal ones the last."""
    at, width = np.arange(len(value)), 1
    while width < reach:
        step = min(width, reach - width)
        a, b = at[:-step], at[step:]
        at = np.where(value[b] <= value[a], b, a)
        width += step
    return at


def compacted_paths(value: np.ndarray, first: np.ndarray, window: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """(text, first edge, edges, anchor's hash, path's hash) of the compacted paths of a column of texts.

    ``value`` has a hash for each word, ``first`` the index of each text's
    first word. The anchor depends on an edge's own words alone, so equal
    edges have equal anchors, and no path holds the same edge twice.
    """
    edges = np.maximum(np.diff(first) - window + 1, 0)
    if not edges.sum():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    text = np.repeat(np.arange(len(edges)), edges)
    at = np.arange(len(text)) + np.repeat(first[:-1] - np.cumsum(edges) + edges, edges)
    seeds = chained(value, anchor_words)
    anchor = lowest(seeds, window - anchor_words + 1)[at]
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    end = np.append(new[1:], len(at)) - 1
    whole = chained(value, window)
    # The first and the last edge overlap, so together they cover all words between.
    path = mix(whole[at[new]] * np.uint64(0x9E3779B97F4A7C15) + whole[at[end]] + (end - new).astype(np.uint64))
    return text[new], at[new] - first[text[new]], end - new + 1, mix(seeds[anchor[new]]), path


def paths_of(docs: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """The compacted paths of all texts: place in the text, number of edges, anchor and content."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(~byte_set(BLANKS), fold=False)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                _, _, value, first = hasher.words(*text_bytes(part.column(2)))
                text, start, edges, anchor, path = compacted_paths(value, first, window, anchor_words)
                rows = pa.array(text)
                columns = [start, edges.astype(np.int16), anchor.astype(np.int64), path.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(1).take(rows), *map(pa.array, columns)], names=[*DOC, "start", "edges", "anchor", "path"])

    return docs.select(*DOC, "text").mapInArrow(paths, "doc bigint, text_key bigint, start bigint, edges smallint, anchor bigint, path bigint")


def edges_of(docs: DataFrame, unsure: DataFrame, window: int) -> DataFrame:
    """The single edges of the ``unsure`` paths (start, edges, anchor, single), read from their texts."""
    listed = unsure.groupBy(*DOC).agg(F.collect_list(F.struct("start", "edges", "anchor", "single")).alias("paths"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(~byte_set(BLANKS), fold=False)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                _, _, value, first = hasher.words(*text_bytes(part.column(2)))
                start, size, anchor, single = (x.to_numpy(zero_copy_only=False) for x in part.column(3).flatten().flatten())
                path = np.repeat(np.arange(len(size)), size)
                row = np.repeat(np.arange(part.num_rows), part.column(3).value_lengths().to_numpy())[path]
                at = np.arange(len(path)) - np.repeat(np.cumsum(size, dtype=np.int64) - size, size) + start[path]
                words = chained(value, window)[first[row] + at] if len(path) else np.zeros(0, np.uint64)
                rows = pa.array(row)
                columns = [at, anchor[path], words.astype(np.int64), single[path].astype(bool)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(1).take(rows), *map(pa.array, columns)], names=[*DOC, "start", "anchor", "edge", "single"])

    joined = docs.join(listed, DOC).select(*DOC, "text", "paths")
    return joined.mapInArrow(edges, "doc bigint, text_key bigint, start bigint, anchor bigint, edge bigint, single boolean")


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Inner join with distinct ``keys`` whose column ``n`` counts the rows each will meet.

    Keys that meet a large share of all rows are few; they are broadcast, and
    their rows stay where they are. Only the rest is shuffled by key.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * HOT_SHARE > total
    hot = F.broadcast(keys.where(often))
    rest = rows.join(hot.select(*on), on, "left_anti").join(keys.where(~often), on)
    return rows.join(hot, on).unionByName(rest)


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """(doc, text_key, spans): the [start, end) runs of words covered by a repeated window, for ``docs`` (doc, text_key, text).

    Spans may overlap and are in no order.
    """
    paths = written(paths_of(docs, window, anchor_words), "paths")
    occurrence = F.xxhash64(*DOC, "start")
    counts = written(paths.groupBy("anchor", "path").agg(F.count("*").alias("n"), F.min(occurrence).alias("one")), "path-counts")
    # Where different paths meet at an anchor, one occurrence of each is taken apart.
    meeting = counts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    branching = join_counted(counts.withColumnRenamed("n", "times"), written(meeting, "branches"), ["anchor"])
    known = branching.select("anchor", "path", F.col("times").alias("n"), "one")
    whole = counts.where("n > 1").select("anchor", "path", "n", F.lit(None).cast("long").alias("one"))
    known = written(known.union(whole).groupBy("anchor", "path").agg(F.max("n").alias("n"), F.max("one").alias("one")), "known-paths")
    found = join_counted(paths, known, ["anchor", "path"])
    found = written(found.select(*DOC, "start", "edges", "anchor", (F.col("n") == 1).alias("single"), F.coalesce(F.col("one") == occurrence, F.lit(False)).alias("apart")), "found-paths")

    edges = written(edges_of(docs, found.where("apart"), window), "edges")
    twice = written(edges.groupBy("anchor", "edge").agg(F.count("*").alias("n")).where("n > 1"), "repeated-edges")
    single = join_counted(edges.where("single"), twice, ["anchor", "edge"]).select(*DOC, "start", F.lit(1).alias("edges"))
    spans = found.where("NOT single").select(*DOC, "start", "edges").union(single)
    return spans.groupBy(*DOC).agg(F.collect_list(F.struct("start", (F.col("start") + F.col("edges") + window - 1).alias("end"))).alias("spans"))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the ``kept`` words joined by blanks.

    A word goes if it lies in a run of ``window`` words that also starts
    anywhere else, in the same document or another; every occurrence goes.
    Words are split at white space and compared as they are. Null and empty
    texts have no words; texts shorter than ``window`` keep all. Repeated rows
    are copies of each other, so both lose what they share.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), F.xxhash64("text").alias("text_key"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                data, offsets = text_bytes(part.column(1))
                size, gone, left = [], [], []
                for a, b, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), part.column(2)):
                    words = data[a:b].tobytes().split()
                    change = np.zeros(len(words) + 1, np.int64)
                    if spans.is_valid:
                        start, end = (x.to_numpy() for x in spans.values.flatten())
                        np.add.at(change, start, 1)
                        np.add.at(change, end, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    size.append(len(words))
                    gone.append(len(words) - int(keep.sum()))
                    left.append(b" ".join(compress(words, keep.tolist()) if gone[-1] else words))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(size, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    spans = written(repeated_spans(keyed, window, anchor_words), "passages")
    joined = keyed.join(spans, DOC, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    found = without_repeated_passages(documents(spark, base_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
