"""Removal of every passage of 100 bytes or more that the corpus has had before.

Sorting all suffixes of a large corpus would take many times its size on disk.
Here only a sparse set of suffixes is sorted: those at anchors, places that
any two copies of a 100-byte string pick alike. An anchor stands for the run
of strings that picked it. Runs with equal content repeat each other as a
whole; only where runs share an anchor but differ, around edits and at the
edges of copied passages, are single strings compared.

Every task settles the repeats among its own texts first, so a passage that a
third of the corpus holds reaches the shuffle once for each batch of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import WordHasher, documents, mix, text_bytes, written

LENGTH = 100
SEED_BYTES = 32
#: An anchor with more different runs than this in one batch isn't gathered; all strings of its runs are compared.
COMMON_ANCHOR = 100
#: Kinds of rows: a run, a run of a common anchor, a span already known to repeat an earlier one.
RUN, COMMON, REPEAT = 0, 1, 2


def byte_hasher() -> WordHasher:
    return WordHasher(np.ones(256, bool), fold=False)


def anchored_runs(sums: np.ndarray, hasher: WordHasher, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(first string, last string, anchor's place, anchor's hash, content's hash, sides) of each run of strings with one anchor.

    The anchor of a string is the first of its 32-byte seeds with the lowest
    hash, so it depends on the string alone. A string holds half of its other
    bytes before the anchor or half of them after it; ``sides`` has 16 bits of
    hash for each of these two surroundings.
    """
    n = len(sums) - 1
    at = np.arange(n - SEED_BYTES + 1)
    seeds = hasher.between(sums, at, at + SEED_BYTES)
    low = (seeds & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reach, width = length - SEED_BYTES + 1, 1
    while width < reach:  # lowest of the next `width` seeds, doubled each time
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    place = anchor[first]
    content = hasher.between(sums, first, last + length) ^ (place - first).astype(np.uint64)
    half = (length - SEED_BYTES) // 2
    before = hasher.between(sums, np.maximum(place - half, 0), place + SEED_BYTES)
    after = hasher.between(sums, place, np.minimum(place + SEED_BYTES + half, n))
    sides = (before >> np.uint64(48) << np.uint64(16)) | (after >> np.uint64(48))
    return first, last, place, seeds[place], content, sides


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[a:b]


def _pairs(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first field, second field) of all structs in a column of lists."""
    inner = column.flatten()
    row = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return row, *(field.to_numpy(zero_copy_only=False) for field in inner.flatten())


def later(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows have an earlier place, by doc and then start, than the first row with their key."""
    order = np.lexsort((start, doc, key))
    new = np.ones(len(key), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
    out = np.zeros(len(key), bool)
    out[order] = (doc[order] != doc[head]) | (start[order] != start[head])
    return out


def merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching [start, end) spans of a row joined into one."""
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    reach = np.maximum.accumulate((row << 40) + end[order])
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] << 40) + start[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return row[first], start[first], reach[np.append(first[1:], len(row)) - 1 if len(row) else first] & ((1 << 40) - 1)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all texts, without those that repeat another one in the same batch; these come as joined spans.

    ``width`` is the number of strings in a run, or the bytes of a span.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = byte_hasher()
        for batch in batches:
            parts = []
            for row, text in enumerate(_texts(batch, "text")):
                if len(text) >= length:
                    found = anchored_runs(hasher.sums(text), hasher, length)
                    parts.append((np.full(len(found[0]), row), *found))
            if not parts:
                continue
            row, first, last, place, anchor, content, sides = (np.concatenate(x) for x in zip(*parts))
            known = later(content, batch.column(0).to_numpy()[row], first)
            span_row, start, end = merged(row[known], first[known], last[known] + length)
            row, first, last, place, anchor, content, sides = (x[~known] for x in (row, first, last, place, anchor, content, sides))
            _, head, group, count = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
            common = count[group] > COMMON_ANCHOR
            # One run tells the others in the corpus that their anchor is common; the rest are spread out.
            spread = common.copy()
            spread[head] = False
            key = np.where(spread, anchor ^ content, anchor)
            rows = pa.array(np.concatenate([row, span_row]))
            columns = [
                (first, start), (last - first + 1, end - start), (place - first, np.zeros_like(start)), (common * COMMON, np.full(len(start), REPEAT)),
                (key.astype(np.int64), mix((start + (span_row << 40)).astype(np.uint64)).astype(np.int64)), (content.astype(np.int64), np.zeros_like(start)), (sides.astype(np.int64), np.zeros_like(start)),
            ]
            types = [pa.int64(), pa.int64(), pa.int16(), pa.int8(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(np.concatenate(c)).cast(t) for c, t in zip(columns, types))],
                names=["doc", "text_key", "start", "width", "ahead", "kind", "key", "content", "sides"],
            )

    return docs.mapInArrow(runs, "doc bigint, text_key bigint, start bigint, width bigint, ahead smallint, kind tinyint, key bigint, content bigint, sides bigint")


def _strings(docs: DataFrame, length: int) -> DataFrame:
    """Single strings of the ``runs`` of each text; those that repeat another one in the same batch come as joined spans, with an end."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = byte_hasher()
        for batch in batches:
            run_row, low, high = _pairs(batch.column(3))
            size = high - low + 1
            row = np.repeat(run_row, size)
            start = np.arange(len(row)) + np.repeat(low - np.cumsum(size) + size, size)
            string, edges = np.zeros(len(row), np.uint64), np.searchsorted(row, np.arange(batch.num_rows + 1))
            for i, text in enumerate(_texts(batch, "text")):
                own = slice(edges[i], edges[i + 1])
                string[own] = hasher.between(hasher.sums(text), start[own], start[own] + length)
            known = later(string, batch.column(0).to_numpy()[row], start)
            span_row, begin, end = merged(row[known], start[known], start[known] + length)
            rows = pa.array(np.concatenate([row[~known], span_row]))
            key = np.concatenate([string[~known], mix((begin + (span_row << 40)).astype(np.uint64))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.concatenate([start[~known], begin])), pa.array(np.concatenate([np.zeros_like(start[~known]), end])), pa.array(key.astype(np.int64))],
                names=["doc", "text_key", "start", "end", "string"],
            )

    return docs.select("doc", "text_key", "text", "runs").mapInArrow(strings, "doc bigint, text_key bigint, start bigint, end bigint, string bigint")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, text_key, spans) for every document with a string that also starts earlier.

    ``docs`` has doc, text_key and text. Earlier means in a smaller doc, or
    further ahead in the same one. ``spans`` are [start, end) in bytes, apart
    from each other and in order.
    """
    same = lambda *keys: Window.partitionBy("key", *keys)
    differ = lambda *keys: F.min("content").over(same(*keys)) != F.max("content").over(same(*keys))
    common = F.max("kind").over(same()) == COMMON
    found = _runs(docs, length).withColumns({"before": F.shiftright("sides", 16), "after": F.col("sides").bitwiseAND(0xFFFF)}).select(
        "doc", "text_key", "start", "width", "ahead", "kind",
        (F.rank().over(same("content").orderBy("doc", "start")) > 1).alias("copy"),
        (common | differ("before")).alias("before"), (common | differ("after")).alias("after"),
    )
    found = written(found.where("kind = 2 OR copy OR before OR after"), "runs")
    whole = found.where("kind = 2 OR copy").select("doc", "text_key", "start", (F.col("start") + F.col("width") + F.when(F.col("kind") == REPEAT, 0).otherwise(length - 1)).alias("end"))

    # Runs that share an anchor and one side of it, but differ: compare the strings that lie on that side.
    half, others = (length - SEED_BYTES) // 2, length - SEED_BYTES
    place, last = F.col("start") + F.col("ahead"), F.col("start") + F.col("width") - 1
    low = F.when(F.col("before"), F.col("start")).otherwise(F.greatest("start", place - (others - half)))
    high = F.when(F.col("after"), last).otherwise(F.least(last, place - half))
    unsure = found.where("kind <> 2 AND NOT copy").select("doc", "text_key", low.alias("low"), high.alias("high")).where("low <= high").distinct()
    unsure = unsure.groupBy("doc", "text_key").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    single = _strings(docs.join(unsure, ["doc", "text_key"]), length)
    single = single.withColumn("place", F.rank().over(Window.partitionBy("string").orderBy("doc", "start"))).where("end > 0 OR place > 1")
    single = single.select("doc", "text_key", "start", F.when(F.col("end") > 0, F.col("end")).otherwise(F.col("start") + length).alias("end"))

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, end = merged(*_pairs(batch.column(2)))
            spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], names=["start", "end"])
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, spans)], names=["doc", "text_key", "spans"])

    spans = whole.union(single).groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return spans.mapInArrow(join_spans, "doc bigint, text_key bigint, spans array<struct<start: bigint, end: bigint>>")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the removed byte ``spans``.

    Null texts are empty. Repeated rows count as one document; rows without a
    doc_id come before all others.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
        F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"),
    )
    spans = written(repeated_spans(keyed.select("doc", "text_key", "text"), length), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, some in zip(_texts(batch, "text"), batch.column(2)):
                gone, change = np.zeros(len(text), bool), [[s["start"], s["end"]] for s in some.as_py() or ()]
                for a, b in change:
                    gone[a:b] = True
                rows.append((len(text), int(gone.sum()), len(change), hashlib.sha256(text[~gone].tobytes()).hexdigest(), change))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    joined = keyed.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<array<bigint>>")


def remove_repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that came before."""
    return without_repeats(documents(spark, base_dir))
