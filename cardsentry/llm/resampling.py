"""Importance resampling: draw the documents whose words look most like a target collection.

Runs of words are counted in hashed buckets, over all documents and over the
target. A bucket that the target favours gains, and a document is worth the
mean gain of its runs, plus seeded noise, so that the draw is random.

Buckets come from CRC-32. The frequent words of the corpus, and the frequent
pairs of them, have their checksums looked up in a small broadcast table; all
other runs are computed from their bytes. Both ways give the same value.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import documents, keep_ids, row_blocks, text_bytes, word_bounds, written
from cardsentry.llm.decontamination import WORD_BYTES

BUCKETS = 10_000
HEAD = 4096
#: A block of texts proposes the words that make up one in so many of its own.
PROPOSED_SHARE = 20_000
KEY_BYTES = 8
#: Words up to this length are computed together, byte by byte; longer ones one at a time.
TOGETHER = 24
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ALL_ONES = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def continued(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 values carried on over the bytes ``data[start:end]`` of each word."""
    out, size = crc ^ ALL_ONES, end - start
    at = np.flatnonzero(size <= TOGETHER)
    for k in range(TOGETHER):
        at = at[size[at] > k]
        if not len(at):
            break
        out[at] = CRC_TABLE[(out[at] ^ data[start[at] + k]) & 255] ^ (out[at] >> np.uint32(8))
    out ^= ALL_ONES
    for i in np.flatnonzero(size > TOGETHER).tolist():
        out[i] = zlib.crc32(data[start[i] : end[i]], int(crc[i]))
    return out


@dataclass
class Head:
    """CRC-32 of frequent words and of frequent pairs of them.

    A word is its own key: up to eight bytes, filled with zeros, which no word
    contains. A pair is ``len(words)`` times the first one's place plus the
    second one's.
    """

    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    word_crc: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    pair_crc: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def places(self, keys: np.ndarray) -> np.ndarray:
        return _found(self.words, keys)


def _found(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key among the sorted ``known`` ones, -1 where it is missing."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


class Words:
    """Lower-cased words of a column of texts, with keys and places in the text."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        self.data = LOWER[data]
        self.start, self.end, self.first = word_bounds(self.data, offsets, WORD_BYTES)
        padded = np.concatenate([self.data, np.zeros(KEY_BYTES, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        size = np.minimum(self.end - self.start, KEY_BYTES)
        keys = eight[self.start] & (~np.uint64(0) >> (np.uint64(8) * (np.uint64(KEY_BYTES) - size.astype(np.uint64))))
        self.key = np.where(self.end - self.start <= KEY_BYTES, keys, np.uint64(0))

    def runs(self, longest: int, head: Head) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first word, CRC-32) of all runs of 1, 2, ... ``longest`` words within a text."""
        place = head.places(self.key)
        known = place >= 0
        crc = np.zeros(len(self.start), np.uint32)
        crc[known] = head.word_crc[place[known]]
        rest = ~known
        crc[rest] = continued(crc[rest], self.data, self.start[rest], self.end[rest])
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        begin = np.arange(len(self.start))
        yield begin, crc
        for words in range(2, longest + 1):
            fits = (begin + words - 1 < len(owner)) & (owner[np.minimum(begin + words - 1, len(owner) - 1)] == owner[begin]) if len(owner) else begin < 0
            begin, crc = begin[fits], crc[fits]
            last, found = begin + words - 1, np.full(len(begin), -1)
            if words == 2:
                a, b = place[begin], place[last]
                found = np.where((a >= 0) & (b >= 0), _found(head.pairs, a * len(head.words) + b), -1)
            new = found < 0
            blank = CRC_TABLE[(crc[new] ^ ALL_ONES ^ np.uint32(32)) & 255] ^ ((crc[new] ^ ALL_ONES) >> np.uint32(8)) ^ ALL_ONES
            crc = crc.copy()
            crc[new] = continued(blank, self.data, self.start[last[new]], self.end[last[new]])
            crc[~new] = head.pair_crc[found[~new]]
            yield begin, crc


def _proposals(texts: DataFrame, keys, schema: str) -> DataFrame:
    """Frequent keys of each block of texts with their counts; the block's rare ones stay behind."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                found, count = np.unique(keys(Words(part.column(0))), return_counts=True)
                often = count * PROPOSED_SHARE >= count.sum()
                yield pa.RecordBatch.from_arrays([pa.array(found[often].astype(np.int64)), pa.array(count[often])], names=["key", "n"])

    return texts.mapInArrow(propose, schema).groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(HEAD)


def head_of(texts: DataFrame, longest: int) -> Head:
    """Checksums of the words and pairs that all ``texts`` use most; which ones are chosen changes the speed only."""
    rows = _proposals(texts, lambda w: w.key[w.key > 0], "key bigint, n bigint").collect()
    words = np.sort(np.array([r.key for r in rows], np.int64).astype(np.uint64))
    spelled = [int(w).to_bytes(KEY_BYTES, "little").rstrip(b"\0") for w in words]
    head = Head(words, np.array([zlib.crc32(w) for w in spelled], np.uint32))
    if longest > 1 and len(words):

        def pair_keys(w: Words) -> np.ndarray:
            place = head.places(w.key)
            both = (place[:-1] >= 0) & (place[1:] >= 0)
            return place[:-1][both] * len(words) + place[1:][both]

        rows = _proposals(texts, pair_keys, "key bigint, n bigint").collect()
        head.pairs = np.sort(np.array([r.key for r in rows], np.int64))
        head.pair_crc = np.array([zlib.crc32(b" ".join([spelled[k // len(words)], spelled[k % len(words)]])) for k in head.pairs.tolist()], np.uint32)
    return head


def bucket_counts(texts: DataFrame, head: Head, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all ``texts`` fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                for _, crc in Words(part.column(0)).runs(longest, head):
                    total += np.bincount(crc % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of each bucket's share in the target over its share in the corpus, one added to every count."""
    size, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratio = lambda s, t: float((t + 1) * size) / float((s + 1) * wanted)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, head: Head, gains: np.ndarray, longest: int) -> DataFrame:
    """Per document: doc_id, n_words, n_features and weight, the floored mean gain of its runs."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                words = Words(part.column(1))
                features, total = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                for begin, crc in words.runs(longest, head):
                    sums = np.concatenate([[0], np.cumsum(gains[crc % np.uint32(len(gains))])])
                    edge = np.searchsorted(begin, words.first)
                    features += np.diff(edge)
                    total += np.diff(sums[edge])
                weight = np.where(features > 0, total // np.maximum(features, 1), 0)
                columns = [part.column(0), *(pa.array(x) for x in (np.diff(words.first), features, weight))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def ranked(rows: DataFrame, *order) -> tuple[DataFrame, DataFrame]:
    """``rows``, written, with their ``place`` (from 1) in the given order, and the written table without places.

    Sorted ranges are numbered on their own; one count for each range gives
    the rest, so no task sees more than its range.
    """
    row_id = F.monotonically_increasing_id()
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows = sorted_rows.select("*", F.shiftright(row_id, 33).alias("_range"), row_id.bitwiseAND((1 << 33) - 1).alias("_row"))
    sorted_rows = written(sorted_rows, "sorted")
    before, starts = 0, []
    for row in sorted_rows.groupBy("_range").count().orderBy("_range").collect():
        starts.append((row["_range"], before))
        before += row["count"]
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "_range bigint, _before bigint"))
    return sorted_rows.join(starts, "_range").withColumn("place", F.col("_before") + F.col("_row") + 1).drop("_range", "_row", "_before"), sorted_rows


def importance_draw(docs: DataFrame, target: DataFrame, longest: int = 2, percent: int = 10, least_words: int = 20, buckets: int = BUCKETS, seed: str = "2024") -> DataFrame:
    """Per document: doc_id, n_features, weight, score and its rank in the draw (null: not drawn).

    Features are all runs of 1 to ``longest`` words (A-Z as a-z). ``percent``
    of the documents with ``least_words`` words or more are drawn, the highest
    scores first, ties to the smaller doc_id. A null or empty text has no
    feature and weight 0. Repeated rows count each. An empty ``docs`` gives an
    empty result, an empty ``target`` a draw by rareness and noise.
    """
    texts, wanted = docs.select("text"), target.select("text")
    head = head_of(texts, longest)
    gains = bucket_gains(bucket_counts(texts, head, longest, buckets), bucket_counts(wanted, head, longest, buckets))
    drawn_at = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((F.coalesce(drawn_at, F.lit(0)) + 0.5) / 4294967296.0)))
    # Written first: sorting by ranges reads the scores twice.
    scored = written(weighted(docs, head, gains, longest), "weights").select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") < least_words).alias("short"),
    )
    placed, stored = ranked(scored, F.asc("short"), F.desc("score"), F.asc("doc_id"))
    quota = stored.where("NOT short").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= quota, F.col("place")).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents, with all their columns; settings as in ``importance_draw``."""
    drawn = importance_draw(docs, target, **settings).where("rank IS NOT NULL").select("doc_id")
    return keep_ids(docs, written(drawn, "drawn"), "doc_id")


def draw_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return importance_draw(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"), longest=1)
