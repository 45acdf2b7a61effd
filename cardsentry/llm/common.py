"""Shared pieces: table access, written intermediate tables and vectorised text hashing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.session import scratch_path, ship_package

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of text that are hashed at once; the arrays of a segment stay in the processor's cache.
SEGMENT = 1 << 18
BROADCAST_IDS = 2_000_000


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus table, with this package made importable on every executor."""
    ship_package(spark)
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, never the
    steps before the written table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"llm-{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_ids(df: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``ids`` (``left_anti``: is not): broadcast when few, shuffled beyond."""
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids, column, how)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string column and the offsets of its rows (null: empty)."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, index, values = column.buffers()
    offsets = np.frombuffer(index, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(batch: pa.RecordBatch, column: str, size: int = 4 * SEGMENT) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text each; a longer text has its own slice."""
    index = batch.schema.get_field_index(column)
    _, offsets = text_bytes(batch.column(index))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, a run of bytes in ``inside`` within one row, and per row the index of its first word."""
    at = inside[data]
    first, last = at.copy(), at.copy()
    first[1:] &= ~at[:-1]
    last[:-1] &= ~at[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts], last[cuts - 1] = at[cuts], at[cuts - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets)


def byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of all words of a text column, without a Python loop over words.

    A word is a maximal run of bytes in ``word_bytes``; A-Z count as a-z. Its
    hash is a polynomial over random byte codes, read off running sums, so the
    cost is a few array passes. Long columns are worked through in segments
    that end between words, which bounds the memory. With ``prefix``, only
    that many first bytes of a word count; without ``fold``, letter case does.
    """

    def __init__(self, word_bytes: np.ndarray, prefix: int | None = None, fold: bool = True):
        self.inside, self.prefix = word_bytes, prefix
        codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        if fold:
            codes[65:91] = codes[97:123]
        self.codes = codes
        self.base = 0x9E3779B97F4A7C15 | 1
        self._powers(SEGMENT + 1)

    def _powers(self, n: int) -> None:
        self.up, self.down = np.full(n + 1, self.base, np.uint64), np.full(n + 1, pow(self.base, -1, 2**64), np.uint64)
        for powers in (self.up, self.down):
            powers[0] = 1
            np.cumprod(powers, out=powers)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, hash) of each word and, per row, the index of its first word."""
        parts = list(self._segments(data, offsets))
        start, end, value = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        return start, end, value, np.searchsorted(start, offsets)

    def _segments(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        at, n = 0, len(data)
        while at < n:
            to = min(at + SEGMENT, n)
            if to < n:
                gaps = np.flatnonzero(~self.inside[data[at:to]])
                if len(gaps):
                    to = at + int(gaps[-1]) + 1
                else:  # one word longer than a segment
                    while to < n and self.inside[data[to]]:
                        to += 1
            yield self._hash(data[at:to], offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, to)] - at, at)
            at = to

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums, from which ``between`` reads the hash of any part."""
        if len(data) >= len(self.up):
            self._powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.down[start])

    def _hash(self, data: np.ndarray, cuts: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = self.sums(data)
        inside = self.inside[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        value = self.between(sums, start, end if self.prefix is None else np.minimum(end, start + self.prefix))
        return start + at, end + at, value
