"""Packing of tokenized documents into fixed-length training sequences.

The piece lengths are at most the sequence length, so the whole corpus is
described by a histogram of at most that many counts. A configuration linear
program over it (which multisets of lengths fill a sequence, and how often)
is solved by multiplicative weights: lengths not yet covered gain weight, and
a knapsack dynamic program finds the configuration worth most. Its rounded
plan, a small table whatever the corpus size, tells every piece its place.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import documents, written
from cardsentry.llm.token_counts import WORD_PATTERN, read_tokenizer

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
LEARNING_RATE = 0.1
LONG_PIECES = 0.5
ROWS_PER_RANK_GROUP = 200_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


#: White space this long overflows the stack of ``tiktoken``'s pattern matching from some length on.
LONG_BLANK = re.compile(r"\s{2000}")
_encoders: dict[str, tiktoken.Encoding] = {}
_plain: dict[str, tokenizers.Tokenizer] = {}


def encoder(tokenizer_path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a ``tokenizers`` file, run by ``tiktoken``: the same ids in a third of the time.

    This holds for vocabularies whose ids are in merge order, with the usual
    word pattern; anything else is refused.
    """
    if tokenizer_path not in _encoders:
        stored = read_tokenizer(tokenizer_path)
        if any(stored.ids[left + right] <= max(stored.ids[left], stored.ids[right]) for left, right in stored.merges):
            raise ValueError(f"{tokenizer_path}: token ids don't follow the order of the merges")
        ranks = {token: i for token, i in stored.ids.items() if i not in stored.special.values()}
        _encoders[tokenizer_path] = tiktoken.Encoding("stored", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=stored.special)
    return _encoders[tokenizer_path]


def token_ids(text: str, tokenizer_path: str) -> np.ndarray:
    """Ids of a text; texts with very long white space are left to the slower ``tokenizers``, which gives the same ids."""
    if not LONG_BLANK.search(text):
        return encoder(tokenizer_path).encode_to_numpy(text, allowed_special="all")
    if tokenizer_path not in _plain:
        _plain[tokenizer_path] = tokenizers.Tokenizer.from_file(tokenizer_path)
    return np.array(_plain[tokenizer_path].encode(text, add_special_tokens=False).ids, np.uint32)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``size`` tokens: place in its document and checksum of its ids.

    A document longer than ``size`` is cut so that all pieces but the first are
    full. Every document ends with the end token, so a null or empty text is
    one piece of one token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(text.as_py() or "", tokenizer_path).astype("<u4").tobytes() + end
                total = len(ids) // 4
                at, piece = 0, 0
                while at < total:
                    length = (total - at - 1) % size + 1 if piece == 0 else size
                    rows.append((doc_id, piece, at, length, zlib.crc32(ids[4 * at : 4 * (at + length)])))
                    at, piece = at + length, piece + 1
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_configuration(worth: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """Counts per length of the most valuable filling of one sequence (knapsack dynamic program).

    ``worth`` and ``left`` are indexed by length; a length is used at most as
    often as pieces of it are left. Counts are split into powers of two, so
    each step is one array operation over all fill levels.
    """
    value = np.zeros(size + 1)
    taken: list[tuple[int, int, np.ndarray]] = []
    for length in np.flatnonzero((worth > 0) & (left > 0)):
        most, part = min(int(left[length]), size // int(length)), 1
        while most > 0:
            k = min(part, most)
            weight = k * int(length)
            better = np.zeros(size + 1, bool)
            with_it = value[: size + 1 - weight] + k * worth[length]
            better[weight:] = with_it > value[weight:] + 1e-12
            value[weight:] = np.where(better[weight:], with_it, value[weight:])
            taken.append((int(length), k, better))
            most, part = most - k, part * 2
    counts, room = np.zeros(size + 1, np.int64), int(np.argmax(value))
    for length, k, better in reversed(taken):
        if better[room]:
            counts[length] += k
            room -= k * length
    return counts


def pack_histogram(counts: np.ndarray, size: int = SEQUENCE_TOKENS, rounds: int = 400) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences use each, covering every piece exactly once.

    ``counts[l]`` is the number of pieces of length ``l``. The program asks for
    the fewest configurations that cover all counts. Each round prices the
    lengths, takes the configuration worth most and commits its share of the
    sequences, rounded to whole ones. A price is the length itself, raised a
    little for long pieces, which fit in fewer places, times a weight that
    grows exponentially with how far the length lags behind in coverage. So
    the last sequences find the same mix of lengths as the first.
    """
    lengths = np.arange(size + 1)
    left = counts.astype(np.int64).copy()
    left[0] = 0
    demand, tokens = np.maximum(left, 1), max(1, int(left @ lengths))
    share = max(1, -(-tokens // (size * rounds)))
    plan: list[tuple[np.ndarray, int]] = []
    while left.any():
        lag = left / demand - (left @ lengths) / tokens
        worth = np.where(left > 0, lengths * (1 + LONG_PIECES * lengths / size) * np.exp(LEARNING_RATE * lag), 0.0)
        config = best_configuration(worth, left, size)
        used = config > 0
        times = int((left[used] // config[used]).min())
        times = times if config[size] else min(times, share)
        plan.append((config, times))
        left -= times * config
    return plan


def plan_places(plan: list[tuple[np.ndarray, int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: first rank, first sequence and offset of each run of places, by rank."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    filled: dict[int, int] = {}
    sequence = 0
    for config, times in plan:
        offset = 0
        for length in np.flatnonzero(config)[::-1].tolist():
            for _ in range(int(config[length])):
                runs.setdefault(length, []).append((filled.get(length, 0), sequence, offset))
                filled[length] = filled.get(length, 0) + times
                offset += length
        sequence += times
    return {length: tuple(np.array(x, np.int64) for x in zip(*rows)) for length, rows in runs.items()}


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``.

    The driver sees one count per length. Ranks within a length are counted in
    groups of bounded size, so a length that a third of all pieces share is
    ranked by many tasks. Equal rows get different places. An empty input gives
    an empty result. ``pieces`` should be a stored table; it is read twice.
    """
    n = pieces.count()
    groups = max(1, -(-n // ROWS_PER_RANK_GROUP))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    sizes = written(grouped.groupBy("length", "_group").count(), "piece-counts")
    histogram = np.zeros(size + 1, np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    places = pieces.sparkSession.sparkContext.broadcast(plan_places(pack_histogram(histogram, size)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(*pieces.columns)
    ranked = grouped.withColumn("_in_group", F.row_number().over(within) - 1).join(starts, ["length", "_group"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_in_group")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for one in np.unique(length).tolist():
                rows = np.flatnonzero(length == one)
                first, base, at = places.value[one]
                run = np.searchsorted(first, rank[rows], "right") - 1
                sequence[rows], offset[rows] = base[run] + rank[rows] - first[run], at[run]
            kept = [batch.column(i) for i, c in enumerate(batch.schema.names) if c != "_rank"]
            names = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def packed(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as the program finds."""
    return pack(written(tokenized_pieces(docs, tokenizer_path, size), "pieces"), size)


def pack_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of every document's pieces in training sequences of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed(documents(spark, base_dir), os.path.join(folder, "byte_bpe_50k.json"))
