"""Benchmark decontamination by searching benchmark passages in suffix arrays of the corpus.

The corpus is worked through in shards of a few megabytes. Each shard gets a
suffix array over its words; every suffix of every benchmark text is binary
searched in it, which yields where its next words occur verbatim. Neighbouring
finds join into the longest matches. Only the benchmark travels, in blocks of
bounded size, so the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.common import WordHasher, byte_set, documents, row_blocks, text_bytes, written

WINDOW_WORDS = 10
BLOCK_BYTES = 16_000_000
#: Letters A-Z and a-z, digits, and every byte of a non-ASCII character.
WORD_BYTES = byte_set(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
MATCH = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])
ARROW_MATCH = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])


def sortable(numbers: np.ndarray) -> np.ndarray:
    """Word numbers as four bytes each, in the same order, none of them zero: NumPy ends a string at a zero."""
    out = np.empty((*numbers.shape, 4), np.uint8)
    for place in range(4):
        out[..., 3 - place] = numbers // 255**place % 255 + 1
    return out.view(">u4")[..., 0]


@dataclass
class Passages:
    """The suffixes of a block of benchmark texts, cut to the window length."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place plus 1, 0 means any other word
    low: np.ndarray  # each distinct suffix as sortable word numbers, padded with the lowest
    high: np.ndarray  # the same, padded with the highest
    words: np.ndarray  # its length
    items: list[list[str]]  # the texts that contain it


def passages(rows: list[tuple[str, str]], window: int = WINDOW_WORDS) -> Passages:
    """Index texts by all suffixes of at least ``window`` words; a shorter text counts whole."""
    hasher = WordHasher(WORD_BYTES)
    data, offsets = text_bytes(pa.array([text for _, text in rows], pa.string()))
    _, _, value, first = hasher.words(data, offsets)
    vocabulary, numbers = np.unique(value, return_inverse=True)
    owners: dict[tuple[int, ...], set[str]] = {}
    for (item, _), a, b in zip(rows, first, first[1:]):
        own = (numbers[a:b] + 1).tolist()
        for at in range(max(len(own) - window, 0) + 1 if own else 0):
            owners.setdefault(tuple(own[at : at + window]), set()).add(item)
    keys = list(owners)
    pad = lambda fill: sortable(np.array([[*k, *[fill] * (window - len(k))] for k in keys], np.int64).reshape(-1, window)).view(f"S{4 * window}").ravel()
    return Passages(vocabulary, pad(0), pad(255**4 - 1), np.array([len(k) for k in keys], np.int64), [sorted(owners[k]) for k in keys])


def search(data: np.ndarray, offsets: np.ndarray, wanted: Passages, hasher: WordHasher, window: int) -> Iterator[tuple[int, list[list[int]], list[str]]]:
    """For each text of a shard: its word count, the longest matches as [first word, end) and their items."""
    _, _, value, first = hasher.words(data, offsets)
    n_docs, counts = len(offsets) - 1, np.diff(first)
    if not len(wanted.words) or not len(value):
        yield from ((int(n), [], []) for n in counts)
        return
    place = np.minimum(np.searchsorted(wanted.vocabulary, value), len(wanted.vocabulary) - 1)
    doc = np.repeat(np.arange(n_docs), counts)
    numbers = np.zeros(len(value) + n_docs + window, np.int64)  # a zero after each text: no match runs on into the next
    numbers[np.arange(len(value)) + doc] = np.where(wanted.vocabulary[place] == value, place + 1, 0)
    # Suffixes that start with too few benchmark words can't match and stay out of the array.
    run = numbers != 0
    can = run[: len(run) - window].copy()
    for k in range(1, int(wanted.words.min())):
        can &= run[k : len(run) - window + k]
    suffixes = np.flatnonzero(can)
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(sortable(numbers), window)[suffixes]).view(f"S{4 * window}").ravel()
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    low, high = np.searchsorted(keys, wanted.low), np.searchsorted(keys, wanted.high, "right")
    edges = np.zeros(len(numbers) + 1, np.int64)
    owner = np.arange(n_docs) + first[:-1]  # where each text starts in numbers
    items: dict[int, set[str]] = {}
    for k in np.flatnonzero(high > low):
        found = suffixes[low[k] : high[k]]
        np.add.at(edges, found, 1)
        np.add.at(edges, found + wanted.words[k], -1)
        for d in np.unique(np.searchsorted(owner, found, "right") - 1).tolist():
            items.setdefault(d, set()).update(wanted.items[k])
    hit = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    spans: dict[int, list[list[int]]] = {}
    for d, a, b in zip((np.searchsorted(owner, starts, "right") - 1).tolist(), starts.tolist(), ends.tolist()):
        spans.setdefault(d, []).append([a - int(owner[d]), b - int(owner[d])])
    for d in range(n_docs):
        yield int(counts[d]), spans.get(d, []), sorted(items.get(d, ()))


def joined(spans: list[list[int]]) -> list[list[int]]:
    """Union of spans that may overlap or touch."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def benchmark_blocks(benchmark: DataFrame, size: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """Benchmark rows in lists of about ``size`` characters; texts that are null are left out."""
    block, held = [], 0
    for item, text in benchmark.where("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text").toLocalIterator():
        block.append((item, text))
        held += len(text)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, keep_text: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows of ``docs`` with a column ``benchmark_match``: n_words, spans, items.

    ``spans`` are the longest runs of words covered by verbatim benchmark
    passages of ``window`` words (or whole shorter texts), as [first, end)
    word numbers; ``items`` names the benchmark texts found. Letter case A-Z
    and everything between words is ignored. A null or empty text has no words.
    A benchmark larger than ``block_bytes`` takes several passes, each over
    what the one before wrote.
    """
    if "benchmark_match" in docs.columns:
        docs = docs.drop("benchmark_match")
    blocks = benchmark_blocks(benchmark, block_bytes)
    block, out = next(blocks, []), docs
    while True:
        following = next(blocks, None)
        out = _pass(out, passages(block, window), window, keep_text or following is not None)
        if following is None:
            return out
        block, out = following, written(out, "benchmark-pass")


def _pass(docs: DataFrame, wanted: Passages, window: int, keep_text: bool) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(wanted)
    kept = [f for f in docs.schema.fields if f.name != "benchmark_match" and (keep_text or f.name != "text")]
    before = "benchmark_match" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_BYTES)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                found = [{"n_words": n, "spans": s, "items": i} for n, s, i in search(*text_bytes(part.column(part.schema.get_field_index("text"))), sent.value, hasher, window)]
                if before:
                    for new, old in zip(found, part.column(part.schema.get_field_index("benchmark_match")).to_pylist()):
                        new["spans"], new["items"] = joined(new["spans"] + old["spans"]), sorted({*new["items"], *old["items"]})
                columns = [part.column(part.schema.get_field_index(f.name)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, ARROW_MATCH)], names=[*(f.name for f in kept), "benchmark_match"])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("benchmark_match", MATCH)]))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, unchanged."""
    return benchmark_matches(docs, benchmark).where("size(benchmark_match.spans) = 0").drop("benchmark_match")


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages and the benchmark texts they come from."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    match = F.col("benchmark_match")
    n_hit = F.aggregate(match.spans, F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return benchmark_matches(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"), keep_text=False).select(
        "doc_id",
        match.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(match["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(match["items"], ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        match.spans.alias("spans"),
    )
