"""Token counts by byte-pair merging, without producing the tokens.

A word's bytes form a linked list; a heap holds its neighbouring pairs by
merge rank. The lowest rank is merged until none is left, and the count is
the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import documents

#: How byte-level tokenizers split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTEXT_TOKENS = 512
REMEMBERED_WORDS = 500_000


@dataclass
class StoredTokenizer:
    """Token ids and merges in order, over real bytes, and the special tokens."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]


@cache
def read_tokenizer(path: str) -> StoredTokenizer:
    """Read a byte-level BPE file. Bytes that can't be printed are stored there as characters from 256 on."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    raw = lambda token: bytes(byte_of[c] for c in token)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
    return StoredTokenizer({raw(t): i for t, i in stored["model"]["vocab"].items() if t not in special}, [(raw(a), raw(b)) for a, b in pairs], special)


class WordCounts(dict):
    """Tokens of each word met so far."""

    def __init__(self, tokenizer: StoredTokenizer):
        super().__init__()
        ids = tokenizer.ids
        self.first = [ids[bytes([b])] for b in range(256)]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(tokenizer.merges)}
        self.merged = [ids[a + b] for a, b in tokenizer.merges]

    def __missing__(self, word: str) -> int:
        symbols = [self.first[b] for b in word.encode()]
        n, ranks = len(symbols), self.ranks
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, i = heapq.heappop(heap)
            j = right[i]
            if j >= n or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has been merged with another since
            symbols[i], symbols[j] = self.merged[rank], -1
            merges += 1
            right[i] = after = right[j]
            if after < n:
                left[after] = i
                if (rank := ranks.get((symbols[i], symbols[after]))) is not None:
                    heapq.heappush(heap, (rank, i))
            before = left[i]
            if before >= 0 and (rank := ranks.get((symbols[before], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, before))
        self[word] = n - merges
        return n - merges


class TokenCounter:
    """Counts the tokens of whole texts. A special token's string inside a text is one token."""

    def __init__(self, path: str):
        tokenizer = read_tokenizer(path)
        self.words = WordCounts(tokenizer)
        self.split = regex.compile(WORD_PATTERN).findall
        self.special = regex.compile("|".join(map(regex.escape, tokenizer.special)) or r"(?!)")

    def count(self, text: str) -> int:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.words.__getitem__, self.split(part))) for part in parts)


_counters: dict[str, TokenCounter] = {}


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document; a null text has none of either."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = TokenCounter(tokenizer_path)
        for batch in batches:
            counts = [_counters[tokenizer_path].count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def count_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(documents(spark, base_dir), path).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
