"""Secret scans: known credential formats plus high-entropy strings.

Besides assignments, access keys and long hexadecimal strings, every long
unbroken string is a candidate. A window slides over it while the counts of
its characters are updated by one character at a time; where the Shannon
entropy reaches the bound of the string's character class, it is reported,
unless the allow-list names that part.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.common import documents

KINDS = ("assign", "access", "hex", "entropy")
_NAMES = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name) for name in ("password", "passwd", "secret", "token", "api_?key"))
ASSIGNMENT = re.compile(rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Character classes, first match counts, with the entropy in bits that a window of 20 characters must reach. About 1% of
#: random windows of a class stay below it. Words with a number, alone or joined to names and paths, need more.
ENTROPY_BOUNDS = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F]+"), 2.9),
    (re.compile(r"[a-z]+[0-9]+|[A-Z]+[0-9]+"), 3.6),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.4),
    (re.compile(r"(?!.*(?:[0-9][A-Za-z]|[A-Z][a-z][A-Z0-9])).*"), 3.9),
    (re.compile(r".*"), 3.64),
)
_PUBLIC = r"0123456789|abcdefgh|example|placeholder|x{4,64}"
#: Parts that are public or made up and say nothing of the rest: identifiers in UUID form, checksums with their names, and names such as 'examples' or 'placeholder_1'.
ALLOWED_PARTS = re.compile(
    r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])"
    r"|(?i:sha256-(?:[0-9a-f]{64}|[a-z0-9+/_-]{1,43}=?)|sha384-(?:[0-9a-f]{96}|[a-z0-9+/_-]{1,64})|sha512-(?:[0-9a-f]{128}|[a-z0-9+/_-]{1,86}={0,2}))"
    rf"|(?<![A-Za-z0-9])(?:[A-Z]?[a-z]{{2,12}})?(?i:{_PUBLIC})(?:[A-Z]?[a-z]{{0,20}}|[A-Z]{{0,20}})[0-9]{{0,3}}(?![A-Za-z0-9])"
)
#: A string with one of these inside, not as a name of its own, is an ordered alphabet or a made-up key.
ALLOWED = re.compile(rf"(?i:{_PUBLIC})")

_PART = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def peak_entropy(text: str, window: int = WINDOW) -> float:
    """Highest Shannon entropy, in bits, of any ``window`` neighbouring characters."""
    counts: dict[str, int] = {}
    total = best = 0.0  # total: sum of n * log2(n) over the counts in the window
    for i, c in enumerate(text):
        if i >= window:
            old = text[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += _PART[n - 1] - _PART[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _PART[n + 1] - _PART[n]
        if i >= window - 1:
            best = max(best, math.log2(window) - total / window)
    return best


def _random_part(text: str) -> bool:
    if len(text) < WINDOW or not re.search("[0-9]", text) or not re.search("[A-Za-z]", text) or ALLOWED.search(text):
        return False
    rest = HEX_STRING.sub("", text) or text  # a hexadecimal string is a finding of its own; the path around it is judged by its names
    bound = next(bound for kind, bound in ENTROPY_BOUNDS if kind.fullmatch(rest))
    return peak_entropy(text) >= bound


def looks_random(text: str) -> bool:
    """Whether a part of a candidate has digits and letters, is not allowed, and reaches its class's bound.

    Allowed parts are cut out first, so a key below a folder 'example' counts.
    What is left is judged as it is, and by its unbroken letters and digits;
    long hexadecimal strings among these are findings of their own.
    """
    for part in ALLOWED_PARTS.split(text):
        unbroken = (p for p in re.findall("[A-Za-z0-9]{20,}", part) if not HEX_STRING.fullmatch(p))
        if _random_part(part) or any(map(_random_part, unbroken)):
            return True
    return False


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, end, number of its kind) of all findings in characters, in order. Null: none."""
    if not text:
        return []
    found = [(m.start(), m.end(), 2) for m in HEX_STRING.finditer(text)]
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), 0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text)]
    known = [(a, b) for a, b, _ in found]
    for m in CANDIDATE.finditer(text):
        if looks_random(m[0]) and not any(a <= m.start() and m.end() <= b for a, b in known):
            found.append((m.start(), m.end(), 3))
    return sorted(found)


def redact(text: str | None, found: list[tuple[int, int, int]]) -> str | None:
    """The text with every finding replaced by a marker of its kind; overlapping ones become one."""
    out, at = [], 0
    for start, end, kind in found:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if found else text


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end), for every document.

    A null or empty text has none; repeated rows are each reported.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in find_secrets(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a marker; all else is unchanged."""
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(at)]
            fresh = pa.array([redact(t, find_secrets(t)) for t in texts], batch.column(at).type)
            yield batch.set_column(at, batch.schema.field(at), fresh)

    return docs.mapInArrow(clean, T.StructType(docs.schema.fields))


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets found in every document: counts per known format, a digest of those, and all spans."""
    written_as = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return secret_spans(documents(spark, base_dir)).select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(written_as(F.filter("spans", lambda s: s.kind != "entropy")), 256).alias("base_sha256"),
        written_as(F.col("spans")).alias("spans"),
    )
