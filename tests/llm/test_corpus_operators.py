"""Operators across documents, held against brute-force versions on texts that the tests make up."""

import hashlib
import random

from cardsentry.llm import near_duplicates, repeated_text
from cardsentry.session import ship_package


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def corpus():
    """Copies, families of near copies on both sides of the bound, shared passages and odd rows."""
    out = [None, "", " ", "one two", "One Two", *[" ".join(words(80, 5))] * 4]
    base, rng = words(120, 1), random.Random(2)
    for _ in range(60):
        copy = list(base)
        for at in rng.sample(range(120), rng.randrange(1, 5)):
            copy[at] = "changed"
        out.append(" ".join(copy))
    passage = " ".join(words(40, 3))
    out += [" ".join(words(30, 100 + i)) + f" {passage} " + " ".join(words(30, 200 + i)) for i in range(30)]
    return out + ["ab" * 200, "x" * 350, "é" * 60]


def test_near_duplicate_groups_match_brute_force(spark):
    ship_package(spark)
    texts = corpus()
    shingles = []
    for text in texts:
        w = (text or "").lower().split()
        shingles.append({tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(shingles)}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(50, 9))
    rows = [(1, text), (1, text), (2, text + " end"), (3, None), (4, "other"), (None, "no id")]
    left = near_duplicates.deduplicated(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 3, 4]


def test_repeated_passages_match_brute_force(spark):
    ship_package(spark)
    texts = corpus()
    want, seen = {}, set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_text.without_repeats(docs).collect()}
    assert got == want
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0
