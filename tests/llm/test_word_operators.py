"""Repeated passages, bit-plane clusters and importance resampling, against brute force on rows that the tests make up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cardsentry.llm import centroids, repeated_passages, resampling
from cardsentry.session import ship_package

DOCS = "doc_id long, text string, doc string, spans string, place int, key int"


def prose(n, seed, words=("river", "stone", "Señal", "漢字", "of", "and", "x" * 40, "été", "extraordinary", "I")):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


def odd_texts():
    passage, common = prose(60, 1), prose(36, 2)
    edited = passage.split()
    edited[30] = "changed"
    return [
        None, "", " \t\n ", "one", prose(34, 3), "a " * 200, "a b c " * 50, passage, passage, " ".join(edited),
        *(f"{prose(5 + i, 10 + i)} {common}\n{prose(3 * i, 40 + i)}" for i in range(12)), prose(34, 3) + " tail",
        f"{passage}\x0b{passage}", "nothing\xa0splits here " * 3, prose(4000, 5) + " " + common,
    ]


def windows(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("window,anchor,share", [(35, 8, 1000), (6, 2, 1000), (6, 2, 3)])
def test_passages_match_brute_force(spark, monkeypatch, window, anchor, share):
    monkeypatch.setattr(repeated_passages, "HOT_SHARE", share)
    ship_package(spark)
    texts = odd_texts()
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(w for words in split for w in windows(words, window))
    want = {}
    for i, words in enumerate(split):
        gone = {k for at, w in enumerate(windows(words, window)) if count[w] > 1 for k in range(at, at + window)}
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    docs = spark.createDataFrame([(i, t, None, "own", 1, 1) for i, t in enumerate(texts)], DOCS).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.without_repeated_passages(docs, window, anchor).collect()}
    assert got == want


def test_repeated_rows_and_missing_ids_are_copies(spark):
    text = prose(50, 1)
    docs = spark.createDataFrame([(1, text), (1, text), (None, prose(50, 9)), (None, None)], "doc_id long, text string")
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in repeated_passages.without_repeated_passages(docs).collect())
    assert got == Counter({(1, 50, 50): 2, (None, 50, 0): 1, (None, 0, 0): 1})
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0


def k_means(rows, clusters, rounds, scale=1024):
    kept = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), i, [math.floor(scale * x) for x in v]) for i, v in rows)
    points = [v for _, _, v in kept[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min((far(v, c), k) for k, c in enumerate(points))
    for _ in range(rounds):
        own = {}
        for _, _, v in kept:
            own.setdefault(near(v)[1], []).append(v)
        points = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else c for k, c in enumerate(points)]
    out = {i: near(v) for _, i, v in kept}
    inertia = Counter()
    for distance, k in out.values():
        inertia[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in points]
    return {i: (k, d, inertia[k], sum(inertia.values()), digest[k]) for i, (d, k) in out.items()}


@pytest.mark.parametrize("dimensions,size", [(64, 1.0), (3, 500.0), (70, 0.001)])
def test_clusters_match_exact_k_means(spark, dimensions, size):
    rng = random.Random(dimensions)
    rows = [(i, [rng.uniform(-size, size) for _ in range(dimensions)]) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(5)] + [(200, [0.0] * dimensions)]
    odd = [(300, None), (301, []), (302, [None] * dimensions), (303, [float("nan")] * dimensions), (304, [float("inf")] * dimensions), (305, [1.0] * (dimensions + 1))]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: tuple(r)[1:] for r in centroids.clustered(vectors, 8, 4, dimensions).collect()}
    assert got == k_means(rows, 8, 4)
    assert len(centroids.clustered(vectors.where("vec_id < 3"), 8, 2, dimensions).collect()) == 3
    assert centroids.clustered(vectors.where("vec_id >= 300"), 8, 2, dimensions).count() == 0


def test_vectors_beyond_exact_distances_are_refused(spark):
    with pytest.raises(ValueError, match="too large"):
        centroids.clustered(spark.createDataFrame([(1, [1e300])], "vec_id long, embedding array<double>"), dimensions=1)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_brute_force(spark, longest):
    ship_package(spark)
    texts, target = [*odd_texts(), *(prose(25, 100 + i) for i in range(40)), "A-b C_d 12 " * 9], ["River STONE été", None, "", "and of and"]
    buckets = 50

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(w).encode()) % buckets for n in range(1, longest + 1) for w in windows(words, n)]

    corpus, wanted = (Counter(b for t in some for b in features(t)[1]) for some in (texts, target))
    size, goal = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (size + buckets) / ((corpus[b] + 1) * (goal + buckets))))
    want, able = {}, []
    for i, text in enumerate(texts):
        n_words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [len(found), weight, score, None]
        able += [(-score, i)] * (n_words >= 20)
    for place, (_, i) in enumerate(sorted(able)[: 30 * len(able) // 100], 1):
        want[i][3] = place
    docs = spark.createDataFrame([(i, t, None, "own", 1, 1) for i, t in enumerate(texts)], DOCS).repartition(4)
    goals = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: list(r)[1:] for r in resampling.importance_draw(docs, goals, longest, 30, buckets=buckets).collect()}
    assert got == want
    kept = resampling.resampled(docs, goals, longest=longest, percent=30, buckets=buckets)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, row in want.items() if row[3]}
    assert resampling.importance_draw(docs.limit(0), goals, longest).count() == 0
