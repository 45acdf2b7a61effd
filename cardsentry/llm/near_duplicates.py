"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Documents with the same set of word shingles form one class, whatever their
number. Classes are posted under each (coordinate, value) pair of a prefix of
their signature; a pair that agrees in enough coordinates of the whole
signature is compared on its full shingle sets. Classes are grown into groups
as links are confirmed: members of a posting list are first tested against the
list's most typical class only. Afterwards only pairs that are still in
different groups count, and of those only the ones whose shingles found
elsewhere could make them similar enough, so a large family costs links, not
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import BLANKS, WordHasher, byte_set, documents, keep_ids, mix, row_blocks, text_bytes, written

COORDINATES = 96
PREFIX = 10
BAND = 4
#: How many pairs of two groups are compared on full sets in one go, best signatures first; then all.
TESTED_AT_ONCE = (1, 64, None)
BROADCAST_BYTES = 32 << 20
#: A shingle in so many sets at most brings these sets together directly.
RARE = 64
WORD_BYTES = ~byte_set(BLANKS)


def _hashes() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:COORDINATES, None], seeds[COORDINATES:, None] | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher, words: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its distinct ``words``-word shingles; a shorter text is one shingle."""
    _, _, value, first = hasher.words(data, offsets)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        width = min(words, b - a)
        if not width:
            yield np.zeros(0, np.uint64)
            continue
        total = np.full(b - a - width + 1, width, np.uint64)
        for k in range(width):
            total = mix(total * np.uint64(0x2545F4914F6CDD1D) + value[a + k : b - width + 1 + k])
        yield np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values, 32 bits for each coordinate."""
    flip, factor = _hashes()
    low = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        low = np.minimum(low, ((shingles[at : at + 2048] ^ flip) * factor).min(axis=1))
    return (low >> np.uint64(32)).astype(np.int64)


def _class_of(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).astype(np.int64)[0])


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: size and class of its shingle set, packed signature and posting keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_BYTES)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                sizes, classes, packed, posts, bands = [], [], [], [], []
                for s in shingle_sets(*text_bytes(part.column(1)), hasher, words):
                    sizes.append(len(s))
                    if not len(s):
                        for column in (classes, packed, posts, bands):
                            column.append(None)
                        continue
                    values = signature(s)
                    classes.append(_class_of(s))
                    packed.append(values.astype(np.uint8).tobytes())
                    posts.append(values[:PREFIX] + (np.arange(PREFIX) << 32))
                    run = np.arange(COORDINATES // BAND, dtype=np.uint64)
                    for column in values.reshape(-1, BAND).T.astype(np.uint64):
                        run = mix(run * np.uint64(0x2545F4914F6CDD1D) + column)
                    bands.append(run.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(packed, pa.binary()), pa.array(posts, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "node", "signature", "posts", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id bigint, n_shingles bigint, node bigint, signature binary, posts array<bigint>, bands array<bigint>")


def with_collisions(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose signatures agree in so many coordinates that they may be similar enough.

    The bound lies five standard deviations below the agreement expected at the
    wanted similarity, so fewer than one such pair in a million is missed.
    """
    share = percent / 100
    least = int(COORDINATES * share - 5 * (COORDINATES * share * (1 - share)) ** 0.5)
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, COORDINATES) for i in (2, 3))
                same = (a == b).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(same.astype(np.int32))], names=["a", "b", "same"]).filter(pa.array(same >= least))

    near = pairs.join(side("a"), "a").join(side("b"), "b").where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    return near.select("a", "b", "signature_a", "signature_b").mapInArrow(count, "a bigint, b bigint, same int")


def stars(lists: DataFrame, groups: Groups, nodes: DataFrame, percent: int) -> DataFrame:
    """A pair (a, b) for each class ``b`` in ``lists`` (key, node): the typical class of a list of another group that it agrees with most.

    The class whose lists are the longest ones stands nearest to the rest of
    each of its lists. So every class costs one pair for each of its lists,
    however long they are.
    """
    shared = lists.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    weight = F.sum("n").over(Window.partitionBy("node"))
    lists = written(groups.of(lists.join(shared, "key").select("key", "node", weight.alias("weight")), "node", "root"), "lists")
    typical = lists.groupBy("key").agg(F.max_by(F.struct("node", "root"), F.struct("weight", "node")).alias("a"))
    first = lists.join(typical, "key").where("root <> a.root").select("a.node", F.col("node").alias("b")).toDF("a", "b")
    best = with_collisions(first.distinct(), nodes, percent).groupBy("b").agg(F.max_by("a", F.struct("same", "a")).alias("a"))
    return written(best, "stars")


def full_sets(wanted: DataFrame, docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the classes in ``wanted``, each read from one of its documents."""
    some_doc = keep_ids(nodes.select("node", "row_key"), written(wanted, "near-nodes"), "node").select("row_key").distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_BYTES)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                found = [s for s in shingle_sets(*text_bytes(part.column(0)), hasher, words) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([_class_of(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], names=["node", "shingles"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("row_key"), "text")
    full = keep_ids(rows, some_doc, "row_key").select("text").mapInArrow(sets, "node bigint, shingles binary")
    return written(full.dropDuplicates(["node"]), "near-sets")


def places(sets: DataFrame) -> DataFrame:
    """(node, shingle): one row for each shingle of each set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(shingles.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), node)), pa.array(values)], names=["node", "shingle"])

    return sets.mapInArrow(rows, "node bigint, shingle bigint")


def less(sizes: DataFrame, column: str, rows: DataFrame, name: str) -> DataFrame:
    """``sizes`` with ``name``: the size in ``column`` less the number of ``rows`` of the class."""
    gone = rows.groupBy("node").agg(F.count("*").alias("_gone"))
    return sizes.join(gone, "node", "left").withColumn(name, F.col(column) - F.coalesce("_gone", F.lit(0))).drop("_gone")


def able_pairs(groups: Groups, nodes: DataFrame, bands: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that may be similar enough, from ``bands`` (band, node).

    Two sets have at most those shingles in common that are found in other
    sets too. A pair that shares a rare shingle (in ``RARE`` sets at most) is
    found by the rarest one, which is among the first of both sets: else too
    few shingles would follow it. Any other pair has only frequent shingles in
    common, so most members of a large family of alike texts are ruled out one
    by one, not in pairs.
    """
    count = lambda rows: rows.groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("sets"))
    sizes = sets.select("node", (F.length("shingles") / 8).cast("long").alias("n"))
    able = less(sizes, "n", count(places(sets)).where("sets = 1"), "shared").where(F.col("shared") * 100 >= F.col("n") * percent)
    able = written(able.select("node", "n"), "able")

    rows = places(sets.join(able, "node", "left_semi"))
    counts = written(count(rows), "shingles")
    rare = written(rows.join(counts.where(F.col("sets").between(2, RARE)).select("shingle", "sets"), "shingle"), "rare")
    sizes = less(less(able, "n", counts.where("sets = 1"), "shared"), "shared", rare, "frequent")
    sizes = written(groups.of(sizes, "node", "root"), "able")
    place = F.row_number().over(Window.partitionBy("node").orderBy("sets", "shingle"))
    least = F.ceil(F.col("n") * percent / 100)
    first = rare.join(sizes, "node").withColumn("place", place).where(F.col("place") <= F.col("shared") - least + 1)

    def meeting(ends: DataFrame, key: str, common: str, *more: str) -> DataFrame:
        side = lambda name: ends.select(key, *(F.col(c).alias(f"{c}_{name}") for c in ("node", "root", "n", common, *more)))
        most = F.least(f"{common}_a", f"{common}_b")
        may_link = most * 100 >= (F.col("n_a") + F.col("n_b") - most) * percent
        pairs = side("a").join(side("b"), key).where("node_a < node_b AND root_a <> root_b").where(may_link)
        if more:  # a pair that agrees in several bands comes from the first of them only
            pairs = pairs.where("array_intersect(bands_a, bands_b)[0] = band")
        return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))

    banded = bands.select("band", "node").join(sizes, "node").join(nodes.select("node", "bands"), "node")
    return meeting(banded, "band", "frequent", "bands").union(meeting(first, "shingle", "shared")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with 100 * intersection >= percent * union of their full shingle sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    small = (sets.agg(F.sum(F.length("shingles"))).first()[0] or 0) <= BROADCAST_BYTES
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.select("a", "b").repartition(tasks, "a", "b")
    for name in ("a", "b"):
        side = sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
        pairs = pairs.join(F.broadcast(side) if small else side, name)
    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b), the root being the smallest node it reaches.

    Alternates two steps that link neighbours to the smallest node around,
    until nothing changes; the number of rounds grows with the logarithm of
    the longest chain.
    """
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        edges = written(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


class Groups:
    """Group of every class, grown as links between classes are confirmed."""

    def __init__(self) -> None:
        self.roots: DataFrame | None = None

    def of(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """``rows`` with the group of the class in ``column`` as ``name``."""
        if self.roots is None:
            return rows.withColumn(name, F.col(column))
        roots = self.roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
        return rows.join(roots, column, "left").withColumn(name, F.coalesce("_root", column)).drop("_root")

    def link(self, pairs: DataFrame) -> None:
        # Written first: finding groups reads the links many times, and the full sets behind them are costly.
        edges = written(pairs.select("a", "b"), "confirmed")
        if edges.isEmpty():
            return
        self.roots = connected(edges if self.roots is None else edges.union(self.roots.toDF("a", "b")))


def mixed_bands(groups: Groups, bands: DataFrame) -> DataFrame:
    """Those of ``bands`` (band, node) that hold classes of different groups, with the group as ``root``."""
    bands = groups.of(bands, "node", "root")
    mixed = bands.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    return written(bands.join(mixed, "band", "left_semi"), "bands")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, node (its class), component_id and kept.

    Documents are linked when 100 * intersection >= ``percent`` * union of
    their sets of ``words``-word shingles (A-Z as a-z, words split at white
    space; fewer words make one shingle). ``component_id`` is the smallest
    doc_id that links lead to. Null, empty and blank texts are linked with
    nothing. Rows with a null doc_id count as documents and name a group only
    when it has no other id. Repeated rows are copies of each other.
    """
    docs = docs.select("doc_id", "text")
    every = written(sketches(docs, words), "sketches")
    nodes = every.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.coalesce(F.min("doc_id"), F.lit(-1)).alias("row_key"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("posts").alias("posts"), F.first("bands").alias("bands"),
    )
    nodes = written(nodes, "classes")
    groups = Groups()

    found = stars(nodes.select(F.explode("posts").alias("key"), "node"), groups, nodes, percent)
    ends = found.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups.link(confirmed(found, full_sets(ends, docs, nodes, words), percent))

    # A pair that is similar enough agrees in some run of coordinates too; these lists are short unless texts are alike.
    bands = mixed_bands(groups, nodes.select("node", F.explode("bands").alias("band")))
    sets = full_sets(bands.select("node").distinct(), docs, nodes, words)
    groups.link(confirmed(stars(bands.select(F.col("band").alias("key"), "node"), groups, nodes, percent), sets, percent))
    bands = mixed_bands(groups, bands.drop("root"))
    open_pairs = written(with_collisions(able_pairs(groups, nodes, bands, sets, percent), nodes, percent), "open-pairs")
    for most in TESTED_AT_ONCE:
        open_pairs = groups.of(groups.of(open_pairs.select("a", "b", "same"), "a", "root_a"), "b", "root_b").where("root_a <> root_b")
        ends = Window.partitionBy(F.least("root_a", "root_b"), F.greatest("root_a", "root_b")).orderBy(F.desc("same"), "a", "b")
        open_pairs = written(open_pairs.withColumn("place", F.row_number().over(ends)), "open-pairs")
        if open_pairs.isEmpty():
            break
        tested = F.lit(True) if most is None else F.col("place") <= most
        groups.link(confirmed(open_pairs.where(tested), sets, percent))
        open_pairs = open_pairs.where(~tested)

    rooted = written(groups.of(nodes.select("node", "first_doc"), "node", "root"), "roots")
    names = rooted.groupBy("root").agg(F.min("first_doc").alias("component"))
    named = rooted.join(names, "root").select("node", "component")
    out = every.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return out.select("doc_id", "n_shingles", "node", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def deduplicated(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, unchanged.

    Blank texts are in no group and all stay, and so do rows without a
    doc_id. Of rows repeated with the same doc_id and text one stays.
    """
    found = near_duplicates(docs, words, percent).select("doc_id", "kept").where("doc_id IS NOT NULL")
    found = written(found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows")), "kept-ids")
    left = keep_ids(docs, found.where("NOT kept").select("doc_id"), "doc_id", "left_anti")
    repeated = found.where("kept AND rows > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    return keep_ids(left, repeated, "doc_id", "left_anti").unionByName(keep_ids(left, repeated, "doc_id").dropDuplicates(["doc_id", "text"]))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicates(documents(spark, base_dir), words=3, percent=85).drop("node")
