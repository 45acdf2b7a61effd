"""k-means over bit planes: whole-number vectors, exact distances, exact centroids.

Each component becomes a whole number. Bit ``b`` of all components is packed
into words of 64 bits, one plane for each ``b``. The product of a vector and a
centroid is then a weighted sum of the bits that pairs of their planes share,
so distances have no rounding and don't depend on the order of rows or tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import written
from cardsentry.session import ship_package

ROWS_AT_ONCE = 4096
#: Larger components could take a squared distance beyond 64 bits.
LARGEST = 1 << 27


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth in two's complement: the last plane holds the signs."""
    weights = np.left_shift(1, np.arange(planes, dtype=np.int64))
    weights[-1] *= -1
    return weights


def to_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Rows of whole numbers as (row, plane, word) of 64-bit words."""
    padded = np.pad(numbers, ((0, 0), (0, -numbers.shape[1] % 64)))
    bits = (padded[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")


def products(packed: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact product of each packed row with one packed centroid."""
    weights = plane_weights(packed.shape[1])
    total = np.zeros(len(packed), np.int64)
    for plane, weight in zip(centroid, weights.tolist()):
        if plane.any():
            total += weight * (np.bitwise_count(packed & plane).sum(axis=2, dtype=np.int64) @ weights)
    return total


def nearest(packed: np.ndarray, norms: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one on ties, and the squared distance to it."""
    points = to_planes(centroids, packed.shape[1])
    away = np.stack([norms - 2 * products(packed, point) + int(c @ c) for point, c in zip(points, centroids)])
    best = away.argmin(axis=0)
    return best, away[best, np.arange(len(norms))]


def _blocks(batch: pa.RecordBatch, planes: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(at, ROWS_AT_ONCE)
        packed = np.frombuffer(b"".join(part.column(1).to_pylist()), "<u8").reshape(part.num_rows, planes, -1)
        yield part.column(0), packed, part.column(2).to_numpy()


def packed_vectors(vectors: DataFrame, dimensions: int, scale: int) -> tuple[DataFrame, int]:
    """(vec_id, planes, norm) of the usable rows of ``vectors`` (vec_id, embedding), written, and the number of planes."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = vectors.where(F.size("embedding") == dimensions).where(F.forall("embedding", usable))
    kept = kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("numbers"))
    largest = kept.agg(F.max(F.array_max(F.transform("numbers", F.abs)))).first()[0] or 0
    if largest > LARGEST:
        raise ValueError(f"components up to {largest / scale:g} are too large for exact distances in 64 bits")
    planes = int(largest).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
                rows = [row.tobytes() for row in to_planes(numbers, planes)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), pa.array((numbers * numbers).sum(axis=1))], names=["vec_id", "planes", "norm"])

    return written(kept.mapInArrow(pack, "vec_id bigint, planes binary, norm bigint"), "bit-planes"), planes


def unpacked(planes: bytes, dimensions: int) -> np.ndarray:
    """The whole numbers of one packed row."""
    bits = np.unpackbits(np.frombuffer(planes, np.uint8), bitorder="little").reshape(-1, -(-dimensions // 64) * 64)
    return plane_weights(len(bits)) @ bits[:, :dimensions].astype(np.int64)


def moved(packed: DataFrame, planes: int, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's exact floored mean of the vectors nearest to it; without any it stays.

    Tasks count the set bits of each plane and component, so one row for each
    centroid and component is all that they send.
    """
    dimensions = centroids.shape[1]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, rows, norms in _blocks(batch, planes):
                cluster, _ = nearest(rows, norms, centroids)
                for k in np.unique(cluster).tolist():
                    own = rows[cluster == k]
                    bits = np.unpackbits(own.view(np.uint8), axis=2, bitorder="little").sum(axis=0, dtype=np.int64)
                    sums[k] += plane_weights(planes) @ bits[:, :dimensions]
                    sizes[k] += len(own)
        k, place = np.nonzero(np.repeat(sizes[:, None] > 0, dimensions, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(place), pa.array(sums[k, place]), pa.array(sizes[k])], names=["cluster", "place", "total", "size"])

    sums = packed.mapInArrow(totals, "cluster bigint, place bigint, total bigint, size bigint").groupBy("cluster", "place")
    out = centroids.copy()
    for row in sums.agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
        out[row.cluster, row.place] = row.total // row.size
    return out


def clustered(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: str = "3") -> DataFrame:
    """Nearest of ``clusters`` centroids for each row of ``vectors`` (vec_id, embedding) after ``rounds`` rounds of k-means.

    A component ``x`` counts as floor(scale * x). The first centroids are the
    vectors whose ``seed:vec_id`` has the smallest SHA-256. Rows whose vector
    is null, has another length, or holds a null, NaN or infinite component
    are left out. Repeated rows count each; fewer vectors than ``clusters``
    give fewer centroids; an empty table gives an empty result. Components
    beyond 2^27 / scale are refused, as distances would no longer be exact.
    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256.
    """
    ship_package(vectors.sparkSession)
    packed, planes = packed_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding"), dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = np.array([unpacked(row.planes, dimensions) for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        centroids = moved(packed, planes, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows, norms in _blocks(batch, planes):
                cluster, distance = nearest(rows, norms, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = packed.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")
    spread = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    rows = [(k, spread[k], sum(spread.values()), digest(centroids[k])) for k in sorted(spread)]
    about = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of the 64-component vectors in ``embeddings``."""
    return clustered(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
