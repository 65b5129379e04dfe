"""Exact k-means over vectors that lie in blocks along a space-filling curve.

Vectors are sorted by their place on a Hilbert curve through all dimensions and
packed into blocks, each with the smallest box around its vectors. The distances
of a box bound those of its vectors, so most centroids are ruled out for a whole
block at once; the vectors are compared with the others only, block-wise. All
numbers are whole, so results don't depend on the order of the work.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import work_path
from cairn.sources.tables import read_table

#: Bits of each component that place a vector on the curve.
CURVE_BITS = 3
BLOCK_VECTORS = 512

_BLOCK = "ids binary, vectors binary, low binary, high binary"


def curve_places(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place on the Hilbert curve, as big-endian bytes, of rows of cell numbers below 2 to the ``bits``.

    Skilling's method: undo the turns of each level, then Gray-code across dimensions.
    """
    axes = cells.T.astype(np.uint8)
    levels = [1 << b for b in range(bits - 1, 0, -1)]
    for level in levels:
        below = np.uint8(level - 1)
        for axis in axes:
            upper = (axis & level) > 0
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below).astype(np.uint8)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[0])
    for level in levels:
        turned ^= np.where(axes[-1] & level, level - 1, 0).astype(np.uint8)
    axes ^= turned
    planes = [(axes >> b) & 1 for b in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def _place_on_curve(low: float, high: float):
    """Column function for the place of vectors on the curve; components are spread over cells from ``low`` to ``high``."""
    scale = (1 << CURVE_BITS) / max(high - low, 1)

    @F.arrow_udf("binary")
    def place(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        cells = np.clip((rows - low) * scale, 0, (1 << CURVE_BITS) - 1).astype(np.uint8)
        return pa.array([p.tobytes() for p in curve_places(cells)], pa.binary())

    return place


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive vectors with their boxes."""
    for batch in batches:
        ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
        vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int32).reshape(len(ids), -1)
        rows = []
        for at in range(0, len(ids), BLOCK_VECTORS):
            part = vectors[at : at + BLOCK_VECTORS]
            rows.append([x.tobytes() for x in (ids[at : at + BLOCK_VECTORS], part, part.min(axis=0), part.max(axis=0))])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*rows)], ["ids", "vectors", "low", "high"])


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that can be nearest to any vector of a box, ties included."""
    least = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(axis=1)
    most = (np.maximum(centroids - low, high - centroids) ** 2).sum(axis=1)
    return np.flatnonzero(least <= most.min())


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector of a block, the first of equals, and its squared distance."""
    near = candidates(low, high, centroids)
    largest = int(max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max()))
    # Doubles are exact up to 2^53, and much faster to multiply.
    kind = np.float64 if 4 * vectors.shape[1] * largest**2 < 1 << 53 else np.int64
    rows, points = vectors.astype(kind), centroids[near].astype(kind)
    distances = (rows * rows).sum(axis=1)[:, None] - 2 * (rows @ points.T) + (points * points).sum(axis=1)
    first = distances.argmin(axis=1)
    return near[first], distances[np.arange(len(rows)), first].astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Ids, vectors, clusters and distances of each block."""
    width = centroids.shape[1]
    for batch in batches:
        for ids, vectors, low, high in zip(*(batch.column(c) for c in ("ids", "vectors", "low", "high"))):
            rows = np.frombuffer(vectors.as_buffer(), np.int32).reshape(-1, width)
            box = [np.frombuffer(b.as_buffer(), np.int32).astype(np.int64) for b in (low, high)]
            yield np.frombuffer(ids.as_buffer(), np.int64), rows, *nearest(rows, *box, centroids)


def _totals(centroids: np.ndarray):
    """Rows, component sums and distance sum of each cluster, once per task."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        counts, sums, inertia = np.zeros(k, np.int64), np.zeros((k, width), np.int64), [0] * k
        for _, rows, cluster, distance in _blocks(batches, centroids):
            counts += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                sums[c] += rows[cluster == c].sum(axis=0, dtype=np.int64)
                inertia[c] += sum(distance[cluster == c].tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(k), pa.int32()), pa.array(counts), pa.array([str(i) for i in inertia]), pa.array(sums.tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "inertia", "sums"],
        )

    return totals


def _assigned(centroids: np.ndarray, inertia: list[int]):
    names = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])
    *each, total = (i if i < 1 << 63 else None for i in [*inertia, sum(inertia)])
    of_cluster = pa.array(each, pa.int64())

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _blocks(batches, centroids):
            at = pa.array(cluster, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), at, pa.array(distance), of_cluster.take(at), pa.array([total] * len(ids), pa.int64()), names.take(at)],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
            )

    return assigned


def cluster(vectors: DataFrame, width: int, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Assign each vector to one of ``k`` clusters by ``rounds`` of k-means on whole numbers.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. The
    first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. In each round, every vector goes to the nearest
    centroid (squared Euclidean distance, ties to the smaller number), and each
    centroid moves to the mean of its vectors, rounded down; one without
    vectors stays.

    Vectors of another length than ``width``, those with null components and
    rows without id take no part, nor do vectors whose squared distances could
    exceed a long (from 2^27 at 64 components). Repeated rows count as often as
    they occur; fewer than ``k`` vectors make fewer clusters, none an empty result.
    Sums of distances that exceed a long are null.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` of the centroid's components joined by commas.
    """
    spark = vectors.sparkSession
    largest = math.isqrt((1 << 61) // width) - 1
    fits = (F.size("vector") == width) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= largest))
    usable = vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).filter(F.col("vec_id").isNotNull() & fits)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.vector for r in usable.orderBy(order, "vector").limit(k).collect()], np.int64).reshape(-1, width)
    schema = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], schema)

    path = work_path(spark, "vector-blocks")
    low, high = usable.agg(F.avg(F.array_min("vector")), F.avg(F.array_max("vector"))).first()
    # The hash spreads a vector with many copies over several ranges.
    placed = usable.withColumn("place", _place_on_curve(low, high)("vector")).withColumn("spread", F.xxhash64("vec_id"))
    sorted_rows = placed.repartitionByRange("place", "spread").sortWithinPartitions("place").select("vec_id", "vector")
    sorted_rows.mapInArrow(_pack, _BLOCK).write.parquet(path)
    blocks = spark.read.schema(_BLOCK).parquet(path)

    def summed() -> tuple[np.ndarray, list[int]]:
        """Means of the clusters and their distance sums for the present centroids."""
        parts = blocks.mapInArrow(_totals(centroids), "cluster int, n bigint, inertia string, sums array<bigint>")
        whole = "decimal(38,0)"
        sums = parts.select("cluster", "n", F.col("inertia").cast(whole).alias("inertia"), F.posexplode("sums").alias("at", "part"))
        moved, inertia = centroids.copy(), [0] * len(centroids)
        rows = sums.groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"), F.sum(F.col("part").cast(whole)).alias("total"))
        for row in rows.collect():
            inertia[row.cluster] = int(row.inertia)
            if row.n:
                moved[row.cluster, row["at"]] = int(row.total) // row.n
        return moved, inertia

    for _ in range(rounds):
        moved, inertia = summed()
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    else:
        _, inertia = summed()
    return blocks.mapInArrow(_assigned(centroids, inertia), schema)


def scaled(embedding: Column | str, by: int) -> Column:
    """Components as floor(``by`` x); null where a component is null or not finite."""
    def whole(x: Column) -> Column:
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * by))

    return F.transform(embedding, whole)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of 64 components in eight clusters."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", scaled("embedding", 1024).alias("vector"))
    return cluster(rows, width=64)
