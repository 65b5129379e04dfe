"""Exact top-k inner-product search with a KD-tree per shard.

Vectors are dealt into shards of bounded size. Each shard is split at medians
into boxes that fit their vectors tightly. A query visits boxes in the order of
the best score that any point of the box could have, and stops when that is
below its k-th best score so far. Queries travel in blocks: all search one shard
first, and take the k-th scores found there to the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.windows import top_k
from cairn.session import work_path
from cairn.sources.tables import read_table

SHARD_VECTORS = 32_768
BLOCK_QUERIES = 2_048
LEAF_VECTORS = 128

_PACKED = "part int, ids binary, vectors binary, floors binary"


class Tree:
    """Vectors in leaves of similar size, with the bounds of every box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF_VECTORS):
        order = np.arange(len(ids))
        self.low, self.high, self.children, self.leaves = [], [], [], []
        todo = [(0, len(ids), None)]
        while todo:
            start, end, parent = todo.pop()
            own = vectors[order[start:end]]
            low, high = own.min(axis=0), own.max(axis=0)
            node = len(self.low)
            self.low.append(low)
            self.high.append(high)
            self.children.append([])
            self.leaves.append((start, end))
            if parent is not None:
                self.children[parent].append(node)
            if end - start > leaf and (high > low).any():
                middle = (start + end) // 2
                axis = int(np.argmax(high - low))
                order[start:end] = order[start:end][np.argpartition(own[:, axis], middle - start)]
                todo += [(start, middle, node), (middle, end, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def search(self, query: np.ndarray, own_id: int, k: int, floor: float, bounds: np.ndarray) -> list[tuple[float, int]]:
        """The k best (score, negative id) with a score of at least ``floor``; ties go to the smaller id."""
        best: list[tuple[float, int]] = []
        boxes = [(-bounds[0], 0)]
        while boxes:
            bound, node = heapq.heappop(boxes)
            if -bound < floor:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(boxes, (-bounds[child], child))
                continue
            start, end = self.leaves[node]
            scores = self.vectors[start:end] @ query
            for at in np.flatnonzero(scores >= floor):
                found = (scores[at], -int(self.ids[start + at]))
                if -found[1] == own_id or len(best) == k and found <= best[0]:
                    continue
                (heapq.heappushpop if len(best) == k else heapq.heappush)(best, found)
                if len(best) == k:
                    floor = max(floor, best[0][0])
        return best


def _pack(width: int, rows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        vectors: list[np.ndarray] = []
        floors: list[float] = []
        part = TaskContext.get().partitionId()

        def packed() -> pa.RecordBatch:
            made = [np.array(ids, np.int64).tobytes(), np.array(vectors, np.float64).tobytes(), np.array(floors, np.float64).tobytes()]
            ids.clear(), vectors.clear(), floors.clear()
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[pa.array([m], pa.binary()) for m in made]], ["part", "ids", "vectors", "floors"])

        for batch in batches:
            for i, v, low in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "vector", "floor"))):
                ids.append(i)
                vectors.append(np.pad(np.array(v, np.float64), (0, width - len(v))))
                floors.append(-np.inf if low is None else low)
                if len(ids) == rows:
                    yield packed()
        if ids:
            yield packed()

    return pack


def _search(width: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: tuple[bytes, Tree] | None = None
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, of, queries, floors = (batch.column(c)[row].as_py() for c in ("ids", "vectors", "of", "queries", "floors"))
                if kept is None or kept[0] != ids:
                    kept = ids, Tree(np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, width))
                tree, found = kept[1], []
                own, asked, low = np.frombuffer(of, np.int64), np.frombuffer(queries).reshape(-1, width), np.frombuffer(floors)
                for start in range(0, len(own), 256):
                    part = asked[start : start + 256]
                    bounds = np.maximum(part, 0) @ tree.high.T + np.minimum(part, 0) @ tree.low.T
                    for q, query in enumerate(part):
                        hits = tree.search(query, int(own[start + q]), k, low[start + q], bounds[q])
                        found += [(int(own[start + q]), -i, int(s)) for s, i in hits]
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Both tables have ``vec_id`` and ``vector``, arrays of whole numbers as
    doubles (scores are exact up to 2^53). A query is not matched with rows of
    its own id; ties go to the smaller id. Shorter vectors are filled up with
    zeros. Null vectors, ids and components must have been filtered out.
    Repeated rows of a vector are returned once. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; empty tables give an empty result.
    """
    spark = vectors.sparkSession
    vectors, queries = (t.select("vec_id", "vector").dropDuplicates() for t in (vectors, queries))
    count, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    n_queries, other = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, other or 0, 1)
    shards = max(1, -(-count // SHARD_VECTORS))

    path = work_path(spark, "vector-shards")
    no_floor = F.lit(None).cast("double")
    dealt = vectors.withColumn("floor", no_floor).repartition(shards)
    dealt.mapInArrow(_pack(width, 2 * SHARD_VECTORS), _PACKED).write.parquet(path)
    packed = spark.read.schema(_PACKED).parquet(path).select("part", "ids", "vectors")

    def searched(asked: DataFrame, to: DataFrame, first: int, last: int) -> DataFrame:
        """Matches of the queries in shards ``first`` to ``last``: every block of queries meets every shard."""
        blocks = asked.repartition(-(-n_queries // BLOCK_QUERIES) or 1).mapInArrow(_pack(width, BLOCK_QUERIES), _PACKED)
        blocks = blocks.select(F.col("ids").alias("of"), F.col("vectors").alias("queries"), "floors")
        tiles = blocks.withColumn("part", F.explode(F.sequence(F.lit(first), F.lit(last))))
        return tiles.join(to, "part").mapInArrow(_search(width, k), "query_id bigint, vec_id bigint, score bigint")

    # One shard of bounded size goes to all queries first.
    found = searched(queries.withColumn("floor", no_floor), F.broadcast(packed.filter("part = 0")), 0, 0)
    if shards > 1:
        found = found.checkpoint()
        floors = found.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor")
        )
        found = found.union(searched(queries.join(floors, "vec_id", "left"), packed, 1, shards - 1))
    ranked = top_k(found.distinct(), ["query_id"], [F.desc("score"), F.asc("vec_id")], k, name="rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantized(embedding: Column | str) -> Column:
    """Components as floor(256 x), kept as doubles; null for vectors that are null or hold null or non-finite components."""
    e = F.col(embedding) if isinstance(embedding, str) else embedding
    usable = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(e, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth embedding."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", quantized("embedding").alias("vector"))
    rows = rows.filter("vec_id is not null and vector is not null")
    return top_matches(rows, rows.filter("vec_id % 50 = 0"))
