"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.disk import freed_shuffles
from cairn.session import ensure_checkpoint_dir

#: Links that a task gathers before it contracts them.
GATHERED = 1_000_000


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest node it is connected with; that node is linked to itself."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return nodes, nodes[root]
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (above := root[root]).tobytes() != root.tobytes():
            root = above


def _contract_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the links of one task; what has been contracted is gathered again until it is small beside the rest."""
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    more: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for batch in batches:
        more.append((batch.column("a").to_numpy(), batch.column("b").to_numpy()))
        waiting += batch.num_rows
        if waiting > max(GATHERED, len(a)):
            a, b = contract(*(np.concatenate(x) for x in zip((a, b), *more)))
            more, waiting = [], 0
    if more:
        a, b = contract(*(np.concatenate(x) for x in zip((a, b), *more)))
    for at in range(0, len(a), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(a[at : at + 100_000]), pa.array(b[at : at + 100_000])], ["a", "b"])


def _checksum(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``, both bigint) to the smallest node it is connected with.

    Returns ``node``, ``component``. Every task first contracts the links it
    holds, which leaves one link per node and task. Then each round links every
    node's larger neighbours, and its smaller ones, to the smallest neighbour;
    the links end as stars around the smallest node of each component. Minima
    are aggregates that combine in each task, so a node with very many links is
    never gathered. Rounds are checkpointed; self links and an empty table are
    allowed.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    with freed_shuffles(spark):
        # Written before it is split, or finding the links would be done again for each part.
        pairs = links.select("a", "b").mapInArrow(_contract_task, "a bigint, b bigint").distinct().checkpoint()
        alone, stars = pairs.filter("a = b"), pairs.filter("a <> b")
        before = None
        while (now := _checksum(stars)) != before:
            before = now
            both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
            low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
            large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            large = large.distinct()
            low = large.groupBy("a").agg(F.min("b").alias("low"))
            small = large.join(low, "a")
            stars = (
                small.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(low.select("a", F.col("low").alias("b")))
                .distinct()
                .checkpoint()
            )
    return stars.union(alone).groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
