"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

1. Every text becomes its set of five-word shingles, 128 minima of that set,
   and a fingerprint of the set. Texts with equal sets share a fingerprint
   and are one node from here on.
2. Four full minima make a band; nodes that share a band are candidates.
   Candidates are gathered into clusters by linking each node to the smallest
   node of its band, so a band of any size costs one row per node.
3. Within a cluster the low four bits of the minima, packed into 64 bytes,
   give an estimate of the similarity of two nodes from a bit count,
   corrected for chance matches. Pairs near or above the threshold are
   confirmed on the full sets, unless other links already connect them.

Large clusters are compared in blocks of bounded size; only links that join
two groups leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.graph import components
from cairn.llm.words import NOT_SPACE, hash_words, mix, text_groups, windows
from cairn.session import ensure_checkpoint_dir, work_path
from cairn.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
BITS = 4
#: Shingles that one block of a cluster may hold (8 bytes each).
BLOCK_SHINGLES = 500_000
#: Standard deviations by which an estimate may fall short before a pair is ruled out.
SLACK = 5

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; a text of fewer words is one shingle, one without words has none."""
    for start, end in text_groups(texts):
        group = [t or b"" for t in texts[start:end]]
        offsets = np.cumsum([0] + [len(t) + 1 for t in group])
        first, _, words = hash_words(b"\n".join(group), NOT_SPACE)
        bounds = np.searchsorted(first, offsets)
        grams = windows(words, size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            else:
                yield windows(words[a:b], b - a) if b > a else grams[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each of the hash functions."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        low = np.minimum(low, (_FACTORS[:, None] * shingles[None, at : at + 2048]).min(axis=1))
    return low


def packed_bits(low: np.ndarray) -> np.ndarray:
    """``BITS`` bits of every minimum, sixteen minima to a 64-bit word."""
    per_word = 64 // BITS
    bits = (low >> np.uint64(20)) & np.uint64((1 << BITS) - 1)
    shifts = np.arange(per_word, dtype=np.uint64) * np.uint64(BITS)
    return np.bitwise_or.reduce(bits.reshape(-1, per_word) << shifts, axis=1)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one packed signature with many, less the matches expected by chance."""
    diff = one ^ others
    diff |= diff >> np.uint64(2)
    diff |= diff >> np.uint64(1)
    unlike = np.bitwise_count(diff & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    chance = 2.0**-BITS
    return (1 - unlike / (BANDS * ROWS) - chance) / (1 - chance)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        n = np.zeros(len(texts), np.int64)
        node = np.zeros(len(texts), np.uint64)
        bands = np.zeros((len(texts), BANDS), np.uint64)
        bits: list[bytes | None] = []
        for i, shingles in enumerate(shingle_sets(texts)):
            n[i] = len(shingles)
            if not len(shingles):
                bits.append(None)
                continue
            node[i] = np.bitwise_xor.reduce(shingles) ^ mix(shingles).sum()
            low = minima(shingles)
            bands[i] = band_hashes(low)
            bits.append(packed_bits(low).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("version"), pa.array(n), pa.array(node.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                pa.array(bits, pa.binary()),
            ],
            ["doc_id", "version", "n_shingles", "node", "bands", "bits"],
        )


def band_hashes(low: np.ndarray) -> np.ndarray:
    """One hash per band, of its full minima and its number."""
    rows = low.reshape(BANDS, ROWS)
    total = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        total = (total * np.uint64(0x9E3779B97F4A7C15)) ^ (rows[:, k] + (rows[:, k] >> np.uint64(31)))
    return total


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        sets = pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("cluster", "blocks", "node", "bits")] + [sets],
            ["cluster", "blocks", "node", "bits", "shingles"],
        )


def linked_pairs(bits: np.ndarray, sets: list[np.ndarray], block: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs whose sets are similar enough, as few as connect the same rows.

    ``block`` tells which of two blocks a row is from; with two blocks only
    pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(sets) else np.zeros(0, np.int64)
    ends = np.cumsum(sizes)
    member = np.zeros(int(ids.max()) + 1 if len(ids) else 0, bool)
    spread = SLACK * np.sqrt(threshold * (1 - threshold) / (BANDS * ROWS)) / (1 - 2.0**-BITS)
    group = np.arange(len(sets))
    across = len(np.unique(block)) > 1
    links = []
    for i in range(len(sets) - 1):
        near = estimated_similarity(bits[i], bits[i + 1 :]) >= threshold - spread
        near &= group[i + 1 :] != group[i]
        small, large = np.minimum(sizes[i], sizes[i + 1 :]), np.maximum(sizes[i], sizes[i + 1 :])
        near &= small >= threshold * large
        if across:
            near &= block[i + 1 :] != block[i]
        others = np.flatnonzero(near) + i + 1
        if not len(others):
            continue
        own = ids[ends[i] - sizes[i] : ends[i]]
        member[own] = True
        for j in others:
            if group[j] == group[i]:
                continue
            both = int(np.count_nonzero(member[ids[ends[j] - sizes[j] : ends[j]]]))
            if 100 * both >= round(100 * threshold) * (sizes[i] + sizes[j] - both):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
        member[own] = False
    return links


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(node), -1)
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        links = linked_pairs(bits, sets, table.column("block").to_numpy(), threshold)
        a, b = [node[i] for i, _ in links], [node[j] for _, j in links]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def find_groups(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per row of ``docs``: ``doc_id``, ``version`` (a hash of
    the text, which tells rows of one id apart), ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over links. Texts that
    are null or without words are linked with nothing. Repeated rows fall in
    one group. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    light = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    out = work_path(spark, "signatures")
    light.mapInArrow(
        _sign, "doc_id bigint, version bigint, n_shingles bigint, node bigint, bands array<bigint>, bits binary"
    ).write.parquet(out)
    signed = spark.read.parquet(out)
    filled = signed.filter("n_shingles > 0")
    nodes = filled.groupBy("node").agg(F.min(F.struct("doc_id", "version")).alias("first"), F.first("n_shingles").alias("n"))

    keys = filled.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    candidates = keys.join(shared, "band").filter("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    clusters = components(candidates).withColumnRenamed("component", "cluster")

    placed = clusters.join(nodes, "node")
    blocks = placed.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = placed.join(blocks, "cluster").select(
        "cluster", "blocks", "node", F.col("first.doc_id").alias("id"), F.col("first.version").alias("of")
    )
    bits = filled.select("doc_id", "version", "bits")
    members = members.join(
        bits, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("version"))
    ).select("cluster", "blocks", "node", "id", "of", "bits").dropDuplicates(["node"])
    texts = members.join(light, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("version")))
    sets = texts.select("cluster", "blocks", "node", "bits", "text").mapInArrow(
        _sets, "cluster bigint, blocks int, node bigint, bits binary, shingles binary"
    )
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    tiles = sets.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = (
        tiles.groupBy("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .applyInArrow(_compare(threshold), "a bigint, b bigint")
    )
    groups = components(links).withColumnRenamed("component", "group")
    found = signed.select("doc_id", "version", "n_shingles", "node").join(groups, "node", "left")
    found = found.withColumn("group", F.coalesce("group", "node"))
    ids = found.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return found.join(ids, "group", "left").select(
        "doc_id", "version", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document is the one kept of its group."""
    found = find_groups(read_table(spark, tables_dir, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of the smallest id; repeated rows go too."""
    found = find_groups(docs, threshold)
    gone = found.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "version")
    # As one column, so that no name of theirs can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("version"))
    return rows.join(gone, same, "left_anti").select("row.*").dropDuplicates(["doc_id", "text"])
