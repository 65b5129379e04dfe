"""Write documents as token ids in their final, shuffled training order.

Texts are encoded and packed into sequences of equal length. A keyed Feistel
network, walked until it lands inside the range, permutes the sequence numbers,
so each sequence knows its global slot without a global sort. Slots are cut into
shards, and each shard is one flat file of little-endian 16-bit ids in which
every sequence takes the same number of bytes: a reader resumes at slot n by
seeking to n times that stride.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.disk import freed_shuffles
from cairn.session import work_path
from cairn.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE = 2048
SHARD_SEQUENCES = 8192
#: Parts in which the shards are written, so that the shuffle holds only such a part of all sequences at a time.
WAVES = 4

_PACKED = "part int, number bigint, ids binary, pieces array<struct<doc_id:bigint,start:bigint,position:int,n_tokens:int>>"


class Encoder:
    """Byte-pair encoding from a file of ranks, with an id for the end of a document."""

    def __init__(self, ranks: dict[bytes, int]):
        self.end = len(ranks)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids of a text as 16-bit numbers."""
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u2").tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(ranks, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        end = np.array([encoder.end], "<u2").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        ids, pieces = bytearray(), []
        made: list[tuple[bytes, list[dict]]] = []

        def batch_of(rows):
            nonlocal number
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("position", pa.int32()), ("n_tokens", pa.int32())]))
            numbers = range(number, number + len(rows))
            number += len(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(rows), pa.int32()), pa.array(numbers, pa.int64()), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], kind)],
                ["part", "number", "ids", "pieces"],
            )

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                new = encoder.encode(text.as_py() or "") + end
                at = 0
                while at < len(new):
                    take = min(len(new) - at, 2 * length - len(ids))
                    pieces.append({"doc_id": doc, "start": at // 2, "position": len(ids) // 2, "n_tokens": take // 2})
                    ids += new[at : at + take]
                    at += take
                    if len(ids) == 2 * length:
                        made.append((bytes(ids), pieces))
                        ids, pieces = bytearray(), []
                if len(made) >= 256:
                    yield batch_of(made)
                    made = []
        if ids:
            made.append((bytes(ids) + end * (length - len(ids) // 2), pieces))
        if made:
            yield batch_of(made)

    return pack


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed one-to-one shuffle of 0 to ``n`` - 1: a Feistel network, repeated while the result is outside the range."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, 4, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    walk = np.arange(len(out))
    while len(walk):
        left, right = out[walk] >> np.uint64(half), out[walk] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[walk] = (left << np.uint64(half)) | right
        walk = walk[out[walk] >= n]
    return out.astype(np.int64)


def write_shards(
    docs: DataFrame, out: str, ranks_path: str | None = None, length: int = SEQUENCE,
    shard_sequences: int = SHARD_SEQUENCES, key: int = 1,
) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) as token shards below ``out`` and return where each document went.

    A shard is the one file in ``out/shard=<n>``: ``shard_sequences`` records
    of ``length`` ids and a zero. Documents follow each other in a sequence,
    each closed by the end id; the last sequence of a task is filled up with
    end ids. Null and empty texts are an end id alone; repeated rows are
    written as often as they occur.

    The index has a row for each piece of a document in a sequence:
    ``doc_id``, ``start`` (first token of the piece in the document), ``shard``,
    ``slot`` (of the sequence in the whole order), ``position`` (in the
    sequence) and ``n_tokens``. An empty table writes nothing.
    """
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    if len(ranks) >= 1 << 16:
        raise ValueError("ids of this vocabulary do not fit 16 bits")
    staged = work_path(spark, "packed-sequences")
    packed = docs.select("doc_id", "text").mapInArrow(_pack(spark.sparkContext.broadcast(ranks), length), _PACKED)
    packed.write.option("compression", "zstd").parquet(staged)
    packed = spark.read.schema(_PACKED).parquet(staged)
    # One row per task that packed sequences.
    parts = packed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n")
    )
    n = parts.agg(F.sum("n")).first()[0] or 0

    @F.arrow_udf("bigint")
    def slot_of(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), n, key))

    placed = packed.join(F.broadcast(parts.select("part", "before")), "part").withColumn("slot", slot_of(F.col("before") + F.col("number")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard_sequences))
    shards = -(-n // shard_sequences)
    wave = -(-shards // WAVES) or 1
    records = placed.select("shard", "slot", F.col("ids").cast("string").alias("ids"))
    with freed_shuffles(spark):
        for first in range(0, shards, wave):
            last = min(first + wave, shards)
            (
                records.filter((F.col("shard") >= first) & (F.col("shard") < last))
                .repartitionById(last - first, (F.col("shard") - first).cast("int")).sortWithinPartitions("shard", "slot")
                .select("shard", "ids").write.mode("append" if first else "error").partitionBy("shard").option("lineSep", "\0\0").text(out)
            )
    return placed.select("shard", "slot", F.explode("pieces").alias("piece")).select(
        "piece.doc_id", "piece.start", "shard", "slot", "piece.position", "piece.n_tokens"
    )


def read_sequences(shard_file: str, first: int = 0, length: int = SEQUENCE) -> np.ndarray:
    """Sequences of a shard file from the ``first`` on, without reading those before it."""
    stride = length + 1
    return np.memmap(shard_file, "<u2", "r").reshape(-1, stride)[first:, :length]


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards to the shared folder and return the index of their pieces."""
    return write_shards(read_table(spark, tables_dir, "documents"), work_path(spark, "token-shards"))
