"""Align the tokens that two tokenizers make of the same texts.

Each tokenizer cuts a text at byte offsets; where both cut, their tokens form
closed groups. The shorter list of offsets searches the longer: all its members
gallop at once from where their rank suggests them, in steps that double, and
close in by halving. The ranks found tell which offsets are shared, and their
differences which tokens overlap.

How often two tokens are linked in a corpus is counted over blocks of documents:
a block names each different pair once, Spark adds the counts of all blocks and
sends each block the totals of its own pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.token_shards import PATTERN, read_ranks
from cairn.llm.words import text_groups
from cairn.session import work_path
from cairn.sources.tables import read_table

#: Different links of documents that are counted together before Spark adds them up.
BLOCK_LINKS = 3_000_000
#: Bits of a token id in a number that holds a pair.
_BITS = 17

_BLOCK = (
    "block bigint, docs array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,n_different:int>>, "
    "pairs array<bigint>, held array<int>, pair binary, times binary"
)
_DOC = pa.struct([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("n_different", pa.int32()),
])
_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def gallop(wanted: np.ndarray, among: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Place of the first number in ``among`` that is not below each of ``wanted``; both ascend, and the last of ``among`` is the largest."""
    low, high = start.copy(), start.copy()
    step, far = 1, np.flatnonzero(among[high] < wanted)
    while len(far):
        low[far] = high[far] + 1
        high[far] = np.minimum(high[far] + step, len(among) - 1)
        step, far = 2 * step, far[among[high[far]] < wanted[far]]
    step, far = 1, np.flatnonzero((low == start) & (low > 0) & (among[low - 1] >= wanted))
    while len(far):
        high[far] = low[far] - 1
        low[far] = np.maximum(low[far] - step, 0)
        step, far = 2 * step, far[(low[far] > 0) & (among[low[far] - 1] >= wanted[far])]
    far = np.flatnonzero(low < high)
    while len(far):
        middle = (low[far] + high[far]) >> 1
        below = among[middle] < wanted[far]
        low[far[below]] = middle[below] + 1
        high[far[~below]] = middle[~below]
        far = far[low[far] < high[far]]
    return low


def overlaps(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shared ends and overlapping tokens of two lists of ascending token ends with the same last end.

    Returns the places of shared ends in both lists, then the places of the
    tokens of every overlapping pair. ``start`` holds a guess of the place in
    ``long`` for each end of ``short``.
    """
    rank = gallop(short, long, start)
    shared = long[rank] == short
    first = np.concatenate([[0], rank[:-1] + shared[:-1]])
    count = rank - first + 1
    token = np.repeat(np.arange(len(short)), count)
    other = np.arange(len(token)) + np.repeat(first - np.cumsum(count) + count, count)
    return np.flatnonzero(shared), rank[shared], token, other


class Tokenizers:
    """A byte-pair and a piece tokenizer, with the bytes that each token stands for."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.a_sizes[i] = len(token)
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        if max(len(self.a_sizes), len(names)) >= 1 << _BITS:
            raise ValueError("ids of these vocabularies are too large")
        # How tokens are written within a group and at its end.
        written = [f"{i}{end}".encode() for i in range(len(self.a_sizes)) for end in ",|"]
        self.written = written + [f"{i}{end}".encode() for i in range(len(names)) for end in ",;"]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text after a space by both tokenizers; none where one of them doesn't keep its bytes."""
        if text:
            a = self.a.encode_to_numpy(f" {text}", disallowed_special=())
            b = self.b.encode(text)
            whole = f" {text}".encode()
            # A's tokens are pieces of the text itself, so they are whole if no byte is missing.
            if b"".join(map(self.b_bytes.__getitem__, b)) == whole and self.a_sizes[a].sum() == len(whole):
                return a.astype(np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """Tokens, groups, links and the digest of the groups of each text; then all different links of each text, and how often they occur.

        A link is text number, first id and second id in one number.
        """
        found = [self.encode(t) for t in texts]
        n_a, n_b = (np.array([len(f[side]) for f in found]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(n_a), np.cumsum(n_b)
        if not ends_a[-1]:
            return [(0, 0, 0, 0, "")] * len(texts), np.zeros(0, np.int64), np.zeros(0, np.int64)
        a, b = (np.concatenate([f[side] for f in found]) for side in (0, 1))
        cuts_a, cuts_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])

        def guess(few: np.ndarray, few_ends: np.ndarray, many: np.ndarray, many_ends: np.ndarray) -> np.ndarray:
            """Place in the longer list by the share of its own text that precedes each token."""
            ratio = many / np.maximum(few, 1)
            place = np.arange(few_ends[-1]) - np.repeat(few_ends - few, few)
            return (place * np.repeat(ratio, few)).astype(np.int64) + np.repeat(many_ends - many, few)

        if len(a) <= len(b):
            shared_a, shared_b, link_a, link_b = overlaps(cuts_a, cuts_b, guess(n_a, ends_a, n_b, ends_b))
        else:
            shared_b, shared_a, link_b, link_a = overlaps(cuts_b, cuts_a, guess(n_b, ends_b, n_a, ends_a))

        text_a = np.repeat(np.arange(len(texts)), n_a)
        links, times = np.unique((text_a[link_a] << 2 * _BITS) | (a[link_a] << _BITS) | b[link_b], return_counts=True)
        n_links = np.bincount(text_a[link_a], minlength=len(texts))
        n_groups = np.bincount(text_a[shared_a], minlength=len(texts))

        # Groups in their order, each with its tokens of both kinds.
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[shared_a], last_b[shared_b] = 1, 1
        before_b = np.concatenate([[0], shared_b + 1])[np.cumsum(last_a) - last_a]
        through_a = (shared_a + 1)[np.cumsum(last_b) - last_b]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b] = 2 * a + last_a
        order[np.arange(len(b)) + through_a] = 2 * (len(self.a_sizes) + b) + last_b
        stats, at = [], 0
        for i, end in enumerate((ends_a + ends_b).tolist()):
            text = b"".join(map(self.written.__getitem__, order[at:end].tolist()))
            stats.append((int(n_a[i]), int(n_b[i]), int(n_groups[i]), int(n_links[i]), hashlib.sha256(text[:-1]).hexdigest() if text else ""))
            at = end
        return stats, links, times


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpacked(packed: pa.Scalar, n: int) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), f"u{packed.as_buffer().size // n}" if n else "u1")


def _align(tokenizers):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(*tokenizers.value)
        part, number = TaskContext.get().partitionId(), 0
        docs: list[tuple] = []
        links: list[np.ndarray] = []
        times: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            nonlocal number
            link, time = np.concatenate(links), np.concatenate(times)
            pairs, pair, held = np.unique(link & ((1 << 2 * _BITS) - 1), return_inverse=True, return_counts=True)
            # Frequent pairs get small numbers, which take less room.
            order = np.argsort(-held, kind="stable")
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order))
            different = np.bincount(link >> 2 * _BITS, minlength=len(docs)).tolist()
            made = [dict(zip((f.name for f in _DOC), (*doc, n))) for doc, n in zip(docs, different)]
            rows = [
                pa.array([(part << 32) + number]), pa.array([made], pa.list_(_DOC)),
                pa.ListArray.from_arrays([0, len(order)], pa.array(pairs[order])), pa.ListArray.from_arrays([0, len(order)], pa.array(held[order].astype(np.int32))),
                *[pa.array([_packed(x)], pa.binary()) for x in (place[pair], time)],
            ]
            number += 1
            docs.clear(), links.clear(), times.clear()
            return pa.RecordBatch.from_arrays(rows, ["block", "docs", "pairs", "held", "pair", "times"])

        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for start, end in text_groups(texts):
                stats, link, time = both.align(texts[start:end])
                links.append(link + (len(docs) << 2 * _BITS))
                times.append(time)
                docs += [(i, *s) for i, s in zip(ids[start:end], stats)]
                if sum(map(len, links)) >= BLOCK_LINKS:
                    yield block()
        if docs:
            yield block()

    return align


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the links of each document of a block, given the totals of the block's pairs."""
    for batch in batches:
        for row in range(batch.num_rows):
            docs = pa.RecordBatch.from_struct_array(batch.column("docs")[row].values)
            ends = np.concatenate([[0], np.cumsum(docs.column("n_different").to_numpy())])
            pair, times = (_unpacked(batch.column(c)[row], ends[-1]) for c in ("pair", "times"))
            count, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if batch.column("totals")[row].is_valid:
                known = batch.column("totals")[row].values
                count, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
                place = known.field("place").to_numpy()
                count[place], best[place] = known.field("count").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
            sums = (np.concatenate([[0], np.cumsum(times * value[pair])])[ends] for value in (best, count))
            *columns, digest, _ = docs.columns
            made = [*columns, *(pa.array(np.diff(x)) for x in sums), digest]
            yield pa.RecordBatch.from_arrays(made, [*docs.schema.names[:-2], "n_best", "count_sum", "groups_sha256"])


def align_documents(docs: DataFrame, ranks_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in each of ``docs`` (``doc_id``, ``text``).

    ``ranks_path`` is the ``.tiktoken`` file of a byte-pair vocabulary, whose
    tokens are called A; ``pieces_path`` a SentencePiece model, whose tokens are
    called B. Both see the text after a space. Returns a row per row:

    * ``n_a``, ``n_b``: tokens; ``n_groups``: groups of tokens between shared ends;
    * ``n_links``: pairs of an A and a B token whose bytes overlap;
    * ``n_best``: links whose B token is the one that the A token is most often
      linked with, by the number of documents, ties included;
    * ``count_sum``: that number, summed over the links;
    * ``groups_sha256``: digest of the ids, as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts and texts whose bytes a tokenizer changes have no
    tokens: zeros and an empty digest. Each repeated row counts as a document.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(pieces_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        files = read_ranks(ranks_path or os.path.join(folder, "byte_bpe_50k.tiktoken")), model.read()
    path = work_path(spark, "aligned-tokens")
    aligned = docs.select("doc_id", "text").mapInArrow(_align(spark.sparkContext.broadcast(files)), _BLOCK)
    aligned.write.option("compression", "zstd").parquet(path)
    blocks = spark.read.schema(_BLOCK).parquet(path)

    zipped = F.explode(F.arrays_zip("pairs", "held", F.sequence(F.lit(0), F.size("pairs") - 1).alias("place")))
    asked = blocks.filter(F.size("pairs") > 0).select("block", zipped.alias("of")).select("block", F.col("of.pairs").alias("pair"), "of.held", "of.place")
    totals = asked.groupBy("pair").agg(F.sum("held").alias("count")).withColumn("a", F.shiftright("pair", _BITS))
    path = work_path(spark, "token-pairs")
    totals.write.parquet(path)
    totals = spark.read.schema(totals.schema).parquet(path)
    # One row for each token of the first vocabulary.
    most = F.broadcast(totals.groupBy("a").agg(F.max("count").alias("most")))
    totals = totals.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    own = asked.drop("held").join(totals, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "count", "best")).alias("totals"))
    return blocks.drop("pairs", "held").join(own, "block", "left").mapInArrow(_score, _ALIGNED)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of all documents."""
    return align_documents(read_table(spark, tables_dir, "documents"))
