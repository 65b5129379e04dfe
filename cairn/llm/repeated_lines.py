"""Lines that repeat an earlier line of the corpus, exactly or but for one character.

Two lines are near if one insertion, deletion or change of a character makes
them equal; then some variant with one character deleted is the same for both.
Emitting all such variants of all lines would be far too much, so this is done
in two steps. First each line emits four variants with a whole quarter deleted
(for its own length and for one less): near lines always share one. Only lines
that do share one emit their variants by single characters, and only within
that quarter. Lines with an equal variant are near, so each needs no more than
the earliest line of its variant; that pair is confirmed by edit distance.

A line is repeated if an earlier line, in the order of documents and lines, is
equal or near. The earliest line always stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import mix
from cairn.session import work_path
from cairn.sources.tables import read_table

QUARTERS = 4
#: Shorter lines must be equal: in those, one character more often changes the meaning.
NEAR_CHARS = 12

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SAME_LENGTH, SHORTER, LONGER = 0, 1, 2


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _quarter_keys(line: Column) -> Column:
    """Hashes of a line without one quarter, for pairs whose shorter line has this length, then one less."""
    keys = []
    for less in (0, 1):
        n = F.length(line) - less
        for j in range(QUARTERS):
            start, end = F.floor(n * j / QUARTERS).cast("int"), F.floor(n * (j + 1) / QUARTERS).cast("int")
            before, after = F.substring(line, F.lit(1), start), F.when(n > end, F.right(line, n - end)).otherwise("")
            keys.append(F.xxhash64(n, F.lit(j), before, after))
    return F.array(*keys)


def deletion_variants(line: str, key: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a line with one character of a quarter deleted, and the role in which the line has each.

    ``which`` is the index of the quarter's key. Lines of equal length share a
    variant by the place of the deletion; a shorter line is itself a variant of
    the longer one.
    """
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    less, j = divmod(which, QUARTERS)
    n = len(codes) - less
    part = codes[n * j // QUARTERS : n * (j + 1) // QUARTERS + less]
    powers = np.full(len(part) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)[: len(part)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers)])
    without = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE
    seed = np.array([key], np.int64).view(np.uint64)
    if less:
        variants = np.unique(mix(without ^ mix(seed)))
        return variants, np.full(len(variants), LONGER, np.int8)
    places = np.arange(1, len(part) + 1, dtype=np.uint64)
    changed = mix(without + mix(places) ^ seed)
    return np.concatenate([changed, mix(sums[-1:] ^ mix(seed))]), np.array([SAME_LENGTH] * len(part) + [SHORTER], np.int8)


def within_one_edit(one: str, other: str) -> bool:
    """Whether at most one character inserted, deleted or changed tells two texts apart."""
    short, long = sorted((one, other), key=len)
    if len(long) - len(short) > 1:
        return False
    same, end = 0, len(short)
    while same < end:
        middle = (same + end + 1) // 2
        if short[same:middle] == long[same:middle]:
            same = middle
        else:
            end = middle - 1
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def _confirmed(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array([within_one_edit(a.as_py(), b.as_py()) for a, b in zip(one, other)], pa.bool_())


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for hash_, line, marks in zip(batch.column("hash").to_pylist(), batch.column("line").to_pylist(), batch.column("marks").to_pylist()):
            for mark in marks:
                values, roles = deletion_variants(line, mark["key"], mark["which"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(roles), pa.array(np.full(len(values), hash_, np.int64))], ["variant", "role", "hash"]
                )


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` that repeats an earlier one.

    Returns ``doc_id`` and ``line`` (from 0) of the repeated line, ``of_doc_id``
    and ``of_line`` of the earliest line that it repeats, and ``near`` (false if
    it equals that of its first occurrence). Lines are compared without white
    space at their ends; blank lines never count. Null and empty texts have no
    lines. Rows that share a ``doc_id`` count as copies of one document: lines
    at the same place in them do not repeat each other. Null ids come first.
    """
    def cut(more: bool) -> DataFrame:
        lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        lines = lines.withColumn("line", _trimmed(F.col("line"))).filter("line <> ''")
        keys = F.when(F.length("line") >= NEAR_CHARS, _quarter_keys(F.col("line")))
        return lines.select(F.xxhash64("line").alias("hash"), F.struct("doc_id", "line_no").alias("at"), (keys if more else F.col("line")).alias("more"))

    firsts = _written(cut(True).groupBy("hash").agg(F.min("at").alias("first"), F.first("more").alias("keys")), "first-lines")
    keys = firsts.select("hash", F.posexplode("keys").alias("which", "key"))
    shared = keys.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).filter("low <> high").select("key")
    marks = _written(keys.join(shared, "key").groupBy("hash").agg(F.collect_list(F.struct("key", "which")).alias("marks")), "marked-lines")
    texts = cut(False).join(firsts.join(marks, "hash").select("hash", "first", "marks"), "hash").filter(F.col("at").eqNullSafe(F.col("first")))
    suspects = _written(texts.select("hash", "first", "marks", F.col("more").alias("line")).dropDuplicates(["hash"]), "near-lines")

    entries = suspects.select("hash", "line", "marks").mapInArrow(_variants, "variant bigint, role tinyint, hash bigint")
    entries = _written(entries.join(suspects.select("hash", "first"), "hash"), "line-variants")
    who = F.struct("first", "hash")
    earliest = entries.groupBy("variant").agg(
        *[F.min(F.when(F.col("role") == role, who)).alias(name) for role, name in ((SAME_LENGTH, "same"), (SHORTER, "shorter"), (LONGER, "longer"))]
    ).filter("same is not null or (shorter is not null and longer is not null)")
    other = F.when(F.col("role") == SAME_LENGTH, F.col("same")).when(F.col("role") == SHORTER, F.col("longer")).otherwise(F.col("shorter"))
    pairs = entries.join(earliest, "variant").select("hash", "first", other.alias("other")).filter("other.first < first")
    pairs = pairs.select("hash", F.col("other.hash").alias("other"), F.col("other.first").alias("of")).distinct()
    other_texts = suspects.select(F.col("hash").alias("other"), F.col("line").alias("other_line"))
    near = (
        pairs.join(suspects.select("hash", "line"), "hash").join(other_texts, "other")
        .filter(F.arrow_udf(_confirmed, "boolean")("line", "other_line"))
        .groupBy("hash").agg(F.min("of").alias("of"))
    )
    known = firsts.select("hash", "first").join(near, "hash", "left")
    found = cut(False).select("hash", "at").join(known, "hash").filter("of is not null or not (at <=> first)")
    of = F.coalesce("of", "first")
    return found.select(
        F.col("at.doc_id").alias("doc_id"), F.col("at.line_no").alias("line"), of["doc_id"].alias("of_doc_id"), of["line_no"].alias("of_line"),
        F.col("of").isNotNull().alias("near"),
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the texts that are left without their repeated lines."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    # As one column, so that no name of theirs can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(gone, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left)
    return rows.withColumn("row", F.col("row").withField("text", text)).select("row.*")


def corpus_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines of all documents."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
