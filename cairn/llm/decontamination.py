"""Find and remove passages of benchmark items in training documents.

The items are cut into windows of 13 words, which go to every task as a hash
set. Each document is read once: its word windows are looked up, every hit is
compared word by word with the item, and the words of all hits are marked. A
benchmark larger than one hash set may be is worked through in several sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import ALPHANUMERIC, hash_words, text_groups, windows
from cairn.session import table_path
from cairn.sources.tables import read_table

WINDOW_WORDS = 13
#: Characters of item text that one broadcast hash set is built from.
SET_CHARS = 20_000_000
#: A document is contaminated if at least this share of its words is in hits (as 1 in so many).
SHARE = 20

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_STATE = "n_words bigint, spans array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>, items array<string>"


def _words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case."""
    return _WORD.findall((text or "").encode().lower())


class _ItemWindows:
    """Windows of some benchmark items, by the hash of their words."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        self.by_hash: dict[int, list[tuple[list[bytes], str]]] = {}
        self.sizes = set()
        for item, text in items:
            words = _words(text)
            if not words:
                continue
            n = min(size, len(words))
            self.sizes.add(n)
            hashes = windows(hash_words(b" ".join(words), ALPHANUMERIC)[2], n)
            for at, value in enumerate(hashes.tolist()):
                self.by_hash.setdefault(value, []).append((words[at : at + n], item))
        self.hashes = np.sort(np.fromiter(self.by_hash, np.uint64, len(self.by_hash)))
        self.low = np.zeros(1 << 20, bool)
        self.low[(self.hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def found(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that are in the set."""
        maybe = np.flatnonzero(self.low[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        return maybe[np.isin(hashes[maybe], self.hashes)]


def _scan_texts(texts: list[bytes | None], known: _ItemWindows) -> Iterator[tuple[int, list[tuple[int, int, int, int]], set[str]]]:
    """Number of words, hit spans (words and characters, ends excluded) and items of each text."""
    for low, high in text_groups(texts):
        group = [t or b"" for t in texts[low:high]]
        joined = b"\n".join(group)
        offsets = np.cumsum([0] + [len(t) + 1 for t in group])
        first, last, words = hash_words(joined, ALPHANUMERIC)
        bounds = np.searchsorted(first, offsets)
        hits: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        for n in known.sizes:
            grams = windows(words, n)
            for at in known.found(grams).tolist():
                doc = int(np.searchsorted(bounds, at, "right")) - 1
                if at + n > bounds[doc + 1]:
                    continue
                own = [joined[first[k] : last[k]].lower() for k in range(at, at + n)]
                same = {item for window, item in known.by_hash[int(grams[at])] if window == own}
                if same:
                    hits.setdefault(doc, []).append((at, at + n))
                    items.setdefault(doc, set()).update(same)
        for doc in range(len(group)):
            base, start = int(bounds[doc]), int(offsets[doc])
            chars = lambda at: len(joined[start:at].decode())
            spans = [(a - base, b - base, chars(first[a]), chars(last[b - 1])) for a, b in _merged(hits.get(doc, []))]
            yield int(bounds[doc + 1]) - base, spans, items.get(doc, set())


def _merged(spans: list[tuple]) -> list[tuple]:
    """Spans with overlapping and adjoining ones joined; positions after the second follow it and the first."""
    out: list[list] = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1]:
            if span[1] > out[-1][1]:
                out[-1][1] = span[1]
                out[-1][3:] = span[3:]
        else:
            out.append(list(span))
    return [tuple(s) for s in out]


def _marker(known):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            n, spans, items = [], [], []
            earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            for (count, new, of), (old, had) in zip(_scan_texts(texts, known.value), earlier):
                n.append(count)
                both = _merged(new + [(s["first"], s["last"], s["start"], s["end"]) for s in old])
                spans.append([dict(zip(("first", "last", "start", "end"), s)) for s in both])
                items.append(sorted(of | set(had)))
            made = {"n_words": n, "spans": spans, "items": items}
            columns = [
                pa.array(made[f.name], f.type) if f.name in made else batch.column(f.name) for f in batch.schema
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return mark


def scan(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    ``docs`` needs a column ``text``; its other columns are returned in the
    struct ``doc``, whatever their names. Added are ``n_words``, ``spans``
    (merged hits, as word and character positions) and ``items`` (ids as text,
    sorted). An item shorter than a window is one window of its own length.
    Null and empty texts have no words; repeated rows are each scanned;
    without items or documents nothing is hit.
    """
    spark = docs.sparkSession
    marked = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["text"].alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = f"doc {docs.schema.simpleString()}, text string, {_STATE}"
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("item_text"))
    chars = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    sets = 1 + chars // SET_CHARS
    for k in range(sets):
        part = items.filter(F.pmod(F.xxhash64("item", "item_text"), F.lit(sets)) == k)
        known = _ItemWindows([(r.item or "", r.item_text) for r in part.toLocalIterator()], size)
        marked = marked.mapInArrow(_marker(spark.sparkContext.broadcast(known)), schema)
    return marked


def _n_hit() -> Column:
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the number of words, of words in benchmark windows and of items, and whether it is contaminated."""
    found = scan(docs.select("doc_id", "text"), benchmark).withColumn("n_hit", _n_hit())
    return found.select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document with the benchmark's items."""
    return contamination(read_table(spark, tables_dir, "documents"), read_benchmark(spark, tables_dir))


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema("item_id bigint, text string").parquet(table_path(tables_dir, "benchmark"))


def _text_without_spans() -> Column:
    """The text left between the spans."""
    before = F.concat(F.array(F.lit(0).cast("bigint")), F.col("spans.end"))
    after = F.concat(F.col("spans.start"), F.array(F.length("text").cast("bigint")))
    kept = F.zip_with(before, after, lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int")))
    return F.when(F.size("spans") > 0, F.array_join(kept, "")).otherwise(F.col("text"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents, and without the hit passages of the others.

    A document whose text loses a passage gets the new length in ``n_chars``,
    if it has that column. All other documents stay as they are.
    """
    found = scan(docs, benchmark).withColumn("n_hit", _n_hit())
    clean = found.filter((F.col("n_hit") == 0) | (SHARE * F.col("n_hit") < F.col("n_words")))
    cut = clean.withColumn("text", _text_without_spans())
    made = {"text": F.col("text"), "n_chars": F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))}
    return cut.select(
        *[
            (made[f.name].cast(f.dataType) if f.name in made else F.col("doc").getField(f.name)).alias(f.name)
            for f in docs.schema.fields
        ]
    )
