"""Text analytics operators: counts of words, tags and terms; text assembly; entity tagging."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.text import ENGLISH_STOP_WORDS, hashtags, terms, words
from cairn.operators.windows import top_k


def hashtag_counts(df: DataFrame, text: str, label: str) -> DataFrame:
    """(label, hashtag, count) over all occurrences."""
    tags = df.select(label, F.explode(hashtags(text)).alias("hashtag"))
    return tags.groupBy(label, "hashtag").agg(F.count(F.lit(1)).alias("count"))


def word_frequencies(df: DataFrame, text: str, label: str, k: int) -> DataFrame:
    """Top ``k`` words per scope ('all' and each label), by count then word.

    Written as row number plus filter, so each task keeps only ``k`` words
    per scope before the final shuffle.
    """
    w = df.select(F.col(label).cast("string").alias("_label"), F.explode(F.split(F.col(text), " ")).alias("word"))
    w = w.filter(F.col("word") != "")
    scoped = w.select(F.explode(F.array(F.lit("all"), F.col("_label"))).alias("scope"), "word")
    counts = scoped.groupBy("scope", "word").agg(F.count(F.lit(1)).alias("count"))
    top = top_k(counts, ["scope"], [F.col("count").desc(), F.col("word").asc()], k, name="rank")
    return top.select("scope", F.col("rank").cast("int"), "word", "count")


def term_counts(df: DataFrame, key: str, text: str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """(key, term, count): occurrences of each term in each document."""
    t = df.select(key, F.explode(terms(text, stop_words)).alias("term"))
    return t.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(counts: DataFrame, n_docs, size: int = 1000, min_df: int = 2, max_df: float = 0.9) -> DataFrame:
    """(term, term_index): the ``size`` most frequent terms with min_df <= df <= max_df·N, ties by term.

    Planned as a top-n, so only ``size`` terms per task reach the final sort.
    """
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total"))
    eligible = stats.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * n_docs))
    top = eligible.orderBy(F.col("total").desc(), F.col("term").asc()).limit(size)
    return top.select("term", (F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("term").asc())) - 1)
                      .cast("int").alias("term_index"))


def bag_of_words(df: DataFrame, key: str, text: str, size: int = 1000, vocab_from: DataFrame | None = None,
                 stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> tuple[DataFrame, DataFrame]:
    """((key, term, term_index, count) rows, vocabulary).

    The vocabulary is built from ``vocab_from`` (default ``df``, e.g. only
    the training rows) and has at most ``size`` rows, so it is broadcast.
    """
    src = vocab_from if vocab_from is not None else df
    n_docs = src.select(F.count(F.col(text))).scalar()
    vocab = vocabulary(term_counts(src, key, text, stop_words), n_docs, size)
    counts = term_counts(df, key, text, stop_words).join(F.broadcast(vocab), "term")
    return counts.select(key, "term", "term_index", "count"), vocab


def assemble_text(df: DataFrame, doc: str, order: Sequence[str], text: str) -> DataFrame:
    """(doc, text, fragments): fragments in ``order`` (NULLs last), each followed by a newline, concatenated."""
    frags = df.filter(F.col(text).isNotNull())
    keys = [x for i, c in enumerate(order) for x in (F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_k{i}"))]
    agg = frags.groupBy(doc).agg(
        F.array_sort(F.collect_list(F.struct(*keys, F.col(text).alias("_t")))).alias("_f"),
        F.count(F.lit(1)).alias("fragments"),
    )
    return agg.select(doc, F.array_join(F.transform("_f", lambda s: F.concat(s["_t"], F.lit("\n"))), "").alias(text),
                      "fragments")


#: Most names that are sent to the tasks as a prefix tree, about 100 MB there; longer lists are joined.
NAMES_IN_TASKS = 100_000


class PrefixTree:
    """Names as sequences of words; names that begin alike share their first steps."""

    def __init__(self, names: Iterable[tuple[str, str]]):
        self.steps: dict[tuple[int, str], int] = {}
        self.ends: dict[int, str] = {}
        for name, kind in names:
            at = 0
            for word in name.split(" "):
                at = self.steps.setdefault((at, word), len(self.steps) + 1)
            self.ends[at] = kind

    def tags(self, tokens: Sequence[str]) -> list[dict]:
        """Names in ``tokens`` from left to right: the longest wherever one begins, then on after it."""
        found, start = [], 0
        while start < len(tokens):
            at, end, longest = 0, start, None
            while end < len(tokens) and (at := self.steps.get((at, tokens[end]), -1)) >= 0:
                end += 1
                if at in self.ends:
                    longest = end, self.ends[at]
            if longest:
                found.append({"position": start, "entity": " ".join(tokens[start : longest[0]]), "type": longest[1]})
            start = longest[0] if longest else start + 1
        return found


def listed_names(names: DataFrame, name: str, entity_type: str) -> DataFrame:
    """Names in lower case with single spaces (``entity``) and their ``type``, each once; empty ones drop out."""
    entity = F.array_join(words(F.lower(F.col(name))), " ")
    return names.select(entity.alias("entity"), F.lit(entity_type).alias("type")).filter("entity <> ''").distinct()


def with_tags(docs: DataFrame, doc: str, tokens: str, names: DataFrame) -> DataFrame:
    """Add ``tags``: position, entity and type of listed names in the words ``tokens``, longest match first, left to right.

    ``names`` has each ``entity`` once, with its ``type``. Up to
    :data:`NAMES_IN_TASKS` names, each task walks its documents along a prefix
    tree of them. Longer lists stay distributed: every run of words as long as
    some name is looked up by a join, which needs ``doc`` to be unique.
    """
    if names.count() > NAMES_IN_TASKS:
        return _with_joined_tags(docs, doc, tokens, names)
    tree = docs.sparkSession.sparkContext.broadcast(PrefixTree(map(tuple, names.select("entity", "type").collect())))
    kind = pa.list_(pa.struct([("position", pa.int32()), ("entity", pa.string()), ("type", pa.string())]))

    @F.arrow_udf(_TAGS)
    def tags(documents: pa.Array) -> pa.Array:
        return pa.array([tree.value.tags(d.as_py() or ()) for d in documents], kind)

    return docs.withColumn("tags", tags(tokens))


_TAGS = "array<struct<position:int,entity:string,type:string>>"


def _with_joined_tags(docs: DataFrame, doc: str, tokens: str, names: DataFrame) -> DataFrame:
    gaz = names.withColumn("n_words", F.size(F.split("entity", " ")))
    # One row per length of a name in words.
    lengths = sorted(r[0] for r in gaz.select("n_words").distinct().collect())

    def runs(n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(tokens)), lambda i: i + n <= F.size(tokens))
        return F.transform(starts, lambda i: F.struct(
            i.alias("position"), F.array_join(F.slice(tokens, i + 1, n), " ").alias("entity")))

    found = docs.select(doc, F.inline(F.flatten(F.array(*[runs(n) for n in lengths])))).join(gaz, "entity")
    longest = found.groupBy(doc, "position").agg(F.max_by(F.struct("n_words", "entity", "type"), "n_words").alias("m"))
    per_doc = longest.groupBy(doc).agg(F.array_sort(F.collect_list(F.struct("position", "m.*"))).alias("c"))
    init = F.struct(F.lit(0).alias("next"), F.array().cast(_TAGS).alias("out"))
    walk = F.aggregate(
        "c", init,
        lambda acc, x: F.when(
            x["position"] >= acc["next"],
            F.struct((x["position"] + x["n_words"]).alias("next"), F.concat(acc["out"], F.array(x.dropFields("n_words"))).alias("out")),
        ).otherwise(acc),
    )
    tagged = per_doc.select(F.col(doc).alias("_tagged"), walk["out"].alias("tags"))
    return docs.join(tagged, F.col(doc) == F.col("_tagged"), "left").drop("_tagged")


def tag_entities(docs: DataFrame, doc: str, text: str, names: DataFrame, name: str, entity_type: str) -> DataFrame:
    """(doc, position, entity, type) for listed names found in the text, longest match first, left to right.

    Names and texts are lower-cased and split on whitespace.
    """
    tokens = docs.filter(F.col(text).isNotNull()).select(doc, words(F.lower(F.col(text))).alias("tokens"))
    return with_tags(tokens, doc, "tokens", listed_names(names, name, entity_type)).select(doc, F.inline("tags"))


def lemmatize(df: DataFrame, key: str, tokens: str, lexicon: DataFrame, word: str = "word", lemma: str = "lemma",
              out: str = "lemmas") -> DataFrame:
    """Map each token to its lemma from a lexicon table; unknown tokens stay as they are.

    Tokens are exploded with their positions, looked up with a left join,
    and regrouped in order.
    """
    lex = lexicon.select(F.col(word).alias("_w"), F.col(lemma).alias("_l")).dropDuplicates(["_w"])
    pos = df.select(key, F.posexplode(tokens).alias("_p", "_w"))
    mapped = pos.join(lex, "_w", "left").select(key, "_p", F.coalesce("_l", "_w").alias("_t"))
    regrouped = mapped.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_p", "_t"))).alias("_a"))
    back = regrouped.select(key, F.transform("_a", lambda s: s["_t"]).alias(out))
    return df.join(back, key, "left").withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))
