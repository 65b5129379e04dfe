"""Toxicity of documents by a weighted grammar of clauses.

Five word transducers turn the words of a clause into symbols: insult, threat,
target (who is addressed), negation and reported speech. A small automaton
reads the symbols of one clause in order and says what was matched: an insult
or a threat, aimed at someone, denied, or only quoted. A negation covers what
follows it up to a comma or a word like "but", reported speech all that follows
it in the clause. A document is scored by the weights of its matched clauses,
not by single words.

The insults are learnt from labelled documents, as whole words or as word
beginnings, with the evidence for each as its weight. So are the weights of the
clause kinds; kinds without examples keep the weight of a few prior cases.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.near_duplicates import shingle_sets
from cairn.session import table_path
from cairn.sources.tables import read_table

if TYPE_CHECKING:
    import pandas as pd

#: Most labelled documents that the lexicon and the weights are fitted on.
FIT_ROWS = 20_000
#: Log-likelihood ratio from which a word or word beginning counts as an insult.
EVIDENCE = 30.0
BEGINNINGS = range(3, 9)

# Words of the closed classes in English, German, French and Spanish.
THREATS = (
    "kill kills murder hurt destroy burn shoot stab strangle beat "
    "töten umbringen ermorden erschießen verprügeln tuer tuerai frapper égorger matar mataré golpear"
).split()
TARGETS = (
    "you your yours yourself u they them their people du dich dir dein deine ihr euch sie "
    "tu toi te ton ta vous votre ils eux tú ti usted ustedes vosotros ellos"
).split()
NEGATIONS = "not never no isn't aren't wasn't don't nicht kein keine nie pas jamais aucun nunca ningún tampoco".split()
REPORTS = (
    "said says wrote called quoted alleged reported sagte schrieb nannte behauptete dit écrit appelé déclaré dijo escribió llamó"
).split()
#: Words after which a negation no longer holds, as after a comma.
TURNS = "but aber sondern mais pero sino".split()

KINDS = ["insult", "aimed insult", "denied insult", "quoted insult", "threat", "aimed threat", "denied threat", "quoted threat"]
#: Prior cases: one clause of the kind, and whether it makes a document toxic.
PRIOR = {"insult": 1, "aimed insult": 1, "threat": 0, "aimed threat": 1, "denied insult": 0, "denied threat": 0, "quoted insult": 0, "quoted threat": 0}

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_SYMBOL = re.compile(rf"{_WORD.pattern}|,")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
_SYMBOLS = {w: "target" for w in TARGETS} | {w: "negation" for w in NEGATIONS} | {w: "report" for w in REPORTS} | {w: "turn" for w in [",", *TURNS]}
_THREATS = frozenset(THREATS)
#: What may cover an insult or a threat; the first counts most.
_COVERS = ("", "quoted ", "denied ")


@dataclass
class Grammar:
    """Insult words and beginnings with their weights, and the weights of the clause kinds."""

    words: dict[str, float] = field(default_factory=dict)
    beginnings: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(KINDS) + 1))

    def finder(self) -> re.Pattern:
        whole = sorted({*self.words, *THREATS})
        first = sorted(self.beginnings)
        tails = [rf"(?:{'|'.join(map(re.escape, whole))})(?![^\W\d_])", *map(re.escape, first)]
        return re.compile(rf"\b(?:{'|'.join(tails)})")

    def weight(self, word: str) -> float:
        """Evidence that a word is an insult; 0 if it is none."""
        return max([self.words.get(word, 0.0), *(self.beginnings.get(word[:n], 0.0) for n in BEGINNINGS)])


def clause_kind(clause: str, grammar: Grammar) -> tuple[str, float] | None:
    """What a clause says, and how strongly: the automaton over the symbols of its words.

    Its state is what covers the next words: nothing, a negation or reported
    speech. What is said openly counts before what is quoted or denied, and
    insults count before threats.
    """
    said = dict.fromkeys(_COVERS, 0.0)
    threatened: set[str] = set()
    aimed, cover = False, ""
    for word in _SYMBOL.findall(clause):
        symbol = _SYMBOLS.get(word)
        if insult := grammar.weight(word):
            said[cover] += insult
        elif word in _THREATS:
            threatened.add(cover)
        elif symbol == "target":
            aimed = True
        elif symbol == "report":
            cover = "quoted "
        elif cover != "quoted " and symbol in ("negation", "turn"):
            cover = "denied " if symbol == "negation" else ""
    for what, strengths in (("insult", said), ("threat", dict.fromkeys(threatened, 1.0))):
        for how in _COVERS:
            if strengths.get(how):
                return (how or ("aimed " if aimed else "")) + what, strengths[how]
    return None


def clause_features(text: str | None, grammar: Grammar, finder: re.Pattern) -> np.ndarray:
    """Strength of the matched clauses of each kind in a whole text, on a log scale."""
    total = np.zeros(len(KINDS))
    low = (text or "").lower()
    done = 0
    for match in finder.finditer(low):
        if match.start() < done:
            continue
        begin = max((low.rfind(mark, done, match.start()) for mark in ".!?;:\n"), default=-1)
        stop = _CLAUSE_END.search(low, match.end())
        end = stop.start() if stop else len(low)
        found = clause_kind(low[max(begin + 1, done) : end], grammar)
        if found:
            total[KINDS.index(found[0])] += found[1]
        done = end
    return np.log1p(total)


def _units(text: str | None) -> set[str]:
    """Words of a text (ending in a space), and the beginnings that at least two different words share."""
    words = set(_WORD.findall((text or "").lower()))
    begun = Counter(w[:n] for w in words for n in BEGINNINGS if len(w) >= n)
    return {f"{w} " for w in words} | {b for b, n in begun.items() if n > 1}


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            (toxic if label else clean).update(_units(text))
    # Every unit goes out: a word that is clean in this task may be toxic in another, where its clean uses must count too.
    units = list(toxic.keys() | clean.keys())
    yield pa.RecordBatch.from_pydict(
        {"unit": pa.array(units, pa.string()), "toxic": pa.array([toxic[u] for u in units], pa.int64()), "clean": pa.array([clean[u] for u in units], pa.int64())}
    )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text").cast(pa.binary()).to_pylist()))
        low = [int(s[0] >> np.uint64(1)) if len(s) else 0 for s in sets]
        high = [int(s[-1] >> np.uint64(1)) if len(s) else 0 for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("text"), batch.column("toxic"), pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["text", "toxic", "low", "high"]
        )


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of a unit's share of toxic documents against the overall share; 0 if it is not higher."""
    n, rate = toxic + clean, n_toxic / max(1, n_toxic + n_clean)
    share = toxic / n
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(toxic > 0, toxic * np.log(share / rate), 0) + np.where(clean > 0, clean * np.log((1 - share) / (1 - rate)), 0)
    return np.where(share > max(rate, 0.5), 2 * gain, 0)


def learn_lexicon(counts: pd.DataFrame, n_toxic: int, n_clean: int) -> Grammar:
    """Choose insults among units with strong evidence, each unit standing for all words that it begins."""
    counts = counts.assign(evidence=_evidence(counts.toxic.to_numpy(), counts.clean.to_numpy(), n_toxic, n_clean))
    counts = counts[counts.evidence >= EVIDENCE].assign(length=lambda strong: strong.unit.str.len())
    grammar = Grammar()
    taken: set[str] = set()
    for row in counts.sort_values(["evidence", "length", "unit"], ascending=[False, False, True]).itertuples():
        word = row.unit.rstrip()
        if any(word.startswith(t) or t.startswith(word) for t in taken):
            continue
        taken.add(word)
        odds = np.log((row.toxic + 0.5) / (row.clean + 0.5) * (n_clean + 1) / (n_toxic + 1))
        (grammar.words if row.unit.endswith(" ") else grammar.beginnings)[word] = float(odds)
    return grammar


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights of the clause kinds and an intercept, by Newton steps with a small ridge penalty."""
    prior = np.eye(len(KINDS)) * np.log1p(4.0)
    x = np.vstack([features, prior])
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.concatenate([labels, [PRIOR[k] for k in KINDS]])
    ridge = np.diag([0.05] * len(KINDS) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def held_out() -> Column:
    """Rows that are never learnt from: a fifth of all, by a checksum of ``doc_id``; rows without an id too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Grammar:
    """Learn a grammar from the labels of at most ``rows`` documents.

    Texts that are (near) copies of each other count once, so that one often
    copied text does not make its own words into evidence. Without any usable
    label the grammar holds only the prior cases.
    """
    spark = docs.sparkSession
    usable = labels.filter(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sample = (
        sample.mapInArrow(_keys, "text string, toxic int, low bigint, high bigint")
        .dropDuplicates(["low", "toxic"]).dropDuplicates(["high", "toxic"]).select("text", "toxic").checkpoint()
    )
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    counts = (
        sample.mapInArrow(_count_units, "unit string, toxic bigint, clean bigint")
        .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= 3) & (F.col("toxic") > F.col("clean")))
    )
    grammar = learn_lexicon(counts.toPandas(), n_toxic, n_clean)
    features = sample.select(_features(grammar)("text").alias("x"), "toxic").toPandas()
    x = np.array(features.x.tolist(), dtype=float).reshape(len(features), len(KINDS))
    grammar.weights = fit_weights(x, features.toxic.to_numpy(dtype=float))
    return grammar


def _features(grammar: Grammar):
    finder = grammar.finder()

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([clause_features(t.as_py(), grammar, finder) for t in texts], pa.list_(pa.float64()))

    return features


def scorer(grammar: Grammar):
    """Column function: probability that a text is toxic; null and empty texts get that of a text without matches."""
    finder = grammar.finder()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([clause_features(t.as_py(), grammar, finder) for t in texts]).reshape(len(texts), len(KINDS))
        z = x @ grammar.weights[:-1] + grammar.weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema("doc_id bigint, quality int, toxic int").parquet(table_path(tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a grammar learnt from the labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    score = scorer(fit(docs, read_labels(spark, tables_dir)))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more."""
    score = scorer(fit(docs, labels))
    return docs.filter(score(docs["text"]) < 0.5)
