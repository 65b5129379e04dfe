import random
from collections import Counter

import pandas as pd
import pyarrow as pa

from cairn.llm import toxicity as tox


def made_rows(n=900):
    """Invented documents: those with words that begin with "grum" or hold "zonk" are labelled toxic."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(n):
        words = [rng.choice(["ka", "lo", "mi", "ra", "tu"]) + rng.choice(["ben", "dor", "fil"]) + rng.choice("xyz") for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            bad = ["zonk"] if i % 8 else ["grum" + rng.choice(["ab", "eck", "ilo", "ost", "umf", "yr"]) for _ in range(3)]
            for w in bad:
                words.insert(rng.randrange(len(words)), w)
        docs.append((i, " ".join(words).capitalize() + "."))
        labels.append((i, 1, int(toxic)))
    return docs, labels


def test_held_out_documents_are_recognised(spark):
    docs, labels = made_rows()
    df = spark.createDataFrame(docs + [(5000, None), (5001, ""), (5002, "Zonk! " * 5000), (None, "zonk")], "doc_id long, text string")
    known = spark.createDataFrame(labels + [(1, None, None), (9999, 0, 1)], "doc_id long, quality int, toxic int")
    grammar = tox.fit(df, known)
    scored = {r.doc_id: r for r in df.select("doc_id", tox.held_out().alias("out"), tox.scorer(grammar)("text").alias("score")).collect()}
    held = [i for i, r in scored.items() if r.out and i is not None and i < 5000]
    assert len(held) > 100 and scored[None].out
    assert sum((scored[i].score >= 0.5) == (i % 4 == 0) for i in held) >= 0.98 * len(held)
    assert scored[5000].score == scored[5001].score < 0.5 < scored[5002].score
    kept = {r.doc_id for r in tox.drop_toxic(df, known).collect()}
    assert {5000, 5001} <= kept and 5002 not in kept


def test_counts_do_not_depend_on_the_tasks():
    rows = [("an extraordinary day", int(i % 5 == 0)) for i in range(40)]

    def counted(tasks):
        total = Counter()
        for k in range(tasks):
            batch = pa.RecordBatch.from_pylist([{"text": t, "toxic": x} for t, x in rows[k::tasks]])
            for out in tox._count_units(iter([batch])):
                for r in out.to_pylist():
                    total.update({(r["unit"], "toxic"): r["toxic"], (r["unit"], "clean"): r["clean"]})
        return total

    assert counted(1) == counted(40)
    assert counted(40)["extraordinary ", "clean"] == 32


def test_clauses_not_words_are_matched():
    g = tox.Grammar(words={"idiot": 2.0})
    kind = lambda clause: (tox.clause_kind(clause, g) or (None,))[0]
    assert kind("you are an idiot") == "aimed insult"
    assert kind("what an idiot") == "insult"
    assert kind("you are not an idiot") == "denied insult"
    assert kind("he said you are an idiot") == "quoted insult"
    assert kind("i will hurt you") == "aimed threat"
    assert kind("the idiotic plan") is None
    # Negation and reported speech cover only what follows them.
    assert kind("you idiot, you will never learn") == "aimed insult"
    assert kind("you will never learn, idiot") == "aimed insult"
    assert kind("not clever but an idiot") == "insult"
    assert kind("you idiot said nothing") == "aimed insult"
    assert kind("he said, you are not clever, you idiot") == "quoted insult"
    assert kind("i will never hurt you") == "denied threat"
    assert kind("i will hurt you, never doubt it") == "aimed threat"


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert tox.drop_toxic(docs, none).count() == 1
    assert tox.drop_toxic(docs.limit(0), none).count() == 0


def test_weak_evidence_makes_no_lexicon():
    counts = pd.DataFrame({"unit": ["loser ", "the "], "toxic": [3, 4], "clean": [0, 3]})
    assert not tox.learn_lexicon(counts, 10, 60).words
