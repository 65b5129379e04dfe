import random
import re

import numpy as np

from cairn.llm import near_duplicates as nd
from cairn.llm.graph import components


def plain(docs):
    """Groups by comparing all pairs of shingle sets."""
    sets = []
    for _, text in docs:
        t = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    low = {g: min(d for (d, _), h in zip(docs, group) if h == g) for g in group}
    return sorted((d, len(s), low[g]) for (d, _), s, g in zip(docs, sets, group))


def made_rows():
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice((8, 60, 200)))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one two", "One  TWO", "two one", "a b c d e", "a b c d e ", "  x", "long " * 30_000, "É a b c d e", "é a b c d e"]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def found(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def test_groups_match_comparing_all_pairs(spark, monkeypatch):
    docs = made_rows()
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert found(nd.find_groups(df)) == plain(docs)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 500)
    assert found(nd.find_groups(df)) == plain(docs)


def test_one_document_of_a_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "a"), (2, text + " more", None), (2, text + " more", None), (7, None, "b"), (8, "", "node"), (None, "x y", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string")
    out = nd.drop_near_duplicates(df)
    assert out.columns == df.columns
    assert sorted(str(r.doc_id) for r in out.collect()) == ["2", "7", "8", "None"]
    assert nd.drop_near_duplicates(df.limit(0)).count() == 0


def test_estimate_is_corrected_for_chance(spark):
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    other = np.concatenate([one[:2400], rng.integers(0, 1 << 63, 600, dtype=np.uint64)])
    apart = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    bits = [nd.packed_bits(nd.minima(s)) for s in (one, other, apart)]
    near, far = nd.estimated_similarity(bits[0], np.array(bits[1:]))
    assert abs(near - 2400 / 3600) < 0.2 and abs(far) < 0.12


def test_components_of_chains_stars_and_self_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (2, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {500: 500}
    assert got == want


def test_other_columns_may_have_any_name(spark):
    df = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, None, "z")], "doc_id long, text string, version string")
    assert sorted(tuple(r) for r in nd.drop_near_duplicates(df).collect()) == [(1, "a b c d e f", "x"), (3, None, "z")]
