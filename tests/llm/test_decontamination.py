import hashlib
import random
import re

from cairn.llm import decontamination as dec


def plain(docs, items):
    """Contamination by looking for every window at every place."""
    def words(t):
        t = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, body in items:
            b = words(body)
            n = min(13, len(b))
            for i in range(len(b) - n + 1) if n else ():
                for j in range(len(w) - n + 1):
                    if w[j : j + n] == b[i : i + n]:
                        hit |= set(range(j, j + n))
                        found.add(str(item))
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = (len(w), len(hit), len(found), sha, bool(hit) and 20 * len(hit) >= len(w))
    return out


def made_rows():
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "be", "Çé", "dog", "E5", "fox", "Gnu"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate((20, 13, 5, 1, 30))]
    items += [(9, None), (10, ""), (11, items[0][1]), (12, "zz top. 7")]
    docs = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(40)]
    docs += [(50, items[0][1].upper().replace("É", "é").replace("Ç", "Ç")), (51, None), (52, ""), (53, "..."), (54, "Zz, TOP\n7")]
    docs += [(55, " ".join(["pad"] * 3000) + " " + items[4][1]), (56, "x" * 700_000 + " " + items[1][1])]
    return docs, items


def test_matches_plain_search(spark, monkeypatch):
    docs, items = made_rows()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    want = plain(docs, items)
    assert {r[0]: tuple(r[1:]) for r in dec.contamination(d, b).collect()} == want
    monkeypatch.setattr(dec, "SET_CHARS", 100)
    assert {r[0]: tuple(r[1:]) for r in dec.contamination(d, b).collect()} == want


def test_documents_and_passages_are_removed(spark):
    item = " ".join(f"word{i}" for i in range(20))
    docs = [(1, f"Intro. {item} End.", 9, "x"), (2, "clean text", 10, None), (3, "é " * 2000 + item + " tail", 0, "y"), (None, None, None, None)]
    d = spark.createDataFrame(docs, "doc_id long, text string, n_chars long, items string")
    b = spark.createDataFrame([(1, item)], "item_id long, text string")
    out = dec.decontaminate(d, b)
    assert out.schema.simpleString() == d.schema.simpleString()
    rows = {r.doc_id: r for r in out.collect()}
    assert set(rows) == {2, 3, None}
    assert rows[3].text == "é " * 2000 + " tail" and rows[3].n_chars == len(rows[3].text) and rows[3]["items"] == "y"
    assert rows[2].n_chars == 10
    assert dec.decontaminate(d.limit(0), b).count() == 0
    assert dec.decontaminate(d, b.limit(0)).count() == 4
