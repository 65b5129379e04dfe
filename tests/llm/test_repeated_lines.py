import random

from cairn.llm import repeated_lines as rl


def within_one(a, b):
    """Whether two texts differ by at most one character inserted, deleted or changed."""
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)) :] == b[i + 1 :] or a == b


def plain(docs):
    lines = [(d is not None, d, i, x.strip(" \t\r")) for d, t in docs for i, x in enumerate((t or "").split("\n")) if x.strip(" \t\r")]
    lines.sort(key=lambda r: (r[0], r[1] or 0, r[2]))
    first = {}
    for _, d, i, x in lines:
        first.setdefault(x, (d, i))
    rank = {at: k for k, at in enumerate(first.values())}
    out = set()
    for _, d, i, x in lines:
        near = [at for y, at in first.items() if y != x and min(len(x), len(y)) >= rl.NEAR_CHARS and within_one(x, y) and rank[at] < rank[first[x]]]
        if near:
            out.add((d, i, *min(near, key=rank.get), True))
        elif first[x] != (d, i):
            out.add((d, i, *first[x], False))
    return out


def made_rows():
    rng = random.Random(8)
    bases = ["".join(rng.choice("ab é") for _ in range(n)).strip() + "." for n in (12, 13, 14, 15, 30, 31, 90)] + ["Page 1000 of this book", "short", "ab", "é" * 40]
    docs = []
    for i in range(60):
        lines = []
        for _ in range(rng.randrange(6)):
            line, at = rng.choice(bases), rng.randrange(12)
            lines.append(rng.choice([line, line + " ", line[:at] + line[at + 1 :], line[:at] + "x" + line[at:], line[:at] + rng.choice("yz") + line[at + 1 :]]))
        docs.append((i, "\n".join(lines)))
    return docs + [(70, None), (71, ""), (72, "\n\n  \n"), (73, "long " * 40_000), (74, "long " * 39_999 + "lung"), (None, "Page 1000 of this bock")]


def test_matches_comparing_all_lines(spark):
    docs = made_rows()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, line string")
    got = {tuple(r) for r in rl.repeated_lines(df).collect()}
    assert got == plain(docs)
    assert any(r[4] for r in got) and any(not r[4] for r in got)
    assert {tuple(r) for r in rl.repeated_lines(df.union(df.limit(30))).collect()} == got


def test_texts_lose_their_repeated_lines(spark):
    rows = [(2, "Subscribe to our letter!\nNew\n\nend", "a"), (1, "One\nSubscribe to our letter.", "b"), (3, None, None), (4, "New", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, hash string")
    out = {r.doc_id: (r.text, r.hash) for r in rl.drop_repeated_lines(df).collect()}
    assert out == {1: ("One\nSubscribe to our letter.", "b"), 2: ("New\n\nend", "a"), 3: (None, None), 4: ("", "c")}
    assert rl.drop_repeated_lines(df.limit(0)).count() == 0


def test_other_columns_may_have_any_name(spark):
    line = "a line that is long enough"
    df = spark.createDataFrame([(1, line, "x"), (2, f"{line}\nown", "y"), (3, None, "z")], "doc_id long, text string, gone string")
    assert sorted(tuple(r) for r in rl.drop_repeated_lines(df).collect()) == [(1, line, "x"), (2, "own", "y"), (3, None, "z")]
