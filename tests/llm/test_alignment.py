import base64
import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from cairn.llm import alignment


def test_galloping_finds_lower_bounds_from_any_start():
    rng = np.random.default_rng(2)
    for n, m in ((1, 1), (1, 50), (60, 300), (300, 60), (500, 5000)):
        among = np.unique(rng.integers(0, 10_000, m))
        wanted = np.sort(rng.integers(-5, among[-1] + 1, n))
        for start in (np.zeros(n, np.int64), np.full(n, len(among) - 1), rng.integers(0, len(among), n)):
            assert (alignment.gallop(wanted, among, start) == np.searchsorted(among, wanted)).all()


def plain(texts):
    """Alignment by comparing all tokens of both kinds, with the vocabularies' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken")) as lines:
        sizes = {int(i): len(base64.b64decode(t)) for t, i in map(str.split, lines)}

    def spans(lengths):
        ends = np.cumsum(lengths).tolist()
        return list(zip([0, *ends], ends))

    found, held = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        names = [second.id_to_piece(i) for i in b]
        made = b"".join(bytes([int(n[1:-1], 16)]) if second.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in zip(b, names))
        if made != f" {text}".encode():
            a, b = [], []
        of_a = spans([sizes[i] for i in a])
        of_b = spans([1 if second.is_byte(i) else len(second.id_to_piece(i).replace("\u2581", " ").encode()) for i in b])
        links = [(i, j) for i, (s, e) in zip(a, of_a) for j, (t, f) in zip(b, of_b) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in of_a} & {e for _, e in of_b}):
            sides = (",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end) for ids, at in ((a, of_a), (b, of_b)))
            groups.append("|".join(sides))
            start = end
        held.update(set(links))
        found.append((len(a), len(b), groups, links))
    best = {}
    for (i, _), n in held.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (k, n_a, n_b, len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for k, (n_a, n_b, groups, links) in enumerate(found)
    ]


# Texts made up for the test.
TEXTS = [
    "The unbelievable hippopotamus-like antics, 12345 times!", "der Entwässerungsgraben \u2014 naïveté", None, "", " ", "   leading and  double  spaces\n\n\ttabs ",
    "<|endoftext|> <s> </s> <unk> <0x41>", "already \u2581 marked", "emoji 👩‍👩‍👧 and 漢字かな交じり文 ١٢٣", "a\0b", "x" * 700, "the cat sat on the mat. " * 40, "the cat", "the cat", "\r\n",
]


def test_matches_comparing_all_tokens(spark, monkeypatch):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string").repartition(3)
    want = plain(TEXTS)
    assert sum(r[1] == 0 for r in want) < 6
    for links in (3_000_000, 1):
        monkeypatch.setattr(alignment, "BLOCK_LINKS", links)
        assert sorted(tuple(r) for r in alignment.align_documents(df).collect()) == want


def test_tables_without_tokens(spark):
    df = spark.createDataFrame([(None, None), (2, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in alignment.align_documents(df).collect()} == {(0, 0, 0, 0, 0, 0, "")}
    assert alignment.align_documents(df.limit(0)).count() == 0
