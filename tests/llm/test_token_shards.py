import os
import random

import numpy as np

from cairn.llm import token_shards as ts


def files(out):
    return {int(d[6:]): os.path.join(out, d, f) for d in os.listdir(out) if d.startswith("shard=") for f in os.listdir(os.path.join(out, d)) if f.startswith("part")}


def test_shards_give_back_every_text(spark, scratch):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["Ça", "dog's", "12", "x\n", "\n\ny", "!?", " z", "日本"]) for _ in range(rng.randrange(80))) for _ in range(60)]
    texts += [None, "", " ", "   ", "a  b   c", " a \n b ", "tail   ", "w " * 9000, "same", "same", "<|endoftext|> \0\0"]
    rows = [(i, t, "slot") for i, t in enumerate(texts)] + [(None, "no id", None)]
    out = f"{scratch}/shards"
    index = ts.write_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), out, length=32, shard_sequences=50).toPandas()
    shards = {s: ts.read_sequences(f, length=32) for s, f in files(out).items()}
    n = sum(len(s) for s in shards.values())
    assert [len(shards[s]) for s in sorted(shards)] == [50] * (n // 50) + ([n % 50] if n % 50 else [])
    assert sorted(index.slot.unique()) == list(range(n)) and (index.shard == index.slot // 50).all()
    ranks = ts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = ts.Encoder(ranks).encoding
    for doc, text, _ in rows:
        own = index[index.doc_id.isna() if doc is None else index.doc_id == doc].sort_values("start")
        ids = np.concatenate([shards[p.shard][p.slot % 50][p.position : p.position + p.n_tokens] for p in own.itertuples()])
        assert ids[-1] == len(ranks) and ids[:-1].tolist() == encoding.encode_ordinary(text or "")
    assert (ts.read_sequences(files(out)[0], 7, length=32) == shards[0][7:]).all()


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 1000, 4097):
        got = ts.permute(np.arange(n), n, key=5)
        assert sorted(got) == list(range(n))
    assert (ts.permute(np.arange(1000), 1000, 5) != ts.permute(np.arange(1000), 1000, 6)).any()


def test_empty_table_writes_nothing(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ts.write_shards(docs, f"{scratch}/none").count() == 0
