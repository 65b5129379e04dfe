import math

import numpy as np

from cairn.llm import nearest


def plain(rows, queries, k):
    out = []
    for q in queries:
        own = np.array(rows[q])
        scored = []
        for i, v in rows.items():
            if i != q:
                n = min(len(v), len(own))
                scored.append((-int(own[:n] @ np.array(v[:n])), i))
        out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_matches_comparing_with_every_vector(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centers = rng.integers(-200, 200, (5, 12))
    rows = {i: [float(x) for x in centers[i % 5] + rng.integers(-3, 3, 12)] for i in range(700)}
    rows |= {i: rows[3] for i in range(700, 720)}
    rows |= {800: [0.0] * 12, 801: [5.0, -7.0], 802: []}
    df = spark.createDataFrame([(i, v, "x") for i, v in rows.items()] + [(3, rows[3], "x")], "vec_id long, vector array<double>, score string")
    asked = df.filter("vec_id % 40 = 0 or vec_id > 700")
    want = plain(rows, [i for i in rows if i % 40 == 0 or i > 700], 5)
    for shard, block in ((32_768, 2_048), (100, 7)):
        monkeypatch.setattr(nearest, "SHARD_VECTORS", shard)
        monkeypatch.setattr(nearest, "BLOCK_QUERIES", block)
        assert sorted(tuple(r) for r in nearest.top_matches(df, asked).collect()) == want
    assert nearest.top_matches(df.limit(0), asked.limit(0)).count() == 0
    assert nearest.top_matches(df.limit(1), df.limit(1)).count() == 0


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>")
    got = {r.vec_id: r.v for r in df.select("vec_id", nearest.quantized("e").alias("v")).collect()}
    assert got == {1: [128.0, -1.0], 2: None, 3: None, 4: None, 5: None}
