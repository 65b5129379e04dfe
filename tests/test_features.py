"""Splits, samples, quantiles and encodings against plain Python on rows made up for the test."""

import hashlib
import random

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cairn.operators import features, profile
from cairn.operators.models import nearest_neighbours


def _by_hash(keys, seed):
    return sorted(keys, key=lambda k: (int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16), k))


def test_split_takes_the_lowest_hashes(spark):
    keys = [f"L{i}" for i in range(997)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    for share in (0.0, 0.2, 0.5, 1.0):
        got = {r.k for r in features.split_by_hash(df, "k", share, 42).filter("split = 'test'").collect()}
        assert got == set(_by_hash(keys, 42)[:int(share * len(keys) + 0.5)])


def test_split_keeps_copies_together_and_takes_null_keys(spark):
    df = spark.createDataFrame([(None,)] * 3 + [("a",)] * 500 + [(f"b{i}",) for i in range(100)], "k string")
    sides = features.split_by_hash(df, "k", 0.2, 42).groupBy("k").agg(F.count_distinct("split").alias("n"), F.min("split").alias("s"))
    rows = {r.k: (r.n, r.s) for r in sides.collect()}
    assert {n for n, _ in rows.values()} == {1} and rows[None] == (1, "test")
    assert features.split_by_hash(df.limit(0), "k", 0.2, 42).count() == 0


def test_resampling_balances_the_label(spark):
    rows = [(i, "Y" if i % 4 else "N") for i in range(400)]
    df = spark.createDataFrame(rows, "id int, y string")
    down = [tuple(r) for r in features.downsample_majority(df, "y", "id", 42).collect()]
    assert len(down) == len(set(down)) == 200 and set(down) <= set(rows)
    assert {i for i, y in down if y == "Y"} == set(_by_hash([i for i, y in rows if y == "Y"], 42)[:100])
    up = [tuple(r) for r in features.upsample_minority(df, "y", 42).collect()]
    assert set(up) <= set(rows) and [y for _, y in up].count("N") == 300
    assert sorted(r for r in up if r[1] == "Y") == [r for r in rows if r[1] == "Y"]


def test_quantiles_with_one_value_in_most_rows(spark):
    rnd = random.Random(2)
    a = [1.0] * 3000 + [rnd.gauss(0, 5) for _ in range(400)]
    b = [float(rnd.randint(0, 9)) if rnd.random() < 0.9 else None for _ in a]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double").repartition(6)
    probs = [0.0, 0.05, 0.25, 0.5, 0.97, 1.0]
    got = {(r["column"], r.p): r.value for r in profile.exact_quantiles(df, ["a", "b"], probs).collect()}
    for name, values in (("a", a), ("b", [x for x in b if x is not None])):
        assert np.allclose([got[name, p] for p in probs], np.quantile(values, probs))
    filled = features.impute_median(df, ["b"]).filter(F.col("b").isNull()).count()
    assert filled == 0


def test_one_hot_has_no_limit_on_categories(spark):
    values = [f"c{i:04d}" for i in range(1500)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), ("c0007",)], "c string")
    out = features.one_hot(df, ["c"]).select("c", vector_to_array("c_onehot").alias("v")).collect()
    assert len(out) == 1502
    for r in out:
        assert len(r.v) == 1500 and sum(r.v) == (r.c is not None)
        assert r.c is None or r.v[values.index(r.c)] == 1


def test_variance_inflation_equals_regressions(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    x[:, 2] += x[:, 0]
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double")
    got = {r["column"]: r.vif for r in profile.variance_inflation(df, ["a", "b", "c"]).collect()}
    for i, name in enumerate("abc"):
        others = np.delete(x, i, axis=1)
        rest = x[:, i] - others @ np.linalg.lstsq(others, x[:, i], rcond=None)[0]
        assert np.isclose(got[name], (x[:, i] ** 2).sum() / (rest**2).sum())


def test_neighbours_with_ties_and_a_bound(spark):
    rng = np.random.default_rng(4)
    train = [(i, rng.integers(0, 3, 4).tolist(), i % 3) for i in range(300)]
    test = [(1000 + i, rng.integers(0, 3, 4).tolist(), 0) for i in range(90)]
    schema = "id long, v array<int>, y int"
    a, b = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    for bound in (10_000, 50):
        kept = set(_by_hash(range(300), 7)[:bound])
        got = {}
        for r in nearest_neighbours(a, b, "id", "v", "y", 5, max_train=bound).orderBy("qkey", "rank").collect():
            got.setdefault(r.qkey, []).append((r.distance, r.nkey, r.nlabel))
        for key, v, _ in test:
            want = sorted((float(np.sqrt(((np.array(v) - w) ** 2).sum())), i, y) for i, w, y in train if i in kept)[:5]
            assert got[key] == want
    assert nearest_neighbours(a.limit(0), b, "id", "v", "y", 5).count() == 0
