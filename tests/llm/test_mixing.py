from collections import Counter

from cairn.llm import mixing


def test_every_prefix_is_within_one_block_of_the_weights(spark):
    docs = [(i, "big" if i % 3 else "mid" if i % 2 else None if i % 9 else "small") for i in range(2000)]
    weights = {"big": 0.4, "mid": 0.3, "small": 0.2, None: 0.1}
    rows = mixing.mixing_schedule(spark.createDataFrame(docs, "doc_id long, source string"), weights).toPandas().sort_values("position")
    assert rows.position.is_unique and set(rows.doc_id) == set(range(2000))
    seen = Counter()
    slots = rows.drop_duplicates("slot")
    assert slots.slot.tolist() == list(range(len(slots)))
    for t, source in enumerate(slots.source.where(slots.source.notna(), None), 1):
        seen[source] += 1
        assert all(abs(seen[s] - w * t) < 1 for s, w in weights.items())


def test_small_weights_are_kept_over_a_long_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 700)
    docs = spark.range(40_010).selectExpr("id as doc_id", "if(id < 40000, 'big', 'small') as source")
    rows = mixing.mixing_schedule(docs, {"big": 0.9987, "small": 0.0013}).toPandas()
    slots = rows.drop_duplicates("slot").sort_values("slot")
    assert slots.slot.tolist() == list(range(len(slots))) and set(rows.doc_id) == set(range(40_010))
    small = (slots.source == "small").cumsum().to_numpy()
    assert all(abs(n - 0.0013 * t) < 1 for t, n in enumerate(small, 1))


def test_cycle_meets_every_deadline():
    for weights in ({"a": 1}, {"a": 1, "b": 1, "c": 1}, {"a": 0.361, "b": 0.002, "c": 0.3, "d": 0.337}):
        shares = mixing.slot_shares(weights, 50 * len(weights))
        slots = sum(shares.values())
        assert slots == 50 * len(weights)
        for source, block, slot in mixing.cycle(shares):
            assert block * slots // shares[source] <= slot < -(-(block + 1) * slots // shares[source])


def test_documents_are_repeated_to_the_weights(spark):
    rows = [(i, f"text {i}", "a" if i < 300 else "b", "x") for i in range(400)] + [(5, "text 5", "a", "x"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    out = mixing.mix_documents(docs, {"a": 1, "b": 1, None: 1})
    assert out.columns == docs.columns
    got = Counter(r.source for r in out.collect())
    assert abs(got["a"] - got["b"]) <= 60 and got[None] >= 1
    assert {r.doc_id for r in out.collect()} == {r[0] for r in rows}
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_other_columns_may_have_any_name(spark):
    df = spark.createDataFrame([(i, "a", "t", i) for i in range(5)], "doc_id long, source string, row string, position long")
    assert mixing.mix_documents(df).columns == df.columns
    assert {(r.doc_id, r.position) for r in mixing.mix_documents(df).collect()} == {(i, i) for i in range(5)}
