"""Small hand-built rows through the scalar and text building blocks."""

from pyspark.sql import functions as F

from cairn.functions.numeric import affine, coerce_numeric, round_values
from cairn.functions.tensors import argmax_label, tensor_flatten, tensor_reshape, tensor_scale
from cairn.functions.text import concat_columns, drop_short_words, parse_name_value_list, remove_stopwords
from cairn.operators.posting import numeric_amount, text_amount
from cairn.operators.text import lemmatize


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(2.5, "?", [[1.0, 2.0], [3.0, 4.0]])], "x double, t string, m array<array<double>>")
    row = df.select(round_values("x", "half_even").alias("e"), round_values("x", "half_up").alias("u"),
                    affine("x", 1.0, 1.5).alias("a"), coerce_numeric("t").alias("c"),
                    tensor_flatten("m").alias("f")).first()
    assert (row.e, row.u, row.a, row.c, row.f) == (2.0, 3.0, 4.0, None, [1.0, 2.0, 3.0, 4.0])
    flat = df.select(tensor_flatten("m").alias("f"))
    row = flat.select(tensor_reshape("f", 2).alias("r"), tensor_scale("f", 2.0).alias("s"),
                      argmax_label("f").alias("i"), argmax_label("f", ["a", "b", "c", "d"]).alias("n")).first()
    assert (row.r, row.s, row.i, row.n) == ([[1.0, 2.0], [3.0, 4.0]], [0.5, 1.0, 1.5, 2.0], 3, "d")


def test_text_helpers_and_lemmas(spark):
    df = spark.createDataFrame([(1, "the cats were running fast"), (2, None)], "id int, t string")
    row = df.select(drop_short_words("t").alias("d"), remove_stopwords(F.split("t", " ")).alias("r"),
                    concat_columns(F.lit("A"), F.lit("B"), sep="_").alias("c")).first()
    assert row.d == "cats were running fast"
    assert row.r == ["cats", "running", "fast"]
    assert row.c == "A_B"
    lex = spark.createDataFrame([("cats", "cat"), ("running", "run")], "word string, lemma string")
    toks = df.select("id", F.split("t", " ").alias("tok"))
    out = {r.id: r.lemmas for r in lemmatize(toks, "id", "tok", lex).collect()}
    assert out[1] == ["the", "cat", "were", "run", "fast"]
    m = spark.createDataFrame([('[{"name": "a", "value": "1"}]',)], "j string").select(parse_name_value_list("j"))
    assert m.first()[0] == {"a": "1"}


def test_clusters_to_classes(spark):
    from cairn.operators.metrics import clusters_to_classes

    df = spark.createDataFrame([(0, "Y"), (0, "Y"), (0, "N"), (1, "N"), (1, "Y")], "cluster int, label string")
    got = {r.cluster: r.mapped_class for r in clusters_to_classes(df, "cluster", "label").collect()}
    assert got == {0: "Y", 1: "N"}
    fixed = {r.cluster: r.mapped_class for r in clusters_to_classes(df, "cluster", "label", {0: "4", 1: "2"}).collect()}
    assert fixed == {0: "4", 1: "2"}


def test_unusable_amounts_are_rejected(spark):
    df = spark.createDataFrame([(1.5, "1.5"), (float("nan"), "1e3"), (float("inf"), "9" * 13), (1e13, "x"), (None, None)], "n double, t string")
    value, problem = numeric_amount(F.col("n"))
    assert [(v is None, p) for v, p in df.select(value, problem).collect()] == [(False, None)] + [(True, "missing_amount")] * 4
    value, problem = text_amount(F.col("t"))
    assert [(v is None, p) for v, p in df.select(value, problem).collect()] == [(False, None)] + [(True, "bad_amount")] * 3 + [(True, "missing_amount")]
