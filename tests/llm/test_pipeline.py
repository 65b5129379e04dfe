"""The corpus pipeline from end to end on small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from cairn.llm import decontamination, near_duplicates
from cairn.sources.tables import read_table


def test_every_stage_does_its_work_on_what_the_last_one_kept(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    docs = first = read_table(spark, tables, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{scratch}/{name}")
        docs = kept[name] = spark.read.parquet(f"{scratch}/{name}")
        if name != "token_shards":
            assert docs.columns == first.columns and docs.count() > 0
    for name in ("toxicity", "near_duplicates"):
        assert kept[name].exceptAll(first).count() == 0
    assert kept["near_duplicates"].count() < kept["toxicity"].count() < first.count()

    groups = near_duplicates.find_groups(kept["near_duplicates"])
    assert groups.filter("doc_id <> component_id").count() == 0
    found = decontamination.contamination(kept["decontamination"], decontamination.read_benchmark(spark, tables))
    assert found.filter("contaminated").count() == 0
    # the mix repeats documents but loses none, and each of its rows is written whole
    clean, mixed = kept["decontamination"], kept["mixing"]
    assert mixed.select("doc_id").distinct().count() == clean.select("doc_id").distinct().count()
    written = kept["token_shards"].groupBy("doc_id").agg(F.count_if(F.col("start") == 0).alias("n"))
    assert written.exceptAll(mixed.groupBy("doc_id").count()).count() == 0 and written.count() == clean.count()
