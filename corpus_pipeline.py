"""From raw documents to token shards, in five stages.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; its result
is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.llm import decontamination, mixing, near_duplicates, token_shards, toxicity
from cairn.session import work_path
from cairn.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity grammar rejects."""
    return toxicity.drop_toxic(docs, toxicity.read_labels(spark, tables_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark items, and cut smaller passages of them out of others."""
    return decontamination.decontaminate(docs, decontamination.read_benchmark(spark, tables_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order and repeat documents so that every part of the corpus has the target share of each source."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token shards in training order; the result says where each document went."""
    return token_shards.write_shards(docs, work_path(spark, "corpus-shards"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"stage-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
