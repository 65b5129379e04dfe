"""Scanned warehouse papers: their text from recognised boxes, and the parts and countries named in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import words
from cairn.operators.text import listed_names, with_tags
from cairn.session import work_path
from cairn.sources.tables import read_table


def assembled(boxes: DataFrame) -> DataFrame:
    """(scan_id, text, words): the boxes' texts by page and box, a line each, and their lower-case words with page and box.

    Repeated boxes count once; boxes without text are skipped.
    """
    read = boxes.filter("text is not null").select("scan_id", "page", "box", "text").distinct()
    scans = read.groupBy("scan_id").agg(F.array_sort(F.collect_list(F.struct("page", "box", "text"))).alias("boxes"))

    def placed(box: F.Column) -> F.Column:
        return F.transform(words(F.lower(box["text"])), lambda word: F.struct(word.alias("word"), box["page"].alias("page"), box["box"].alias("box")))

    text = F.concat(F.array_join(F.col("boxes.text"), "\n"), F.lit("\n"))
    return scans.select("scan_id", text.alias("text"), F.flatten(F.transform("boxes", placed)).alias("words"))


def scanned_document_workflow(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the text of every scan to ``out`` and list the parts and countries named in it."""
    out = out or work_path(spark, "scan-texts")
    assembled(read_table(spark, tables_dir, "scan_boxes")).write.parquet(out)
    parts = listed_names(read_table(spark, tables_dir, "part"), "p_name", "PART")
    countries = listed_names(read_table(spark, tables_dir, "countries"), "country", "GPE")
    names = parts.union(countries.join(parts, "entity", "left_anti"))
    scans = spark.read.parquet(out).select("scan_id", "words", F.col("words.word").alias("tokens"))
    tagged = with_tags(scans, "scan_id", "tokens", names).select("scan_id", "words", F.inline("tags"))
    place = F.col("words")[F.col("position")]
    return tagged.select("scan_id", "position", "entity", "type", place["page"].alias("page"), place["box"].alias("box"))
