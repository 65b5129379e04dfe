"""Ingesting restaurant responses as they land, each file exactly once.

The stream drops files whose name it has already seen (the seen names are
kept in the checkpointed state store), flattens the rest and appends them to
the table partitioned by file date through the file sink, whose commit log
makes every micro-batch land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.plans.restaurants import FLAT_SCHEMA, flatten
from cairn.session import work_path
from cairn.sources.tables import SCHEMAS


def page_source(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["restaurant_pages"]).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def ingest_pages(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Flatten each newly seen response file into ``root``/restaurants (partitioned by filedate)."""
    fresh = pages.dropDuplicates(["file_name"])
    flat, _ = flatten(fresh)
    q = (flat.writeStream.format("parquet").partitionBy("filedate").option("path", f"{root}/restaurants")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.schema(FLAT_SCHEMA).parquet(f"{root}/restaurants").select(*FLAT_SCHEMA.fieldNames())


def restaurant_ingest_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the restaurant response files as a stream into the date-partitioned table."""
    return ingest_pages(spark, page_source(spark, tables_dir, "restaurant_pages.parquet"),
                        out or work_path(spark, "restaurant_stream"))
