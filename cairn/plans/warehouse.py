"""Rebuild of the restaurant warehouse's catalog tables from its source files.

The new tables are loaded beside the old ones, in a folder of their own, and
take their names only when all of them are complete. A rebuild that is stopped
before that leaves the old tables in use; running it again starts afresh.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.plans.restaurants import FLAT_SCHEMA, RUN_LOG_SCHEMA, clean_countries, flatten, overwrite_partitions, summarise, typed_run_log
from cairn.sources.files import csv_scan, csv_scan_named, documents_scan, drop_tables, load_files, tsv_sink
from cairn.sources.tables import SCHEMAS

SUMMARY_SCHEMA = T.StructType(
    [f for f in FLAT_SCHEMA.fields if f.name != "filedate"]
    + [T.StructField("create_datetime", T.TimestampType())]
    + [T.StructField(n, T.StringType()) for n in ("user_id", "m_rating_colour", "p_country_name", "m_cuisines")]
    + [T.StructField("p_filedate", T.DateType())]
)
#: Schema and partition column of each table, in the order in which they are loaded.
TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "countries": (SCHEMAS["countries"], None),
    "run_log": (RUN_LOG_SCHEMA, None),
    "raw_restaurants": (FLAT_SCHEMA, None),
    "restaurants": (FLAT_SCHEMA, "filedate"),
    "restaurant_summary": (SUMMARY_SCHEMA, "p_filedate"),
}


def _create(spark: SparkSession, table: str, schema: T.StructType, partition: str | None, location: str) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    by = f"PARTITIONED BY ({partition})" if partition else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {by} LOCATION '{location}'")


def rebuild(spark: SparkSession, sources: str, root: str, now: str, database: str = "restaurant_warehouse", packed: bool = False) -> DataFrame:
    """Reset all tables of ``database`` from the files below ``sources`` and report what each holds.

    ``sources`` has ``countries`` (CSV with a header), ``run_log`` (CSV without
    one) and ``responses`` (one JSON document per file, named
    ``restaurants_<date>_<number>.json`` or in a folder of that name; with
    ``packed``, many documents to a file, as ``documents_sink`` writes them).
    The tables' data go to a new folder below ``root``.
    """
    folder = f"{root.rstrip('/')}/rebuild={uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    new = {name: f"{database}.{name}_new" for name in TABLES}
    drop_tables(spark, new.values())
    for name, (schema, partition) in TABLES.items():
        _create(spark, new[name], schema, partition, f"{folder}/{name}")

    clean_countries(csv_scan(spark, f"{sources}/countries", SCHEMAS["countries"])).write.insertInto(new["countries"])
    lines = csv_scan_named(spark, f"{sources}/run_log", SCHEMAS["run_log"].names)
    typed_run_log(lines).write.insertInto(new["run_log"])

    documents = documents_scan(spark, f"{sources}/responses", packed)
    pages = documents.select(F.regexp_extract("file_path", "(restaurants_[^/]*)", 1).alias("file_name"), "body")
    rows, unreadable = flatten(pages)
    unreadable.write.parquet(f"{folder}/quarantine")
    tsv_sink(rows, f"{folder}/staged")
    load_files(spark, f"{folder}/staged", new["raw_restaurants"], sep="\t", multiline=True)
    overwrite_partitions(spark, spark.table(new["raw_restaurants"]), new["restaurants"])
    summary = summarise(spark.table(new["restaurants"]), spark.table(new["countries"]), now)
    overwrite_partitions(spark, summary, new["restaurant_summary"])

    for name in TABLES:
        drop_tables(spark, [f"{database}.{name}"])
        spark.sql(f"ALTER TABLE {new[name]} RENAME TO {database}.{name}")
    return contents(spark, database)


def contents(spark: SparkSession, database: str = "restaurant_warehouse") -> DataFrame:
    """Rows and range of dates of each table."""
    dates: dict[str, Column] = {
        "countries": F.lit(None).cast("date"), "run_log": F.to_date("job_start"), "raw_restaurants": F.col("filedate"),
        "restaurants": F.col("filedate"), "restaurant_summary": F.col("p_filedate"),
    }
    counted = [
        spark.table(f"{database}.{name}").select(day.alias("day")).agg(F.count(F.lit(1)).alias("n_rows"), F.min("day").alias("first_date"), F.max("day").alias("last_date"))
        .select(F.lit(name).alias("table_name"), "*")
        for name, day in dates.items()
    ]
    return reduce(DataFrame.union, counted)
