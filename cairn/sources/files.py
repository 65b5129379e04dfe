"""File scans and sinks: CSV, TSV, JSON, Parquet and Avro.

CSV options are chosen so text survives a write and a read unchanged:
no trimming of leading or trailing spaces, NULL written as nothing and an
empty string written as ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Avro is an external module of Spark; its file format class is addressed
#: by full name because the short name is not registered in every deployment.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_TEXT_SAFE = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, header: bool = True, sep: str = ",",
             multiline: bool = False) -> DataFrame:
    """Delimited text with a declared schema; quoted fields may hold the separator."""
    return (
        spark.read.schema(schema)
        .options(**_TEXT_SAFE)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("multiLine", str(multiline).lower())
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def tsv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless tab-separated files bound to ``schema`` by position."""
    return csv_scan(spark, path, schema, header=False, sep="\t", multiline=True)


def json_scan(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every ``*.json`` file of a folder, in one read, with a declared schema."""
    return spark.read.schema(schema).option("pathGlobFilter", "*.json").json(folder)


def documents_sink(documents: DataFrame, folder: str) -> None:
    """Write (file_path, body) rows as JSON lines, many documents to a file."""
    documents.select("file_path", "body").write.json(folder)


def documents_scan(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """(file_path, body): each file of a folder and those below it as one text.

    With ``packed``, the folder holds what :func:`documents_sink` wrote. Opening
    a file for each document costs more than reading it once there are many.
    """
    if packed:
        return json_scan(spark, folder, T.StructType([T.StructField(n, T.StringType()) for n in ("file_path", "body")]))
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select("_metadata.file_path", files["value"].alias("body"))


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def avro_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def csv_sink_partitioned(df: DataFrame, path: str, keys: Sequence[str], order: Sequence[str] = (),
                         header: bool = True, sep: str = ",", mode: str = "errorifexists") -> None:
    """CSV with one folder per value of ``keys``, rows sorted by ``order`` inside each file.

    No shuffle is added: each task writes the key folders of its own rows,
    so a large key is written by many tasks in parallel.
    """
    (
        df.sortWithinPartitions(*keys, *order)
        .write.mode(mode)
        .partitionBy(*keys)
        .options(**_TEXT_SAFE)
        .option("header", str(header).lower())
        .option("sep", sep)
        .csv(path)
    )


def csv_sink(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "append") -> None:
    """Unpartitioned CSV (appends by default, so earlier files are kept)."""
    df.write.mode(mode).options(**_TEXT_SAFE).option("header", str(header).lower()).option("sep", sep).csv(path)


def tsv_sink(df: DataFrame, path: str, mode: str = "append") -> None:
    """Headerless tab-separated files."""
    csv_sink(df, path, header=False, sep="\t", mode=mode)


def catalog_scan(spark: SparkSession, table: str, db: str | None = None) -> DataFrame:
    """A table by catalog name."""
    return spark.table(f"{db}.{table}" if db else table)


def csv_scan_named(spark: SparkSession, path: str, names: Sequence[str], types: Sequence[str] | None = None) -> DataFrame:
    """Headerless CSV whose columns the caller names (all text unless ``types`` are given)."""
    kinds = list(types) if types else ["string"] * len(names)
    schema = T.StructType([T.StructField(n, _simple_type(k)) for n, k in zip(names, kinds)])
    return csv_scan(spark, path, schema, header=False)


def _simple_type(kind: str) -> T.DataType:
    return {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
            "date": T.DateType(), "timestamp": T.TimestampType()}[kind]


def tensor_scan(spark: SparkSession, path: str, column: str, length: int) -> DataFrame:
    """Labelled tensors stored as flat float arrays; rows whose array is not ``length`` long are dropped."""
    from cairn.functions.tensors import valid_tensor

    df = spark.read.parquet(path)
    return df.filter(valid_tensor(column, length))


def json_records(df: DataFrame, cols: Sequence[str], key: str, out: str = "record") -> DataFrame:
    """(key, JSON object of ``cols``) with every value as text and NULL as ''."""
    from pyspark.sql import functions as F

    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in cols]
    return df.select(key, F.to_json(F.struct(*fields)).alias(out))


def table_append(df: DataFrame, table: str) -> None:
    """Create the catalog table or append to it."""
    df.write.mode("append").saveAsTable(table)


def drop_tables(spark: SparkSession, names: Sequence[str]) -> None:
    """Drop catalog tables if they exist."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def load_files(spark: SparkSession, path: str, table: str, sep: str = ",", multiline: bool = False) -> None:
    """Append delimited files to an existing catalog table, binding columns by position."""
    schema = spark.table(table).schema
    csv_scan(spark, path, schema, header=False, sep=sep, multiline=multiline).write.insertInto(table)
