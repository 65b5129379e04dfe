"""Text files written by hand, read by declared columns and loaded into catalog tables."""

import pathlib

from pyspark.sql import types as T

from cairn.sources import files


def test_scans_with_declared_columns(spark, scratch):
    # made-up rows with a quoted separator, an empty field and a leading space
    pathlib.Path(scratch, "rows.csv").write_text('1,"a, b",2.5\n2,, x\n')
    got = files.csv_scan_named(spark, f"{scratch}/rows.csv", ["n", "s", "x"], ["int", "string", "string"])
    assert [tuple(r) for r in got.collect()] == [(1, "a, b", "2.5"), (2, None, " x")]
    pathlib.Path(scratch, "a.json").write_text('{"id": 1, "more": true}\n')
    pathlib.Path(scratch, "b.json").write_text('{"id": 2}\n')
    schema = T.StructType([T.StructField("id", T.LongType())])
    assert sorted(r.id for r in files.json_scan(spark, scratch, schema).collect()) == [1, 2]


def test_catalog_tables_append_load_and_drop(spark, scratch):
    spark.sql(f"CREATE DATABASE files_test LOCATION '{scratch}/db'")
    rows = spark.createDataFrame([(1, "a")], "n int, s string")
    files.table_append(rows, "files_test.t")
    files.table_append(rows, "files_test.t")
    pathlib.Path(scratch, "more.csv").write_text("2,b\n")
    files.load_files(spark, f"{scratch}/more.csv", "files_test.t")
    assert sorted(tuple(r) for r in files.catalog_scan(spark, "t", "files_test").collect()) == [(1, "a"), (1, "a"), (2, "b")]
    files.drop_tables(spark, ["files_test.t", "files_test.t"])
    assert not spark.catalog.tableExists("files_test.t")
    spark.sql("DROP DATABASE files_test")
