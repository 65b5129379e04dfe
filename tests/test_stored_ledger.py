"""Jobs on the stored ledger: statements, and judging rejected legs again."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cairn.operators.posting import PARQUET_FEED
from cairn.operators.windows import cumulative
from cairn.plans import ledger
from cairn.sources.tables import SCHEMAS
from cairn.streaming.postings import PostingStore
from tests.helpers import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statements_match_sql(spark, data_root, folder):
    df = ledger.account_statements(spark, f"{data_root}/{folder}")
    cols, expected = sql_rows(duck(f"{data_root}/{folder}"), ledger.ACCOUNT_STATEMENTS_SQL)
    assert df.columns == cols and rows_of(df) == expected and expected


def test_a_large_group_is_summed_by_many_tasks(spark):
    df = spark.range(4000).select(F.when(F.col("id") % 10 < 9, "big").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("g"), "id", (F.col("id") % 7).alias("v"))
    out = cumulative(df, [F.col("id").asc()], ["v"], num_partitions=8, partition_by=["g"])
    assert out.filter("g = 'big'").select(F.spark_partition_id()).distinct().count() > 4
    totals = {}
    for row in sorted(out.collect(), key=lambda r: r.id):
        totals[row.g] = totals.get(row.g, 0) + row.v
        assert row.v_cum == totals[row.g]


def test_rejected_legs_are_posted_once_when_their_time_comes(spark, scratch):
    sales = spark.createDataFrame(
        [("now", "1", "01-Mar-24", 10.0, 1.0, 0.1), ("later", "2", "01-Feb-25", 20.0, 2.0, None), ("never", "3", "31-Feb-24", 5.0, 0.5, 0.1)], SCHEMAS["sale_feed"])
    none = spark.createDataFrame([("1", "later", "01-Feb-25", "d", "x", None, "3")], "no string, tran_ref_id string, transaction_dt string, transaction_desc string, amt string, gst string, custom_duty string")
    accounts = [("100", "Product Sales", "I", ""), ("200", "Value Added Tax", "L", ""), ("300", "Excise Duty", "L", ""), ("400", "Goods and Service Tax", "L", "")]
    few, many = (spark.createDataFrame(accounts[:n], SCHEMAS["accounts"]) for n in (1, 4))

    def state():
        return sorted((r.voucher_code, r.acc_name, r.acc_no, r.reject_reason, r.posted_run) for r in ledger.StoredLegs(spark, scratch).by_run().collect())

    ledger.post_both_feeds(sales, none, few, "2024-12-31", scratch, run=1)
    assert [s for s in state() if s[4]] == [("1", "Product Sales", "100", None, 1)]
    for _ in range(2):
        ledger.repost_rejects(many, "2025-02-28", scratch, run=2)
        assert state() == [
            ("1", "Excise Duty", "300", None, 2), ("1", "Product Sales", "100", None, 1), ("1", "Value Added Tax", "200", None, 2),
            ("2", "Excise Duty", "300", "missing_amount", None), ("2", "Product Sales", "100", None, 2), ("2", "Value Added Tax", "200", None, 2),
            ("3", "Excise Duty", "300", "bad_date", None), ("3", "Product Sales", "100", "bad_date", None), ("3", "Value Added Tax", "200", "bad_date", None),
            ("later_VC", "Custom Duty", None, "unknown_account", None), ("later_VC", "Goods and Service Tax", "400", "missing_amount", None),
            ("later_VC", "Product Sales", "100", "bad_amount", None),
        ]
    rows = ledger.statements(ledger.StoredLegs(spark, scratch).ledger()).filter("acc_no = '100'").orderBy("line").collect()
    assert [(r.line, r.txn_date, r.balance) for r in rows] == [(1, dt.date(2024, 3, 1), Decimal(10)), (2, dt.date(2025, 2, 1), Decimal(30))]


def test_a_batch_opens_only_its_own_buckets_and_months(spark, scratch, monkeypatch):
    def sales(*rows):
        return spark.createDataFrame([(ref, "1", day, amount, 1.0, 0.1) for ref, day, amount in rows], SCHEMAS["sale_feed"])

    accounts = spark.createDataFrame([("100", "Product Sales", "I", ""), ("200", "Value Added Tax", "L", ""), ("300", "Excise Duty", "L", "")], SCHEMAS["accounts"])
    store = PostingStore(spark, scratch)
    store.post_batch(sales(*[(f"s{i}", f"01-{month}-24", 5.0) for i, month in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun"] * 5)]), PARQUET_FEED, accounts, "2024-12-31", 0)
    months, inbox = [], []
    read, received = store.stored.table.read, store.received
    monkeypatch.setattr(store.stored.table, "read", lambda parts=None: months.append(parts) or read(parts))

    def watched(*args):
        inbox.append(received(*args))
        return inbox[-1]

    monkeypatch.setattr(store, "received", watched)
    store.post_batch(sales(("s1", "01-Feb-24", 5.0), ("s2", "01-Mar-24", 7.0)), PARQUET_FEED, accounts, "2024-12-31", 1)
    opened = {path.split("bucket=")[1].split("/")[0] for path in inbox[0].inputFiles()}
    assert 1 <= len(opened) <= 2
    assert set().union(*months) == {"rejected", "2024-02", "2024-03"}
    legs = {(r.source_system_txn_id, r.acc_name): r.reject_reason for r in store.result().collect()}
    # the second batch repeats one sale and contradicts another
    assert legs["s1", "Product Sales"] is None and legs["s2", "Product Sales"] == "conflict" and legs["s8", "Product Sales"] is None


def test_reposting_leaves_posted_legs_alone(spark, scratch):
    sales = spark.createDataFrame([("a", "1", "01-Mar-24", 10.0, 1.0, 0.1)], SCHEMAS["sale_feed"])
    none = spark.createDataFrame([], SCHEMAS["sale_feed_avro"])
    accounts = [("100", "Product Sales", "I", ""), ("200", "Value Added Tax", "L", "")]
    few, many = (spark.createDataFrame(accounts[:n], SCHEMAS["accounts"]) for n in (1, 2))
    ledger.post_both_feeds(sales, none, few, "2024-12-31", scratch, run=1)
    table = ledger.StoredLegs(spark, scratch).table
    before = table.paths()
    ledger.repost_rejects(many, "2024-12-31", scratch, run=2)
    after = table.paths()
    assert set(before["2024-03"]) < set(after["2024-03"]) and table.read(["2024-03"]).count() == 2
    ledger.repost_rejects(many, "2024-12-31", scratch, run=2)
    assert table.paths() == after
