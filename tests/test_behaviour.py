"""Hand-built rows, brute-force checks and idempotence of the jobs whose results SQL cannot state."""

import datetime
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from cairn.functions.dates import parse_clock_with_ignored_meridiem, parse_day_mon_yy
from cairn.functions.numeric import ratio_half_up
from cairn.operators.keyed import apply_changes
from cairn.operators.posting import PARQUET_FEED, sale_legs
from cairn.operators.text import tag_entities
from cairn.operators.windows import cumulative, numbered
from cairn.plans import accounts as account_jobs
from cairn.plans import cricket, ledger
from cairn.sources.tables import SCHEMAS, read_table
from cairn.streaming.accounts import change_source, maintain_master
from cairn.streaming.postings import message_source, post_message_stream_to
from tests.helpers import rows_of


def test_numbered_equals_row_number(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice("abc"), rnd.randint(0, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, v long").repartition(5)
    got = numbered(df, [F.col("v").desc(), F.col("id").asc()], ["g"]).select("g", "id", "POS")
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc())
    want = df.select("g", "id", F.row_number().over(w).alias("POS"))
    assert rows_of(got) == rows_of(want)


def test_cumulative_equals_window_sum(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(1000)], "s long, x long")
    got = cumulative(df, [F.col("s").desc()], ["x"]).select("s", "x_cum")
    want = df.select("s", F.sum("x").over(Window.orderBy(F.col("s").desc())).alias("x_cum"))
    assert rows_of(got) == rows_of(want)


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame([(2675, 1000), (1, 3), (2, 3), (5, 0), (-5, 2)], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_up("a", "b")).collect()]
    assert got == [Decimal("2.68"), Decimal("0.33"), Decimal("0.67"), None, Decimal("-2.50")]


def _balls(rows):
    base = dict(innings=1, non_striker="x", extras_run=0, non_boundary=0, iswicketdelivery=0, player_out="NA",
                kind="NA", fielders_involved="NA", bowler="B", battingteam="T1")
    names = SCHEMAS["deliveries"].fieldNames()
    return [tuple({**base, **r}[n] for n in names) for r in rows]


def test_milestone_counts_balls_not_wides(spark):
    # made-up deliveries: nine sixes with a wide among them, in shuffled order, and a batter stuck on 49
    rows = []
    for i in range(9):
        rows.append(dict(id=1, overs=0 if i < 5 else 1, ballnumber=i % 5 + 1 if i < 5 else i - 4, batter="A",
                         extra_type="NA", batsman_run=6, total_run=6))
    rows.append(dict(id=1, overs=0, ballnumber=6, batter="A", extra_type="wides", batsman_run=0, total_run=1))
    rows += [dict(id=1, overs=2, ballnumber=b, batter="C", extra_type="NA", batsman_run=7 if b < 7 else 7,
                  total_run=7) for b in range(1, 8)]
    random.Random(1).shuffle(rows)
    d = spark.createDataFrame(_balls(rows), SCHEMAS["deliveries"])
    m = spark.createDataFrame([(1, None, "05-04-2016", "2016", "1", "T1", "T2", "V", "T1", "bat", "N", "T1", "Runs",
                                1, "NA", "A", "[]", "[]", "u1", "u2")], SCHEMAS["matches"])
    out = cricket.fastest_milestones(d, m, 50).collect()
    assert [(r.Player, r.BF, r.Runs, r.Against, r.MatchDate) for r in out] == [("A", 9, 54, "T2", "05-Apr-16")]


def test_milestones_of_repeated_and_incomplete_deliveries(spark):
    # made-up deliveries: copies in several partitions, rows with nulls in them, and runs taken back
    ball = dict(id=1, extra_type="NA", total_run=0)
    sixes = [dict(ball, batter="A", overs=i, ballnumber=1, batsman_run=6) for i in range(9)]
    rows = sixes * 3 + [
        dict(ball, batter="A", overs=None, ballnumber=1, batsman_run=0),  # counts as the first ball
        dict(ball, batter="A", overs=4, ballnumber=2, batsman_run=None, battingteam=None),
        dict(ball, batter="A", overs=9, ballnumber=1, batsman_run=-20),
    ]
    rows += [dict(r, batter=None) for r in sixes] + [dict(r, batter="B") for r in sixes[:8]] * 2
    d = spark.createDataFrame(_balls(rows), SCHEMAS["deliveries"]).repartition(3)
    fields = ["id", "batter", "BF", "Runs", "4s", "6s", "battingteam"]
    got = {tuple(r) for r in cricket.milestone_innings(d, 50).select(fields).collect()}
    assert got == {(1, "A", 11, 34, 0, 9, "T1"), (1, None, 9, 54, 0, 9, "T1")}
    assert cricket.milestone_innings(d.limit(0), 50).count() == 0


def test_bowling_spells_of_repeated_and_incomplete_deliveries(spark):
    # made-up deliveries: copies in several partitions, and rows with nulls in them
    ball = dict(id=1, batter="A", extra_type="NA", batsman_run=0, total_run=0)
    rows = [dict(ball, overs=0, ballnumber=1, total_run=4)] * 4 + [dict(ball, overs=None, ballnumber=2, total_run=1)] * 2 + [
        dict(ball, overs=1, ballnumber=1, innings=None, total_run=None, kind=None, player_out=None),
        dict(ball, overs=1, ballnumber=2, iswicketdelivery=1, kind="run out", player_out="A"),
        dict(ball, overs=1, ballnumber=3, iswicketdelivery=1, kind="bowled", player_out="A"),
        dict(ball, overs=2, ballnumber=1, extra_type="byes", total_run=4),
        dict(ball, overs=2, ballnumber=2, extra_type=None, total_run=4),
        dict(ball, overs=3, ballnumber=1, bowler=None, battingteam=None, total_run=None),
    ]
    d = spark.createDataFrame(_balls(rows), SCHEMAS["deliveries"]).repartition(3)
    fields = ["id", "bowler", "inns", "wk", "outs", "runs", "ov", "dels", "battingteam"]
    got = {tuple(r) for r in cricket.bowling_spells(d).select(fields).collect()}
    assert got == {(1, "B", 1, 1, 2, 5, 2, 2, "T1"), (1, None, 1, 0, 0, None, 1, 0, None)}
    assert cricket.bowling_spells(d.limit(0)).count() == 0


def _fold(start, changes):
    master = {r["acc_no"]: (r["acc_name"], r["acc_type"], r["acc_desc"]) for r in start}
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        k, vals = c["acc_no"], (c["acc_name"], c["acc_type"], c["acc_desc"])
        if c["op"] == "insert" and k not in master:
            master[k] = vals
        elif c["op"] == "update" and k in master:
            master[k] = vals
        elif c["op"] == "delete":
            master.pop(k, None)
    return sorted((k, *v) for k, v in master.items())


def test_apply_changes_equals_sequential_fold(spark, data_root):
    for folder in ("sf0.001", "odd"):
        acc = read_table(spark, f"{data_root}/{folder}", "accounts")
        ch = read_table(spark, f"{data_root}/{folder}", "account_changes")
        got = apply_changes(acc, ch, "acc_no", account_jobs.ACCOUNT_FIELDS, ["changed_at", "change_id"])
        want = _fold([r.asDict() for r in acc.collect()], [r.asDict() for r in ch.collect()])
        assert sorted(tuple(r) for r in got.collect()) == want


def test_apply_changes_with_one_hot_key_equals_fold(spark):
    # made-up accounts and changes: one key carries most changes, with repeated
    # inserts, deletes, updates on absent keys and NULL field values
    rnd = random.Random(11)
    start = [dict(acc_no=k, acc_name=f"n{k}", acc_type="A", acc_desc=None) for k in ("K0", "K2", "K4")]
    changes = []
    for i in range(600):
        k = "K0" if rnd.random() < 0.6 else f"K{rnd.randint(1, 6)}"
        changes.append(dict(change_id=i, acc_no=k, op=rnd.choice(["insert", "update", "delete", "upsert"]),
                            acc_name=rnd.choice([None, f"v{i}"]), acc_type=rnd.choice("ALI"), acc_desc=None,
                            changed_at=datetime.datetime(2024, 1, 1) + datetime.timedelta(minutes=rnd.randint(0, 200))))
    acc = spark.createDataFrame([tuple(r[f] for f in SCHEMAS["accounts"].fieldNames()) for r in start], SCHEMAS["accounts"])
    ch = spark.createDataFrame([tuple(r[f] for f in SCHEMAS["account_changes"].fieldNames()) for r in changes],
                               SCHEMAS["account_changes"]).repartition(7)
    got = apply_changes(acc, ch, "acc_no", account_jobs.ACCOUNT_FIELDS, ["changed_at", "change_id"])
    assert sorted(tuple(r) for r in got.collect()) == _fold(start, changes)


def test_change_stream_equals_batch_in_any_order(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    acc = read_table(spark, tables, "accounts")
    ch = read_table(spark, tables, "account_changes")
    # deliver in reverse time order, in four files, with one file delivered twice
    landing = f"{scratch}/changes"
    parts = ch.orderBy(F.col("changed_at").desc()).withColumn("_b", F.pmod(F.monotonically_increasing_id(), F.lit(4)))
    for b in range(4):
        parts.filter(F.col("_b") == b).drop("_b").write.parquet(f"{landing}/b{b}")
    parts.filter(F.col("_b") == 0).drop("_b").write.parquet(f"{landing}/again")
    src = change_source(spark, f"{landing}/*")
    got = maintain_master(spark, acc, src, f"{scratch}/master")
    want = _fold([r.asDict() for r in acc.collect()], [r.asDict() for r in ch.collect()])
    assert sorted(tuple(r) for r in got.collect()) == want
    again = maintain_master(spark, acc, change_source(spark, f"{landing}/*"), f"{scratch}/master")
    assert sorted(tuple(r) for r in again.collect()) == want


def test_posting_rejects_with_reasons(spark):
    # made-up sales: one on the cut-off day, one the day after, one with an unreadable date
    sales = spark.createDataFrame([
        ("R1", "0000000001", "31-Dec-24", 100.0, 5.0, 1.0),
        ("R2", "0000000002", "01-Jan-25", 100.0, 5.0, 1.0),
        ("R3", "0000000003", "31-Feb-24", 100.0, 5.0, 1.0),
        ("R4", "0000000004", "2024-01-01", 100.0, None, 1.0),
    ], SCHEMAS["sale_feed"])
    accts = spark.createDataFrame([("A2", "Product Sales", "I", ""), ("A1", "Product Sales", "I", ""),
                                   ("V1", "Value Added Tax", "L", "")], SCHEMAS["accounts"])
    legs = {(r.source_system_txn_id, r.acc_name): (r.acc_no, r.reject_reason)
            for r in sale_legs(sales, PARQUET_FEED, accts, "2024-12-31").collect()}
    assert legs[("R1", "Product Sales")] == ("A1", None)
    assert legs[("R1", "Value Added Tax")] == ("V1", None)
    assert legs[("R1", "Excise Duty")] == (None, "unknown_account")
    assert {v[1] for k, v in legs.items() if k[0] == "R2"} == {"future_date"}
    assert {v[1] for k, v in legs.items() if k[0] in ("R3", "R4")} == {"bad_date"}


def test_posting_rewrites_only_months_that_change(spark, small, scratch):
    legs = ledger.post_parquet_sales(spark, small, out=scratch)
    stored = ledger.StoredLegs(spark, scratch)
    paths, rows = stored.table.paths(), rows_of(stored.legs())
    assert len(paths) > 3
    ledger.post_parquet_sales(spark, small, out=scratch)
    assert stored.table.paths() == paths
    one = legs.filter("reject_reason IS NULL").orderBy("txn_date", "txn_id").limit(1)
    month = one.first().txn_date.strftime("%Y-%m")
    assert stored.put(one.withColumn("reject_reason", F.lit("conflict"))) == [month, ledger.REJECTED]
    now = stored.table.paths()
    assert {p for p in paths if now.get(p) != paths[p]} == {month, ledger.REJECTED}
    assert stored.put(one) == [month, ledger.REJECTED]
    assert rows_of(stored.legs()) == rows


def test_searches_read_the_stored_ledger(spark, small, scratch):
    ledger.post_parquet_sales(spark, small, out=scratch)
    for search in (ledger.search_voucher, ledger.search_date_range, ledger.ledger_json_records, ledger.ledger_monthly_totals):
        assert rows_of(search(spark, small, stored=scratch)) == rows_of(search(spark, small))


def test_dates_are_strict(spark):
    df = spark.createDataFrame([("05-Jan-21",), ("31-Feb-21",), ("2021-01-05",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_day_mon_yy("t")).collect()]
    assert got == [datetime.date(2021, 1, 5), None, None, None, None]
    df = spark.createDataFrame([("2024-01-02 19:27 PM",), ("2024-01-02 07:27 PM",)], "t string")
    got = [r[0].strftime("%H:%M") for r in df.select(parse_clock_with_ignored_meridiem("t")).collect()]
    assert got == ["19:27", "07:27"]


def _brute_tags(docs, names):
    gaz = {tuple(n.lower().split()) for n in names if n and n.split()}
    out = []
    for doc_id, text in docs:
        if text is None:
            continue
        toks = text.lower().split()
        i = 0
        while i < len(toks):
            best = max((len(g) for g in gaz if tuple(toks[i:i + len(g)]) == g), default=0)
            if best:
                out.append((doc_id, i, " ".join(toks[i:i + best]), "PART"))
                i += best
            else:
                i += 1
    return sorted(out)


def test_tag_entities_matches_brute_force(spark):
    # made-up documents and names, with overlaps, punctuation and a longer name sharing a prefix
    names = ["red gear", "red gear box", "blue plate", "Blue", "gear box"]
    docs = [(1, "A red gear box and a BLUE plate."), (2, "red gear, red gear box blue plate blue"), (3, None),
            (4, "  gear box red  gear "), (5, "")]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    n = spark.createDataFrame([(x,) for x in names], "p_name string")
    got = sorted(tuple(r) for r in tag_entities(d, "doc_id", "text", n, "p_name", "PART").collect())
    assert got == _brute_tags(docs, names)


def test_message_stream_ignores_redelivery_and_order(spark, small, scratch):
    msgs = read_table(spark, small, "sale_messages")
    acc = read_table(spark, small, "accounts")
    once = post_message_stream_to(spark, message_source(spark, f"{small}", "sale_messages.parquet"), acc,
                                  f"{scratch}/once")
    landing = f"{scratch}/landing"
    shuffled = msgs.withColumn("_b", F.pmod(F.xxhash64("message_id"), F.lit(3)))
    for b in range(3):
        shuffled.filter(F.col("_b") == b).drop("_b").write.parquet(f"{landing}/p{b}")
    shuffled.filter(F.col("_b") == 1).drop("_b").write.parquet(f"{landing}/again")
    split = post_message_stream_to(spark, message_source(spark, f"{landing}/*"), acc, f"{scratch}/split")
    assert rows_of(split) == rows_of(once)
    posted = once.filter("reject_reason IS NULL")
    assert posted.select("txn_id").distinct().count() == posted.count()
