"""Ledger jobs: post the sales feeds, search the postings, render them as JSON.

All legs are stored by posting month, the rejected ones in a part of their own.
Posting replaces the stored legs of the same ids and rewrites only the months
in which that changes a leg. Rejected legs are also appended as CSV with their
reason, one folder per run. Leg ids are derived from content, so running a job
again on the same input leaves the ledger unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.dates import parse_day_mon_yy
from cairn.operators.posting import (
    AVRO_FEED, LEDGER_COLUMNS, LEG_COLUMNS, PARQUET_FEED, FeedMapping, judged, ledger_json, open_legs, posted, rejected, sale_legs,
)
from cairn.operators.windows import cumulative
from cairn.session import work_path
from cairn.sources.files import csv_sink
from cairn.sources.snapshots import PartitionedTable
from cairn.sources.tables import read_table

#: Sales dated after this day are rejected as future-dated.
AS_OF = "2024-12-31"

LEDGER_SCHEMA = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("voucher_code", T.StringType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("acc_no", T.StringType()),
    T.StructField("txn_amt", T.DecimalType(18, 6)),
    T.StructField("source_system_id", T.StringType()),
    T.StructField("source_system_txn_id", T.StringType()),
])


#: A stored leg; ``part`` is its posting month (yyyy-MM), or ``REJECTED``. ``amount_problem`` and ``run``, the number of
#: the run that judged it, may be unknown.
STORED_LEG = T.StructType(LEDGER_SCHEMA.fields + [
    T.StructField("acc_name", T.StringType()), T.StructField("reject_reason", T.StringType()), T.StructField("part", T.StringType()),
    T.StructField("amount_problem", T.StringType()), T.StructField("run", T.IntegerType()),
])
REJECTED = "rejected"


def placed(legs: DataFrame) -> DataFrame:
    """Judged legs as they are stored, with the part that each belongs to."""
    month = F.when(F.col("reject_reason").isNull(), F.date_format("txn_date", "yyyy-MM")).otherwise(REJECTED)
    known = [F.col(c) if c in legs.columns else F.lit(None).cast(t).alias(c) for c, t in (("amount_problem", "string"), ("run", "int"))]
    return legs.select(*LEG_COLUMNS, month.alias("part"), *known).select(*STORED_LEG.names)


class StoredLegs:
    """The legs stored below ``root``/legs, posted and rejected."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(spark, f"{root.rstrip('/')}/legs", STORED_LEG, "part")

    def settled(self, legs: DataFrame) -> DataFrame:
        """``legs`` ready to be put: computed once if they will be compared with stored ones, else only when they are written."""
        return legs.checkpoint() if self.table.paths() else legs

    def put(self, legs: DataFrame, every_version: bool = False) -> list[str]:
        """Replace the stored legs that have an id among ``legs``; returns the parts that had to be rewritten.

        If ``legs`` hold ``every_version`` of their sales that was ever posted, the stored ones can only lie in
        the months of those versions or among the rejects, and no other part is opened.
        """
        legs = placed(legs)
        if not self.table.paths():
            return self.table.replace([], legs)
        ids = legs.select("txn_id").distinct()
        possible = None
        if every_version:
            months = legs.select(F.date_format("txn_date", "yyyy-MM").alias("month")).distinct().collect()
            possible = [REJECTED, *(r.month for r in months if r.month)]
        before = self.table.read(possible).join(ids, "txn_id", "left_semi").select(*STORED_LEG.names)
        both = before.withColumn("_n", F.lit(-1)).union(legs.withColumn("_n", F.lit(1)))
        changes = both.groupBy(*STORED_LEG.names).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
        parts = sorted(r.part for r in changes.select("part").distinct().collect())
        if parts:
            kept = self.table.read(parts).join(ids, "txn_id", "left_anti").select(*STORED_LEG.names)
            self.table.replace(parts, kept.union(legs.filter(F.col("part").isin(parts))))
        return parts

    def legs(self) -> DataFrame:
        """All legs, with ``posting_month`` (NULL for rejected ones)."""
        return self.table.read().select(*LEG_COLUMNS, F.nullif("part", F.lit(REJECTED)).alias("posting_month"))

    def by_run(self) -> DataFrame:
        """All legs, with ``posted_run``, the number of the run that posted them (NULL for rejected ones)."""
        return self.table.read().select(*LEG_COLUMNS, F.when(F.col("reject_reason").isNull(), F.col("run")).alias("posted_run"))

    def rejects(self) -> DataFrame:
        """Rejected legs as they were before they were judged; ``judgement`` is what was stored of that."""
        # Where the problem of an amount was not recorded, one that is not there is missing.
        problem = F.coalesce("amount_problem", F.when(F.col("txn_amt").isNull(), "missing_amount"))
        legs = self.table.read([REJECTED]).withColumns({
            "judgement": F.struct("acc_no", "reject_reason", "amount_problem", "run"),
            "conflict": F.col("reject_reason") == "conflict", "amount_problem": problem,
        })
        return legs.drop("acc_no", "reject_reason", "part", "run")

    def ledger(self, start: str = "", end: str = "9999-12-31") -> DataFrame:
        """Posted legs of the months from that of the day ``start`` to that of ``end``."""
        months = [p for p in self.table.paths() if p != REJECTED and start[:7] <= p <= end[:7]]
        return self.table.read(months).select(*LEDGER_COLUMNS)


def record_postings(spark: SparkSession, legs: DataFrame, root: str) -> DataFrame:
    """Store the legs below ``root``/legs and append the rejects to ``root``/rejects.

    The legs are computed once (checkpointed) and returned, so both sinks
    and the caller see the same rows.
    """
    legs = legs.checkpoint(eager=True)
    StoredLegs(spark, root).put(legs)
    csv_sink(rejected(legs), f"{root}/rejects/run={uuid.uuid4().hex}")
    return legs


def post_feed(spark: SparkSession, rows: DataFrame, mapping: FeedMapping, accounts: DataFrame, as_of: str,
              root: str) -> DataFrame:
    """Post one feed's rows: compute the legs and write both sinks."""
    return record_postings(spark, sale_legs(rows, mapping, accounts, as_of), root)


#: Account names that the legs of both feeds are posted to.
SALE_ACCOUNTS = sorted({name for mapping in (PARQUET_FEED, AVRO_FEED) for name, _ in mapping.legs})


def post_both_feeds(numeric: DataFrame, text: DataFrame, accounts: DataFrame, as_of: str, root: str, run: int | None = None) -> None:
    """Post the sales of both feeds to the ledger below ``root``, as the run of that number."""
    legs = open_legs(numeric, PARQUET_FEED).unionByName(open_legs(text, AVRO_FEED))
    legs = judged(legs, accounts, as_of, SALE_ACCOUNTS).withColumn("run", F.lit(run).cast("int"))
    stored = StoredLegs(accounts.sparkSession, root)
    stored.put(stored.settled(legs))


def repost_rejects(accounts: DataFrame, as_of: str, root: str, run: int | None = None) -> None:
    """Judge the rejected legs below ``root`` again: after their date has come or their account has been opened.

    Legs that pass now are added to the ledger and leave the rejects; the others
    keep their latest reason. Posted legs are neither read nor written, and a
    leg is never both posted and rejected, so repeating a run, also after a
    stop, changes nothing.
    """
    stored = StoredLegs(accounts.sparkSession, root)
    legs = judged(stored.rejects(), accounts, as_of, SALE_ACCOUNTS, keep=["judgement"]).withColumn("run", F.lit(run).cast("int"))
    now = F.struct("acc_no", "reject_reason", "amount_problem", "run")
    if not legs.filter(~now.eqNullSafe(F.col("judgement"))).isEmpty():
        stored.table.replace([REJECTED], placed(legs))


def statements(ledger: DataFrame) -> DataFrame:
    """Postings of each account in date order, numbered, with the exact balance after each."""
    order = [F.col(c).asc() for c in ("txn_date", "source_system_txn_id", "voucher_code", "txn_amt")]
    legs = ledger.select("acc_no", "txn_date", "voucher_code", "source_system_txn_id", "txn_amt", F.lit(1).cast("bigint").alias("line"))
    summed = cumulative(legs, order, ["line", "txn_amt"], partition_by=["acc_no"])
    return summed.select(
        "acc_no", F.col("line_cum").alias("line"), "txn_date", "voucher_code", "source_system_txn_id", "txn_amt",
        F.col("txn_amt_cum").cast("decimal(28,6)").alias("balance"),
    )


def parquet_ledger(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The posted legs of the numeric feed (no sinks written)."""
    legs = sale_legs(read_table(spark, tables_dir, "sale_feed"), PARQUET_FEED,
                     read_table(spark, tables_dir, "accounts"), as_of)
    return posted(legs)


# --- jobs ---

def post_parquet_sales(spark: SparkSession, tables_dir: str, out: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Post the numeric sales feed as three credit legs per sale."""
    return post_feed(spark, read_table(spark, tables_dir, "sale_feed"), PARQUET_FEED,
                     read_table(spark, tables_dir, "accounts"), as_of, out or work_path(spark, "ledger"))


def post_avro_sales(spark: SparkSession, tables_dir: str, out: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Post the text-valued sales feed as three credit legs per sale."""
    return post_feed(spark, read_table(spark, tables_dir, "sale_feed_avro"), AVRO_FEED,
                     read_table(spark, tables_dir, "accounts"), as_of, out or work_path(spark, "ledger"))


def search_voucher(spark: SparkSession, tables_dir: str, code: str | None = None, stored: str | None = None) -> DataFrame:
    """All ledger legs of one voucher; by default the voucher of the earliest posting.

    With ``stored``, the folder of an earlier posting, this and the jobs below read its ledger instead of the feed.
    """
    ledger = StoredLegs(spark, stored).ledger() if stored else parquet_ledger(spark, tables_dir)
    if code is not None:
        return ledger.filter(F.col("voucher_code") == F.lit(code))
    first = ledger.orderBy("txn_date", "voucher_code").limit(1).select("voucher_code")
    return ledger.join(first, "voucher_code", "left_semi").select(*LEDGER_COLUMNS)


def search_date_range(spark: SparkSession, tables_dir: str, start: str = "2024-03-01", end: str = "2024-03-31",
                      stored: str | None = None) -> DataFrame:
    """Ledger legs dated from ``start`` to ``end``, both inclusive; of a stored ledger only those months are opened."""
    ledger = StoredLegs(spark, stored).ledger(start, end) if stored else parquet_ledger(spark, tables_dir)
    return ledger.filter(F.col("txn_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def ledger_json_records(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Posted legs as JSON records with every value as text."""
    return ledger_json(StoredLegs(spark, stored).ledger() if stored else parquet_ledger(spark, tables_dir))


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Postings per account and month: number of legs and total amount (decimal, exact)."""
    return ledger.groupBy("acc_no", F.trunc("txn_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("txn_amt").cast("decimal(28,6)").alias("total"))


def ledger_monthly_totals(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Monthly number and sum of posted legs per account in the ledger of the numeric feed."""
    return monthly_totals(StoredLegs(spark, stored).ledger() if stored else parquet_ledger(spark, tables_dir))


def account_statements(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Statement of every account in the stored ledger; without one, both feeds are posted first."""
    if not stored:
        stored = work_path(spark, "ledger")
        feeds = (read_table(spark, tables_dir, name) for name in ("sale_feed", "sale_feed_avro", "accounts"))
        post_both_feeds(*feeds, AS_OF, stored)
    return statements(StoredLegs(spark, stored).ledger())


def approx_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of sale amounts per month, with the exact row count.

    Each month's quartiles come from a mergeable quantile sketch, so the work
    is one partial aggregate per task and a small merge, however large a month.
    """
    sales = read_table(spark, tables_dir, "sale_feed").distinct()
    dated = sales.select(parse_day_mon_yy("tdate").alias("d"), "trn_amount").filter(
        F.col("d").isNotNull() & F.col("trn_amount").isNotNull()
    )
    q = F.percentile_approx("trn_amount", [0.25, 0.5, 0.75], accuracy)
    return (
        dated.groupBy(F.trunc("d", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


# --- SQL statements of the results (DuckDB), used to test the jobs ---

def _day_mon_yy_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN "
            f"CAST(try_strptime(substr({c}, 1, 7) || '20' || substr({c}, 8, 2), '%d-%b-%Y') AS DATE) END")


def _legs_sql(feed: str, source: str, ref: str, voucher: str, date_col: str, legs: list[tuple[str, str]],
              text_amounts: bool, content: str = "*") -> str:
    union = " UNION ALL ".join(
        f"SELECT {ref} AS ref, {voucher} AS voucher_code, {date_col} AS dtext, nv, '{name}' AS acc_name, "
        f"{col} AS amount FROM v" for name, col in legs
    )
    if text_amounts:
        value = ("CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?') "
                 "THEN TRY_CAST(trim(amount) AS DECIMAL(18,6)) END")
        problem = ("CASE WHEN amount IS NULL THEN 'missing_amount' "
                   "WHEN NOT regexp_full_match(trim(amount), '-?[0-9]+(\\.[0-9]+)?') THEN 'bad_amount' END")
    else:
        value = "CAST(amount AS DECIMAL(18,6))"
        problem = "CASE WHEN amount IS NULL THEN 'missing_amount' END"
    return f"""
WITH s AS (SELECT DISTINCT {content} FROM {source}),
v AS (SELECT *, count(*) OVER (PARTITION BY {ref}) AS nv FROM s),
l AS ({union}),
a AS (SELECT acc_name, min(acc_no) AS acc_no FROM accounts GROUP BY acc_name),
p AS (SELECT l.*, a.acc_no, {_day_mon_yy_sql('dtext')} AS txn_date FROM l LEFT JOIN a USING (acc_name))
SELECT sha256('{feed}|' || ref || '|' || acc_name) AS txn_id, voucher_code, 'C' AS txn_type, txn_date, acc_no,
       {value} AS txn_amt, '1' AS source_system_id, ref AS source_system_txn_id, acc_name,
       CASE WHEN nv > 1 THEN 'conflict' WHEN txn_date IS NULL THEN 'bad_date'
            WHEN txn_date > DATE '{AS_OF}' THEN 'future_date' WHEN acc_no IS NULL THEN 'unknown_account'
            ELSE {problem} END AS reject_reason
FROM p
"""


POST_PARQUET_SALES_SQL = _legs_sql(
    "parquet", "sale_feed", "trnrefid", "code", "tdate",
    [("Product Sales", "trn_amount"), ("Value Added Tax", "vat"), ("Excise Duty", "excise_duty")], False)
POST_AVRO_SALES_SQL = _legs_sql(
    "avro", "sale_feed_avro", "tran_ref_id", "tran_ref_id || '_VC'", "transaction_dt",
    [("Product Sales", "amt"), ("Goods and Service Tax", "gst"), ("Custom Duty", "custom_duty")], True,
    content="tran_ref_id, transaction_dt, transaction_desc, amt, gst, custom_duty")

_LEDGER_SQL = ("WITH legs AS (" + POST_PARQUET_SALES_SQL + ") SELECT txn_id, voucher_code, txn_type, txn_date, "
               "acc_no, txn_amt, source_system_id, source_system_txn_id FROM legs WHERE reject_reason IS NULL")
SEARCH_VOUCHER_SQL = ("WITH g AS (" + _LEDGER_SQL + ") SELECT * FROM g WHERE voucher_code = "
                      "(SELECT voucher_code FROM g ORDER BY txn_date, voucher_code LIMIT 1)")
SEARCH_DATE_RANGE_SQL = ("WITH g AS (" + _LEDGER_SQL + ") SELECT * FROM g WHERE txn_date BETWEEN "
                         "DATE '2024-03-01' AND DATE '2024-03-31'")
LEDGER_JSON_RECORDS_SQL = ("WITH g AS (" + _LEDGER_SQL + ") SELECT txn_id, CAST(json_object("
                           + ", ".join(f"'{c}', coalesce(CAST({c} AS VARCHAR), '')" for c in LEDGER_COLUMNS)
                           + ") AS VARCHAR) AS record FROM g")
LEDGER_MONTHLY_TOTALS_SQL = ("WITH g AS (" + _LEDGER_SQL + ") SELECT acc_no, CAST(date_trunc('month', txn_date) AS DATE)"
                             " AS month, count(*) AS legs, CAST(sum(txn_amt) AS DECIMAL(28,6)) AS total FROM g GROUP BY 1, 2")
ACCOUNT_STATEMENTS_SQL = f"""
SELECT acc_no, row_number() OVER w AS line, txn_date, voucher_code, source_system_txn_id, txn_amt,
       CAST(sum(txn_amt) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,6)) AS balance
FROM (({POST_PARQUET_SALES_SQL}) UNION ALL ({POST_AVRO_SALES_SQL})) WHERE reject_reason IS NULL
WINDOW w AS (PARTITION BY acc_no ORDER BY txn_date, source_system_txn_id, voucher_code, txn_amt)
"""
