"""Posting sales to the ledger as credit legs.

A sale row becomes one credit leg per amount column (product value and its
taxes). Each leg looks up its account by name, gets a stable content-derived
id, and is either posted (``reject_reason`` NULL) or rejected with the first
reason that applies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.dates import parse_clock_with_ignored_meridiem, parse_day_mon_yy

#: Columns of a ledger posting.
LEDGER_COLUMNS = [
    "txn_id", "voucher_code", "txn_type", "txn_date", "acc_no", "txn_amt", "source_system_id",
    "source_system_txn_id",
]
#: Columns of a leg: the posting plus the account name and the reject reason (NULL when posted).
LEG_COLUMNS = LEDGER_COLUMNS + ["acc_name", "reject_reason"]
#: Every leg is a credit from source system 1.
CREDIT = "C"
SOURCE_SYSTEM = "1"
AMOUNT = "decimal(18,6)"
#: An amount written as text: optional minus, digits, optional point and digits.
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def numeric_amount(c: Column) -> tuple[Column, Column]:
    """(value, problem) of a numeric amount; NULL, and what is no amount of this ledger (NaN, too large), is missing."""
    value = c.try_cast(AMOUNT)
    return value, F.when(value.isNull(), F.lit("missing_amount"))


def text_amount(c: Column) -> tuple[Column, Column]:
    """(value, problem) of an amount held as text; unreadable and too large ones are bad amounts."""
    t = F.trim(c)
    ok = t.rlike(AMOUNT_TEXT)
    value = F.when(ok, t.try_cast(AMOUNT))
    problem = F.when(c.isNull(), F.lit("missing_amount")).when(value.isNull(), F.lit("bad_amount"))
    return value, problem


@dataclass(frozen=True)
class FeedMapping:
    """How one sales feed maps onto legs."""

    feed: str
    ref: str
    voucher: Callable[[], Column]
    date: Callable[[], Column]
    legs: Sequence[tuple[str, str]]
    amount: Callable[[Column], tuple[Column, Column]] = numeric_amount
    #: Columns that identify a row's content (for de-duplication and conflicts);
    #: all columns when empty.
    content: Sequence[str] = field(default_factory=tuple)


#: The numeric sales feed.
PARQUET_FEED = FeedMapping(
    feed="parquet",
    ref="trnrefid",
    voucher=lambda: F.col("code"),
    date=lambda: parse_day_mon_yy("tdate"),
    legs=[("Product Sales", "trn_amount"), ("Value Added Tax", "vat"), ("Excise Duty", "excise_duty")],
)

#: The text-valued sales feed; ``no`` is a row number, not content.
AVRO_FEED = FeedMapping(
    feed="avro",
    ref="tran_ref_id",
    voucher=lambda: F.concat(F.col("tran_ref_id"), F.lit("_VC")),
    date=lambda: parse_day_mon_yy("transaction_dt"),
    legs=[("Product Sales", "amt"), ("Goods and Service Tax", "gst"), ("Custom Duty", "custom_duty")],
    amount=text_amount,
    content=("tran_ref_id", "transaction_dt", "transaction_desc", "amt", "gst", "custom_duty"),
)

#: Parsed queue messages (see ``cairn.streaming.postings``).
MESSAGE_FEED = FeedMapping(
    feed="message",
    ref="tn_rf_id",
    voucher=lambda: F.col("Txn_no"),
    date=lambda: F.to_date(parse_clock_with_ignored_meridiem("tn_dt")),
    legs=[("Product Sales", "amt"), ("Goods and Service Tax", "gst"), ("Excise Duty", "excise_duty")],
    content=("tn_rf_id", "Txn_no", "tn_dt", "amt", "gst", "excise_duty"),
)


def account_numbers(accounts: DataFrame, names: Sequence[str]) -> DataFrame:
    """(acc_name, acc_no): the smallest account number per exact name, for ``names`` only.

    The result has at most ``len(names)`` rows, so it is always broadcast.
    """
    found = accounts.filter(F.col("acc_name").isin(list(names))).groupBy("acc_name").agg(
        F.min("acc_no").alias("acc_no")
    )
    return F.broadcast(found)


def leg_id(feed: str, ref: Column, acc_name: Column) -> Column:
    """Stable id of a leg: a hash of feed, sale reference and account name."""
    return F.sha2(F.concat_ws("|", F.lit(feed), ref, acc_name), 256)


def distinct_sales(rows: DataFrame, mapping: FeedMapping) -> DataFrame:
    """Sales with identical content counted once, and the number of differing versions per reference.

    Repeated rows are dropped map-side before the shuffle (the shuffle is on
    the whole row, not the reference), and versions are counted with a
    combined aggregate joined back by reference, so a reference repeated
    in a large share of all rows is never gathered into one task.
    """
    content = list(mapping.content) or rows.columns
    distinct = rows.select(*content).distinct()
    versions = distinct.groupBy(F.col(mapping.ref).alias("_vref")).agg(F.count(F.lit(1)).alias("_versions"))
    joined = distinct.join(versions, F.col(mapping.ref).eqNullSafe(F.col("_vref")), "inner")
    return joined.drop("_vref")


def open_legs(rows: DataFrame, mapping: FeedMapping) -> DataFrame:
    """Every leg of every distinct sale before it is judged.

    ``conflict`` tells that the reference has differing rows, ``amount_problem`` what is wrong with the amount.
    """
    sales = distinct_sales(rows, mapping)
    parts = []
    for name, col in mapping.legs:
        value, problem = mapping.amount(F.col(col))
        parts.append(F.struct(F.lit(name).alias("acc_name"), value.alias("txn_amt"), problem.alias("amount_problem")))
    ref = F.col(mapping.ref)
    legs = sales.select(
        ref.alias("source_system_txn_id"), mapping.voucher().alias("voucher_code"), mapping.date().alias("txn_date"),
        (F.col("_versions") > 1).alias("conflict"), F.inline(F.array(*parts)),
    )
    return legs.withColumn("txn_id", leg_id(mapping.feed, F.col("source_system_txn_id"), F.col("acc_name"))).withColumns(
        {"txn_type": F.lit(CREDIT), "source_system_id": F.lit(SOURCE_SYSTEM)}
    )


def judged(legs: DataFrame, accounts: DataFrame, as_of: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Look up the accounts of open legs and post or reject each.

    ``names`` are all account names among the legs, ``keep`` more columns to return. Reasons, first applying:
    ``conflict``, ``bad_date``, ``future_date`` (after ``as_of``),
    ``unknown_account``, ``missing_amount``, ``bad_amount``.
    """
    reason = (
        F.when(F.col("conflict"), F.lit("conflict"))
        .when(F.col("txn_date").isNull(), F.lit("bad_date"))
        .when(F.col("txn_date") > F.lit(as_of).cast("date"), F.lit("future_date"))
        .when(F.col("acc_no").isNull(), F.lit("unknown_account"))
        .otherwise(F.col("amount_problem"))
    )
    legs = legs.join(account_numbers(accounts, names), "acc_name", "left")
    return legs.withColumn("reject_reason", reason).select(*LEG_COLUMNS, "amount_problem", *keep)


def sale_legs(rows: DataFrame, mapping: FeedMapping, accounts: DataFrame, as_of: str) -> DataFrame:
    """Every leg of every distinct sale, posted or rejected; see :func:`judged` for the reasons."""
    return judged(open_legs(rows, mapping), accounts, as_of, [n for n, _ in mapping.legs]).select(*LEG_COLUMNS)


def posted(legs: DataFrame) -> DataFrame:
    """The ledger postings among ``legs`` (no reject reason), ledger columns only."""
    return legs.filter(F.col("reject_reason").isNull()).select(*LEDGER_COLUMNS)


def rejected(legs: DataFrame) -> DataFrame:
    return legs.filter(F.col("reject_reason").isNotNull())


def ledger_json(ledger: DataFrame) -> DataFrame:
    """(txn_id, record): each posting as a JSON object whose values are all text; NULL becomes ''."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in LEDGER_COLUMNS]
    return ledger.select("txn_id", F.to_json(F.struct(*fields)).alias("record"))
