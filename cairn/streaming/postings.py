"""Streaming ledger posting: queued sale messages and landed sales files.

Each micro-batch (``foreachBatch``, at-least-once) is made repeatable:

* valid inputs are added to an inbox in buckets by sale reference, one folder
  per batch in each (overwritten on replay); equal inputs count once, so a
  redelivered message or file changes nothing;
* once all that waits has been received, the legs of every sale reference
  touched are recomputed from their buckets and replace that reference's stored
  legs, so a late or conflicting message corrects earlier postings; only the
  months of those sales are read, and only those that change are rewritten,
  once for all batches;
* rejects are written to one folder per posting, named by its last batch;
* the last batch posted is recorded at the end, so what a stopped run received
  is posted by the next.

The result therefore depends only on the set of inputs, not on their
arrival order, batching or restarts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.posting import (
    AMOUNT, AVRO_FEED, LEG_COLUMNS, MESSAGE_FEED, PARQUET_FEED, FeedMapping, rejected, sale_legs,
)
from cairn.plans.ledger import AS_OF, REJECTED, StoredLegs
from cairn.session import work_path
from cairn.sources.files import AVRO_FORMAT, csv_sink
from cairn.sources.snapshots import KeyedTable, matching_folders
from cairn.sources.tables import SCHEMAS, read_table

#: Declared body of a sale message; amounts are read as text (JSON numbers keep their digits).
MESSAGE_BODY = T.StructType([T.StructField(n, T.StringType()) for n in
                             ("tn_rf_id", "Txn_no", "tn_dt", "amt", "gst", "excise_duty")])
#: A body whose tn_rf_id is a JSON string.
_STRING_REF = r'"tn_rf_id"\s*:\s*"'


#: Buckets of an inbox. A batch opens those of its own sale references.
BUCKETS = 64


class PostingStore:
    """Inbox and stored legs of one posting target."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stored = StoredLegs(spark, self.root)
        self.done = KeyedTable(spark, f"{self.root}/posted", ["feed"], T.StructType().add("feed", "string").add("batch", T.IntegerType()))

    def post_batch(self, rows: DataFrame, mapping: FeedMapping, accounts: DataFrame, as_of: str, batch_id: int) -> None:
        """Add ``rows`` to the feed's inbox and re-post every reference they touch."""
        self.receive(rows, mapping, batch_id)
        self.post([mapping], accounts, as_of, again=batch_id)

    def receive(self, rows: DataFrame, mapping: FeedMapping, batch_id: int) -> None:
        """Add ``rows`` to the feed's inbox, to be posted later."""
        bucket = F.pmod(F.xxhash64(mapping.ref), F.lit(BUCKETS)).cast("int")
        new = rows.select(*(mapping.content or rows.columns)).distinct().withColumns({"bucket": bucket, "batch": F.lit(batch_id)})
        new.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("bucket", "batch").parquet(f"{self.root}/inbox/{mapping.feed}")

    def received(self, mapping: FeedMapping, buckets: Iterable[int]) -> DataFrame:
        """All rows received so far in some buckets of the feed's inbox, with their ``batch``."""
        inbox = f"{self.root}/inbox/{mapping.feed}"
        return self.spark.read.option("basePath", inbox).parquet(*[f"{inbox}/bucket={b}" for b in sorted(buckets)]).drop("bucket")

    def post(self, feeds: Sequence[FeedMapping], accounts: DataFrame, as_of: str, again: int | None = None) -> None:
        """Post every reference touched since the last posting, or by the batch ``again``, from all its rows."""
        done = {r.feed: r.batch for r in self.done.read().collect()}
        parts = []
        for mapping in feeds:
            after = done.get(mapping.feed, -1)
            folders = [f.split("/bucket=")[1].split("/batch=") for f in matching_folders(self.spark, f"{self.root}/inbox/{mapping.feed}/bucket=*/batch=*")]
            new = [(int(bucket), int(batch)) for bucket, batch in folders if int(batch) > after or int(batch) == again]
            if not new:
                continue
            known = self.received(mapping, {bucket for bucket, _ in new})
            if len(new) < len(folders):
                touched = known.filter(F.col("batch").isin({batch for _, batch in new})).select(F.col(mapping.ref).alias("_touched")).distinct()
                known = known.join(touched, F.col(mapping.ref).eqNullSafe(F.col("_touched")), "left_semi")
            parts.append(sale_legs(known.drop("batch"), mapping, accounts, as_of))
            done[mapping.feed] = max(after, *(batch for _, batch in new))
        if not parts:
            return
        first = not self.stored.table.paths()
        legs = self.stored.settled(reduce(DataFrame.unionByName, parts))
        self.stored.put(legs, every_version=True)
        rejects = self.stored.table.read([REJECTED]).select(*LEG_COLUMNS) if first else rejected(legs)
        csv_sink(rejects, f"{self.root}/rejects/{'-'.join(f'{feed}_{batch}' for feed, batch in sorted(done.items()))}", mode="overwrite")
        self.done.publish(self.spark.createDataFrame(list(done.items()), self.done.schema))

    def result(self) -> DataFrame:
        return self.stored.legs()


def parse_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantine): message fields from JSON bodies, and messages whose body is unusable.

    A usable body is a JSON object whose ``tn_rf_id`` is a string.
    """
    parsed = messages.select("message_id", "body", F.from_json("body", MESSAGE_BODY).alias("m"))
    ok = F.col("m").isNotNull() & F.col("m.tn_rf_id").isNotNull() & F.col("body").rlike(_STRING_REF)
    good = parsed.filter(ok).select("m.*")
    bad = parsed.filter(~ok | F.col("m").isNull()).select("message_id", "body")
    return good, bad


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def post_message_stream_to(spark: SparkSession, source: DataFrame, accounts: DataFrame, root: str,
                           as_of: str = AS_OF) -> DataFrame:
    """Post a stream of (message_id, sent_ts, body) rows until it is exhausted; return the legs."""
    store = PostingStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_messages(batch)
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        good = good.withColumns({c: F.col(c).try_cast(AMOUNT) for c in ("amt", "gst", "excise_duty")})
        if not good.isEmpty():
            store.receive(good, MESSAGE_FEED, batch_id)

    q = (source.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint/messages")
         .trigger(availableNow=True).start())
    _run(q)
    store.post([MESSAGE_FEED], accounts, as_of)
    return store.result().select(*LEG_COLUMNS)


def message_source(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """A file stream of queued messages (one Parquet file per delivery)."""
    return (spark.readStream.schema(SCHEMAS["sale_messages"]).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def post_message_stream(spark: SparkSession, tables_dir: str, out: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Continuously post queued sale messages as credit legs, idempotently under redelivery and restarts."""
    source = message_source(spark, tables_dir, pattern="sale_messages.parquet")
    return post_message_stream_to(spark, source, read_table(spark, tables_dir, "accounts"),
                                  out or work_path(spark, "message_ledger"), as_of)


def ingest_sales_folder(spark: SparkSession, landing: str, accounts: DataFrame, root: str, as_of: str = AS_OF,
                        files_per_batch: int = 10) -> DataFrame:
    """Watch the folders under ``landing`` and post all new files, each through its feed's mapping, into one ledger.

    ``*.parquet`` files are the numeric feed and ``*.avro`` files the
    text-valued feed, in any sub-folder of ``landing``; each format is a file stream with its own checkpoint,
    so every file is processed once across restarts. Returns all legs with ``posting_month``, NULL for rejected ones.
    """
    store = PostingStore(spark, root)
    streams = [
        (PARQUET_FEED, spark.readStream.schema(SCHEMAS["sale_feed"]).option("pathGlobFilter", "*.parquet")
         .option("maxFilesPerTrigger", files_per_batch).parquet(f"{landing}/*")),
        (AVRO_FEED, spark.readStream.format(AVRO_FORMAT).schema(SCHEMAS["sale_feed_avro"])
         .option("pathGlobFilter", "*.avro").option("maxFilesPerTrigger", files_per_batch).load(f"{landing}/*")),
    ]
    for mapping, source in streams:
        def handle(batch: DataFrame, batch_id: int, mapping: FeedMapping = mapping) -> None:
            if not batch.isEmpty():
                store.receive(batch, mapping, batch_id)

        q = (source.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{root}/checkpoint/{mapping.feed}").trigger(availableNow=True).start())
        _run(q)
    store.post([mapping for mapping, _ in streams], accounts, as_of)
    return store.result()


# --- The final result of the message stream stated in SQL (DuckDB), used to test the job ---

POST_MESSAGE_STREAM_SQL = """
WITH ok AS (
  SELECT json_extract_string(body, '$.tn_rf_id') AS tn_rf_id, json_extract_string(body, '$.Txn_no') AS Txn_no,
         json_extract_string(body, '$.tn_dt') AS tn_dt,
         TRY_CAST(json_extract_string(body, '$.amt') AS DOUBLE) AS amt,
         TRY_CAST(json_extract_string(body, '$.gst') AS DOUBLE) AS gst,
         TRY_CAST(json_extract_string(body, '$.excise_duty') AS DOUBLE) AS excise_duty
  FROM sale_messages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.tn_rf_id') = 'VARCHAR'),
s AS (SELECT DISTINCT * FROM ok),
v AS (SELECT *, count(*) OVER (PARTITION BY tn_rf_id) AS nv FROM s),
l AS (SELECT tn_rf_id AS ref, Txn_no AS voucher_code, tn_dt, nv, 'Product Sales' AS acc_name, amt AS amount FROM v
      UNION ALL SELECT tn_rf_id, Txn_no, tn_dt, nv, 'Goods and Service Tax', gst FROM v
      UNION ALL SELECT tn_rf_id, Txn_no, tn_dt, nv, 'Excise Duty', excise_duty FROM v),
a AS (SELECT acc_name, min(acc_no) AS acc_no FROM accounts GROUP BY acc_name),
p AS (SELECT l.*, a.acc_no, CAST(try_strptime(substr(tn_dt, 1, 16), '%Y-%m-%d %H:%M') AS DATE) AS txn_date
      FROM l LEFT JOIN a USING (acc_name))
SELECT sha256('message|' || ref || '|' || acc_name) AS txn_id, voucher_code, 'C' AS txn_type, txn_date, acc_no,
       CAST(amount AS DECIMAL(18,6)) AS txn_amt, '1' AS source_system_id, ref AS source_system_txn_id, acc_name,
       CASE WHEN nv > 1 THEN 'conflict' WHEN txn_date IS NULL THEN 'bad_date'
            WHEN txn_date > DATE '2024-12-31' THEN 'future_date' WHEN acc_no IS NULL THEN 'unknown_account'
            WHEN amount IS NULL THEN 'missing_amount' END AS reject_reason
FROM p
"""
