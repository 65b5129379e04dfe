"""Keeping the account master current from a stream of change requests.

Changes may arrive late, out of order, in any batches and more than once.
Each micro-batch adds its changes to a change log keyed by ``change_id``
(so a redelivered change is a no-op), then recomputes only the accounts the
batch touches from the starting master and their full change history, and
publishes a new master snapshot. The final master is therefore the same as
applying every change in time order, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.keyed import apply_changes
from cairn.plans.accounts import ACCOUNT_FIELDS
from cairn.session import work_path
from cairn.sources.snapshots import KeyedTable
from cairn.sources.tables import SCHEMAS, read_table

ORDER = ["changed_at", "change_id"]


def maintain_master(spark: SparkSession, start: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Apply a stream of account changes to ``start``; return the master after the stream is exhausted."""
    log = KeyedTable(spark, f"{root}/changes", ["change_id"], SCHEMAS["account_changes"])
    master = KeyedTable(spark, f"{root}/master", ["acc_no"], SCHEMAS["accounts"])
    if master.current_version() is None:
        master.publish(start)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        log.upsert(batch)
        touched = batch.select("acc_no").distinct()
        history = log.read().join(touched, "acc_no", "left_semi")
        base = start.join(touched, "acc_no", "left_semi")
        fresh = apply_changes(base, history, "acc_no", ACCOUNT_FIELDS, ORDER)
        master.replace_groups(["acc_no"], touched, fresh)

    q = (changes.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return master.read()


def change_source(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["account_changes"]).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def account_changes_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Keep the account master current from the change stream."""
    return maintain_master(spark, read_table(spark, tables_dir, "accounts"),
                           change_source(spark, tables_dir, "account_changes.parquet"),
                           out or work_path(spark, "account_master_stream"))
