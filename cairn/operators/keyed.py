"""Keyed changes to a master table: insert, update and delete by key.

Plain Parquet tables have no MERGE, so changes are joins whose result is
written as a new snapshot (see ``cairn.sources.snapshots``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Change operations, compared exactly; other values are ignored.
OPS = ("insert", "update", "delete")


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add rows whose key is new; existing keys are left untouched."""
    new = rows.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(new.select(*target.columns))


def update_if_present(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Overwrite every non-key field of existing keys, NULLs included; unknown keys are ignored."""
    values = [c for c in target.columns if c not in key]
    ch = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in values]).withColumn("_hit", F.lit(True))
    joined = target.join(ch, list(key), "left")
    return joined.select(
        *key, *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in values]
    ).select(*target.columns)


def delete_by_key(target: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove the given keys where they exist."""
    return target.join(keys.select(*key), list(key), "left_anti")


def apply_changes(
    master: DataFrame,
    changes: DataFrame,
    key: str,
    fields: Sequence[str],
    order: Sequence[str],
    op_col: str = "op",
) -> DataFrame:
    """The master after applying ``changes`` one at a time in ``order``.

    insert adds a key only if it is absent at that moment; update replaces the
    fields of a present key (NULLs included); delete removes a present key.

    The sequential rule needs no per-key ordered scan. After the last delete
    of a key (or from the start, if it has none) the key is absent until the
    first later insert, which sets its values; every update after that insert
    sets them again, and later inserts change nothing. A key with no delete
    that starts in the master is present throughout, so only its updates set
    values. The job is therefore two grouped aggregates, each combined
    map-side, joined back by key: a key holding a large share of all changes
    is reduced in every task before the shuffle instead of sorted in one.
    """
    op = F.col(op_col)
    at = F.struct(*order)
    ch = changes.filter(op.isin(list(OPS))).select(key, op_col, *fields, at.alias("_at"))
    last_delete = ch.filter(op == "delete").groupBy(key).agg(F.max("_at").alias("_del"))
    ch = ch.join(
        last_delete.withColumnRenamed(key, "_dkey"), F.col(key).eqNullSafe(F.col("_dkey")), "left"
    ).drop("_dkey")
    after = F.col("_del").isNull() | (F.col("_at") > F.col("_del"))
    insert_at = F.when(after & (op == "insert"), F.col("_at"))
    update_at = F.when(after & (op == "update"), F.col("_at"))
    values = F.struct(*fields)
    summary = ch.groupBy(key).agg(
        F.max(F.col("_del").isNotNull()).alias("_deleted"),
        F.min(insert_at).alias("_ins_at"),
        F.min_by(values, insert_at).alias("_ins"),
        F.max(update_at).alias("_upd_at"),
        F.max_by(values, update_at).alias("_upd"),
    )
    merged = master.withColumn("_in_master", F.lit(True)).join(summary, key, "full_outer")
    from_start = ~F.coalesce(F.col("_deleted"), F.lit(False)) & F.coalesce(F.col("_in_master"), F.lit(False))
    present = from_start | F.col("_ins_at").isNotNull()
    # From the start: the last update, else the stored values. From an insert:
    # the last update if it came after that insert, else the insert.
    use_update = F.col("_upd_at").isNotNull() & (from_start | (F.col("_upd_at") > F.col("_ins_at")))
    out = [
        F.when(use_update, F.col("_upd").getField(f))
        .when(from_start, F.col(f))
        .otherwise(F.col("_ins").getField(f))
        .alias(f)
        for f in fields
    ]
    return merged.filter(present).select(key, *out)
