"""Ranking and running-total operators.

``numbered`` gives row numbers that do not need one task per group: rows are
range-partitioned on the group and order keys, numbered inside each range,
and shifted by the counts of the earlier ranges of the same group. A group
that holds most of the rows is therefore spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import ensure_checkpoint_dir


def numbered(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "POS",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row number ``name`` (bigint) in ``order`` within each ``partition_by`` group.

    ``order`` must be a total order within a group (add tie-breakers), or
    tied rows get an arbitrary but consistent order. The sorted ranges are
    written once to the checkpoint folder, which also cuts the lineage. ``partition_by`` should
    have few distinct values (a season, a scope): the per-range count table
    that is broadcast has at most ``num_partitions + groups`` rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    # The range bounds are sampled from the input, whose row order is not
    # deterministic after a shuffle; the sorted ranges are therefore
    # checkpointed once so the counts and the numbers see the same ranges.
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .checkpoint(eager=True)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    keyed = [F.col(c).alias(f"_k{i}") for i, c in enumerate(partition_by)]
    knames = [f"_k{i}" for i in range(len(partition_by))]
    counts = ranged.select("_pid", "_mid", *keyed).groupBy("_pid", *knames).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    earlier = Window.partitionBy(*knames).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))).drop("_cnt")
    offsets = offsets.withColumnRenamed("_pid", "_opid")
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, knames)]
    joined = ranged.join(F.broadcast(offsets), cond, "inner")
    number = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
    return joined.select(number.alias(name), *[F.col(c) for c in df.columns])


def row_number_in(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column], name: str = "rn") -> DataFrame:
    """Plain window row number; use only when each group is bounded in size."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def running_sum(
    df: DataFrame, partition_by: Sequence[str], order: Sequence[Column], col: str, seq: str = "seq", total: str = "running"
) -> DataFrame:
    """Position in sequence and running total of ``col`` within each group, sharing one window sort."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(seq, F.row_number().over(w)).withColumn(
        total, F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def first_crossing(running: Column | str, seq: Column | str, threshold: int) -> Column:
    """Aggregate: first position at which the running total reaches ``threshold`` (NULL if never)."""
    r = F.col(running) if isinstance(running, str) else running
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.min(F.when(r >= threshold, s))


def top_k(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows per group.

    Written as row number plus a filter so the optimizer adds a partial
    per-task group limit before the shuffle: each task sends at most ``k``
    rows per group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def cumulative(
    df: DataFrame, order: Sequence[Column], sums: Sequence[str], suffix: str = "_cum", num_partitions: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Running totals of ``sums`` along ``order``, within each ``partition_by`` group or over all rows.

    Rows are range-partitioned and sorted (checkpointed once, as in
    :func:`numbered`); each range is summed locally and shifted by the totals
    of the same group in earlier ranges. A group that holds most of the rows is
    thus summed by many tasks. The broadcast table of totals has at most as
    many rows as there are ranges and groups together.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    ranged = (
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
        .withColumn("_pid", F.spark_partition_id())
    )
    groups = [f"_k{i}" for i in range(len(partition_by))]
    totals = ranged.groupBy("_pid", *[F.col(c).alias(k) for c, k in zip(partition_by, groups)]).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_opid"), *groups, *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    local_w = Window.partitionBy("_pid", *partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(local_w).alias(f"_l_{c}") for c in sums])
    same = [F.col("_pid") == F.col("_opid"), *[F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, groups)]]
    joined = local.join(F.broadcast(offsets), same)
    return joined.select(*df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{c}{suffix}") for c in sums])
