"""Feature preparation: encoding, scaling, splitting, sampling and resampling.

Statistics a row needs (means, extremes, counts) are computed by one
aggregate and applied as constants: a handful of numbers, never rows.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.hashing import hash_key
from cairn.operators.profile import exact_quantiles
from cairn.operators.windows import numbered


def lowest_by_hash(df: DataFrame, key: str, n: int, seed: int) -> Column:
    """Condition that holds for the ``n`` rows of ``df`` with the smallest (hash key, key).

    The cut-off is found from counts, without sorting rows: first per upper
    half of the 32-bit hash, then per hash within that half, then per key of
    that one hash. Each count has at most 65,536 groups, or the few keys that
    share a hash. Rows of one key stay together, so where the last key is
    repeated all of its copies are in. A NULL key comes first.
    """
    h = F.coalesce(hash_key(key, seed), F.lit(-1))
    if n <= 0:
        return F.lit(False)
    rows = df.select(h.alias("h"), F.col(key).alias("k"))
    left = n
    found = []
    for level in (F.shiftright("h", 16), F.col("h"), F.col("k")):
        counts = rows.groupBy(level.alias("at")).agg(F.count(F.lit(1)).alias("n")).orderBy("at").collect()
        for at, count in counts:
            if count >= left:
                break
            left -= count
        else:
            return F.lit(True)
        found.append(at)
        rows = rows.filter(level.eqNullSafe(F.lit(at)))
    _, last_hash, last_key = found
    up_to_key = F.lit(True) if last_key is None else F.col(key) <= F.lit(last_key)
    return (h < last_hash) | ((h == last_hash) & up_to_key)


def split_by_hash(df: DataFrame, key: str, test_share: float, seed: int, name: str = "split") -> DataFrame:
    """Add ``name`` = 'test' for the first round(test_share * n) rows by (hash key, key), else 'train'.

    Rows are marked where they are; see :func:`lowest_by_hash` for repeated keys.
    """
    n_test = int(decimal.Decimal(str(test_share)) * df.count() + decimal.Decimal("0.5"))
    return df.withColumn(name, F.when(lowest_by_hash(df, key, n_test, seed), "test").otherwise("train"))


def sample_by_hash(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows (all if fewer): the smallest hash keys, ties by key.

    Planned as a top-n: each task keeps its own best ``n`` before the merge.
    """
    return df.withColumn("_h", hash_key(key, seed)).orderBy("_h", key).limit(n).drop("_h")


def factorize(df: DataFrame, cols: Sequence[str], order: str, missing: int = -1) -> DataFrame:
    """Integer codes per column in order of first appearance along ``order``; NULL gets ``missing``.

    The code table is built from (column, value, first position) triples in
    one aggregate; it has one row per distinct category.
    """
    long = df.select(order, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("cv")).select(order, "cv.column", "cv.value").filter(F.col("value").isNotNull())
    first = long.groupBy("column", "value").agg(F.min(order).alias("_first"))
    codes = first.withColumn(
        "code", (F.row_number().over(Window.partitionBy("column").orderBy("_first", "value")) - 1).cast("int")
    ).drop("_first")
    out = df
    for c in cols:
        m = codes.filter(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(m, out[c].cast("string") == m[f"_v_{c}"], "left")
    return out.select(
        *[F.coalesce(F.col(f"_c_{c}"), F.lit(missing)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def standard_scale(df: DataFrame, cols: Sequence[str], stats_from: DataFrame | None = None) -> DataFrame:
    """(x - mean) / population deviation per column, 0 for a constant column; NULL stays NULL.

    ``stats_from`` (default ``df``) supplies the mean and deviation, e.g. the training rows.
    """
    src = stats_from if stats_from is not None else df
    stats = src.select(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m = F.lit(stats[f"m_{c}"]).cast("double")
        s = F.lit(stats[f"s_{c}"]).cast("double")
        out = out.withColumn(c, F.when(F.col(c).isNull(), None).when(s == 0, F.lit(0.0))
                             .otherwise((F.col(c) - m) / s).cast("double"))
    return out


def minmax_scale(df: DataFrame, cols: Sequence[str], stats_from: DataFrame | None = None) -> DataFrame:
    """(x - min) / (max - min) per column, 0 for a constant column; NULL stays NULL."""
    src = stats_from if stats_from is not None else df
    stats = src.select(*[F.min(c).cast("double").alias(f"lo_{c}") for c in cols],
                       *[F.max(c).cast("double").alias(f"hi_{c}") for c in cols]).first()
    out = df
    for c in cols:
        lo = F.lit(stats[f"lo_{c}"]).cast("double")
        hi = F.lit(stats[f"hi_{c}"]).cast("double")
        out = out.withColumn(c, F.when(F.col(c).isNull(), None).when(hi == lo, F.lit(0.0))
                             .otherwise((F.col(c) - lo) / (hi - lo)).cast("double"))
    return out


def impute_mode(df: DataFrame, cols: Sequence[str], stats_from: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the column's most frequent value (the smallest on ties)."""
    src = stats_from if stats_from is not None else df
    modes = src.select(*[F.mode(c, deterministic=True).alias(c) for c in cols]).first()
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType)))
    return out


def impute_median(df: DataFrame, cols: Sequence[str], stats_from: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the column's median."""
    src = stats_from if stats_from is not None else df
    medians = {r["column"]: r["value"] for r in exact_quantiles(src, cols, [0.5]).collect()}
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double")))
    return out


def one_hot(df: DataFrame, cols: Sequence[str], suffix: str = "_onehot") -> DataFrame:
    """Add a sparse 0/1 vector ``col<suffix>`` per column, one place per sorted category; NULL gives all zeros.

    Categories are numbered in a table and joined back, so there may be any number of them.
    """
    out = df
    for c in cols:
        values = df.select(F.col(c).alias("_value")).filter(F.col("_value").isNotNull()).distinct()
        codes = numbered(values, [F.col("_value").asc()], name="_code")
        n = codes.count()
        # The place after the last category stands for NULL and is dropped by the encoder.
        places = df.sparkSession.range(n + 1).select(F.col("id").cast("double").alias("_place"))
        encoder = OneHotEncoder(inputCol="_place", outputCol=f"{c}{suffix}", dropLast=True).fit(places)
        placed = out.join(codes, out[c] == codes["_value"], "left").withColumn(
            "_place", F.coalesce(F.col("_code") - 1, F.lit(n)).cast("double"))
        out = encoder.transform(placed).drop("_value", "_code", "_place")
    return out


def majority_minority(df: DataFrame, label: str) -> tuple[tuple, tuple]:
    """((majority value, count), (minority value, count)) of a two-valued label; ties by value."""
    counts = df.groupBy(label).count().orderBy(F.col("count").desc(), F.col(label).asc()).collect()
    return (counts[0][0], counts[0][1]), (counts[-1][0], counts[-1][1])


def upsample_minority(df: DataFrame, label: str, seed: int) -> DataFrame:
    """Every majority row once plus as many uniform draws with replacement from the minority.

    Draw ``i`` picks minority row number ``hash(seed, i) mod m``; the draws
    are a distributed range joined to the numbered minority rows. On a tie
    the input is returned unchanged.
    """
    (major, n_major), (minor, n_minor) = majority_minority(df, label)
    if n_major == n_minor:
        return df
    spark = df.sparkSession
    minority = numbered(df.filter(F.col(label) == F.lit(minor)), [F.col(c).asc() for c in df.columns], name="_row")
    draws = spark.range(n_major).select(
        (F.pmod(hash_key(F.col("id"), seed), F.lit(n_minor)) + 1).alias("_row")
    )
    drawn = draws.join(minority, "_row").select(*df.columns)
    return df.filter(F.col(label) == F.lit(major)).unionByName(drawn)


def downsample_majority(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Every minority row plus the minority-sized subset of majority rows with the smallest hash keys.

    Both come from one filter; see :func:`lowest_by_hash` for repeated keys.
    """
    (major, n_major), (minor, n_minor) = majority_minority(df, label)
    if n_major == n_minor:
        return df
    majority = df.filter(F.col(label) == F.lit(major))
    kept = lowest_by_hash(majority, key, n_minor, seed)
    return df.filter((F.col(label) == F.lit(minor)) | ((F.col(label) == F.lit(major)) & kept))


def with_hash(df: DataFrame, key: str, seed: int, name: str = "h") -> DataFrame:
    return df.withColumn(name, hash_key(key, seed))


def fold_of(h: Column | str, folds: int) -> Column:
    return F.pmod(F.col(h) if isinstance(h, str) else h, F.lit(folds)).cast("int")
