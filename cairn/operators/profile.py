"""Data profiling: frequencies, summaries, missing values, correlations, densities.

Per-column results are produced by one pass that turns the columns into
(column, value) rows, so the number of columns never multiplies the number
of jobs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.numeric import ratio_half_up
from cairn.operators.windows import cumulative


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, c: str):
    """NULL, or NaN for a floating column."""
    return F.col(c).isNull() | F.isnan(c) if _is_floating(df, c) else F.col(c).isNull()


def to_long(df: DataFrame, cols: Sequence[str], as_type: str, keep_nulls: bool = False) -> DataFrame:
    """(column, value) rows for ``cols``, values cast to ``as_type``."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(as_type).alias("value")) for c in cols
    ])).alias("cv")).select("cv.column", "cv.value")
    return long if keep_nulls else long.filter(F.col("value").isNotNull())


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-NULL value."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def value_shares(df: DataFrame, col: str, name: str = "share_pct") -> DataFrame:
    """Percentage of all rows per value (NULL is a value here), half up to 2 places."""
    n = df.select(F.count(F.lit(1))).scalar()
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).select(
        col, ratio_half_up("_n", n, factor=100).cast("double").alias(name)
    )


def group_means(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(key).agg(*[F.avg(c).cast("double").alias(c) for c in cols])


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Zero-filled counts of ``row`` values against ``col`` values (one column per ``col`` value)."""
    pairs = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    table = pairs.groupBy(row).pivot(col).agg(F.count(F.lit(1)))
    return table.select(row, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in table.columns if c != row])


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(column, p, value): quantiles by linear interpolation at position (n-1)·p of the sorted values.

    Equal values are counted first, in every task before the shuffle, so a
    value that most rows share is one row from then on. Running totals over
    the distinct values tell which positions each of them covers.
    """
    counts = to_long(df, cols, "double").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    running = cumulative(counts, [F.col("column").asc(), F.col("value").asc()], ["n"])
    # One row per column; positions count on from one column to the next.
    sizes = running.groupBy("column").agg(F.sum("n").alias("_size"), F.max("n_cum").alias("_end"))
    wanted = sizes.select(F.col("column").alias("_of"), "_size", "_end", F.explode(F.array(*[F.lit(p) for p in probs])).alias("p"))
    at = (F.col("_size") - 1) * F.col("p")
    first = F.col("_end") - F.col("_size") + 1
    wanted = wanted.select("_of", "p", (first + F.floor(at)).alias("_lo"), (first + F.ceil(at)).alias("_hi"),
                           (at - F.floor(at)).alias("_frac"))
    has_lo, has_hi = (F.col(c).between(F.col("n_cum") - F.col("n") + 1, F.col("n_cum")) for c in ("_lo", "_hi"))
    around = running.join(F.broadcast(wanted), (F.col("column") == F.col("_of")) & (has_lo | has_hi))
    ends = around.groupBy("column", "p", "_frac").agg(
        F.max(F.when(has_lo, F.col("value"))).alias("_vlo"), F.max(F.when(has_hi, F.col("value"))).alias("_vhi"))
    return ends.select("column", "p", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("value"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (interpolated), max per numeric column."""
    long = to_long(df, cols, "double")
    basic = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).groupBy("column").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(basic, "column", "left").join(q, "column", "left")
    return out.select("column", F.coalesce(F.col("count"), F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50",
                      "p75", "max")


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    med = exact_quantiles(df, cols, [0.5]).select("column", F.col("value").alias("median"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(med, "column", "left")


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every most frequent value per column, ties included."""
    counts = to_long(df, cols, "string").groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    top = F.max("count").over(Window.partitionBy("column"))
    return counts.withColumn("_top", top).filter(F.col("count") == F.col("_top")).drop("_top")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column."""
    row = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.count_if(missing(df, c)).alias("nulls")) for c in df.columns
    ])))
    return row


def frame_info(df: DataFrame) -> DataFrame:
    """Per column: type name, non-missing count, table row count and 1-based position."""
    n = F.count(F.lit(1))
    return df.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.count_if(~missing(df, c)).alias("non_null"), n.alias("rows"), F.lit(i + 1).alias("position"),
        )
        for i, c in enumerate(df.columns)
    ])))


def distinct_counts(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.count_distinct(c).alias("distinct")) for c in df.columns
    ])))


def rows_with_nulls(df: DataFrame) -> DataFrame:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | missing(df, c)
    return df.filter(cond)


def drop_null_rows(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & ~missing(df, c)
    return df.filter(cond)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    ``regr_*`` aggregates skip rows with a NULL in either argument, which is
    exactly pairwise-complete; a constant column gives NULL, not an error.
    """
    parts = []
    for a in cols:
        for b in cols:
            x, y = F.col(b).cast("double"), F.col(a).cast("double")
            sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
            corr = F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            parts.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    return df.select(F.inline(F.array(*parts)))


def histogram(df: DataFrame, col: str, bins: int = 16) -> DataFrame:
    """Equal-width bin counts between the minimum and maximum; the last bin includes the maximum."""
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    st = vals.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo, hi = st.getField("lo"), st.getField("hi")
    w = (hi - lo) / bins
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((F.col("x") - lo) / w).cast("int") + 1, F.lit(bins)))
    counts = vals.select(b.alias("_b")).agg(*[F.count_if(F.col("_b") == i).alias(f"c{i}") for i in range(1, bins + 1)])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("bin"), F.col(f"c{i}").alias("count")) for i in range(1, bins + 1)
    ])))
    return rows.select("bin", (lo + (F.col("bin") - 1) * w).alias("lower"), (lo + F.col("bin") * w).alias("upper"), "count")


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth s·n^(-1/5) (Scott's rule).

    Each row adds its kernel values at all grid points as one vector and the
    vectors are summed by a partial aggregate, so rows are never paired with
    grid points through a join.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    st = vals.select(F.struct(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"),
                              F.max("x").alias("hi"))).scalar()
    n, s, lo, hi = (st.getField(k) for k in ("n", "s", "lo", "hi"))
    h = s * F.pow(n, -0.2)
    step = (hi - lo) / (points - 1)
    rows = vals.select("x", lo.alias("_lo"), step.alias("_step"), h.alias("_h"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    kernel = F.transform(
        grid, lambda j: F.exp(-0.5 * F.pow((F.col("_lo") + j * F.col("_step") - F.col("x")) / F.col("_h"), 2))
    )
    summed = rows.select(array_to_vector(kernel).alias("k")).select(Summarizer.sum(F.col("k")).alias("k"))
    scale = 1.0 / math.sqrt(2 * math.pi)
    out = summed.select(F.posexplode(vector_to_array("k")).alias("j", "ksum"))
    return out.select(F.col("j").cast("int").alias("j"), (lo + F.col("j") * step).alias("x"),
                      (F.col("ksum") * scale / (n * h)).alias("density"))


def variance_inflation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """VIF of each column against the others without an intercept: G_ii·(G⁻¹)_ii with G = XᵀX.

    G is a small k×k matrix of sums computed by one aggregate; only it is
    inverted on the driver.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    sums = rows.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}|{b}") for a in cols for b in cols]).first()
    g = np.array([[sums[f"{a}|{b}"] or 0.0 for b in cols] for a in cols], dtype=float)
    try:
        inv = np.linalg.inv(g)
        vif = [float(g[i, i] * inv[i, i]) for i in range(len(cols))]
        if not np.all(np.isfinite(vif)):
            raise np.linalg.LinAlgError
    except np.linalg.LinAlgError:
        vif = [None] * len(cols)
    spark = df.sparkSession
    return spark.createDataFrame(list(zip(cols, vif)), "column string, vif double")


def mutual_information(df: DataFrame, cols: Sequence[str], threshold: float = 0.1) -> DataFrame:
    """Mutual information (nats) of every column pair from exact counts; ``strong`` when above ``threshold``."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    joint = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("string").alias("x"),
                 F.col(b).cast("string").alias("y"))
        for a, b in pairs
    ])).alias("r")).select("r.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    cxy = joint.groupBy("col_a", "col_b", "x", "y").agg(F.count(F.lit(1)).alias("nxy"))
    pair = Window.partitionBy("col_a", "col_b")
    cxy = (
        cxy.withColumn("n", F.sum("nxy").over(pair))
        .withColumn("nx", F.sum("nxy").over(pair.partitionBy("col_a", "col_b", "x")))
        .withColumn("ny", F.sum("nxy").over(pair.partitionBy("col_a", "col_b", "y")))
    )
    term = (F.col("nxy") / F.col("n")) * F.log((F.col("nxy") * F.col("n")) / (F.col("nx") * F.col("ny")))
    mi = cxy.groupBy("col_a", "col_b").agg(F.sum(term).alias("mi"))
    names = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    out = names.join(mi, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.greatest(F.coalesce(F.col("mi"), F.lit(0.0)), F.lit(0.0)).alias("mi")
    )
    return out.withColumn("strong", F.col("mi") > threshold)
