"""Evaluation of scored tables: confusion counts, accuracy, per-class report, ROC, AUC, log loss, R².

Every metric takes a table of labels, predictions and scores, so it can be
checked exactly without fitting a model. Counts come from one aggregate
pass; ROC points use distributed running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.numeric import ratio_half_up, safe_ratio
from cairn.operators.windows import cumulative


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def confusion_counts(df: DataFrame, label: str, pred: str, classes: Sequence[int] | None = None) -> DataFrame:
    """(actual, predicted, count) for every pair of classes, zero-filled.

    With ``classes`` unset, the classes are those seen as labels or predictions.
    """
    counts = df.groupBy(F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(F.count(F.lit(1)).alias("count"))
    if classes is not None:
        cls = F.array(*[F.lit(c) for c in classes])
        grid = df.sparkSession.range(1).select(F.explode(cls).alias("actual")).select(
            "actual", F.explode(cls).alias("predicted"))
    else:
        seen = counts.select(F.array_sort(F.array_union(F.collect_set("actual"), F.collect_set("predicted"))).alias("c"))
        grid = seen.select(F.explode("c").alias("actual"), "c").select("actual", F.explode("c").alias("predicted"))
    out = grid.join(counts, ["actual", "predicted"], "left")
    return out.select(F.col("actual").cast("int"), F.col("predicted").cast("int"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def accuracy(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, correct, accuracy and percent (half up, 2 places)."""
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.col(pred)).alias("correct"))
    return agg.select("n", "correct", safe_ratio("correct", "n").alias("accuracy"),
                      ratio_half_up("correct", "n", factor=100).cast("double").alias("percent"))


def classification_report(df: DataFrame, label: str, pred: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages (0 when undefined)."""
    aggs = []
    for k in classes:
        aggs += [
            F.count_if((F.col(pred) == k) & (F.col(label) == k)).alias(f"tp{k}"),
            F.count_if(F.col(pred) == k).alias(f"pp{k}"),
            F.count_if(F.col(label) == k).alias(f"s{k}"),
        ]
    base = df.agg(*aggs, F.count(F.lit(1)).alias("n"))
    rows = []
    for k in classes:
        p = F.coalesce(safe_ratio(f"tp{k}", f"pp{k}"), F.lit(0.0))
        r = F.coalesce(safe_ratio(f"tp{k}", f"s{k}"), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
        rows.append((str(k), p, r, f1, F.col(f"s{k}")))
    k = len(classes)
    macro = tuple(sum((row[i] for row in rows), F.lit(0.0)) / k for i in (1, 2, 3))
    weighted = tuple(
        F.coalesce(F.try_divide(sum((row[i] * row[4] for row in rows), F.lit(0.0)), F.col("n")), F.lit(0.0))
        for i in (1, 2, 3)
    )
    rows.append(("macro avg", *macro, F.col("n")))
    rows.append(("weighted avg", *weighted, F.col("n")))
    return base.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                 s.cast("bigint").alias("support"))
        for name, p, r, f, s in rows
    ])))


def f1_at_thresholds(df: DataFrame, label: str, score: str, thresholds: Sequence[float]) -> DataFrame:
    """Positive-class F1 and accuracy when predicting positive at ``score >= t``."""
    aggs = []
    for i, t in enumerate(thresholds):
        p = _c(score) >= F.lit(t)
        y = F.col(label) == 1
        aggs += [F.count_if(p & y).alias(f"tp{i}"), F.count_if(p & ~y).alias(f"fp{i}"),
                 F.count_if(~p & y).alias(f"fn{i}"), F.count_if(p == y).alias(f"ok{i}")]
    base = df.agg(*aggs, F.count(F.lit(1)).alias("n"))
    return base.select(F.inline(F.array(*[
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.coalesce(safe_ratio(2 * F.col(f"tp{i}"), 2 * F.col(f"tp{i}") + F.col(f"fp{i}") + F.col(f"fn{i}")),
                       F.lit(0.0)).alias("f1"),
            safe_ratio(f"ok{i}", "n").alias("accuracy"),
        )
        for i, t in enumerate(thresholds)
    ])))


def _score_groups(df: DataFrame, label: str, score: Column) -> DataFrame:
    return df.groupBy(score.alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr) for every distinct score, predicting positive at ``score >= threshold``."""
    groups = _score_groups(df, label, _c(score))
    totals = groups.select(F.struct(F.sum("pos").alias("P"), F.sum("neg").alias("N"))).scalar()
    cum = cumulative(groups, [F.col("s").desc()], ["pos", "neg"])
    return cum.select(F.col("s").cast("double").alias("threshold"),
                      safe_ratio("neg_cum", totals.getField("N")).alias("fpr"),
                      safe_ratio("pos_cum", totals.getField("P")).alias("tpr"))


def _auc_from_groups(groups: DataFrame, cum: DataFrame) -> DataFrame:
    totals = groups.select(F.struct(F.sum("pos").alias("P"), F.sum("neg").alias("N"))).scalar()
    P, N = totals.getField("P"), totals.getField("N")
    pairs = cum.agg(F.sum(F.col("pos") * ((F.col("neg_cum") - F.col("neg")) + F.col("neg") * 0.5)).alias("w"))
    return pairs.select(
        F.when((P > 0) & (N > 0), F.col("w") / (P * N)).alias("auc"),
        P.cast("bigint").alias("n_pos"), N.cast("bigint").alias("n_neg"),
    )


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve: P(positive scores above negative), ties counting one half."""
    groups = _score_groups(df, label, _c(score))
    return _auc_from_groups(groups, cumulative(groups, [F.col("s").asc()], ["neg"]))


def approx_roc_auc(df: DataFrame, label: str, score: str, bins: int = 100_000) -> DataFrame:
    """AUC from scores binned into ``bins`` equal-width bins (ties within a bin count one half).

    The binned table has at most ``bins + 1`` rows however large the input,
    so its running totals are a bounded window. The error is at most half
    the share of positive-negative pairs that fall into the same bin.
    """
    s = _c(score).cast("double")
    st = df.select(F.struct(F.min(s).alias("lo"), F.max(s).alias("hi"))).scalar()
    lo, hi = st.getField("lo"), st.getField("hi")
    b = F.when(hi == lo, F.lit(0)).otherwise(F.floor((s - lo) / (hi - lo) * bins)).cast("bigint")
    groups = _score_groups(df, label, b)
    w = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = groups.withColumn("neg_cum", F.sum("neg").over(w))
    return _auc_from_groups(groups, cum)


def deviance(df: DataFrame, label: str, prob: str, eps: float = 1e-15) -> DataFrame:
    """log_loss (mean cross-entropy, probabilities clipped to [eps, 1-eps]) and deviance = 2·log_loss."""
    p = F.least(F.greatest(_c(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    ll = -F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))
    return df.agg(ll.alias("log_loss")).select("log_loss", (2 * F.col("log_loss")).alias("deviance"))


def r2_by_group(df: DataFrame, group: str, label: str, pred: str) -> DataFrame:
    """(group, n, r2) with r2 = 1 - SSres/SStot per group; NULL when SStot is 0."""
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    stats = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("ssr"),
        F.var_pop(y).alias("_v"),
    )
    sst = F.col("_v") * F.col("n")
    return stats.select(group, "n", F.when(sst != 0, 1 - F.col("ssr") / sst).alias("r2"))


def cluster_error_rates(df: DataFrame, label: str, pred: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Errors per predicted class divided by the rows predicted as that class, and overall."""
    aggs = [F.count_if(F.col(label) != F.col(pred)).alias("e_all"), F.count(F.lit(1)).alias("n_all")]
    for k in classes:
        aggs += [F.count_if((F.col(pred) == k) & (F.col(label) != k)).alias(f"e{k}"),
                 F.count_if(F.col(pred) == k).alias(f"n{k}")]
    base = df.agg(*aggs)
    names = [(str(k), f"e{k}", f"n{k}") for k in classes] + [("all", "e_all", "n_all")]
    return base.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("class"), F.col(e).alias("errors"), F.col(c).alias("predicted"),
                 safe_ratio(e, c).alias("error_rate"))
        for n, e, c in names
    ])))


def compare_models(predictions: DataFrame, model: str, label: str, pred: str) -> DataFrame:
    """One accuracy row per model of a long table of (model, label, prediction)."""
    return predictions.groupBy(model).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy")
    )


def clusters_to_classes(df: DataFrame, cluster: str, label: str, mapping: dict | None = None,
                        tie_break: Column | None = None, out: str = "mapped_class") -> DataFrame:
    """Map each cluster to a class: the given ``mapping``, else the most frequent label among its rows.

    Ties go to the row that sorts first by ``tie_break`` (default: the smallest label). The
    cluster-to-class table has one row per cluster, so it is broadcast.
    """
    if mapping is not None:
        m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        return df.withColumn(out, F.element_at(m, F.col(cluster)))
    counts = df.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col("_c").desc(), tie_break if tie_break is not None else F.col(label).asc()]
    w = Window.partitionBy(cluster).orderBy(*order)
    major = counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(cluster, F.col(label).alias(out))
    return df.join(F.broadcast(major), cluster, "left")
