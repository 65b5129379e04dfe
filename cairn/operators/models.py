"""Model fitting and scoring on MLlib, plus exact nearest neighbours and k-means restarts.

Penalties follow the "C" convention (loss summed over rows plus
||w||²/(2C)); MLlib averages the loss, so ``regParam = 1 / (C · n)``.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators import forests
from cairn.operators.features import lowest_by_hash


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def logistic(train: DataFrame, features: Sequence[str], label: str, C: float | None = 1.0) -> object:
    """L2 logistic regression with intercept; ``C=None`` fits without penalty."""
    n = train.count()
    reg = 0.0 if C is None else 1.0 / (C * n)
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                            standardization=False, maxIter=500, tol=1e-10)
    return lr.fit(assemble(train, features))


def linear_svm(train: DataFrame, label: str, C: float = 1.0, features_col: str = "features") -> object:
    """Soft-margin linear SVM on an assembled feature vector."""
    n = train.count()
    return LinearSVC(featuresCol=features_col, labelCol=label, regParam=1.0 / (C * n), maxIter=200,
                     standardization=False).fit(train)


def random_fourier_features(df: DataFrame, features: Sequence[str], gamma: float, dims: int = 200, seed: int = 42,
                            out: str = "features") -> DataFrame:
    """Random Fourier features approximating the Gaussian kernel exp(-gamma·||x - y||²) (Rahimi and Recht).

    The random directions are drawn from ``seed``; each task maps its rows in
    Arrow batches with one matrix product, giving a ``dims``-long vector
    cos(W·x + b)·sqrt(2/dims).
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(size=(len(features), dims)) * np.sqrt(2.0 * gamma)
    b = rng.uniform(0, 2 * np.pi, size=dims)
    scale = np.sqrt(2.0 / dims)

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        m = np.stack(x.to_numpy()).astype(np.float64)
        z = np.cos(m @ w + b) * scale
        return pd.Series(list(z))

    return df.withColumn(out, array_to_vector(project(F.array(*[F.col(f).cast("double") for f in features]))))


def decision_tree_classifier(train: DataFrame, features: Sequence[str], label: str, depth: int = 3, seed: int = 42):
    return DecisionTreeClassifier(featuresCol="features", labelCol=label, impurity="gini", maxDepth=depth, seed=seed,
                                  leafCol="leaf").fit(assemble(train, features))


def forest_classes(train: DataFrame, rows: DataFrame, features: Sequence[str], label: str, trees: int = 100, seed: int = 42,
                   depth: int = 0, min_leaf: int = 1) -> DataFrame:
    """``rows`` with the ``probability`` of class 1 and the ``prediction`` of a forest; trees grow until they are pure unless told otherwise."""
    how = forests.Settings(trees, math.isqrt(len(features)), depth, min_leaf=min_leaf, seed=seed)
    out = _forest(train, rows, features, label, how).withColumnRenamed("score", "probability")
    return out.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def linear_regression(train: DataFrame, features: Sequence[str], label: str):
    return LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                            standardization=False).fit(assemble(train, features))


def tree_regressor(train: DataFrame, features: Sequence[str], label: str, seed: int = 42):
    """One regression tree grown as deep as MLlib allows (30 levels), one row per leaf allowed."""
    return DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=30, minInstancesPerNode=1,
                                 seed=seed, maxBins=64).fit(assemble(train, features))


def forest_numbers(train: DataFrame, rows: DataFrame, features: Sequence[str], label: str, trees: int = 200, seed: int = 42,
                   min_leaf: int = 5) -> DataFrame:
    """``rows`` with the ``prediction`` of a forest of unpruned trees, each split choosing among half of the features."""
    return _forest(train, rows, features, label, forests.Settings(trees, 0, min_leaf=min_leaf, seed=seed)).withColumnRenamed("score", "prediction")


def tree_numbers(train: DataFrame, rows: DataFrame, features: Sequence[str], label: str, seed: int = 42) -> DataFrame:
    """``rows`` with the ``prediction`` of one unpruned regression tree, grown in a task."""
    how = forests.Settings(1, 10**9, seed=seed)
    return _forest(train, rows, features, label, how, bins=64, drawn=False).withColumnRenamed("score", "prediction")


def _forest(train: DataFrame, rows: DataFrame, features: Sequence[str], label: str, how: forests.Settings, **options) -> DataFrame:
    train, rows = (assemble(df, features, "_x").withColumn("_x", vector_to_array("_x")) for df in (train, rows))
    return forests.with_forest_score(train, rows, "_x", label, how, **options).drop("_x")


def score(model, df: DataFrame, features: Sequence[str]) -> DataFrame:
    return model.transform(assemble(df, features))


def gaussian_nb_params(train: DataFrame, features: Sequence[str], label: str, eps_ratio: float = 1e-9) -> DataFrame:
    """Class priors, per-class means and variances (population, plus eps) of a Gaussian naive Bayes model.

    eps is ``eps_ratio`` times the largest population variance of any feature
    over all training rows; everything is one grouped aggregate.
    """
    n = train.select(F.count(F.lit(1))).scalar()
    eps = train.select(F.greatest(*[F.var_pop(f) for f in features]) * eps_ratio).scalar()
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"),
                                   *[F.avg(f).alias(f"m_{f}") for f in features],
                                   *[F.var_pop(f).alias(f"v_{f}") for f in features])
    long = per.select(F.col(label).alias("class"), (F.col("_n") / n).alias("prior"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), (F.col(f"v_{f}") + eps).alias("var"))
        for f in features
    ])))
    return long.select("class", "feature", "prior", "mean", "var")


def gaussian_nb_proba(df: DataFrame, params: DataFrame, features: Sequence[str], positive: str) -> DataFrame:
    """Posterior probability of class ``positive`` under the fitted Gaussian naive Bayes parameters.

    The parameter table has one row per (class, feature), so it is broadcast.
    """
    p = params.groupBy("class").agg(F.first("prior").alias("prior"), *[
        F.max(F.when(F.col("feature") == f, F.struct("mean", "var"))).alias(f) for f in features
    ])
    classes = p.select(F.collect_list(F.struct("class", "prior", *features)).alias("cls"))
    joined = df.select("*", classes.scalar().alias("cls"))
    def loglik(c):
        total = F.log(c["prior"])
        for f in features:
            m, v = c[f]["mean"], c[f]["var"]
            total = total - 0.5 * F.log(2 * np.pi * v) - F.pow(F.col(f) - m, 2) / (2 * v)
        return total
    ll = F.transform("cls", lambda c: F.struct(c["class"].alias("k"), loglik(c).alias("ll")))
    mx = F.array_max(F.transform(ll, lambda x: x["ll"]))
    denom = F.aggregate(ll, F.lit(0.0), lambda acc, x: acc + F.exp(x["ll"] - mx))
    pos = F.aggregate(ll, F.lit(0.0), lambda acc, x: acc + F.when(x["k"] == positive, F.exp(x["ll"] - mx)).otherwise(0.0))
    return joined.withColumn("probability", pos / denom).drop("cls")


def _parts(x: np.ndarray, width: int) -> list[slice]:
    """Rows of ``x`` in parts whose products with ``width`` columns run on one thread: tasks already keep every core busy."""
    step = max(1, 250_000 // max(1, x.shape[1] * width))
    return [slice(at, at + step) for at in range(0, len(x), step)]


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``x``, of which there may be many, with the few of ``y``."""
    out = np.empty((len(x), len(y)))
    for part in _parts(x, len(y)):
        np.matmul(x[part], y.T, out=out[part])
    return out


# --- exact nearest neighbours ---

def _near_groups(x: np.ndarray, size: int) -> list[np.ndarray]:
    """Places of the rows of ``x`` in groups of at most ``size`` that lie close together: each is halved along its widest side."""
    left, groups = [np.arange(len(x))] if len(x) else [], []
    while left:
        at = left.pop()
        if len(at) <= size:
            groups.append(at)
            continue
        side, half = np.ptp(x[at], axis=0).argmax(), len(at) // 2
        order = np.argpartition(x[at, side], half)
        left += [at[order[half:]], at[order[:half]]]
    return groups


def nearest_neighbours(train: DataFrame, test: DataFrame, key: str, vec: str, label: str, k: int,
                       max_train: int = 200_000) -> DataFrame:
    """(test key, rank, neighbour key, label, distance) for the ``k`` nearest training rows of each test row.

    The model is its labelled rows: at most ``max_train`` of them, those with
    the smallest hash of the key where there are more. They are sent to every
    task in groups that lie close together. A task compares groups of its test
    rows, by matrix products, with those groups that can hold one of the nearest;
    nothing is shuffled. Distances near the k-th are worked out again from the
    differences, so they are exact. Ties go to the smaller neighbour key.
    """
    n = train.count()
    kept = train if n <= max_train else train.filter(lowest_by_hash(train, key, max_train, seed=7))
    rows = kept.select(F.col(key).cast("long").alias("k"), F.col(label).cast("int").alias("l"),
                       F.col(vec).cast("array<double>").alias("v")).toPandas()
    vectors = np.stack(rows["v"].to_numpy()).astype(np.float64) if len(rows) else np.zeros((0, 0))
    groups = _near_groups(vectors, 256)
    order = np.concatenate(groups) if groups else np.arange(0)
    sides = [np.array([side(vectors[g], axis=0) for g in groups]) for side in (np.min, np.max)]
    model = train.sparkSession.sparkContext.broadcast(
        (rows["k"].to_numpy()[order], rows["l"].to_numpy()[order], vectors[order], np.array([len(g) for g in groups], int), *sides))

    def best(batches):
        all_keys, all_labels, vectors, sizes, low, high = model.value
        all_norms = (vectors**2).sum(axis=1)
        take = min(k, len(all_keys))

        def distances(q, near):
            """Squared distances of ``q`` to the rows of the groups ``near``, and which rows these are."""
            own = slice(None) if 2 * near.sum() > len(near) else np.flatnonzero(np.repeat(near, sizes))
            return (q**2).sum(axis=1)[:, None] + all_norms[own] - 2 * _products(vectors[own], q).T, own

        for batch in batches:
            asked = np.stack(batch["q"].to_numpy()).astype(np.float64) if take and len(batch) else np.zeros((0, 0))
            for part in _near_groups(asked, 32):
                q = asked[part]
                margin = 1e-9 * ((q**2).sum(axis=1) + all_norms.max())
                apart = (np.maximum(0, np.maximum(low - q.max(axis=0), q.min(axis=0) - high)) ** 2).sum(axis=1)
                nearest = np.argsort(apart)
                first = np.zeros(len(sizes), bool)
                first[nearest[: np.searchsorted(np.cumsum(sizes[nearest]), take) + 1]] = True
                reach = np.partition(distances(q, first)[0], take - 1, axis=1)[:, take - 1] + margin
                rough, own = distances(q, apart <= reach.max())
                keys, labels, a = all_keys[own], all_labels[own], vectors[own]
                reach = np.partition(rough, take - 1, axis=1)[:, take - 1] + margin
                at, near = np.nonzero(rough <= reach[:, None])
                exact = ((a[near] - q[at]) ** 2).sum(axis=1)
                order = np.lexsort((keys[near], exact, at))
                at, near, exact = at[order], near[order], exact[order]
                rank = np.arange(len(at)) - np.searchsorted(at, at) + 1
                top = rank <= take
                yield pd.DataFrame({"qkey": batch["qkey"].to_numpy()[part[at[top]]], "nkey": keys[near[top]],
                                    "nlabel": labels[near[top]], "distance": np.sqrt(exact[top]), "rank": rank[top]})

    asked = test.select(F.col(key).alias("qkey"), F.col(vec).alias("q"))
    return asked.mapInPandas(best, "qkey long, nkey long, nlabel int, distance double, rank int")


def vote(neighbours: DataFrame, k: int) -> DataFrame:
    """(qkey, predicted): the most frequent label among the first ``k`` neighbours, ties to the smallest label."""
    top = neighbours.filter(F.col("rank") <= k).groupBy("qkey", "nlabel").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("qkey").orderBy(F.col("c").desc(), F.col("nlabel").asc())
    return top.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("qkey", F.col("nlabel").alias("predicted"))


def vote_every_k(neighbours: DataFrame, k_max: int) -> DataFrame:
    """(qkey, k, predicted) for every k in 1..k_max from one neighbour list."""
    per_k = neighbours.select("qkey", "nlabel", F.explode(F.sequence(F.col("rank"), F.lit(k_max))).alias("k"))
    counts = per_k.groupBy("qkey", "k", "nlabel").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("qkey", "k").orderBy(F.col("c").desc(), F.col("nlabel").asc())
    return counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "qkey", "k", F.col("nlabel").alias("predicted"))


# --- clustering ---

def kmeans_best_of(df: DataFrame, vec: str, k: int, starts: int, seed: int, max_iter: int = 300) -> np.ndarray:
    """Centres of the best of ``starts`` seeded runs of k-means, the one with the lowest inertia.

    All runs move on together, so a round reads the vectors once however many
    runs there are. First centres are drawn among different vectors, far ones
    more often (k-means++).
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([pa.array([c.flatten().to_numpy(zero_copy_only=False).tobytes()]) for c in batch.columns], ["draws", "block"])

    # A number between 0 and 1 for each run, which depends on nothing but the vector.
    draws = F.array(*[(F.pmod(F.xxhash64(F.lit(seed + i), vec), F.lit(2**52)) + 0.5) / 2.0**52 for i in range(starts)])
    blocks = df.select(draws.alias("draws"), F.col(vec).cast("array<double>").alias("v")).mapInArrow(pack, "draws binary, block binary").persist()
    centres: list[np.ndarray] = [np.zeros((0, 0))] * starts
    for _ in range(k):
        centres = _with_next_centre(blocks, centres)
    costs, moving = np.full(starts, np.inf), [i for i in range(starts) if len(centres[i])]
    for _ in range(max_iter):
        going = []
        for i, (cost, counts, sums) in zip(moving, _cluster_sums(blocks, [centres[i] for i in moving]) if moving else []):
            moved = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres[i])
            if ((moved - centres[i]) ** 2).sum(axis=1).max() > 1e-24:
                going.append(i)
            centres[i], costs[i] = moved, cost
        moving = going
    blocks.unpersist()
    # Runs that end in the same clusters differ by rounding only: the first of them counts.
    return centres[min(range(starts), key=lambda i: (float(f"{costs[i]:.10g}"), i))]


def _with_next_centre(blocks: DataFrame, centres: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Each set of centres with one more vector, drawn in proportion to its squared distance from them; none if all distances are 0."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for draws, block in zip(batch.column("draws"), batch.column("block")):
                chance = np.frombuffer(draws.as_buffer()).reshape(-1, len(centres))
                x = np.frombuffer(block.as_buffer()).reshape(len(chance), -1)
                for i, own in enumerate(centres):
                    apart = np.min([((x - c) ** 2).sum(axis=1) for c in own], axis=0) if len(own) else np.ones(len(x))
                    wait = np.full(len(x), np.inf)
                    np.divide(-np.log(chance[:, i]), apart, out=wait, where=apart > 0)
                    first = wait.argmin()
                    if wait[first] < np.inf:
                        yield pa.record_batch([pa.array([i], pa.int32()), pa.array([wait[first]]), pa.array([x[first]])], ["i", "wait", "v"])

    found = blocks.mapInArrow(draw, "i int, wait double, v array<double>").groupBy("i").agg(F.min_by("v", "wait").alias("v"))
    drawn = {r.i: np.array([r.v]) for r in found.collect()}
    return [np.concatenate([own, drawn[i]]) if len(own) and i in drawn else drawn.get(i, own) for i, own in enumerate(centres)]


def _cluster_sums(blocks: DataFrame, centres: Sequence[np.ndarray]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """For each set of centres the inertia, and the number and the sum of the vectors nearest to every centre."""
    width, every = centres[0].shape[1], np.concatenate(centres)
    ends = np.cumsum([len(c) for c in centres])
    lengths = (every**2).sum(axis=1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, counts, sums = np.zeros(len(centres)), np.zeros(len(every)), np.zeros(every.shape)
        for batch in batches:
            for block in batch.column("block"):
                x = np.frombuffer(block.as_buffer()).reshape(-1, width)
                total = (x**2).sum()
                apart, own = lengths - 2 * _products(x, every), np.zeros((len(x), len(every)))
                for i, end in enumerate(ends):
                    part = apart[:, end - len(centres[i]) : end]
                    own[np.arange(len(x)), end - len(centres[i]) + part.argmin(axis=1)] = 1
                    costs[i] += part.min(axis=1).sum() + total
                counts += own.sum(axis=0)
                for part in _parts(x, len(every)):
                    sums += own[part].T @ x[part]
        yield pa.record_batch([pa.array([part.ravel()]) for part in (costs, counts, sums)], ["costs", "counts", "sums"])

    parts = blocks.mapInArrow(add, "costs array<double>, counts array<double>, sums array<double>").toArrow()
    costs, counts, sums = (np.sum([np.array(row) for row in parts[name].to_pylist()], axis=0) for name in parts.column_names)
    sums = sums.reshape(every.shape)
    return [(costs[i], counts[end - len(c) : end], sums[end - len(c) : end]) for i, (c, end) in enumerate(zip(centres, ends))]


def assign_clusters(centres: np.ndarray, data: DataFrame, vec: str, key: str) -> DataFrame:
    """(key, cluster, distance to its centre) for every row."""
    def squared(centre: np.ndarray) -> Column:
        sq = F.zip_with(vec, F.array(*map(F.lit, centre.tolist())), lambda x, y: (x - y) * (x - y))
        return F.aggregate(sq, F.lit(0.0), lambda acc, z: acc + z)

    out = data.select(key, F.array(*map(squared, centres)).alias("_d"))
    nearest = F.array_min("_d")
    return out.select(key, (F.array_position("_d", nearest) - 1).cast("int").alias("cluster"), F.sqrt(nearest).alias("distance"))


def mlp(train: DataFrame, vec: str, label: str, hidden: Sequence[int], seed: int = 42, max_iter: int = 300):
    """Dense network with sigmoid hidden layers and a softmax output over the training labels.

    Returns (model, labels) where ``labels[i]`` is the label of output ``i``.
    """
    labels = sorted(r[0] for r in train.select(label).distinct().collect())
    index = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(float(i)))])
    data = train.select(array_to_vector(F.col(vec)).alias("features"), F.element_at(index, F.col(label)).alias("_y"))
    n_in = len(train.select(vec).first()[0])
    model = MultilayerPerceptronClassifier(layers=[n_in, *hidden, len(labels)], seed=seed, maxIter=max_iter,
                                           labelCol="_y", featuresCol="features").fit(data)
    return model, labels


def mlp_predict(model, labels: Sequence[int], df: DataFrame, vec: str) -> DataFrame:
    back = F.array(*[F.lit(lab) for lab in labels])
    out = model.transform(df.withColumn("features", array_to_vector(F.col(vec))))
    return out.withColumn("predicted", F.element_at(back, F.col("prediction").cast("int") + 1)).drop("features")


def parallel_map(fn, items, workers: int = 8) -> list:
    """``[fn(x) for x in items]`` with the fits submitted from ``workers`` threads.

    Each call runs its own Spark jobs; the scheduler interleaves them, as
    ``CrossValidator(parallelism=...)`` does, so small fits keep all cores busy.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def sample_grid(space: dict[str, Sequence], n: int, seed: int) -> list[dict]:
    """``n`` distinct combinations drawn uniformly from a parameter grid, reproducibly."""
    combos = [dict(zip(space, vals)) for vals in _product(list(space.values()))]
    return random.Random(seed).sample(combos, min(n, len(combos)))


def _product(lists):
    if not lists:
        return [()]
    return [(x, *rest) for x in lists[0] for rest in _product(lists[1:])]
