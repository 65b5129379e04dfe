"""Model jobs: exact nearest neighbours against a NumPy brute force, and the laws the fits must keep."""

import numpy as np
from pyspark.sql import functions as F

from cairn.operators import models
from cairn.plans import learning


def test_knn_matches_brute_force(spark, small):
    got = {r.vec_id: r.predicted for r in learning.knn_classify(spark, small).collect()}
    rows = learning.vector_rows(spark, small).collect()
    train = [r for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    a = np.array([r.embedding for r in train], dtype=np.float64)
    keys = np.array([r.vec_id for r in train])
    labels = np.array([r.label for r in train])
    for r in test:
        d = ((a - np.array(r.embedding, dtype=np.float64)) ** 2).sum(1)
        near = labels[np.lexsort((keys, d))[:13]]
        vals, counts = np.unique(near, return_counts=True)
        assert got[r.vec_id] == vals[counts == counts.max()].min()


def test_logistic_probabilities_and_accuracy_floor(spark, small):
    out = learning.logistic_regression(spark, small)
    assert out.filter((F.col("probability") <= 0) | (F.col("probability") >= 1)).count() == 0
    acc = out.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    train = learning.approval_rows(spark, small).filter("split = 'train'")
    share = train.select(F.avg("y")).first()[0]
    assert acc >= max(share, 1 - share) - 1e-9


def test_kmeans_assigns_rows_to_nearest_centre(spark, small):
    out = learning.kmeans(spark, small)
    rows = learning.vector_rows(spark, small).select("vec_id", "embedding")
    joined = out.join(rows, "vec_id").collect()
    x = np.array([r.embedding for r in joined], dtype=np.float64)
    c = np.array([r.cluster for r in joined])
    assert set(c) == {0, 1}
    centres = np.stack([x[c == k].mean(0) for k in (0, 1)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(2)
    assert (d.argmin(1) == c).mean() > 0.99


def test_more_kmeans_starts_take_no_more_jobs(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(at, 0.1, (60, 3)) for at in (0, 5)])
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id long, v array<double>")
    jobs = []
    for starts in (1, 8):
        spark.sparkContext.setJobGroup(f"{starts} starts", "")
        centres = models.kmeans_best_of(df, "v", 2, starts, 7)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{starts} starts")))
        assert np.allclose(sorted(centres.tolist()), [x[:60].mean(axis=0), x[60:].mean(axis=0)])
    spark.sparkContext.setJobGroup("", "")
    assert jobs[1] <= jobs[0] + 4
    same = df.select("id", F.array(F.lit(1.0), F.lit(2.0)).alias("v"))
    assert models.kmeans_best_of(same, "v", 2, 3, 7).tolist() == [[1, 2]]


def test_neighbours_are_compared_with_close_groups_only(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 2))
    df = spark.createDataFrame([(i, v, i % 2) for i, v in enumerate(x.tolist())], "id long, v array<double>, y int")
    asked = df.filter("id % 40 = 0")
    got = {}
    for r in models.nearest_neighbours(df, asked, "id", "v", "y", 7).orderBy("qkey", "rank").collect():
        got.setdefault(r.qkey, []).append(r.nkey)
    assert got == {i: np.argsort(((x - x[i]) ** 2).sum(axis=1), kind="stable")[:7].tolist() for i in range(0, 4000, 40)}
    groups = models._near_groups(x, 256)
    assert sorted(np.concatenate(groups).tolist()) == list(range(4000)) and max(map(len, groups)) <= 256
    assert sum(np.ptp(x[g], axis=0).prod() for g in groups) < 2 * np.ptp(x, axis=0).prod()
