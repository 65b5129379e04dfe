"""Forests grown in tasks: against a plain recursive tree, and the laws of the searches that use them."""

import numpy as np
from cairn.operators import models as mx


def plain_tree(x, y, how, level=0):
    """Prediction function of one tree that compares every cut of every feature."""
    n = len(y)
    mean = y.mean()
    best = (np.inf, None, None)
    if n >= how.min_split and (how.depth == 0 or level < how.depth) and y.min() < y.max():
        for f in range(x.shape[1]):
            known = np.unique(x[:, f])
            for cut in (known[:-1] + known[1:]) / 2:
                low = x[:, f] <= cut
                if min(low.sum(), (~low).sum()) >= how.min_leaf:
                    cost = sum(((side - side.mean()) ** 2).sum() for side in (y[low], y[~low]))
                    best = min(best, (cost, f, cut))
    if best[1] is None:
        return lambda row: mean
    _, f, cut = best
    low = x[:, f] <= cut
    left, right = plain_tree(x[low], y[low], how, level + 1), plain_tree(x[~low], y[~low], how, level + 1)
    return lambda row: left(row) if row[f] <= cut else right(row)


def check_best(rows, score, *others):
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0][score] == max(r[score] for r in rows)
    assert all((r[c] is not None) == r.best for r in rows for c in others)
    return best[0]


def test_tree_of_numbers_is_unpruned(spark):
    rows = spark.range(40).selectExpr("double(id) a", "double(id % 3) b", "double(id * id) y").checkpoint()
    assert all(r.prediction == r.y for r in mx.tree_numbers(rows, rows, ["a", "b"], "y").collect())


def test_forest_votes_on_classes(spark):
    rows = spark.range(400).selectExpr("double(id) a", "double(id % 7) b", "int(id >= 200) y").checkpoint()
    scored = mx.forest_classes(rows, rows, ["a", "b"], "y", trees=20).collect()
    assert all(0 <= r.probability <= 1 and r.prediction == float(r.probability > 0.5) for r in scored)
    assert sum(r.prediction == r.y for r in scored) >= 390
