import hashlib

import numpy as np

from cairn.llm import centroids


def test_curve_steps_to_neighbours():
    """Cells in the order of the curve differ by one step in one dimension, and every cell has its own place."""
    for width, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * width), axis=-1).reshape(-1, width)
        places = [p.tobytes() for p in centroids.curve_places(cells, bits)]
        assert len(set(places)) == len(cells)
        walk = cells[sorted(range(len(cells)), key=places.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def plain(rows, k, rounds, seed):
    """k-means in plain integers; ``rows`` has (id, vector)."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    points = [list(v) for _, v in order[:k]]

    def assign():
        out = []
        for _, v in rows:
            far = [sum((a - b) ** 2 for a, b in zip(v, p)) for p in points]
            out.append((far.index(min(far)), min(far)))
        return out

    for _ in range(rounds):
        at = assign()
        for c in range(len(points)):
            own = [v for (_, v), (to, _) in zip(rows, at) if to == c]
            if own:
                points[c] = [sum(x) // len(own) for x in zip(*own)]
    at = assign()
    inertia = [sum(d for to, d in at if to == c) for c in range(len(points))]
    names = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    return sorted((i, c, d, inertia[c], sum(inertia), names[c]) for (i, _), (c, d) in zip(rows, at))


def test_matches_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(4)
    around = rng.integers(-900, 900, (6, 5))
    rows = [(i, (around[i % 6] + rng.integers(-60, 60, 5)).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)] + [rows[7]] * 2
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<long>, cluster string")
    for k, rounds in ((8, 10), (3, 1), (1, 2)):
        assert sorted(tuple(r) for r in centroids.cluster(df, 5, k, rounds).collect()) == plain(rows, k, rounds, 3)


def test_large_components_stay_exact(spark):
    big = 2**27
    rows = [(1, [big] * 4), (2, [-big] * 4), (3, [big - 1] * 4), (4, [0, 1, 2, 3])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert sorted(tuple(r) for r in centroids.cluster(df, 4, 2, 3).collect()) == plain(rows, 2, 3, 3)


def test_boxes_rule_out_far_centroids_only():
    rng = np.random.default_rng(5)
    ruled_out = 0
    for _ in range(200):
        points = rng.integers(-50, 50, (8, 3))
        rows = rng.integers(-50, 50, 3) + rng.integers(-9, 9, (20, 3))
        near = centroids.candidates(rows.min(axis=0), rows.max(axis=0), points)
        far = ((rows[:, None] - points) ** 2).sum(axis=2)
        assert set(np.flatnonzero((far == far.min(axis=1, keepdims=True)).any(axis=0))) <= set(near)
        ruled_out += 8 - len(near)
    assert ruled_out > 400


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [-inf, 0.0]), (6, [1.0]), (None, [1.0, 1.0]), (7, []), (8, [3e38, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", centroids.scaled("e", 1024).alias("vector"))
    got = centroids.cluster(df, 2).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in got] == [(1, 0, 0, 0)]
    assert got[0].centroid_sha256 == hashlib.sha256(b"512,-2").hexdigest()
    assert centroids.cluster(df.limit(0), 2).count() == 0
