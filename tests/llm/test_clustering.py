import hashlib
import math

import numpy as np
import pytest

from cohortlake.llm import clustering


def plain(points, start, rounds):
    """Every distance of every round, in whole numbers."""
    centroids = [list(map(int, c)) for c in start]

    def place():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids)) for p in points]

    for _ in range(rounds):
        placed = place()
        for j in range(len(centroids)):
            own = [p for p, (_, k) in zip(points, placed) if k == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return place(), centroids


def test_bounds_never_keep_a_wrong_centroid():
    rng = np.random.default_rng(1)
    block = rng.integers(-50, 50, (500, 3))
    history = np.cumsum(rng.integers(-6, 7, (6, 5, 3)) * (np.arange(6) > 0)[:, None, None] + rng.integers(-40, 40, (5, 3)) * (np.arange(6) == 0)[:, None, None], axis=0)
    kept = 0
    for seen in range(6):
        old = clustering.squared_distances(block, history[seen])
        new = clustering.squared_distances(block, history[-1])
        cluster = old.argmin(axis=1)
        sure = clustering.still_nearest(cluster, np.full(len(block), seen), np.sqrt(old), history)
        assert (new[sure].argmin(axis=1) == cluster[sure]).all()
        kept += sure.sum()
    assert kept > 500


@pytest.mark.parametrize("renewed_from", [0.0, 0.1, 2.0])
def test_equals_plain_rounds(spark, monkeypatch, renewed_from):
    monkeypatch.setattr(clustering, "RENEWED_FROM", renewed_from)
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.integers(-9, 9, (150, 4)), rng.integers(-9, 9, (50, 4)) + 12, np.full((30, 4), 3)]).tolist()
    start = np.array([points[0], points[1], points[1], [10**6] * 4, points[180]])
    pts = spark.createDataFrame(list(enumerate(points)), "vec_id long, point array<long>").repartition(3)
    got, centroids = clustering.clustered(pts, start, 6)
    want, want_centroids = plain(points, start, 6)
    assert centroids.tolist() == want_centroids
    assert {r.vec_id: (r.distance, r.cluster) for r in got.collect()} == dict(enumerate(want))


def test_incomplete_vectors_and_few_of_them(spark):
    whole = [0.5, -0.0001]
    rows = [(1, whole, 5), (2, None, 5), (3, [], 5), (4, [1.0], 5), (5, [1.0, None], 5), (6, [1.0, math.nan], 5), (7, [math.inf, 1.0], 5),
            (None, [2.0, 2.0], 5), (1, whole, 5)]
    pts = clustering.points(spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int"), 2)
    assert sorted(map(str, (tuple(r) for r in pts.collect()))) == ["(1, [512, -1])", "(1, [512, -1])", "(None, [2048, 2048])"]
    got, _ = clustering.clustered(pts, clustering.starting_centroids(pts, 8, 3), 2)
    assert sorted((str(r.vec_id), r.distance) for r in got.collect()) == [("1", 0), ("1", 0), ("None", 0)]


def test_vectors_job(spark, tiny):
    embeddings = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()}
    points = {i: [math.floor(1024 * x) for x in v] for i, v in embeddings.items() if v and len(v) == 64 and None not in v and all(map(math.isfinite, v))}
    start = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]
    want, centroids = plain(list(points.values()), start, 10)
    rows = {r.vec_id: r for r in clustering.clustered_vectors_job(spark, tiny).collect()}
    assert {i: (r.distance, r.cluster) for i, r in rows.items()} == dict(zip(points, want))
    for r in rows.values():
        assert r.inertia == sum(d for d, _ in want)
        assert r.cluster_inertia == sum(d for d, j in want if j == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert clustering.clustered_vectors_job(spark, str(tmp_path)).count() == 0
