"""Clusters of vectors around centroids, with distance bounds that age by net displacement.

Every vector keeps its distances to all centroids as of the round in which they were
last computed, and the centroids of all rounds are retained. A stored distance can
have changed by no more than the way from that old centroid to the present one. This
is never longer than the sum of the steps between, since centroids that wander back
cost nothing. Where the bounds prove that a vector's centroid is still the nearest, no
distance is computed; all others are compared exactly.

Since a bound can age over any number of rounds, a round only reads the vectors and
returns sums. The stored distances are written anew only after too many have failed.

All arithmetic that decides a result is on whole numbers, so results don't depend on
how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlake.llm.storage import saved
from cohortlake.sources.tables import read_table

DIMENSIONS = 64
#: Vectors are scaled by this and rounded down.
STEPS_PER_UNIT = 1024
CLUSTERS, ROUNDS = 8, 10
#: The share of vectors compared exactly in one round from which stored distances are renewed.
RENEWED_FROM = 0.1
#: Larger components could have squared distances beyond 64 bits.
LARGEST = 2**31 // 16 - 1
#: How much room the bounds leave for rounding.
ROUNDING = 1e-9

_POINTS = "vec_id long, point array<long>"
_STATE = f"{_POINTS}, cluster int, round int, distances array<double>"


def points(vectors: DataFrame, dimensions: int = DIMENSIONS, steps: int = STEPS_PER_UNIT) -> DataFrame:
    """``vec_id`` and ``point`` (whole numbers) of the complete vectors in ``vectors`` (``vec_id``, ``embedding``).

    Null vectors, those of another length and those with a null or non-finite
    component are left out. Other columns are ignored.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where((F.size(x) == dimensions) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(x, lambda c: F.floor(c.cast("double") * steps)).alias("point")))


def starting_centroids(pts: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points first in the order of a hash of seed and ``vec_id``, one per row; fewer if there are fewer points."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = pts.orderBy(order, "point").limit(clusters).collect()
    return np.array([r.point for r in rows], np.int64) if rows else np.empty((0, 0), np.int64)


def squared_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column per centroid."""
    out = np.empty((len(block), len(centroids)), np.int64)
    for j, centroid in enumerate(centroids):
        way = block - centroid
        out[:, j] = np.einsum("ij,ij->i", way, way)
    return out


def still_nearest(cluster: np.ndarray, rounds: np.ndarray, distances: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Where bounds prove that ``cluster`` is the only nearest of the latest centroids.

    ``history`` holds the centroids of every round; ``distances`` are those to
    the centroids of ``rounds``.
    """
    moved = np.sqrt(((history - history[-1]).astype(float) ** 2).sum(axis=2))[rounds]
    rows = np.arange(len(cluster))
    at_most = distances[rows, cluster] + moved[rows, cluster]
    at_least = distances - moved
    at_least[rows, cluster] = np.inf
    return at_most * (1 + ROUNDING) + ROUNDING < at_least.min(axis=1, initial=np.inf) * (1 - ROUNDING)


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _placed(batches: Iterator[pa.RecordBatch], history: np.ndarray) -> Iterator[tuple]:
    """Each batch's ids, points, clusters, rounds and distances after one assignment, and how many rows were compared exactly."""
    latest = len(history) - 1
    for batch in batches:
        if not batch.num_rows:
            continue
        block = _matrix(batch.column(1), np.int64)
        if batch.num_columns == 2:
            if np.abs(block).max() > LARGEST:
                raise ValueError(f"a component lies beyond {LARGEST} steps")
            cluster, rounds = np.zeros((2, len(block)), np.int32)
            distances = np.zeros((len(block), history.shape[1]))
            failed = np.ones(len(block), bool)
        else:
            cluster, rounds = (batch.column(i).to_numpy().copy() for i in (2, 3))
            distances = _matrix(batch.column(4), float).copy()
            failed = ~still_nearest(cluster, rounds, distances, history)
        exact = squared_distances(block[failed], history[-1])
        cluster[failed], rounds[failed], distances[failed] = exact.argmin(axis=1), latest, np.sqrt(exact)
        yield batch.column(0), block, cluster, rounds, distances, int(failed.sum())


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _renewed(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block, cluster, rounds, distances, _ in _placed(batches, history):
            yield pa.RecordBatch.from_arrays(
                [ids, _lists(block), pa.array(cluster, pa.int32()), pa.array(rounds, pa.int32()), _lists(distances)],
                ["vec_id", "point", "cluster", "round", "distances"])
    return run


def _sums(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per task and cluster: its points, how many of them failed their bounds, and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = np.zeros(history.shape[1], np.int64), np.zeros(history.shape[1:], np.int64)
        compared = np.zeros(len(size), np.int64)
        for _, block, cluster, _, _, failed in _placed(batches, history):
            compared[0] += failed
            for j in np.unique(cluster):
                own = cluster == j
                size[j] += own.sum()
                total[j] += block[own].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(size)), pa.int32()), pa.array(size), pa.array(compared), _lists(total)],
            ["cluster", "size", "compared", "total"])
    return run


def _distances_to_own(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block, cluster, *_ in _placed(batches, history):
            way = block - history[-1][cluster]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster, pa.int32()), pa.array(np.einsum("ij,ij->i", way, way))], ["vec_id", "cluster", "distance"])
    return run


def clustered(pts: DataFrame, start: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every point, and the final centroids.

    Each round gives every point to its nearest centroid, the first of equally near
    ones, and moves each centroid to the mean of its points, rounded down. A
    centroid without points stays. Points are placed once more at the end. Null
    and repeated ids are rows like any other. Components beyond ``LARGEST`` raise an error.
    """
    history = start[np.newaxis]
    state = saved(pts.mapInArrow(_renewed(history), _STATE), "distances")
    for _ in range(rounds):
        sums = state.mapInArrow(_sums(history), "cluster int, size long, compared long, total array<long>")
        # One row per cluster, however many points there are.
        found = sums.groupBy("cluster").agg(
            F.sum("size"), F.sum("compared"), *(F.sum(F.get("total", F.lit(i))) for i in range(start.shape[1]))).collect()
        latest = history[-1].copy()
        for cluster, size, _, *total in found:
            if size:
                latest[cluster] = [x // size for x in total]
        history = np.concatenate([history, latest[np.newaxis]])
        if sum(r[2] for r in found) > RENEWED_FROM * sum(r[1] for r in found):
            state = saved(state.mapInArrow(_renewed(history), _STATE), "distances")
    return state.mapInArrow(_distances_to_own(history), "vec_id long, cluster int, distance long"), history[-1]


def clustered_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Every complete vector's cluster, its squared distance, and the sums and centroid of its cluster."""
    pts = saved(points(read_table(spark, base, "embeddings")), "points")
    placed, centroids = clustered(pts, starting_centroids(pts, CLUSTERS, seed=3))
    placed = saved(placed, "clusters")
    hashes = [(j, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = {r.cluster: r.cluster_inertia for r in sums}
    facts = spark.createDataFrame([(j, inertia.get(j, 0), sum(inertia.values()), h) for j, h in hashes],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return placed.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
