"""Nearest vectors by inner product, with collision-counting hashing.

Every vector is projected onto a set of random lines. Around a query, a window on
each line is widened step by step; this stands for hashing anew with wider buckets.
A vector within the windows' radius falls into most of them, so only vectors that
collide with the query often enough are verified exactly. The search ends when the
radius has passed the last of the neighbours asked for.

One more coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance. Vectors are searched in blocks of bounded size,
each against blocks of queries, and a query's best of each block are merged. Within
a block, places on the lines are single bytes and collisions are counted for many
queries and vectors at once. The best found so far set the radius for the rest, one
step wider than they need, so that few neighbours at the rim are missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortlake.sources.tables import read_table

NEIGHBOURS = 20
QUERY_STEP = 20
#: Vectors and queries that one task holds at once.
BLOCK_VECTORS, BLOCK_QUERIES = 50_000, 20_000
#: Vectors and queries whose collisions are counted together, so that the counts stay in the processor's cache.
TILE_VECTORS, TILE_QUERIES = 2_000, 64
#: Lines, and the share of them on which a vector must collide to be verified.
LINES, COLLISIONS = 40, 0.72
#: Half a window's width over the radius; a vector at the radius collides on 0.79 of the lines.
WINDOW = 1.25
#: The first radius, over the vectors' length, and how much each step widens it.
FIRST_RADIUS, WIDER = 0.8, 1.15
#: Places on a line per vector length. The 256 places reach to four lengths on both sides, and the outermost hold all beyond.
PLACES = 32
#: More than what single precision adds to or takes from a product of vectors of length 1.
ROUNDING = 1e-5

_FOUND = "query_id long, vec_id long, score double"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _places(at: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(at * PLACES) + 128, 0, 255).astype(np.uint8)


class Queries:
    """Some queries and the ``wanted`` best vectors found for each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, wanted: int):
        self.ids, self.vectors, self.wanted = ids, vectors, wanted
        self.sizes = np.linalg.norm(vectors, axis=1)
        self.units = vectors / self.sizes[:, None]
        #: Of each neighbour found: the query's number, the vector's id and their inner product.
        self.of, self.found, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        #: The last wanted neighbour's product, once query and vectors have length 1.
        self.worst = np.full(len(ids), -np.inf)

    def add(self, of: np.ndarray, found: np.ndarray, scores: np.ndarray, length: float) -> None:
        of, found, scores = (np.concatenate(both) for both in ((self.of, of), (self.found, found), (self.scores, scores)))
        order = np.lexsort((found, -scores, of))
        of = of[order]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        best = rank < self.wanted
        self.of, self.found, self.scores = of[best], found[order][best], scores[order][best]
        last = rank[best] == self.wanted - 1
        self.worst[self.of[last]] = self.scores[last] / length / self.sizes[self.of[last]]


class CollisionIndex:
    """Places of some vectors, none longer than ``length``, on the lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float):
        self.ids, self.vectors, self.length = ids, vectors, length
        self.lines = np.random.default_rng(vectors.shape[1]).standard_normal((LINES, vectors.shape[1] + 1))
        units = vectors / length
        last = np.sqrt(np.maximum(0.0, 1 - (units ** 2).sum(axis=1)))
        self.places = _places(self.lines @ np.column_stack([units, last]).T)
        self.units = units.astype(np.float32)

    def collide(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Whether each vector falls into enough of the windows around each query's ``centres``."""
        low = _places(centres - WINDOW * radius[:, None])
        width = _places(centres + WINDOW * radius[:, None]) - low
        hits, above, inside = np.zeros((3, len(centres), len(self.ids)), np.uint8)
        for line, places in enumerate(self.places):
            # What lies below the window wraps round to large numbers.
            np.subtract(places, low[:, line, None], out=above)
            np.less_equal(above, width[:, line, None], out=inside.view(bool))
            hits += inside
        return hits >= math.ceil(COLLISIONS * LINES)

    def search(self, queries: Queries) -> None:
        """Add about the best vectors here, but the queries' own, to what the queries have found."""
        centres = queries.units @ self.lines[:, :-1].T
        # Most vectors collide with some of the queries, so one product of all is quicker than one for each collision.
        scores = queries.units.astype(np.float32) @ self.units.T
        shared = np.flatnonzero(np.isin(self.ids, queries.ids))
        query, own = np.nonzero(queries.ids[:, None] == self.ids[shared])
        scores[query, shared[own]] = -np.inf

        # The squared distance to the last one wanted is 2 - 2 * worst, once both have length 1.
        worst, near = queries.worst.copy(), np.empty(scores.shape, bool)
        known, searching, radius = np.flatnonzero(worst > -np.inf), np.flatnonzero(worst == -np.inf), FIRST_RADIUS
        near[known] = self.collide(centres[known], WIDER * np.sqrt(np.maximum(0.0, 2 - 2 * worst[known])))
        while len(searching):
            near[searching] = met = self.collide(centres[searching], np.full(len(searching), radius))
            if len(self.ids) >= queries.wanted:
                worst[searching] = np.partition(np.where(met, scores[searching], -np.inf), -queries.wanted, axis=1)[:, -queries.wanted]
            searching = searching[(2 - 2 * worst[searching] > (radius / WIDER) ** 2) & ~met.all(axis=1)]
            radius *= WIDER

        # Products of length 1 are at least -1; a query's own rows have none.
        limit = np.maximum(worst - ROUNDING, -2).astype(np.float32)
        of, at = np.divmod(np.flatnonzero(near & (scores >= limit[:, None])), len(self.ids))
        # Equal vectors must get equal products, so the best are summed again in one fixed order.
        step = max(1, 4_000_000 // self.vectors.shape[1])
        exact = [(self.vectors[at[k:k + step]] * queries.vectors[of[k:k + step]]).sum(axis=1) for k in range(0, len(at), step)]
        queries.add(of, self.ids[at], np.concatenate([np.empty(0), *exact]), self.length)


def searched(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, length: float, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and inner products of about the ``wanted`` best of ``vectors``, none longer than ``length``, for each query."""
    some = [Queries(query_ids[k:k + TILE_QUERIES], queries[k:k + TILE_QUERIES], wanted) for k in range(0, len(queries), TILE_QUERIES)]
    for k in range(0, len(vectors), TILE_VECTORS):
        index = CollisionIndex(ids[k:k + TILE_VECTORS], vectors[k:k + TILE_VECTORS], length)
        for own in some:
            index.search(own)
    return np.concatenate([q.ids[q.of] for q in some]), np.concatenate([q.found for q in some]), np.concatenate([q.scores for q in some])


def nearest(vectors: DataFrame, queries: DataFrame, wanted: int = NEIGHBOURS) -> DataFrame:
    """The ``wanted`` nearest found of ``vectors`` for each of ``queries`` (both ``vec_id``, ``embedding``).

    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id. A query does not find rows of
    its own id, and repeated rows count once. Rows with a null id, and vectors that are null, zero or hold null
    or non-finite components take no part; vectors of different dimensions don't
    meet. Other columns are ignored.
    """
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    columns = [F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("dimension")]
    vectors, queries = (df.select("vec_id", "embedding").where(usable).distinct().select(*columns) for df in (vectors, queries))
    norm = F.sqrt(F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x))
    rows, length = vectors.agg(F.count("*"), F.max(norm)).first()
    blocks, parts = math.ceil(rows / BLOCK_VECTORS) or 1, math.ceil(queries.count() / BLOCK_QUERIES) or 1
    length = (length or 1.0) * (1 + 1e-12)

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(found) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.table(dict(zip(("query_id", "vec_id", "score"), searched(
            found["vec_id"].to_numpy(), _matrix(found["embedding"]), asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), length, wanted))))

    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    key = ["dimension", "block", "part"]
    found = (
        vectors.select("*", own, every(parts).alias("part")).groupBy(*key)
        .cogroup(queries.select("*", part, every(blocks).alias("block")).groupBy(*key)).applyInArrow(search, _FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """The nearest vectors of every twentieth id."""
    vectors = read_table(spark, base, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
