import time

import numpy as np

from cohortlake.llm import neighbours


def plain(rows, queries, wanted=20):
    """Brute force over (id, vector) pairs."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for i, q in queries:
        scores = (vectors * np.array(q, float)).sum(axis=1)
        out[i] = [(int(ids[k]), scores[k]) for k in np.lexsort((ids, -scores)) if ids[k] != i][:wanted]
    return out


def recall(got, want):
    return np.mean([len({v for v, _ in got.get(q, [])} & {v for v, _ in best}) / len(best) for q, best in want.items() if best])


def collected(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


def test_recall_over_blocks_of_uneven_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((2000, 24)) * rng.uniform(0.2, 3, (2000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got, want = collected(neighbours.nearest(df, df.where("vec_id % 20 = 0"))), plain(rows, rows[::20])
    assert got.keys() == want.keys() and recall(got, want) >= 0.9
    assert all(abs(score - vectors[q] @ vectors[v]) < 1e-9 for q, found in got.items() for v, score in found)


def test_copies_and_odd_vectors(spark):
    nan = float("nan")
    rows = [(i, [1.0, 0.5, 0.1]) for i in range(60)] + [(100, [0.0, 1.0, 0.0]), (101, [-1.0, 0.0, 0.0])]
    odd = [(200, None), (220, [0.0, 0.0, 0.0]), (221, [1.0, None, 0.0]), (240, [nan, 1.0, 1.0]), (241, [float("inf"), 0.0, 0.0]), (260, []), (280, [1.0, 2.0]), (None, [9.0, 9.0, 9.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, score string")
    got = collected(neighbours.nearest(df, df.where("vec_id % 20 = 0")))
    want = plain(rows, [r for r in rows if r[0] % 20 == 0])
    assert {q: [v for v, _ in f] for q, f in got.items()} == {q: [v for v, _ in f] for q, f in want.items()}
    few = df.where("vec_id > 99")
    assert {q: len(f) for q, f in collected(neighbours.nearest(few, few.where("vec_id = 100"))).items()} == {100: 1}
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_repeated_rows_take_no_places(spark):
    vectors = np.random.default_rng(6).standard_normal((60, 8)).tolist()
    df = spark.createDataFrame(list(enumerate(vectors)) * 2, "vec_id long, embedding array<double>")
    got = collected(neighbours.nearest(df, df.where("vec_id % 20 = 0")))
    assert {q: len({v for v, _ in found}) for q, found in got.items()} == {0: 20, 20: 20, 40: 20}


def test_searching_costs_less_than_plain_products():
    vectors, ids = np.random.default_rng(8).standard_normal((20_000, 64)), np.arange(20_000)
    asked = ids[::100]
    started = time.thread_time()
    for query in asked:
        np.argpartition((vectors * vectors[query]).sum(axis=1), -20)
    products = time.thread_time() - started
    started = time.thread_time()
    found = neighbours.searched(ids, vectors, asked, vectors[asked], np.linalg.norm(vectors, axis=1).max(), 20)
    assert time.thread_time() - started < products
    got = {}
    for query, vector, score in zip(*(part.tolist() for part in found)):
        got.setdefault(query, []).append((vector, score))
    rows = list(enumerate(vectors))
    assert recall(got, plain(rows, [rows[i] for i in asked[:50]])) >= 0.9


def test_embeddings_job(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    want = plain(rows, [r for r in rows if r[0] % 20 == 0])
    assert recall(collected(neighbours.nearest_vectors_job(spark, small)), want) >= 0.9
