import hashlib
import random

from pyspark.sql import functions as F

from cohortlake.llm import fingerprints


def test_anchors_depend_on_their_words_alone(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(500)}" for _ in range(400)]
    texts = [words, words[:150] + ["new"] + words[150:], ["other"] * 3 + words[100:300], [f"v{i}" for i in range(400)]]
    rows = spark.createDataFrame([(" ".join(t),) for t in texts], "text string").select(fingerprints.fingerprint(F.col("text"))).collect()
    own, inserted, passage, other = (set(r[0]) for r in rows)
    assert 0.25 * 400 < len(own) < 0.55 * 400  # two in five, as the smallest of five is at an edge
    assert len(own & inserted) >= len(own) - 10 and len(own & passage) >= 60 and not own & other


def test_likeness_of_short_and_odd_texts(spark):
    texts = [None, "", " \n ", "one", "one", "one two three", "é " * 40_000, "x" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fingerprints.fingerprint(F.col("text")).alias("f"))
    pairs = rows.alias("a").crossJoin(rows.alias("b")).select("a.i", "b.i", fingerprints.likeness(F.col("a.f"), F.col("b.f"))).collect()
    like = {(i, j): x for i, j, x in pairs}
    assert like[0, 1] == like[1, 2] == like[3, 4] == 1 and like[0, 3] == like[3, 5] == 0
    assert all(like[i, i] == 1 for i in range(len(texts)))


def test_next_text_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 7)
    ids = random.Random(2).sample(range(-10**6, 10**12), 90)
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in ids] + [(None, None, "x"), (ids[0], "a repeated id", "x")], "doc_id long, text string, range string")
    got = {(r.doc_id, r.text): r.next_text for r in fingerprints.with_next_text(docs).collect()}
    order = sorted(((i, f"text {i}") for i in ids), reverse=True)
    place = order.index((ids[0], f"text {ids[0]}"))
    order.insert(place, (ids[0], "a repeated id"))
    order.append((None, ""))
    assert got == {row: after[1] for row, after in zip(order, order[1:] + order[:1])}
    assert fingerprints.with_next_text(docs.limit(0)).count() == 0
    assert fingerprints.with_next_text(docs.where("doc_id is null")).first().next_text == ""


def test_documents_job(spark, tiny):
    texts = dict(sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()), reverse=True))
    after = dict(zip(texts, [*list(texts.values())[1:], next(iter(texts.values()))]))
    rows = fingerprints.edited_fingerprints_job(spark, tiny).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        cut = len(text) // 3
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[r.doc_id][:cut]).encode()).hexdigest()
    long = [r for r in rows if r.n_chars > 500]
    assert sum(r.near_edited > max(0.4, r.near_next) for r in long) >= 0.95 * len(long)
    prints = {}
    for r in rows:
        assert prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
