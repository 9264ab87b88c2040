import hashlib
import random

import pytest

from cohortlake.llm import repeated_passages as rp


def plain(docs):
    """Every document's words, removed count and kept words, from a table of all windows."""
    seen, out = {}, {}
    split = {i: (t or "").encode().split() for i, t in docs}
    for i in sorted(split):
        words, gone = split[i], set()
        for start in range(len(words) - rp.WINDOW + 1):
            if seen.setdefault(tuple(words[start:start + rp.WINDOW]), (i, start)) != (i, start):
                gone.update(range(start, start + rp.WINDOW))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def test_automaton_knows_all_runs():
    rng = random.Random(1)
    for letters in (2, 4):
        automaton, texts = rp.SuffixAutomaton(), []
        for _ in range(25):
            text = rng.choices(range(letters), k=rng.randrange(1, 14))
            runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
            want = [max((n for n in range(1, end + 1) if tuple(text[end - n:end]) in runs), default=0) for end in range(1, len(text) + 1)]
            assert automaton.matches(text) == want
            automaton.add(text)
            texts.append(text)


@pytest.mark.parametrize("crowded,shard", [(2_000, 4_000), (2_000, 20), (3, 20), (0, 4_000)])
def test_equals_table_of_all_windows(spark, crowded, shard):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    common = [rng.choices(vocabulary, k=n) for n in (19, 20, 21, 30, 60)]
    docs = []
    for i in range(160):
        words = rng.choices(vocabulary, k=rng.randrange(40))
        for _ in range(rng.randrange(4)):
            at, passage = rng.randrange(len(words) + 1), list(rng.choice(common))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            words[at:at] = passage[rng.randrange(3):]
        docs.append((i * 7 - 300, rng.choice([" ", "\n", " \t "]).join(words)))
    docs += [(2000 + i, docs[3][1]) for i in range(5)]
    docs += [(3000, "a " * 70), (3001, "a b " * 50), (3002, "b a " * 50), (3003, None), (3004, ""), (3005, "é " * 19), (3006, "a b c " * 30)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, place string, copy int").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in rp.without_repeats(frame, crowded, shard).collect()}
    want = plain(docs)
    assert {i: r for i, r in got.items() if want[i] != r} == {} and len(got) == len(docs)
    assert sum(r[1] > 0 for r in want.values()) > 60


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(None, text), (5, text), (5, text), (5, text + " more"), (6, "short")]
    got = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in rp.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [("5", 25, 25), ("5", 25, 25), ("5", 26, 25), ("6", 1, 0), ("None", 25, 0)]
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_job(spark, tiny):
    want = plain([(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()])
    got = {r.doc_id: r for r in rp.without_repeats_job(spark, tiny).collect()}
    assert len(got) == len(want)
    for i, (n_words, n_removed, kept) in want.items():
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (n_words, n_removed, hashlib.sha256(kept.encode()).hexdigest())
