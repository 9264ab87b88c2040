import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from cohortlake.llm import fill_in_middle as fim


def plain(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= 90 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_class_counts():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 1000):
        classes = rng.integers(0, 4, size).astype(np.uint8)
        matrix = fim.WaveletMatrix(classes)
        for end in {0, size // 2, size}:
            assert [matrix.rank(c, end) for c in range(4)] == [(classes[:end] == c).sum() for c in range(4)]


def test_forms_of_odd_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "<", "é", "𝛂𝛃 x", "a <P> b", "<<", "<S", "line\nline\r\n\n", "word " * 30_000, "語" * 70_000]
    texts += ["".join(rng.choices("ab <>PSMé語𝛂\n'1", k=rng.randrange(80))) for _ in range(400)]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)] + [(None, "no id here", "x", 7), (3, "a repeated id", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, units int")
    made = fim.fill_in_middle(docs, 1)
    got = made.withColumn("restored", fim.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[1:] for r in got))) == sorted(repr((*plain(i, t), t or "")) for i, t, *_ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0), 1).count() == 0


def test_documents_job(spark, tiny):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = fim.fill_in_middle_job(spark, tiny).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *want, output = plain(r.doc_id, texts[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == want
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
