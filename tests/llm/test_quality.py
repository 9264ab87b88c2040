import numpy as np
import pytest

from cohortlake.llm import quality


def test_forms_and_repeats():
    assert [quality.word_form(w) for w in ("word", "Word,", "WORD!!", "x9.5", "é|", "&&&")] == ["a", "Aa,", "AA!!", "a0.0", "a|", "&&&"]
    assert quality.word_form("a-1/b-2/" * 9 + "End") == "a-0/a-0/a-0/Aa" and quality.word_form("http://some.site/Page") == "a://a.a/Aa"
    grams = quality.Grams()
    assert ("a", "=", "=") in grams("so so so") and ("a", "/") in grams("so") and grams("") == {"/"}


def test_descent_finds_the_largest_margin():
    # One feature and a bias: the best separating point of -1 and 3 is 1, at a slope of 1/2.
    rows = [np.array([0, 1])] * 2
    quality_weights = quality.descend(rows, [np.array([3.0, 1.0]), np.array([-1.0, 1.0])], np.array([1, -1]), 2)
    assert quality_weights @ [3, 1] == pytest.approx(1, abs=1e-2) and quality_weights @ [-1, 1] == pytest.approx(-1, abs=1e-2)


def test_odd_rows(spark):
    """Made-up rows: good ones in sentences, bad ones in bars."""
    rows = [(i, "Some words are here, and more. " * (i % 5 + 1) if i % 3 else "x | y | z | " * (i % 4 + 1), "src") for i in range(200)]
    docs = spark.createDataFrame(rows + [(None, None, None), (7, "", "s"), (8, "w" * 100_000, "s"), (9, "a | b | c", "s")], "doc_id long, text string, label string")
    marks = spark.createDataFrame([(i, int(i % 3 > 0) if i != 4 else None) for i in range(200)], "doc_id long, quality int")
    model = quality.fit(docs, marks)
    scored = docs.select("text", quality.quality(model).alias("s")).collect()
    assert len(scored) == 204 and all(0 <= r.s <= 1 for r in scored)
    assert all((r.s >= 0.5) == ("|" not in r.text) for r in scored if r.text and len(r.text) < 1000)
    assert quality.fit(docs, marks.limit(0)).score(set()) >= 0.5 and quality.fit(docs.limit(0), marks).weights == {}


def test_held_out_documents(spark, small):
    rows = quality.quality_job(spark, small).join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
