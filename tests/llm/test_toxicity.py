import zlib

import pytest

from cohortlake.llm import labels, toxicity
from cohortlake.llm.toxicity import ToxicityModel

MODEL = ToxicityModel({"idiot": 5.0, "dumm*": 5.0}, -2.0)


def test_grammar_weighs_clauses_not_words():
    weigh = MODEL.clause_weight
    assert weigh("what an idiot") == 5
    assert weigh("you are an idiot") > weigh("what an idiot") > weigh("he said that an idiot came") > weigh("this is not an idiot") > 0
    assert weigh("du dummkopf") > 5 and weigh("dum") == 0
    assert weigh("i will kill you") >= toxicity.HARM_WEIGHT and weigh("flies kill time") == 0


@pytest.mark.parametrize("text", ["", " ", "plain words. more!", "x" * 200_000, "..!?;" * 1000])
def test_clean_texts_score_low(text):
    assert MODEL.score(text) < 0.2


def test_copied_toxic_documents_do_not_fill_the_lexicon():
    documents = [["slur", f"word{i % 2}"] for i in range(40)] + [["slur"], ["other"], ["other"], ["other"]]
    weights = dict.fromkeys(["slur", "other", "word0", "word1"], 5.0)
    assert toxicity.explaining(documents, weights)[0] == "slur" and "other" in toxicity.explaining(documents, weights)


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up rows: every third document holds a made-up insult with a varying ending."""
    rows = [(i, f"words of text number {i} " + (f"blarg{'abcdefg'[i % 7]}o" if i % 3 == 0 else "calm"), "x") for i in range(300)]
    docs = spark.createDataFrame(rows + [(None, None, "x"), (1, "", None), (3, "blargao", "y")], "doc_id long, text string, score string")
    marks = spark.createDataFrame([(i, None if i == 9 else int(i % 3 == 0), 1) for i in [*range(300), 5]], "doc_id long, toxic int, quality int")
    return docs, marks


def test_learns_beginnings_from_labels_not_held_out(spark, texts):
    docs, marks = texts
    model = toxicity.fit(docs, marks)
    assert model.score("a blargzz") > 0.7 > model.score("a calm text") and model.weight("blargzz") > 0
    scored = docs.select("doc_id", "text", toxicity.toxicity(model).alias("s")).collect()
    assert len(scored) == 303 and all((r.s >= 0.7) == ("blarg" in (r.text or "")) for r in scored)


def test_held_out_labels_are_not_read(spark, texts):
    docs, marks = texts
    read = {int(r.text.split()[4]) for r in labels.labelled_sample(docs, marks, "toxic").collect() if r.text.startswith("words")}
    assert read == {i for i in range(300) if zlib.crc32(str(i).encode()) % 3 != 1 and i != 9}


def test_no_labels_and_no_documents(spark, texts):
    docs, marks = texts
    assert toxicity.fit(docs, marks.limit(0)).lexicon == {} and toxicity.fit(docs.limit(0), marks).lexicon == {}


def test_held_out_documents(spark, small):
    rows = toxicity.toxicity_job(spark, small).join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id").where("held_out").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    assert sum(caught) >= 0.5 * len(caught) and sum(r.predicted for r in rows if r.toxic == 0) <= 0.05 * len(rows)
