"""Text quality by naive Bayes support vectors.

A linear classifier on n-gram indicators, each scaled by the log ratio of how
often the good and the bad documents have it, fitted with hinge loss by dual
coordinate descent. Naive Bayes tells at once which n-grams matter; the support
vectors correct it where n-grams come together.

The n-grams run over the words' forms rather than the words, of which most are
rare: letters are cut down to their case, other characters stay, and a word that
repeats the one before it is marked. That shows lists and tables, symbols among
the words, shouting and repetition in any language.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

from cohortlake.llm.labels import SAMPLE_ROWS, held_out, labelled_sample
from cohortlake.sources.tables import read_table

GOOD_SCORE = 0.5
#: Fewest sampled documents with an n-gram of a model.
LEAST_DOCUMENTS = 5
#: The hinge loss' weight, and passes over the sample.
COST, PASSES = 1.0, 20
#: Words whose form a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

REPEATED, LINE = "=", "/"
_lower, _upper, _digits = re.compile(r"[^\W\d_A-Z]+"), re.compile(r"[A-Z]+"), re.compile(r"\d+")
#: Up to four characters that come more than three times in a row.
_again = re.compile(r"(.{1,4}?)\1{3,}")


def word_form(word: str) -> str:
    """``a`` for lower-case letters, ``A`` for a capital, ``AA`` for several, ``0`` for digits; what repeats is kept three times."""
    word = _upper.sub(lambda m: "A" if len(m[0]) == 1 else "AA", word)
    return _again.sub(r"\1\1\1", _digits.sub("0", _lower.sub("a", word)))


class Grams:
    """Distinct n-grams of one to three word forms of a text."""

    def __init__(self) -> None:
        self.forms: dict[str, str] = {}

    def __call__(self, text: str) -> set:
        if len(self.forms) > REMEMBERED_WORDS:
            self.forms.clear()
        known, forms = self.forms, []
        for line in text.split("\n"):
            before = None
            for word in line.split():
                if word == before:
                    forms.append(REPEATED)
                    continue
                form = known.get(word)
                if form is None:
                    form = known[word] = word_form(word)
                forms.append(form)
                before = word
            forms.append(LINE)
        return {*forms, *zip(forms, forms[1:]), *zip(forms, forms[1:], forms[2:])}


def _key(gram: str | tuple[str, ...]) -> str:
    return gram if isinstance(gram, str) else " ".join(gram)


@dataclass(frozen=True)
class QualityModel:
    """A weight for each n-gram, and the bias."""

    weights: dict[str | tuple[str, ...], float]
    bias: float

    def score(self, grams: set) -> float:
        """The margin as a probability; documents have as much to say, however long they are."""
        found = [self.weights[gram] for gram in grams if gram in self.weights]
        margin = self.bias + sum(found) / math.sqrt(max(1, len(found)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, 2 * margin))))


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent.

    Row ``i`` has ``values[i]`` at the places ``rows[i]`` and the class
    ``signs[i]`` (1 or -1). Each step solves one row's dual variable exactly,
    within 0 and the class's cost; the rarer class costs more.
    """
    rng = np.random.default_rng(0)
    weights, dual = np.zeros(size), np.zeros(len(rows))
    most = COST * len(rows) / (2 * np.where(signs > 0, max(1, (signs > 0).sum()), max(1, (signs < 0).sum())))
    norms = np.array([value @ value for value in values])
    for _ in range(PASSES):
        for i in rng.permutation(np.flatnonzero(norms)).tolist():
            gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), most[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return weights


def _sample_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = Grams()
    for batch in batches:
        for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([sorted(map(_key, grams(text))) for text in rows.column(0).to_pylist()], pa.list_(pa.string())),
                 rows.column(1)], ["grams", "label"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on about ``rows`` labelled documents (see ``labelled_sample``).

    With labels of one class only, or none, every document gets the same score,
    which keeps it.
    """
    sample = labelled_sample(docs, labels, "quality", rows).mapInArrow(_sample_grams, "grams array<string>, label int").persist()
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return QualityModel({}, 1.0)
    # Their number is bounded by the sample.
    seen = sorted(
        sample.select("label", F.explode("grams").alias("gram")).groupBy("gram")
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
        .where(F.col("good") + F.col("bad") >= LEAST_DOCUMENTS).collect())
    ratios = np.log([(r.good + 1) / (good + 2) for r in seen]) - np.log([(r.bad + 1) / (bad + 2) for r in seen])
    places = {r.gram: i for i, r in enumerate(seen)}
    found, signs = [], []
    for row in sample.toLocalIterator():
        found.append(np.array([places[gram] for gram in row.grams if gram in places], np.int32))
        signs.append(1 if row.label == 1 else -1)
    sample.unpersist()
    # The last place holds the bias.
    bias = len(places)
    values = [np.append(ratios[own] / math.sqrt(max(1, len(own))), 1.0) for own in found]
    weights = descend([np.append(own, bias) for own in found], values, np.array(signs), bias + 1)
    key = lambda gram: gram if " " not in gram else tuple(gram.split(" "))
    return QualityModel({key(gram): float(weights[i] * ratios[i]) for gram, i in places.items()}, float(weights[bias]))


def quality(model: QualityModel, text: str = "text") -> Column:
    """Score of column ``text`` from 0 to 1; a null text scores as an empty one."""

    @F.arrow_udf(DoubleType())
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grams = Grams()
        for batch in texts:
            yield pa.array([model.score(grams(text.as_py() or "")) for text in batch], pa.float64())

    return scores(F.col(text))


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, with a model fitted on the labels that are not held out."""
    docs = read_table(spark, base, "documents")
    model = fit(docs, read_table(spark, base, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), quality(model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
