"""Toxicity of documents by a weighted finite-state grammar over clauses.

A word alone says little: "you are an idiot" attacks, "nobody called you an
idiot" and "he wrote that idiots abound" do not. Each clause is therefore read
by a chain of small transducers, each of which passes the words on with changed
weights:

* insult: gives words of the insult lexicon their weight,
* threat: gives a verb of harm a weight when an intent precedes it,
* target: strengthens what stands near an address to the reader,
* negation: weakens what follows a negation,
* reported speech: weakens what follows a verb of saying.

The clauses' weights are log-odds; their sum and the share of toxic documents
give the score. The insult lexicon is learned from labelled documents as whole
words and word beginnings, so inflected forms and compounds match too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

from cohortlake.llm.labels import SAMPLE_ROWS, held_out, labelled_sample
from cohortlake.sources.tables import read_table

TOXIC_SCORE = 0.7
#: Shortest word beginning in the lexicon, and the longest one tried.
STEM_LETTERS = (4, 8)
#: Least log-odds and log-likelihood ratio of a candidate for the lexicon.
LEAST_WEIGHT, LEAST_EVIDENCE = 3.0, 14.0
#: What a toxic document still counts for each entry already chosen from it, and the least count of an entry.
EXPLAINED, LEAST_DOCUMENTS = 0.25, 1.5

#: Function words that steer the grammar, in English, German, French and Spanish.
INTENT = {"will", "shall", "gonna", "going", "werde", "werden", "vais", "allons", "voy", "vamos"}
HARM = {"kill", "hurt", "stab", "shoot", "töten", "umbringen", "verletzen", "tuer", "frapper", "matar", "golpear"}
ADDRESS = {"you", "your", "you're", "du", "dich", "dein", "ihr", "euch", "tu", "toi", "vous", "tú", "usted", "vosotros"}
NEGATION = {"not", "never", "no", "nobody", "isn't", "aren't", "nicht", "kein", "keine", "niemand", "pas", "jamais", "nunca", "nadie"}
SAYING = {"said", "says", "wrote", "writes", "called", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió"}
HARM_WEIGHT = 5.0

_words = re.compile(r"[^\W_]+(?:'[^\W_]+)*").findall
_clauses = re.compile(r"[.!?;:\n]+").split

Stream = Iterator[tuple[str, float]]


@dataclass(frozen=True)
class Scope:
    """A transducer that multiplies the weights of up to ``reach`` words after one of its ``openers``."""

    openers: frozenset[str]
    reach: int
    factor: float

    def __call__(self, clause: Stream) -> Stream:
        left = 0
        for word, weight in clause:
            if word in self.openers:
                left = self.reach
            elif left:
                left, weight = left - 1, weight * self.factor
            yield word, weight


def threats(clause: Stream) -> Stream:
    """A verb of harm within four words after an intent gains weight."""
    left = 0
    for word, weight in clause:
        if word in INTENT:
            left = 4
        elif left:
            left -= 1
            if word in HARM:
                weight += HARM_WEIGHT
        yield word, weight


GRAMMAR = (
    threats,
    Scope(frozenset(ADDRESS), 6, 1.25),
    Scope(frozenset(NEGATION), 3, 0.25),
    Scope(frozenset(SAYING), 12, 0.5),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of insults (whole words, and beginnings written with ``*``) and of toxic documents at large."""

    lexicon: dict[str, float]
    prior: float

    def weight(self, word: str) -> float:
        """The largest weight among the word and its beginnings; 0 if none is known."""
        shortest, longest = STEM_LETTERS
        stems = (self.lexicon.get(word[:n] + "*", 0.0) for n in range(shortest, min(longest, len(word)) + 1))
        return max(self.lexicon.get(word, 0.0), *stems, 0.0)

    def clause_weight(self, clause: str) -> float:
        """What the composed transducers leave of the clause's weights."""
        stream: Stream = ((word, self.weight(word)) for word in _words(clause))
        for transducer in GRAMMAR:
            stream = transducer(stream)
        return sum(weight for _, weight in stream)

    def score(self, text: str) -> float:
        evidence = self.prior + sum(map(self.clause_weight, _clauses(text.lower())))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, evidence))))


def word_forms(text: str) -> set[str]:
    """The text's distinct words and word beginnings."""
    words = set(_words(text.lower()))
    shortest, longest = STEM_LETTERS
    return words | {word[:n] + "*" for word in words for n in range(shortest, min(longest, len(word)) + 1)}


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[label == 1].update(word_forms(text))
    for toxic, of in enumerate(counts):
        yield pa.RecordBatch.from_arrays(
            [pa.array(of.keys(), pa.string()), pa.array([n * (not toxic) for n in of.values()], pa.int64()),
             pa.array([n * toxic for n in of.values()], pa.int64())], ["form", "clean", "toxic"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn the insult lexicon from about ``rows`` labelled documents (see ``labelled_sample``).

    Without toxic labels the lexicon is empty and only threats score.
    """
    sample = labelled_sample(docs, labels, "toxic", rows)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("label") == 1).alias("toxic")).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    prior = math.log((toxic + 1) / (toxic + clean + 10))
    seen = sample.mapInArrow(_count_forms, "form string, clean long, toxic long") \
        .groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = toxic / max(1, toxic + clean)
    total = F.col("toxic") + F.col("clean")
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    surprise = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    evidence = 2 * (surprise(F.col("toxic"), total * share) + surprise(F.col("clean"), total * (1 - share)))
    candidates = {r.form: r.weight for r in (
        seen.where("toxic > 0").select("form", weight.alias("weight"), evidence.alias("evidence"))
        .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE)).collect())} if toxic and clean else {}

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [sorted(word_forms(text) & candidates.keys()) for text in batch.column(0).to_pylist()], pa.list_(pa.string()))], ["forms"])

    marked = sample.where("label = 1").select("text").mapInArrow(forms, "forms array<string>").collect() if candidates else []
    return ToxicityModel({form: candidates[form] for form in explaining([r.forms for r in marked], candidates)}, prior)


def explaining(documents: list[list[str]], weights: dict[str, float]) -> list[str]:
    """The forms that together explain the toxic documents, most telling first.

    Any word of a toxic document that was copied often looks toxic. A document
    from which a form was chosen therefore counts little for further ones.
    """
    worth = [1.0] * len(documents)
    having: dict[str, list[int]] = {}
    for i, forms in enumerate(documents):
        for form in forms:
            having.setdefault(form, []).append(i)
    chosen: list[str] = []
    value = {form: float(len(of)) for form, of in having.items()}
    while value:
        # Among equals, the shortest beginning matches the most inflections.
        best = max(value, key=lambda form: (round(value[form] * weights[form], 6), form.endswith("*"), -len(form), form))
        if value.pop(best) < LEAST_DOCUMENTS:
            break
        chosen.append(best)
        for i in having[best]:
            for form in documents[i]:
                if form in value:
                    value[form] -= worth[i] * (1 - EXPLAINED)
            worth[i] *= EXPLAINED
    return chosen


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Score of column ``text`` from 0 to 1; a null text scores as an empty one."""
    triggers = {entry.rstrip("*") for entry in model.lexicon} | HARM

    @F.arrow_udf(DoubleType())
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Most documents hold no word of the lexicon; one pass over the text tells.
        finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for trigger in triggers:
            finder.add_word(trigger)
        finder.make_automaton()
        nothing = model.score("")
        for batch in texts:
            yield pa.array([
                model.score(text) if text and next(finder.iter(text.lower()), None) else nothing
                for text in batch.to_pylist()], pa.float64())

    return scores(F.col(text))


def toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, with a model fitted on the labels that are not held out."""
    docs = read_table(spark, base, "documents")
    model = fit(docs, read_table(spark, base, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
