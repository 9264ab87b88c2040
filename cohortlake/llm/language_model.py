"""How expected each document's words are, by masked pseudo-likelihood.

A small network sees the words on both sides of a gap and predicts the word in
it. The log-probabilities of all words of a document, each with that word masked,
add up to the document's score. Fluent text scores high, scrambled words, tables
and noise score low.

The network predicts a word in two steps, both from its surroundings: first its
class, then its group within the class. The most frequent words have a class
each; the others share classes of equal weight. A word's share of its group, by
the counts of the whole corpus, does the rest. The many rare words are too many
for one machine's memory: a hash gives them their group, and their counts stay in
a table that is joined with the documents.

Words are looked up once. The network is trained on every word of every document:
in each round the tasks start from the same weights, learn from gaps in their own
documents, and their weights are averaged.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlake.llm.storage import numbered, saved
from cohortlake.sources.tables import read_table

#: Words that every task holds in memory, at most; the counts of rarer ones stay in a table.
VOCABULARY = 50_000
#: Steps of word counts in which the count of the last word held in memory is found, for each doubling.
COUNT_STEPS = 64
#: Classes, those up to the last word with its own, and the groups of each class.
CLASSES, OWN_CLASS, GROUPS = 72, 48, 64
#: Words seen on each side, the different words that are told apart there, and the size of the hidden layer.
WINDOW, CONTEXTS, HIDDEN = 2, 1024, 32
#: Each word is masked once in training, in one of the rounds.
ROUNDS, BATCH, RATE = 2, 4096, 0.1
#: Positions scored at once.
CHUNK = 32_768
#: Distinct words that a task counts before it passes them on.
COUNTED = 200_000

#: Cell of the text's edges. A cell is a group of a class; classes 1 to ``RARE_CLASSES`` are those of the rare words.
EDGE, RARE_CLASSES = 0, 8
RARE = RARE_CLASSES * GROUPS

#: Places of the words around a gap.
AROUND = np.array([k for k in range(-WINDOW, WINDOW + 1) if k])


class Numbers(dict[str, int]):
    """A number for each frequent word; a rare word gets that of its group."""

    def __missing__(self, word: str) -> int:
        return 1 + zlib.crc32(word.encode()) % RARE


@dataclass(frozen=True)
class Frequent:
    """The part of the vocabulary that every task holds: numbers, and for each number its cell and log-share of the cell.

    The log-share of a rare word's number is that of a word that occurs once.
    ``groups`` holds each group's log-share of its class.
    """

    numbers: Numbers
    cells: np.ndarray
    shares: np.ndarray
    groups: np.ndarray

    def read(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words, and a table with ``word`` and ``count`` of the rare ones that occur more than once."""

    frequent: Frequent
    rare: DataFrame


def split(text: str | None) -> list[str]:
    return (text or "").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` of every word in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "count"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(split(text.as_py()))
                if len(seen) >= COUNTED:
                    yield table()
                    seen.clear()
        yield table()

    return docs.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def vocabulary(docs: DataFrame, size: int = VOCABULARY) -> Vocabulary:
    """Count the words of all documents; up to ``size`` of the most frequent are held in memory.

    Words of about equal counts are held together or not at all.
    """
    counts = saved(word_counts(docs), "word-counts").withColumn("step", F.floor(F.log2("count") * COUNT_STEPS))
    least, held = math.inf, 0
    for r in sorted(counts.groupBy("step").count().collect(), reverse=True):
        held += r["count"]
        if held > size:
            break
        least = r.step
    frequent = F.col("step") >= least
    kept = sorted(counts.where(frequent).collect(), key=lambda r: (-r["count"], r.word))
    numbers = Numbers({r.word: i + 1 + RARE for i, r in enumerate(kept)})
    often = np.array([0.0] * (1 + RARE) + [r["count"] for r in kept])
    seldom = counts.where(~frequent)
    for r in seldom.groupBy((F.crc32(F.col("word").cast("binary")) % RARE).alias("group")).agg(F.sum("count").alias("count")).collect():
        often[1 + r["group"]] = r["count"]
    # Frequent words have a class each; the rest fill classes of equal weight in order, dealt over their groups.
    places = np.arange(len(often))
    classes = np.where(places <= RARE, (places + GROUPS - 1) // GROUPS, np.minimum(places - RARE + RARE_CLASSES, OWN_CLASS - 1))
    groups = np.where(places <= RARE, (places - 1) % GROUPS, 0)
    groups[0] = 0
    shared = RARE + OWN_CLASS - RARE_CLASSES
    if len(rest := often[shared:]):
        classes[shared:] = OWN_CLASS + np.minimum((np.cumsum(rest) - rest) / rest.sum() * (CLASSES - OWN_CLASS), CLASSES - OWN_CLASS - 1).astype(int)
        groups[shared:] = places[shared:] % GROUPS
    cells = classes * GROUPS + groups
    weight = np.bincount(cells, often, CLASSES * GROUPS)
    often[:1 + RARE] = 1
    with np.errstate(divide="ignore"):
        within = np.log(weight.reshape(CLASSES, GROUPS) / np.maximum(weight.reshape(CLASSES, GROUPS).sum(axis=1, keepdims=True), 1))
    shares = np.log(often / np.maximum(weight[cells], 1))
    return Vocabulary(Frequent(numbers, cells.astype(np.uint16), shares, np.maximum(within, -1e4).astype(np.float32)),
                      seldom.where(F.col("count") > 1).select("word", "count"))


def encoded(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """Every row's ``doc_id`` with its words looked up, written once for training and scoring.

    ``cells`` holds each word's cell (16 bits), ``shares`` the sum of the words'
    log-shares with rare words taken for such that occur once, ``rare`` how often
    it has each rare word, and ``row`` a number of the row.
    """
    known = docs.sparkSession.sparkContext.broadcast(words.frequent)
    rare = pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = known.value
        for batch in batches:
            cells, shares, others = [], [], []
            for text in batch.column(2):
                found = split(text.as_py())
                numbers = frequent.read(found)
                cells.append(frequent.cells[numbers].tobytes())
                shares.append(float(frequent.shares[numbers].sum()))
                others.append(list(Counter([found[i] for i in np.flatnonzero(numbers <= RARE).tolist()]).items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cells, pa.binary()), pa.array(shares, pa.float64()), pa.array(others, rare)],
                ["row", "doc_id", "cells", "shares", "rare"])

    return saved(
        numbered(docs.select(F.col("doc_id").cast("long"), "text"), "row").select("row", "doc_id", "text")
        .mapInArrow(look_up, "row long, doc_id long, cells binary, shares double, rare array<struct<word:string,times:long>>"), "encoded-words")


#: The context that each cell counts as: words with their own class are told apart, the others by their group.
CONTEXT_OF = np.arange(CLASSES * GROUPS)
CONTEXT_OF = np.where(
    (CONTEXT_OF // GROUPS > RARE_CLASSES) & (CONTEXT_OF // GROUPS < OWN_CLASS) | (CONTEXT_OF == EDGE),
    CONTEXT_OF // GROUPS, OWN_CLASS + CONTEXT_OF % (CONTEXTS - OWN_CLASS))


class Network:
    """Scores of a gap's classes and groups from the words around it: a table for each place, a hidden layer and two outputs.

    ``within`` holds each group's log-share of its class, from which the network's group scores depart.
    """

    shapes = ((2 * WINDOW * CONTEXTS, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,), (HIDDEN, GROUPS))

    def __init__(self, flat: np.ndarray, within: np.ndarray):
        self.flat, self.within = flat.astype(np.float32), within
        ends = np.cumsum([math.prod(shape) for shape in self.shapes])
        self.parts = [part.reshape(shape) for part, shape in zip(np.split(self.flat, ends[:-1]), self.shapes)]
        #: Classes of more than one group.
        self.several = (within > -1e4).sum(axis=1) > 1

    @classmethod
    def new(cls, within: np.ndarray) -> Network:
        size = sum(math.prod(shape) for shape in cls.shapes)
        return cls(np.random.default_rng(0).normal(0, 0.1, size), within)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        table, bias = self.parts[:2]
        total = table.take(around[:, 0], axis=0)
        for place in range(1, 2 * WINDOW):
            total += table.take(around[:, place], axis=0)
        total += bias
        return np.tanh(total, out=total)

    def class_scores(self, hidden: np.ndarray) -> np.ndarray:
        scores = hidden @ self.parts[2]
        scores += self.parts[3]
        return scores

    def group_scores(self, hidden: np.ndarray, classes: np.ndarray) -> np.ndarray:
        scores = hidden @ self.parts[4]
        scores += self.within.take(classes, axis=0)
        return scores

    def log_probabilities(self, around: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Log-probability of cell ``of`` in each gap: that of its class, and of its group within the class."""
        hidden, (classes, groups) = self.hidden(around), np.divmod(of, GROUPS)
        found = _chosen(self.class_scores(hidden), classes)
        several = np.flatnonzero(self.several[classes])
        found[several] += _chosen(self.group_scores(hidden.take(several, axis=0), classes[several]), groups[several])
        return found

    def gradient(self, around: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Of the mean negative log-probability."""
        hidden, (classes, groups) = self.hidden(around), np.divmod(of, GROUPS)
        wrong = _misses(self.class_scores(hidden), classes)
        several = np.flatnonzero(self.several[classes])
        seen = hidden.take(several, axis=0)
        inside = _misses(self.group_scores(seen, classes[several]), groups[several])
        wrong /= np.float32(len(of))
        inside /= np.float32(len(of))
        back = wrong @ self.parts[2].T
        back[several] += inside @ self.parts[4].T
        back *= 1 - hidden ** 2
        # Rows of the table that occur more than once are added up side by side. Short numbers are sorted fastest.
        rows = around.ravel().astype(np.uint16)
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.diff(rows[order].astype(np.int64), prepend=-1))
        table = np.zeros(self.shapes[0], np.float32)
        table[rows[order[first]]] = np.add.reduceat(back.take(order // (2 * WINDOW), axis=0), first, axis=0)
        return np.concatenate([table.ravel(), back.sum(axis=0), (hidden.T @ wrong).ravel(), wrong.sum(axis=0), (seen.T @ inside).ravel()])


def _chosen(scores: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Log-probability of the column ``of`` in each row of scores."""
    scores -= scores.max(axis=1, keepdims=True)
    chosen = scores[np.arange(len(of)), of]
    return chosen - np.log(np.exp(scores, out=scores).sum(axis=1))


def _misses(scores: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Each row's probabilities, less 1 in the column ``of``."""
    scores -= scores.max(axis=1, keepdims=True)
    wrong = np.exp(scores, out=scores)
    wrong /= wrong.sum(axis=1, keepdims=True)
    wrong[np.arange(len(of)), of] -= 1
    return wrong


class Gaps:
    """The words of some texts, and what is around each."""

    def __init__(self, texts: list[bytes]):
        edge = np.full(WINDOW, EDGE, np.uint16).tobytes()
        cells = np.frombuffer(edge + edge.join(texts) + edge, np.uint16)
        #: No word has the edge's cell.
        self.cells, self.places, self.contexts = cells, np.flatnonzero(cells), CONTEXT_OF[cells]

    def take(self, chosen: slice) -> tuple[np.ndarray, np.ndarray]:
        """For the chosen gaps, rows of the network's table for the words around them, and the cells of the words in them."""
        at = self.places[chosen]
        return self.contexts[at[:, None] + AROUND] + np.arange(2 * WINDOW) * CONTEXTS, self.cells[at].astype(np.int64)


def train(texts: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> Network:
    """Train on every word of all ``encoded`` texts, each masked in one round; without any words the first weights stay."""
    context = texts.sparkSession.sparkContext
    within = words.frequent.groups
    network = Network.new(within)
    for turn in range(rounds):
        start = context.broadcast(network.flat)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen, passed = Network(start.value.copy(), within), 0, 0
            steps = np.full(len(start.value), 1e-6, np.float32)
            for batch in batches:
                gaps = Gaps(batch.column(0).to_pylist())
                for k in range((turn + passed) % rounds, len(gaps.places), BATCH * rounds):
                    around, of = gaps.take(slice(k, k + BATCH * rounds, rounds))
                    change = own.gradient(around, of)
                    steps += change ** 2
                    own.flat -= RATE * change / np.sqrt(steps)
                    seen += len(of)
                passed += len(gaps.places)
            yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([own.flat.tobytes()], pa.binary())], ["gaps", "weights"])

        learned = texts.select("cells").mapInArrow(learn, "gaps double, weights binary").rdd.map(
            lambda r: (r.gaps, r.gaps * np.frombuffer(r.weights, np.float32).astype(float)))
        gaps, total = learned.treeAggregate((0.0, 0.0), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]))
        if gaps:
            network = Network(total / gaps, within)
    return network


def scored(texts: DataFrame, words: Vocabulary, network: Network) -> DataFrame:
    """``doc_id``, ``words``, ``log_likelihood`` (the sum over all words) and ``per_word`` of every row of ``encoded`` texts.

    Null and empty texts have no words, a sum of 0 and a null mean. Repeated rows
    score alike.
    """
    weights = texts.sparkSession.sparkContext.broadcast((network.flat, network.within))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(*weights.value)
        for batch in batches:
            sums = []
            for cells in batch.column(2).to_pylist():
                gaps = Gaps([cells])
                sums.append(sum(
                    float(own.log_probabilities(*gaps.take(slice(k, k + CHUNK))).sum(dtype=float)) for k in range(0, len(gaps.places), CHUNK)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sums, pa.float64()), *batch.columns[3:]],
                                             ["row", "doc_id", "seen", "words", "shares"])

    first = texts.select("row", "doc_id", "cells", (F.octet_length("cells") / 2).cast("long").alias("words"), "shares") \
        .mapInArrow(score, "row long, doc_id long, seen double, words long, shares double")
    # The shares take each rare word for one that occurs once; the join adds what its count makes of it.
    more = (
        texts.select("row", F.inline("rare")).join(words.rare, "word")
        .groupBy("row").agg(F.sum(F.col("times") * F.log("count")).alias("more")))
    return first.join(more, "row", "left") \
        .select("doc_id", "words", (F.col("seen") + F.col("shares") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood")) \
        .withColumn("per_word", F.when(F.col("words") > 0, F.col("log_likelihood") / F.col("words")))


def pseudo_likelihood_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pseudo-likelihood under a model trained on all documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    words = vocabulary(docs)
    texts = encoded(docs, words)
    return scored(texts, words, train(texts, words))
