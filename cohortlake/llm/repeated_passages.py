"""Removal of passages that occur earlier in the corpus, found with suffix automata.

A passage is repeated if at least ``WINDOW`` consecutive words of it start somewhere
earlier: in a document with a smaller id, or earlier in the same one. Text is compared
with a suffix automaton of reference passages, which tells for every word how long a
match ends there; a match as long as the window covers words to remove.

An automaton of the whole corpus fits nowhere, and comparing every document with every
shard of it would grow with the square of the corpus. So the shards are made of what
can match. Of the short word groups inside each window, the one with the smallest hash
is its anchor; equal windows have equal anchors. Neighbouring windows mostly share one,
and with their anchor they make a passage of up to 32 words. Passages whose anchor
occurs once are in no shard. Equal passages count once: all but the first are repeats.
What is left are first occurrences of different passages with equal anchors, which
meet in the shard of their anchor and are streamed through its automaton in order.

An anchor with very many different passages, such as the edge of a text that a large
part of all documents contain, has its passages split into single windows instead,
which are spread by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlake.llm.storage import saved
from cohortlake.sources.tables import read_table

WINDOW = 20
#: Words of an anchor.
ANCHOR = 5
#: Different passages of one anchor up to which they meet in a shard.
CROWDED = 2_000
#: Passages of a shard, on average (about 60 MB as an automaton).
SHARD_PASSAGES = 4_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class SuffixAutomaton:
    """All runs of words in the texts added so far."""

    def __init__(self) -> None:
        self.follow: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.follow.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the longest run that ``word`` makes of ``state``'s, taken out of ``target`` if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, dict(self.follow[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.follow[state].get(word) == target:
            self.follow[state][word] = part
            state = self.link[state]
        return part

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            known = self.follow[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.follow[state]:
                self.follow[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.follow[state][word])
            last = new

    def matches(self, words: list[int]) -> list[int]:
        """For each word, the length of the longest known run that ends there."""
        state = size = 0
        out = []
        for word in words:
            while state and word not in self.follow[state]:
                state = self.link[state]
                size = self.length[state]
            target = self.follow[state].get(word)
            state, size = (0, 0) if target is None else (target, size + 1)
            out.append(size)
        return out


class RunHashes:
    """Hashes of any runs of a text's words."""

    _powers = np.ones((2, 1), np.uint64)

    def __init__(self, words: list[bytes]):
        self.words = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        if len(words) >= RunHashes._powers.shape[1]:
            factors = np.full((2, 2 * len(words)), [[_BASE], [_INVERSE]], np.uint64)
            factors[:, 0] = 1
            RunHashes._powers = np.multiply.accumulate(factors, axis=1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(self.words * self._powers[0, :len(words)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self._powers[1, start]
        for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xD6E8FEB86659FD93)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return mixed ^ (mixed >> np.uint64(32))


def passages(hashes: RunHashes) -> tuple[np.ndarray, ...]:
    """For each passage of a text: its anchor, its own hash, its first word and how many windows it has."""
    windows = len(hashes.words) - WINDOW + 1
    grams = np.arange(len(hashes.words) - ANCHOR + 1)
    order = hashes.of(grams, grams + ANCHOR)
    least = np.lib.stride_tricks.sliding_window_view(order, WINDOW - ANCHOR + 1).argmin(axis=1) + np.arange(windows)
    start = np.flatnonzero(np.diff(least, prepend=-1))
    size = np.diff(start, append=windows)
    return order[least[start]].view(np.int64), hashes.of(start, start + size + WINDOW - 1).view(np.int64), start, size


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of every document; ``place`` is the document's ``copy`` number and the passage's first word."""
    for batch in batches:
        for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            found = []
            for doc, copy, text in zip(*(column.to_pylist() for column in rows.columns)):
                words = text.encode().split()
                if len(words) >= WINDOW:
                    anchor, content, start, size = passages(RunHashes(words))
                    found.append(np.stack([anchor, content, np.full(len(start), doc), (copy << 32) + start, size]))
            columns = np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "doc", "place", "size"])


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashed words of the passages asked for; those of crowded anchors as single windows without words."""
    for batch in batches:
        for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            out: list[tuple] = []
            for doc, copy, text, wanted in zip(*(column.to_pylist() for column in rows.columns)):
                hashes = RunHashes(text.encode().split())
                for passage in wanted:
                    start, size = passage["place"] & 0xFFFFFFFF, passage["size"]
                    if passage["crowded"]:
                        first = np.arange(start, start + size)
                        out += ((window, doc, (copy << 32) + i, 1, None) for i, window in
                                zip(first.tolist(), hashes.of(first, first + WINDOW).view(np.int64).tolist()))
                    else:
                        out.append((passage["anchor"], doc, passage["place"], size, hashes.words[start:start + size + WINDOW - 1].tobytes()))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["anchor", "doc", "place", "size", "words"])


def _found_earlier(shard: pa.Table) -> pa.Table:
    """Maximal runs of a shard's windows that an earlier passage of the shard holds."""
    reference, out = SuffixAutomaton(), []
    for row in shard.sort_by([("doc", "ascending"), ("place", "ascending")]).select(["doc", "place", "size", "words"]).to_pylist():
        words = np.frombuffer(row["words"], np.uint64).tolist()
        known = np.array(reference.matches(words)[WINDOW - 1:]) >= WINDOW
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False)).reshape(-1, 2)
        out += ((row["doc"], row["place"] + start, end - start) for start, end in edges.tolist())
        if not known.all():
            reference.add(words)
    columns = list(zip(*out)) or [()] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["doc", "place", "size"])


def _identified(docs: DataFrame) -> DataFrame:
    """Null ids count as the smallest; a repeated id with another text is a document of its own."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"),
                       F.xxhash64(text).bitwiseAND(F.lit(2**31 - 1)).alias("copy"), text.alias("text"))


def _per_document(rows: DataFrame, *columns: str | Column) -> DataFrame:
    return rows.groupBy("doc", F.shiftright("place", 32).alias("copy")).agg(F.collect_list(F.struct(*columns)).alias("found"))


def repeated_windows(docs: DataFrame, crowded: int = CROWDED, shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """``doc``, ``place`` and ``size``: runs of windows that start earlier in the corpus too; ``docs`` as by ``_identified``."""
    found = saved(docs.select("doc", "copy", "text").mapInArrow(
        _anchored, "anchor long, content long, doc long, place long, size long"), "passages")
    # Most anchors occur once; nothing else of their passages is moved again. Counts are
    # written before they are joined, so that Spark may split the join of a very common anchor.
    often = saved(found.groupBy("anchor").agg(F.count("*").alias("rows")).where("rows > 1").select("anchor"), "common-anchors")
    repeated = saved(found.join(often, "anchor"), "repeated-anchors")

    # Equal passages have equal anchors, so the passage's own hash is key enough.
    different = saved(repeated.groupBy("content").agg(
        F.min(F.struct("doc", "place", "size", "anchor")).alias("first"), F.count("*").alias("copies")), "different-passages")
    copies = (repeated.select("content", "doc", "place", "size").join(different.where("copies > 1").select("content", "first"), "content")
              .where("doc != first.doc or place != first.place").select("doc", "place", "size"))

    firsts = different.select("first.*")
    contents = saved(firsts.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1"), "contested-anchors")
    compared = firsts.join(contents, "anchor").withColumn("crowded", F.col("contents") > crowded)
    wanted = _per_document(compared, "place", "size", "anchor", "crowded")
    compared = saved(docs.join(wanted, ["doc", "copy"]).select("doc", "copy", "text", "found").mapInArrow(
        _with_words, "anchor long, doc long, place long, size long, words binary"), "first-passages")
    shards = max(1, compared.where("words is not null").count() // shard_passages)
    earlier = (compared.where("words is not null").groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"))
               .applyInArrow(_found_earlier, "doc long, place long, size long"))

    windows = compared.where("words is null")
    first = windows.groupBy("anchor").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    single = windows.join(first, "anchor").where("doc != first.doc or place != first.place").select("doc", "place", "size")
    return copies.union(earlier).union(single)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            n_words, n_removed, kept = [], [], []
            for text, runs in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                words = text.encode().split()
                n_words.append(len(words))
                if runs:
                    stays = np.ones(len(words), bool)
                    for run in runs:
                        start = run["place"] & 0xFFFFFFFF
                        stays[start:start + run["size"] + WINDOW - 1] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, crowded: int = CROWDED, shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the words that stay, as ``text`` with single spaces, of every document.

    Words are divided by ASCII white space and compared unchanged. Null texts have
    no words. A null ``doc_id`` comes before all others. Rows that repeat both id
    and text are one document and get the same result; texts that share an id are
    ordered by a hash. Other columns are ignored.
    """
    named = _identified(docs)
    runs = _per_document(repeated_windows(named, crowded, shard_passages), "place", "size")
    return (named.join(runs, ["doc", "copy"], "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "found")
            .mapInArrow(_kept, "doc_id long, n_words long, n_removed long, text string"))


def without_repeats_job(spark: SparkSession, base: str) -> DataFrame:
    """How many words each document has and loses, and a hash of what stays."""
    kept = without_repeats(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
