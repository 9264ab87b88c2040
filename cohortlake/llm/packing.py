"""Packing of documents into fixed-length token sequences by concatenating and cutting.

All documents' ids form one long stream, in the order of the input partitions,
and the stream is cut every ``length`` ids. Every sequence but the last is
therefore full, and a document that crosses a cut continues in the next
sequence. Positions come from two passes of prefix sums: each partition numbers
its documents from 0 as it tokenises them, and the partitions' totals, one row
each, give the offset at which a partition begins in the stream.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer, normalizers

from cohortlake.llm.storage import saved
from cohortlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Words whose ids a task remembers before it starts afresh (about 150 MB).
REMEMBERED_WORDS = 1_000_000

_letters_and_rest = re.compile(r"[^\W\d_]+|[\W\d_]+").findall

#: Where a letter meets an ASCII digit or mark other than the apostrophe, from either side; no token crosses these places.
BORDERS = (r"([a-z])([!-&(-@\[-`{-~])", r"([!-&(-@\[-`{-~])([a-z])")


class WordEncoder:
    """Ids of whole texts, tokenising each distinct word once.

    For tokenizers that drop white space, lower-case, never join letters with
    other characters and mark the end of a word in its last piece. A text's ids
    are then its words' ids in turn. Words with an apostrophe, a special token,
    characters not in composed form or a letter that is several characters in
    lower case (the capital I with a dot) go through the tokenizer unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Composed letters without white space need no other step before they are cut into pieces.
        self.letter_tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letter_tokenizer.normalizer = normalizers.Lowercase()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        plain = pa.array(texts, pa.string())
        # Only A to Z are lowered here, so that a capital at a sentence's start makes no new word.
        split = pc.ascii_lower(plain)
        for border in BORDERS:
            split = pc.replace_substring_regex(split, border, r"\1 \2")
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(plain, "<|"), plain, split))
        coded = words.flatten().dictionary_encode()
        ids = pa.array(self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(coded.indices)), b"").to_pylist()

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        ids = [self.known.get(word) for word in words]
        new = [i for i, known in enumerate(ids) if known is None]
        self._learn([words[i] for i in new])
        for i in new:
            ids[i] = self.known[words[i]]
        return ids

    def _learn(self, words: list[str]) -> None:
        runs: dict[str, None] = {}
        mixed: list[tuple[str, list[str]]] = []
        unsplit: list[str] = []
        for word in words:
            if word.isascii() and word.isalpha():
                runs[word] = None
            elif "'" in word or "<|" in word or not word.isascii() and (
                    len(word.lower()) != len(word) or not unicodedata.is_normalized("NFC", word)):
                unsplit.append(word)
            elif word.isalpha():
                runs[word] = None
            else:
                parts = _letters_and_rest(word)
                mixed.append((word, parts))
                runs.update(dict.fromkeys(part for part in parts if part not in self.known))
        letters = [run for run in runs if run.isalpha()]
        unsplit += [run for run in runs if not run.isalpha()]
        if letters:
            ids = np.array(self.letter_tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            packed, start = ids.tobytes(), 0
            for run, end in zip(letters, ends.tolist(), strict=True):
                self.known[run] = packed[start:end]
                start = end
        for word, encoding in zip(unsplit, self.tokenizer.encode_batch_fast(unsplit, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, "<u4").tobytes()
        for word, parts in mixed:
            self.known[word] = b"".join(map(self.known.__getitem__, parts))


#: One per Python worker and vocabulary, so that tasks share the words they have met.
_encoders: dict[str, WordEncoder] = {}


def _tokenise(tokenizer_json) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        text = tokenizer_json.value
        encoder = _encoders.get(text) or _encoders.setdefault(text, WordEncoder(text))
        part, start, end = TaskContext.get().partitionId(), 0, np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for rows in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                ids = [x + end for x in encoder.encode([x or "" for x in rows.column(1).to_pylist()])]
                tokens = [len(x) // 4 for x in ids]
                *starts, start = accumulate(tokens, initial=start)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(tokens, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "part_start", "doc_tokens", "ids"])
    return run


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents (``doc_id``, ``text``) with their places in the packed sequences.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit). Each document ends
    with the end-of-document id, so null and empty texts give one id. Rows with
    equal or null ``doc_id`` are packed one by one; other columns are ignored;
    no rows give no sequences.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    tokens = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _tokenise(tokenizer_json), "doc_id long, part int, part_start long, doc_tokens long, ids binary"), "tokens")

    # One row per partition of the input, however long the texts are.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    first = F.col("base") + F.col("part_start")
    pieces = (
        tokens.join(F.broadcast(parts), "part")
        .select("doc_id", "doc_tokens", "ids", first.alias("first"))
        .withColumn("sequence_id", F.explode(F.expr(
            f"sequence(first div {length}, (first + doc_tokens - 1) div {length})")))
        .withColumn("start", F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("first")))
        .withColumn("length", F.least("doc_tokens", (F.col("sequence_id") + 1) * length - F.col("first")) - F.col("start"))
    )
    return pieces.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id",
        (F.col("first") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
        F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"))


def sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``length``, ``doc_ids`` and ``ids`` in order.

    A sequence gathers at most as many pieces as it has ids. Pieces that fill a
    sequence alone, as most of a long document's do, need no shuffle.
    """
    full = F.col("length") == length
    parts = F.expr("array_sort(collect_list(struct(offset, doc_id, length, ids)))")
    shared = (
        pieces.where(~full).groupBy("sequence_id").agg(parts.alias("p"))
        .select("sequence_id", F.expr("aggregate(p.length, 0L, (a, x) -> a + x)").alias("length"),
                F.col("p.doc_id").alias("doc_ids"), F.expr("aggregate(p.ids, cast('' as binary), (a, x) -> a || x)").alias("ids")))
    return pieces.where(full).select("sequence_id", "length", F.array("doc_id").alias("doc_ids"), "ids").unionByName(shared)


def word_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in the packed sequences, with a checksum of each piece's ids."""
    return pack(read_table(spark, base, "documents"), word_tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
