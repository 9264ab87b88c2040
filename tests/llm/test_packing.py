import binascii
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlake.llm import packing

TEXTS = [
    "Plain words, and MORE words.", "", None, "don't we'll rock'n'roll it's", "Ünïcödé straße éclair ½² 12ab34",
    "tabs\tand\nlines\x1fodd space", "<|endoftext|> inside<|startoftext|>text", "word " * 6000, "漢字かな交じり文 🙂🙂",
    "x" * 5000, "Plain words, and MORE words.",
]


@pytest.fixture(scope="module")
def pieces(spark):
    rows = [(i, t, "extra", 7) for i, t in enumerate(TEXTS)] + [(None, "no id", "e", 1), (0, "same id", "e", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(3)
    return packing.pack(docs, packing.word_tokenizer_path()).collect()


def test_ids_equal_the_tokenizers_own(pieces):
    tokenizer = Tokenizer.from_file(packing.word_tokenizer_path())
    for i, text in enumerate(TEXTS[1:], 1):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert {p.doc_tokens for p in own} == {len(want)}
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()


def test_every_letter_alone_and_inside_a_word():
    letters = [c for c in map(chr, range(0x20000)) if c.isalpha()]
    words = [*letters, *(f"ab{c}cd" for c in letters), "İstanbul", "İİ", "DİYARBAKIR"]
    path = packing.word_tokenizer_path()
    with open(path, encoding="utf-8") as file:
        got = packing.WordEncoder(file.read()).encode([f"on {word} off" for word in words])
    want = Tokenizer.from_file(path).encode_batch_fast([f"on {word} off" for word in words], add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [encoding.ids for encoding in want]


def _own_ids(texts):
    tokenizer = Tokenizer.from_file(packing.word_tokenizer_path())
    return [encoding.ids for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_marks_beside_letters_make_no_new_words():
    with open(packing.word_tokenizer_path(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = ["One two.\nOne, (two) one-two; two3 one...", "two! one"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == _own_ids(texts)
    assert {word for word in encoder.known if any(c.isalpha() for c in word)} == {"one", "two"}


def test_mixtures_of_letters_marks_and_spaces():
    # Made-up strings of characters that meet in unusual ways.
    parts = ["a", "B", "s", "t", "ll", "é", "e\u0301", "İ", "Σ", "ß", "漢", "'", "’", ",", ".", "=", "\u0338", "\u0301", "<", "|", "<|", "|>", "<|endoftext|>",
             "_", "-", "^", "`", "~", "{", "0", "7", "½", "Ⅷ", " ", "\n", "\t", "\x1f", "\x85", "\xa0", "\u2028", "🙂", "\u200d", "\0"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(20_000)]
    with open(packing.word_tokenizer_path(), encoding="utf-8") as file:
        got = packing.WordEncoder(file.read()).encode(texts)
    assert [(text, np.frombuffer(ids, "<u4").tolist()) for text, ids in zip(texts, got)] == list(zip(texts, _own_ids(texts)))


def test_sequences_are_gapless_and_full(pieces):
    end = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert sorted(end) == list(range(len(end)))
    assert all(n == packing.SEQUENCE_TOKENS for s, n in end.items() if s != max(end))


def test_sequences_hold_their_pieces_in_order(spark, pieces):
    got = packing.sequences(spark.createDataFrame(
        pieces, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")).collect()
    assert sum(s.length for s in got) == sum(p.length for p in pieces)
    for s in got:
        own = sorted((p for p in pieces if p.sequence_id == s.sequence_id), key=lambda p: p.offset)
        assert s.ids == b"".join(p.ids for p in own) and s.doc_ids == [p.doc_id for p in own]


def test_empty_table_gives_no_pieces(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), packing.word_tokenizer_path()).count() == 0


def test_checksums_of_documents(spark, tiny):
    rows = packing.packed_documents_job(spark, tiny).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(packing.word_tokenizer_path())
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[:300]:
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert binascii.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
