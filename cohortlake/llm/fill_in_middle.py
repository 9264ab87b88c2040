"""Fill-in-middle training texts: documents whose middle is moved to their end.

A document is cut twice between words or other characters, and its parts are put
in an order that lets a model read what comes before and after a gap before it
writes the gap. Cuts are drawn from a hash of the document's id, so every run
gives the same texts.

To find a cut, the text's bytes are sorted into four classes and kept in a wavelet
matrix, which counts any class before any position. The counts of the classes that
begin a unit add up to the units before a position, and bisection on that sum finds
where a given unit ends; the count of continuation bytes turns bytes into characters.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortlake.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, those that are rearranged; of these, those that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

#: Classes of UTF-8 bytes. The last two begin a unit: a run of letters A to Z, or one other character.
CONTINUATION, LATER_LETTER, FIRST_LETTER, OTHER = range(4)
_is_letter = np.zeros(256, bool)
_is_letter[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class BitRanks:
    """Counts of set bits before a position, from one stored count per 64 bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[:len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def rank(self, end: int) -> int:
        word, bit = divmod(end, 64)
        return int(self.before[word]) + (int(self.words[word]) & ((1 << bit) - 1)).bit_count()


class WaveletMatrix:
    """Counts of a class before any position of a sequence of classes 0 to 3."""

    def __init__(self, classes: np.ndarray):
        self.planes: list[tuple[int, BitRanks, int]] = []
        for digit in (1, 0):
            ones = classes >> digit & 1 == 1
            self.planes.append((digit, BitRanks(ones), len(ones) - int(ones.sum())))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, wanted: int, end: int) -> int:
        start = 0
        for digit, bits, zeros in self.planes:
            ones_start, ones_end = bits.rank(start), bits.rank(end)
            if wanted >> digit & 1:
                start, end = zeros + ones_start, zeros + ones_end
            else:
                start, end = start - ones_start, end - ones_end
        return end - start


def byte_classes(data: np.ndarray) -> np.ndarray:
    letter = _is_letter[data]
    later = letter.copy()
    later[:1] = False
    later[1:] &= letter[:-1]
    classes = np.where(letter, FIRST_LETTER, OTHER).astype(np.uint8)
    classes[later] = LATER_LETTER
    classes[data & 0xC0 == 0x80] = CONTINUATION
    return classes


def cut_lengths(text: str, draw: int, other_draw: int) -> tuple[int, int, int]:
    """The text's units, and the characters before and between the two drawn cuts."""
    data = np.frombuffer(text.encode(), np.uint8)
    matrix = WaveletMatrix(byte_classes(data))

    def units(end: int) -> int:
        return matrix.rank(FIRST_LETTER, end) + matrix.rank(OTHER, end)

    total = units(len(data))
    ends = [bisect_left(range(1, len(data) + 1), unit + 1, key=units)
            for unit in sorted((draw % (total + 1), other_draw % (total + 1)))]
    first, second = (end - matrix.rank(CONTINUATION, end) for end in ends)
    return total, first, second - first


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("units", "prefix_chars", "middle_chars")]))
def _cuts(texts: pa.Array, draws: pa.Array, other_draws: pa.Array) -> pa.Array:
    found = [cut_lengths(text.as_py(), draw, other) for text, draw, other in zip(texts, draws.to_pylist(), other_draws.to_pylist())]
    columns = zip(*found) if found else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, seed: int) -> DataFrame:
    """``doc_id``, ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``form`` says how ``output`` is built: ``psm`` is prefix, suffix, middle, each
    after its marker; ``spm`` is suffix, prefix, middle; ``plain`` is the text as it
    was, with null lengths. Empty texts and texts that hold a marker stay plain. A null text
    counts as empty and a null ``doc_id`` draws as an empty one; rows that repeat
    an id draw alike. Other columns are ignored.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(draws, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (h3 % 100 >= REARRANGED)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= text.contains(marker)
    rows = docs.select("doc_id", text.alias("text"), _cuts(text, h1, h2).alias("cut"),
                       F.when(plain, "plain").when(h4 % 100 < SUFFIX_FIRST, "spm").otherwise("psm").alias("form"))

    first, middle = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    parts = {
        PREFIX: F.col("text").substr(F.lit(1), first),
        MIDDLE: F.col("text").substr(first + 1, middle),
        SUFFIX: F.col("text").substr(first + middle + 1, F.length("text")),
    }

    def joined(*order: str) -> Column:
        return F.concat(*(part for marker in order for part in (F.lit(marker), parts[marker])))

    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id", "cut.units", "form", F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "psm", joined(PREFIX, SUFFIX, MIDDLE)).when(F.col("form") == "spm", joined(SUFFIX, PREFIX, MIDDLE))
        .otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text, from a training text and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm = F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2))
    spm = F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_job(spark: SparkSession, base: str) -> DataFrame:
    """Form and part lengths of every document's training text, with hashes of that text and of the text rebuilt from it."""
    rows = fill_in_middle(read_table(spark, base, "documents"), seed=1)
    return rows.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
