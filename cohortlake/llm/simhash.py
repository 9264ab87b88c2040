"""Near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Two fingerprints that differ in at most four bits agree in at least four of
their eight bytes. An inverted index on positional bytes brings such pairs
together: an entry has the fingerprints with the same bytes at three positions. 20
of the 56 choices of three positions are enough, as any four positions contain one
of them. For each pair in an entry all shared positional bytes are tallied, and
only pairs that share at least four have their bits compared.

Equal fingerprints are one entry, however many documents have them. An entry
with too many different fingerprints for one task is left to a second exact way:
two fingerprints are within four bits of each other if and only if some value is
within two bits of both, so each is linked to the values around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType

from cohortlake.llm.storage import fresh_name, numbered, saved
from cohortlake.operators.graph import components
from cohortlake.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Positional bytes that fingerprints within that distance share at least.
LEAST_SHARED = 8 - MAX_DISTANCE
#: Fingerprints of one index entry that a task compares with each other; larger entries take the other exact way.
COMPARED_TOGETHER = 5_000


def fingerprint(text: str | None) -> int:
    """The text's SimHash as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    size = min(SHINGLE_WORDS, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[start:end - 1], HASH_SEED)
                       for start, end in zip([0, *ends], ends[size - 1:])], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(text.as_py()) for text in texts], pa.int64())


def indexed_places() -> list[tuple[int, ...]]:
    """Choices of three of the eight byte positions, one of which is in any four positions.

    The positions are dealt to three parts in a circle. A choice has three of one
    part, or two of one part and one of the next.
    """
    def chosen(places: tuple[int, ...]) -> bool:
        parts = [place % 3 for place in places]
        return any(parts.count(part) + (parts.count((part + 1) % 3) == 1) == 3 for part in range(3))

    return [places for places in combinations(range(8), 3) if chosen(places)]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group of fingerprints, a link from every connected one to the first that reaches it."""
    for batch in batches:
        found: list[np.ndarray] = []
        for group in batch.column(0):
            left = group.values.to_numpy()
            while len(left) > 1:
                root, left = left[0], left[1:]
                reached = [root]
                while reached and len(left):
                    apart = left ^ reached.pop()
                    near = np.count_nonzero(apart.view(np.uint8).reshape(-1, 8) == 0, axis=1) >= LEAST_SHARED
                    near[near] = np.bitwise_count(apart[near].view(np.uint64)) <= MAX_DISTANCE
                    if near.any():
                        found.append(np.stack([np.full(near.sum(), root), left[near]]))
                        reached += left[near].tolist()
                        left = left[~near]
        a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _around(value: str) -> Column:
    """All values within two bits of column ``value``."""
    flips = [0, *(1 << i for i in range(64)), *((1 << i) | (1 << j) for i, j in combinations(range(64), 2))]
    signed = np.array(flips, np.uint64).view(np.int64).tolist()
    return F.transform(F.lit(signed), lambda flip: F.col(value).bitwiseXOR(flip))


def linked_fingerprints(fingerprints: DataFrame, compared_together: int = COMPARED_TOGETHER) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct values ``fp`` within four bits of each other."""
    masks = [sum(0xFF << 8 * place for place in places) for places in indexed_places()]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    entries = fingerprints.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(mask)) for mask in signed))).alias("places", "bytes"))
    size = F.count("*").over(Window.partitionBy("places", "bytes"))
    shared = saved(entries.withColumn("size", size).where("size > 1"), "shared-bytes")

    compared = (
        shared.where(F.col("size") <= compared_together)
        .groupBy("places", "bytes").agg(F.sort_array(F.collect_list("fp")).alias("fps"))
        .select("fps").distinct()
        .mapInArrow(_links, "a long, b long"))
    crowded = shared.where(F.col("size") > compared_together).select("fp").distinct()
    around = crowded.select("fp", F.explode(_around("fp")).alias("near"))
    least = around.groupBy("near").agg(F.min("fp").alias("least"), F.count("*").alias("size")).where("size > 1")
    return compared.union(around.join(least, "near").where("fp != least").select("fp", "least"))


def near_copies(docs: DataFrame, compared_together: int = COMPARED_TOGETHER) -> DataFrame:
    """``doc_id``, ``fp``, ``root`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``fp``).

    Documents whose fingerprints differ in at most four bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links. Null ids
    are never the smallest; a component with null ids only has a null id. ``root``
    is a fingerprint that no other component has, also where ids repeat. Other
    columns are kept.
    """
    distinct = saved(docs.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = components(linked_fingerprints(distinct, compared_together))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return docs.join(rooted.join(groups, "root").select("fp", "root", "component_id"), "fp")


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``doc_id`` and fingerprint ``fp`` of every document; a null text counts as empty."""
    return saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _fingerprints("text").alias("fp")), "simhash")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` and its text are copies too. All columns are kept.
    """
    row, fp = fresh_name(docs, "row_number"), fresh_name(docs, "simhash")
    marked = saved(numbered(docs, row).withColumn(fp, _fingerprints("text")), "documents")
    copies = near_copies(marked.select("doc_id", F.col(row).alias("row"), F.col(fp).alias("fp")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = copies.groupBy("root").agg(first.alias(row)).select(row)
    return marked.join(kept, row, "left_semi").select(*docs.columns)


def near_copies_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest id among its near copies."""
    copies = near_copies(fingerprinted(read_table(spark, base, "documents")))
    return copies.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
