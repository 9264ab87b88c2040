"""Document fingerprints from closed syncmers.

A text's words are hashed, and every run of six words is looked at through its
five runs of two. If the smallest of these lies at the run's start or end, the
six words are an anchor. Whether they are depends on them alone, so an edit moves
no anchor elsewhere in the text, and any long enough passage that two texts share
has anchors at the same distances in both. A fingerprint lists each anchor with
the distance to the next one and that anchor. Two texts are as alike as the share
of these entries that they have in common.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cohortlake.sources.tables import read_table

ANCHOR_WORDS, INNER_WORDS = 6, 2
#: Most ranges of ids that are sorted apart, and the rows from which another one pays.
MOST_RANGES, RANGE_ROWS = 10_000, 2_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _inner(words: Column) -> Column:
    """A hash of each run of inner words."""
    return F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, INNER_WORDS))))


def _anchors(inner: Column) -> Column:
    """Place and hash of each closed syncmer, from the hashes of the inner runs; places with fewer words after them count none."""
    last = ANCHOR_WORDS - INNER_WORDS
    runs = F.slice(inner, 1, F.greatest(F.size(inner) - ANCHOR_WORDS + 1, F.lit(0)))
    edge = lambda first, i: F.least(first, F.get(inner, i + last)) <= F.least(*(F.get(inner, i + k) for k in range(1, last)))
    marked = F.transform(runs, lambda first, i: F.when(
        edge(first, i), F.struct(i.alias("place"), F.xxhash64(first, *(F.get(inner, i + k) for k in range(INNER_WORDS, last + 1, INNER_WORDS))).alias("hash"))))
    return F.filter(marked, lambda x: x.isNotNull())


def _entries(anchors: Column) -> Column:
    """Each anchor with the distance to the next and that anchor, as 32 bits."""
    def entry(anchor: Column, i: Column) -> Column:
        after = F.get(anchors, i + 1)
        return F.xxhash64(anchor["hash"], after["place"] - anchor["place"], after["hash"]).bitwiseAND(0xFFFFFFFF)
    return F.transform(anchors, entry)


def fingerprint(text: Column) -> Column:
    """The entries of the text's fingerprint, in order.

    A text without an anchor, as every text of fewer than six words, has one
    entry for the whole of it; one without words, or null, has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\s]+"), lambda word: word != "")
    def of(hashed: Column) -> Column:
        entries = _with(_inner(hashed), lambda inner: _with(_anchors(inner), _entries))
        whole = F.array(F.xxhash64(hashed).bitwiseAND(0xFFFFFFFF))
        return _with(entries, lambda found: F.when((F.size(found) == 0) & (F.size(hashed) > 0), whole).otherwise(found))
    return _with(F.transform(words, lambda word: F.xxhash64(word)), of)


def likeness(a: Column, b: Column) -> Column:
    """Shared entries of two fingerprints over their mean number, from 0 to 1; 1 for two empty ones."""
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def written(fingerprint: Column) -> Column:
    """The fingerprint as text, eight hexadecimal digits an entry."""
    return F.lower(F.concat_ws("", F.transform(fingerprint, lambda entry: F.lpad(F.hex(entry), 8, "0"))))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` with ``next_text``: the text of the next smaller id, after the last that of the first.

    Null texts become empty. Rows with the same id follow each other by text, and
    null ids come last. Ids are split into ranges that are sorted apart. Each
    range also gets the first row of the next one, so no row needs all others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = min(MOST_RANGES, docs.count() // RANGE_ROWS + 1)
    inner = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    splits = [-float("inf"), *sorted({0.0, *inner}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="id", outputCol="range", handleInvalid="keep").transform(
        docs.withColumn("id", F.col("doc_id").cast("double"))).drop("id").withColumn("range", F.when(F.col("doc_id").isNull(), -1.0).otherwise(F.col("range")))

    # One row for each range: the largest id of the range after it.
    heads = ranged.groupBy("range").agg(F.max("doc_id").alias("head"), F.count("*").alias("rows"))
    down = Window.orderBy(F.desc("range"))
    last = F.lead("range").over(down).isNull()
    first = F.first("head").over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    after = heads.select("range", F.when(last, first).otherwise(F.lead("head").over(down)).alias("head"))
    guests = (
        docs.join(F.broadcast(after), F.col("doc_id").eqNullSafe(F.col("head")))
        .groupBy("range").agg(F.min("text").alias("text")).select(F.lit(None).cast("long").alias("doc_id"), "text", "range", F.lit(True).alias("guest")))

    order = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"), "text")
    return (
        ranged.withColumn("guest", F.lit(False)).unionByName(guests)
        .withColumn("next_text", F.lead("text").over(order)).where(~F.col("guest")).select("doc_id", "text", "next_text"))


def edited_fingerprints_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint beside that of its text with the last third overwritten, and how alike they are."""
    size = F.char_length("text")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - char_length(text) div 3)"), F.expr("substring(next_text, 1, char_length(text) div 3)"))
    texts = with_next_text(read_table(spark, base, "documents")).select("doc_id", "text", "next_text", size.cast("long").alias("n_chars"), edited.alias("edited"))
    prints = texts.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("changed"), fingerprint(F.col("next_text")).alias("after"))
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("own")).alias("fingerprint"), written(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("after")).alias("near_next"))
