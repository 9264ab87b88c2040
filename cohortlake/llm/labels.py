"""Labelled documents for fitting classifiers, with a third of all ids held out for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Labelled rows that a classifier is fitted on, at most (in expectation); every document is scored.
SAMPLE_ROWS = 12_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether labels of this id are kept from fitting; false for a null id, which has no label."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1), dealt evenly over tasks, of about ``rows`` labelled documents that are not held out.

    The choice depends on the id alone, so repeated runs fit the same model. An
    id labelled more than once counts with its largest label; null labels don't
    count.
    """
    known = (
        labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max("label").alias("label")))
    share = min(1.0, rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # Its size is bounded by ``rows``.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .repartition("doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")
