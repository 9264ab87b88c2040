"""From raw documents to packed training sequences.

Toxic and poor documents go, one document of each group of near copies stays,
personal data is masked, and what is left is cut into sequences of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm import packing, personal_data, quality, simhash, toxicity
from cohortlake.llm.storage import saved
from cohortlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    model = toxicity.fit(docs, read_table(spark, base, "labels"))
    return docs.where(toxicity.toxicity(model) < toxicity.TOXIC_SCORE)


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    model = quality.fit(docs, read_table(spark, base, "labels"))
    return docs.where(quality.quality(model) >= quality.GOOD_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return simhash.without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return personal_data.masked(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return packing.sequences(packing.pack(docs, packing.word_tokenizer_path()))


#: Each takes (session, documents, base folder); all but the last return the columns of documents.
STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Packed sequences of the documents under ``base``; every stage's result is written before the next one starts."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
