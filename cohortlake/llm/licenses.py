"""Licences that documents state, by likeness to licence notices, file headers and texts.

A stretch of a document's words is as alike to a template as the Dice coefficient
of their distinct pairs of neighbouring words, without articles, letter case,
punctuation and line breaks. So a notice is found inside a longer sentence, and a
licence over any number of paragraphs inside a longer document.

Stretches have the template's length and start where one of its pairs does. For a
coefficient of at least 0.8 a stretch needs two thirds of the template's pairs. Where
too few pairs of any template follow within its length, it isn't compared at all.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlake.llm.license_templates import templates
from cohortlake.sources.tables import read_table

LEAST_LIKENESS = 0.8
#: The part of a template's pairs that any stretch as alike as that has.
LEAST_SHARED = LEAST_LIKENESS / (2 - LEAST_LIKENESS)


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def template_pairs(text: str) -> list[str]:
    """Word pairs of a template in order, as ``stated_licenses`` finds them in a document."""
    words = [word for word in re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower()) if word != "the"]
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def stated_licenses(text: Column) -> Column:
    """Stretches of the text that are like a template: ``similarity``, ``license`` and ``passage``, most alike first.

    Of overlapping stretches the most alike counts (ties: the longest, then the
    last name in alphabetical order). ``passage`` has the compared words; equal
    passages count once. Null, empty and unlicensed texts have none.
    """
    known = [(name, template_pairs(template)) for name, template in templates()]
    table = F.array(*(F.struct(
        F.lit(name).alias("license"), F.array(*map(F.lit, sorted(set(pairs)))).alias("pairs"), F.lit(len(pairs)).alias("length"),
        F.lit(math.ceil(LEAST_SHARED * len(set(pairs)) - 1e-9)).alias("least")) for name, pairs in known))
    any_pair = sorted({pair for _, pairs in known for pair in pairs})

    def compared(pairs: Column, places: Column) -> Column:
        """All stretches that are like a template, by their start."""
        def alike(start: Column, template: Column) -> Column:
            return _with(F.array_distinct(F.slice(pairs, start + 1, template["length"])), lambda own: F.struct(
                (2.0 * F.size(F.array_intersect(template["pairs"], own)) / (F.size(template["pairs"]) + F.size(own))).alias("similarity"),
                template["length"].alias("length"), template["license"].alias("license"), start.alias("start")))

        def at(start: Column, i: Column) -> Column:
            # The last of the pairs that the stretch needs at least has to be within its length.
            near = F.filter(table, lambda t: F.get(places, i + t["least"] - 1) < start + t["length"])
            return F.array_max(F.filter(F.transform(near, lambda t: alike(start, t)), lambda x: x["similarity"] >= LEAST_LIKENESS))

        return F.filter(F.transform(places, at), lambda x: x.isNotNull())

    def apart(found: Column) -> Column:
        """The most alike of overlapping stretches."""
        def add(kept: Column, new: Column) -> Column:
            last = F.get(kept, F.size(kept) - 1)
            return F.when((F.size(kept) == 0) | (new["start"] > last["start"] + last["length"]), F.concat(kept, F.array(new))) \
                .when(F.struct(new["similarity"], new["length"], new["license"]) > F.struct(last["similarity"], last["length"], last["license"]),
                      F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new))).otherwise(kept)

        return F.aggregate(found, F.slice(found, 1, 0), add)

    def stated(words: Column) -> Column:
        pairs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1)))
        return _with(pairs, lambda pairs: _with(
            F.filter(F.transform(pairs, lambda pair, i: F.when(pair.isin(any_pair), i)), lambda i: i.isNotNull()),
            lambda places: F.transform(apart(compared(pairs, places)), lambda x: F.struct(
                x["similarity"].alias("similarity"), x["license"].alias("license"),
                F.concat_ws(" ", F.slice(words, x["start"] + 1, x["length"] + 1)).alias("passage")))))

    words = F.filter(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0)), lambda word: word != "the")
    return F.reverse(F.array_sort(F.array_distinct(F.coalesce(
        _with(words, stated), F.array().cast("array<struct<similarity:double,license:string,passage:string>>")))))


def licenses_job(spark: SparkSession, base: str) -> DataFrame:
    """The licence of every document (null if it states none), its similarity, and all passages that state one."""
    found = read_table(spark, base, "documents").select("doc_id", stated_licenses(F.col("text")).alias("passages"))
    first = F.get("passages", F.lit(0))
    return found.select("doc_id", first["license"].alias("license"), first["similarity"].alias("similarity"), "passages")
