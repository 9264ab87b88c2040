"""Personal data in texts: fixed formats, and more found by the words around them.

Email and IP addresses, card numbers and international phone numbers are found
by their format. They are then the seeds of a contextual search for identifiers
in looser formats, such as a phone number without a country code. The words
before an identifier are a pattern. Patterns and identifiers form a graph that
is scored in rounds: a pattern is as good as the share of its identifiers that
are known, and an identifier as likely as its patterns are good. Text that has a
format but fails its check counts against the patterns around it. Identifiers
that good patterns surround are found wherever they occur, and make further
patterns known. The rounds end when the scores have settled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from cohortlake.llm.storage import fresh_name, numbered, saved
from cohortlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
#: Known by its format, possible, or ruled out by its format's check.
KNOWN, POSSIBLE, RULED_OUT = 1, 0, -1

#: Scores have settled when none rises by more than this in a round.
SETTLED = 0.001
#: Words of a pattern, and the characters before an identifier in which they stand.
PATTERN_WORDS, PATTERN_REACH = 2, 60
#: Fewest known or accepted identifiers behind a pattern, and the confidence from which an identifier is accepted.
LEAST_KNOWN, ACCEPTED = 3, 0.8

_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No match starts within a run of digits that failed from its first digit.
_ip = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_card = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_digit = re.compile(r"[0-9]")
_words = re.compile(r"[^\W\d_]+|[:=#]")

_loose = (
    (EMAIL, re.compile(r"\b[\w.+-]{1,64}(?:@| ?[\[(]at[\])] ?)[\w-]{1,64}(?: ?[\[(]dot[\])] ?[\w-]{1,64})*")),
    (IP, re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])")),
    (PHONE, re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![\w-])")),
)

Found = tuple[int, int, int, int]  # start, kind, end, state


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Found]:
    end, at = 0, text.find("@")
    while at >= 0:
        if domain := _domain.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in _local:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, EMAIL, end, KNOWN
        at = text.find("@", max(at + 1, end))


def formats(text: str) -> list[Found]:
    """What has the format of an email or IP address, a card or a phone number, known or ruled out."""
    found = list(_emails(text))
    if _digit.search(text):
        for match in _ip.finditer(text):
            fits = all(len(part.lstrip("0")) < 3 or int(part.lstrip("0")[:4]) < 256 for part in match[0].split("."))
            found.append((match.start(), IP, match.end(), KNOWN if fits else RULED_OUT))
        for kind, pattern, least, most in ((CARD, _card, 14, 19), (PHONE, _phone, 10, 15)):
            for match in pattern.finditer(text):
                digits = "".join(_digit.findall(match[0]))
                fits = least <= len(digits) <= most and (kind == PHONE or _passes_luhn(digits))
                if fits or len(digits) >= least:
                    found.append((match.start(), kind, match.end(), KNOWN if fits else RULED_OUT))
    return sorted(found)


def possible(text: str, found: list[Found]) -> list[Found]:
    """What looks like an identifier in a looser format and overlaps nothing of ``found``."""
    if not ("@" in text or "at" in text or _digit.search(text)):
        return []
    taken, more = [(start, end) for start, _, end, _ in found], []
    for kind, pattern in _loose:
        if kind == EMAIL and "@" not in text and "(at)" not in text and "[at]" not in text:
            continue
        for match in pattern.finditer(text):
            start, end = match.span()
            if kind == PHONE and not 7 <= len(_digit.findall(match[0])) <= 15:
                continue
            if all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                more.append((start, kind, end, POSSIBLE))
    return more


def context(text: str, start: int) -> str:
    """The pattern before position ``start``: the last words of the same line, in lower case."""
    before = text[max(0, start - PATTERN_REACH):start].rpartition("\n")[2]
    return " ".join(_words.findall(before.lower())[-PATTERN_WORDS:])


_SEEN = "array<struct<start:int,kind:int,end:int,state:int,pattern:string,instance:bigint>>"


def _seen(text: str) -> list[dict]:
    found = formats(text)
    return [
        {"start": start, "kind": kind, "end": end, "state": state, "pattern": context(text, start),
         "instance": xxhash.xxh64_intdigest(text[start:end].lower().encode()) - (1 << 63)}
        for start, kind, end, state in found + possible(text, found)]


def seen(text: str) -> Column:
    """Everything in column ``text`` with the look of an identifier, with its pattern; nothing in a null text."""
    kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("state", pa.int32()),
                      ("pattern", pa.string()), ("instance", pa.int64())])

    @F.arrow_udf(_SEEN)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([_seen(text.as_py() or "") for text in texts], pa.list_(kind))

    return scan(F.col(text))


def accepted_identifiers(occurrences: DataFrame) -> DataFrame:
    """``kind`` and ``instance`` of possible identifiers that good patterns surround.

    ``occurrences`` has ``kind``, ``pattern``, ``instance`` and ``state``.
    """
    graph = saved(
        occurrences.where("pattern != ''").groupBy("kind", "pattern", "instance").agg(F.max("state").alias("state")), "patterns")
    open_ = graph.where(F.col("state") == POSSIBLE)
    # Only identifiers with several patterns carry a score from one pattern to another.
    several = open_.groupBy("kind", "instance").count().where("count > 1").select("kind", "instance")
    shared = saved(open_.join(several, ["kind", "instance"]).select("kind", "pattern", "instance"), "patterns")
    patterns = saved(
        graph.groupBy("kind", "pattern").agg(
            F.count("*").alias("all"), F.count_if(F.col("state") == KNOWN).alias("known"), F.count_if(F.col("state") == POSSIBLE).alias("possible"))
        .where("possible > 0").withColumn("good", F.lit(0.0)), "patterns")
    rise = 1.0
    while rise > SETTLED:
        # An identifier is unlikely only if each of its patterns is wrong about it.
        edges = shared.join(patterns.where("good > 0").select("kind", "pattern", F.log1p(-F.col("good")).alias("wrong")), ["kind", "pattern"], "left").fillna(0.0, ["wrong"])
        doubts = edges.groupBy("kind", "instance").agg(F.sum("wrong").alias("all_wrong"))
        told = (
            edges.join(doubts, ["kind", "instance"]).groupBy("kind", "pattern")
            .agg(F.sum(1 - F.exp(F.col("all_wrong") - F.col("wrong"))).alias("by_others"),
                 F.count_if(F.exp("all_wrong") <= 1 - ACCEPTED).alias("accepted")))
        # A pattern's score and those of its identifiers depend on each other: this is where they meet, given the other patterns.
        sure = F.coalesce("by_others", F.lit(0.0))
        met = (F.col("known") + sure) / (F.col("all") + 1 - F.col("possible") + sure)
        scored = saved(
            patterns.join(told, ["kind", "pattern"], "left")
            .withColumn("next", F.when(F.col("known") + F.coalesce("accepted", F.lit(0)) >= LEAST_KNOWN, met).otherwise(0.0))
            .select("kind", "pattern", "all", "known", "possible", F.col("next").alias("good"), (F.col("next") - F.col("good")).alias("rise")), "patterns")
        rise = scored.agg(F.max("rise")).first()[0] or 0.0
        patterns = scored.drop("rise")
    return (
        open_.join(patterns.where("good > 0").select("kind", "pattern", "good"), ["kind", "pattern"]).groupBy("kind", "instance")
        .agg(F.sum(F.log1p(-F.col("good"))).alias("wrong")).where(F.exp("wrong") <= 1 - ACCEPTED).select("kind", "instance"))


def with_personal_data(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``personal_data``: the found spans by start, then kind.

    A span has ``start``, ``kind`` (an index into ``KINDS``), ``end`` (exclusive;
    both in code points) and ``state`` (``KNOWN`` by format, or ``POSSIBLE`` and
    accepted by context). Null and empty texts have none; repeated rows and null
    ids are searched one by one. A column of that name in ``docs`` is replaced.
    """
    row, everything = fresh_name(docs, "row_number"), fresh_name(docs, "seen")
    kept = [c for c in docs.columns if c != "personal_data" and (keep_text or c != "text")]
    marked = saved(numbered(docs, row).withColumn(everything, seen("text")).select(*kept, row, everything), "personal-data")
    occurrences = marked.select(F.col(row).alias("row"), F.inline(everything))
    more = (
        occurrences.where(F.col("state") == POSSIBLE).join(accepted_identifiers(occurrences), ["kind", "instance"])
        .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end", "state")).alias("more")).withColumnRenamed("row", row))
    known = F.transform(F.filter(everything, lambda x: x["state"] == KNOWN),
                        lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"), x["state"].alias("state")))
    # Only documents with possible identifiers need the join.
    open_ = F.exists(everything, lambda x: x["state"] == POSSIBLE)
    settled = marked.where(~open_).select(*kept, known.alias("personal_data"))
    joined = marked.where(open_).join(more, row, "left").select(
        *kept, F.array_sort(F.concat(known, F.coalesce("more", F.array().cast(more.schema["more"].dataType)))).alias("personal_data"))
    return settled.unionByName(joined)


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets, such as ``[email]``.

    A column ``n_chars`` is brought up to date. All other columns stay.
    """
    @F.arrow_udf(StringType())
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            if found:
                parts, end = [], 0
                for span in found:
                    if span["start"] >= end:
                        parts += [text[end:span["start"]], f"[{KINDS[span['kind']]}]"]
                    end = max(end, span["end"])
                text = "".join(parts) + text[end:]
            out.append(text)
        return pa.array(out, pa.string())

    clean = with_personal_data(docs).withColumn("text", mask("text", "personal_data"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))
    return clean.select(*docs.columns)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])))


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = with_personal_data(read_table(spark, base, "documents").select("doc_id", "text"), keep_text=False)
    known = F.filter("personal_data", lambda x: x["state"] == KNOWN)
    of_kind = lambda kind: F.size(F.filter(known, lambda x: x["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("personal_data")).alias("spans"))
