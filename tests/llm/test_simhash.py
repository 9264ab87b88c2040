import random
import re
from itertools import combinations

import pytest
import xxhash

from cohortlake.llm import simhash


def plain_fingerprint(text):
    """The definition, bit by bit."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of at most four bits, by brute force."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            least = min(label[j] for j, b in prints.items() if (a ^ b).bit_count() <= 4)
            changed |= least != label[i]
            label[i] = least
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "a B c d", "Ünï ÀÉ \x1cx y z w v", "one two three four five six " * 50, "é" * 30_000])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_any_shared_bytes_are_indexed():
    indexed = simhash.indexed_places()
    assert len(indexed) == 20
    assert all(any(set(places) <= set(shared) for places in indexed) for shared in combinations(range(8), simhash.LEAST_SHARED))


@pytest.mark.parametrize("compared_together", [5_000, 3])
def test_components_equal_brute_force(spark, compared_together):
    rng = random.Random(5)
    prints = {}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 9])):
            prints[len(prints)] = value
            for bit in rng.sample(range(64), rng.choice([0, 1, 3, 4, 5])):
                value ^= 1 << bit
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    got = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, fp long"), compared_together).collect()
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints)


def test_one_row_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog near the river bank today"
    rows = [(3, text, "a"), (1, text, "b"), (1, text, "b"), (2, "something else entirely here now", None),
            (5, None, "c"), (4, "", "d"), (None, "a text of a row without an id", "e"), (None, "another text of such a row", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "a text of a row without an id"), (0, "another text of such a row"), (1, text), (2, "something else entirely here now"), (4, "")]
    assert simhash.without_near_copies(docs.limit(0)).count() == 0


def test_groups_that_share_an_id_stay_apart(spark):
    texts = ["the quick brown fox jumps over the lazy dog near the river bank today", "something else entirely that no animal has ever done here before now"]
    rows = [(1, texts[0]), (2, texts[0]), (1, texts[1]), (3, texts[1])]
    kept = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted((1, text) for text in texts)


def test_documents_job(spark, tiny):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    got = simhash.near_copies_job(spark, tiny).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints)
