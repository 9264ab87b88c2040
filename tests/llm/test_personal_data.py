import hashlib
import random
import re

import pytest

from cohortlake.llm import personal_data as pd_


def plain(text):
    """The formats by their bare patterns; all data in these tests are made up."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_formats_equal_the_bare_patterns():
    rng = random.Random(3)
    pieces = ["@", ".", "a", "b-c", "+", "1", "25", "256", "4111 1111 1111 1111", "+1 (555) 555-0100", "x@y.z", " ", "-", "(", "\n", "é", "10.0.0.1", "%_", "00", "٣"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert [f[:3] for f in pd_.formats(text) if f[3] == pd_.KNOWN] == plain(text), text


@pytest.mark.parametrize("text", ["1" * 60_000, "a" * 60_000 + "@", "1.1." * 20_000, "@." * 30_000, "+1" + " " * 60_000, "(12 " * 20_000])
def test_long_runs_take_no_longer(text):
    pd_._seen(text)


@pytest.fixture(scope="module")
def calls(spark):
    """Made-up rows: the words before international numbers also stand before numbers without a country code."""
    rows = [(i, f"é text {i}. My phone is +1 555 555 01{i:02} thanks", "e", 1) for i in range(20)]
    rows += [(50, "my phone is 555-0142.", "e", 1), (51, "a score of 555-0143.", "e", 1), (52, None, None, None),
             (53, "", "e", 0), (None, "write to a@b.example", "e", 1), (50, "my phone is 555-0142.", "e", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, seen string, n_chars long")


def test_context_finds_looser_formats(calls):
    rows = pd_.with_personal_data(calls).collect()
    assert len(rows) == calls.count()
    found = {r.text: [r.text[s.start:s.end] for s in r.personal_data] for r in rows if r.text}
    assert found["my phone is 555-0142."] == ["555-0142"] and found["a score of 555-0143."] == []
    assert all(len(f) == 1 for t, f in found.items() if "+1" in t)


def test_scores_settle_and_open_new_patterns(spark):
    """Made-up graph: few known identifiers among many possible ones, some of which stand after other words too."""
    seen = [(3, "my phone", i, pd_.KNOWN) for i in range(300)] + [(3, "my phone", i, pd_.POSSIBLE) for i in range(1000, 1700)]
    seen += [(3, "ring me", i, pd_.POSSIBLE) for i in [*range(1000, 1010), 2000]]
    seen += [(3, "a score", i, pd_.RULED_OUT) for i in range(3000, 3100)] + [(3, "a score", i, pd_.KNOWN) for i in range(3)] + [(3, "a score", 4000, pd_.POSSIBLE)]
    rows = spark.createDataFrame(seen, "kind int, pattern string, instance long, state int")
    found = {r.instance for r in pd_.accepted_identifiers(rows).collect()}
    assert found == {*range(1000, 1700), 2000}


def test_masking(calls):
    out = pd_.masked(calls)
    assert out.columns == calls.columns and pd_.masked(calls.limit(0)).count() == 0
    texts = sorted((r.text or "") for r in out.collect())
    assert texts.count("my phone is [phone].") == 2 and "write to [email]" in texts and "a score of 555-0143." in texts
    assert all(r.n_chars == len(r.text) for r in out.collect() if r.text)


def test_documents_job(spark, tiny):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = pd_.personal_data_job(spark, tiny).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain(texts[r.doc_id])
        listed = ",".join(f"{pd_.KINDS[k]}:{a}:{b}" for a, k, b in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in want) for i in range(4)]
        assert set(listed.split(",")) <= set(r.spans.split(","))
