import random
from collections import Counter

import numpy as np
import pytest

from cohortlake.llm import language_model as lm


def test_gradient_equals_differences():
    rng = np.random.default_rng(1)
    within = np.full((lm.CLASSES, lm.GROUPS), -np.log(lm.GROUPS), np.float32)
    around, of = rng.integers(0, 3, (5, 2 * lm.WINDOW)) + np.arange(2 * lm.WINDOW) * lm.CONTEXTS, rng.integers(0, lm.CLASSES * lm.GROUPS, 5)
    network = lm.Network.new(within)
    loss = lambda flat: -lm.Network(flat, within).log_probabilities(around, of).mean(dtype=float)
    change = network.gradient(around, of)
    for i in np.argsort(-np.abs(change))[:200:20]:
        step = np.zeros(len(change))
        step[i] = 1e-2
        assert (loss(network.flat + step) - loss(network.flat - step)) / 2e-2 == pytest.approx(change[i], rel=0.05, abs=1e-4)


def test_every_place_around_a_gap_learns_alike():
    rng = np.random.default_rng(2)
    within = np.full((lm.CLASSES, lm.GROUPS), -np.log(lm.GROUPS), np.float32)
    # The last contexts of each place have the largest row numbers of the table.
    around = rng.integers(lm.CONTEXTS - 3, lm.CONTEXTS, (500, 2 * lm.WINDOW)) + np.arange(2 * lm.WINDOW) * lm.CONTEXTS
    change = lm.Network(lm.Network.new(within).gradient(around, rng.integers(0, lm.CLASSES * lm.GROUPS, 500)), within)
    table, bias = change.parts[:2]
    for place in table.reshape(2 * lm.WINDOW, lm.CONTEXTS, lm.HIDDEN):
        assert not place[:-3].any() and place.sum(axis=0) == pytest.approx(bias, abs=1e-5)


def sentence(rng):
    return " ".join(f"the {rng.choice(['red', 'blue', 'old'])} {rng.choice(['cat', 'dog', 'fox'])} will {rng.choice(['eat', 'see'])} a {rng.choice(['fish', 'bird'])} ." for _ in range(6))


def test_ordered_text_is_likelier_than_scrambled(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, sentence(rng), "x") for i in range(3000)], "doc_id long, text string, words string").repartition(3)
    words = lm.vocabulary(docs)
    network = lm.train(lm.encoded(docs, words), words)
    fresh = [sentence(rng) for _ in range(50)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in fresh]
    rows = list(enumerate(fresh + mixed)) + [(200, None), (201, ""), (None, "the"), (202, "unseen " * 50_000)]
    got = {r.doc_id: r for r in lm.scored(lm.encoded(spark.createDataFrame(rows, "doc_id long, text string"), words), words, network).collect()}
    assert len(got) == len(rows)
    assert all(got[i].per_word > got[i + 50].per_word + 0.5 for i in range(50))
    assert got[200].log_likelihood == got[201].log_likelihood == 0 and got[201].per_word is None and got[202].words == 50_000
    nothing = lm.vocabulary(docs.limit(0))
    empty = lm.encoded(docs.limit(0), nothing)
    assert lm.scored(empty, nothing, lm.train(empty, nothing)).count() == 0


def test_scores_equal_those_of_one_word_at_a_time(spark):
    """Against a plain computation: every word from its neighbours, over all words of its class."""
    texts = ["the cat saw the dog", "a dog saw a cat and the bird", "rare words rare birds", "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = lm.vocabulary(docs, 6)
    network = lm.train(lm.encoded(docs, words), words)
    table, bias, classes, class_bias, groups = (part.astype(float) for part in network.parts)
    counts = Counter(word for text in texts for word in text.split())
    cell = lambda word: int(words.frequent.cells[words.frequent.numbers[word]])
    softmax = lambda scores: np.exp(scores) / np.exp(scores).sum()

    def log_probability(text, i):
        hidden = bias.copy()
        for place, k in enumerate([-2, -1, 1, 2]):
            inside = 0 <= i + k < len(text)
            hidden += table[place * lm.CONTEXTS + lm.CONTEXT_OF[cell(text[i + k]) if inside else lm.EDGE]]
        hidden = np.tanh(hidden)
        own, group = divmod(cell(text[i]), lm.GROUPS)
        weights = np.zeros(lm.GROUPS)
        for word, n in counts.items():
            if cell(word) // lm.GROUPS == own:
                weights[cell(word) % lm.GROUPS] += n
        inside = weights * np.exp(hidden @ groups)
        return np.log(softmax(hidden @ classes + class_bias)[own] * inside[group] / inside.sum() * counts[text[i]] / weights[group])

    got = {r.doc_id: r.log_likelihood for r in lm.scored(lm.encoded(docs, words), words, network).collect()}
    for doc_id, text in enumerate(texts):
        assert got[doc_id] == pytest.approx(sum(log_probability(text.split(), i) for i in range(len(text.split()))), abs=1e-3)


def test_rare_words_count_as_often_as_they_occur(spark):
    texts = ["the " * 50 + "a " * 40, *["often"] * 9, *["seldom"] * 3, "once", "\u00a0Often\u2003seldom"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = lm.vocabulary(docs, 2)
    assert set(words.frequent.numbers) == {"the", "a"}
    counts = {"often": 10, "seldom": 4, "once": 1}
    group = lambda word: words.frequent.cells[words.frequent.numbers[word]] // lm.GROUPS
    network = lm.Network(np.zeros(len(lm.Network.new(words.frequent.groups).flat)), words.frequent.groups)
    got = {r.doc_id: r.log_likelihood for r in lm.scored(lm.encoded(docs, words), words, network).collect()}
    # Untrained, every class is equally likely; the rest is the word's true share of its class.
    share = lambda word: np.log(counts[word] / sum(n for other, n in counts.items() if group(other) == group(word))) - np.log(lm.CLASSES)
    assert [got[1], got[10], got[13]] == pytest.approx([share("often"), share("seldom"), share("once")], abs=1e-4)
    assert got[14] == pytest.approx(share("often") + share("seldom"), abs=1e-4)


def test_every_word_is_a_gap_once(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "a"), (3, "b c"), (4, None)], "doc_id long, text string").coalesce(1)
    words, plain = lm.vocabulary(docs), lm.Network.gradient

    def noted(self, around, of):
        with open(tmp_path / "gaps", "a") as file:
            file.writelines(f"{c}\n" for c in of)
        return plain(self, around, of)

    monkeypatch.setattr(lm.Network, "gradient", noted)
    monkeypatch.setattr(lm.Network, "__module__", "__main__")  # sends the changed class to the tasks
    lm.train(lm.encoded(docs, words), words)
    cells = words.frequent.cells[words.frequent.read("a b c d e f g a b c".split())]
    assert sorted(map(int, (tmp_path / "gaps").read_text().split())) == sorted(cells)


def test_documents_job(spark, small):
    texts = {r.doc_id: (r.text or "").lower().split() for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = lm.pseudo_likelihood_job(spark, small).collect()
    assert {r.doc_id: r.words for r in rows} == {i: len(t) for i, t in texts.items()}
    # Both sides must tell more than the words' frequencies do.
    counts = Counter(word for text in texts.values() for word in text)
    assert sum(r.log_likelihood for r in rows) > sum(n * np.log(n / counts.total()) for n in counts.values())
