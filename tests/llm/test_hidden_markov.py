"""The hidden Markov language model, compared with sums over all walks through its states."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from marketframe.llm import counting, hidden_markov
from marketframe.llm.hidden_markov import Expected, Parameters, log_likelihoods

STATES, CLASSES = 3, 7


@pytest.fixture(scope="module")
def model():
    draw = np.random.default_rng(0)
    return Parameters(
        draw.dirichlet(np.ones(STATES)), draw.dirichlet(np.ones(STATES), STATES),
        draw.dirichlet(np.ones(CLASSES), STATES).T.copy(),
    )


def all_walks(document, model):
    """Chance of a document, and expected starts, moves and emissions, from every walk."""
    total, start, moves, emissions = 0, np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
    for walk in product(range(STATES), repeat=len(document)):
        steps = list(zip(walk, walk[1:]))
        chance = model.start[walk[0]] * math.prod(model.moves[i, j] for i, j in steps)
        chance *= math.prod(model.emissions[word, state] for word, state in zip(document, walk))
        total += chance
        start[walk[0]] += chance
        for i, j in steps:
            moves[i, j] += chance
        for word, state in zip(document, walk):
            emissions[word, state] += chance
    return math.log10(total), start / total, moves / total, emissions / total


@pytest.mark.parametrize("stretch", [1_000_000, 4, 1])
def test_equals_the_sum_over_all_walks(model, monkeypatch, stretch):
    monkeypatch.setattr(hidden_markov, "STRETCH_WORDS", stretch)
    draw = np.random.default_rng(1)
    documents = [draw.integers(0, CLASSES, size).astype(np.int32) for size in (1, 5, 3, 6, 5)]
    logs, starts, moves, emissions = zip(*[all_walks(document, model) for document in documents])
    assert np.allclose(log_likelihoods(documents, model), logs)
    expected = Expected(CLASSES, STATES)
    expected.add(documents, model)
    assert np.allclose(expected.start, sum(starts))
    assert np.allclose(expected.moves * model.moves, sum(moves))
    assert np.allclose(expected.emissions, sum(emissions))


def learned(spark, texts, **options):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    return docs, hidden_markov.learn_language_model(docs.repartition(3), states=4, **options)


TEXTS = [
    None, "", " \t", "one", "the cat sat on the mat", "The cat\nsat", "die katze sass auf der matte",
    "unbroken" * 2000, "é ß 日本", *["the cat and the dog " * 3] * 8, *["die katze und der hund"] * 8, "long " * 9000,
]


@pytest.mark.parametrize("parts", [counting.FREQUENT_PARTS, 40])
def test_counts_and_plain_scores_equal_a_direct_count(spark, monkeypatch, parts):
    monkeypatch.setattr(hidden_markov, "is_frequent", lambda n, total: counting.is_frequent(n, total, parts))
    docs, model = learned(spark, TEXTS)
    other = ["an unseen cat", *TEXTS, None]
    words = [(text or "").encode().lower().split() + [None] for text in other]
    counts = Counter(word for some in words[1:-1] for word in some)
    total = sum(counts.values())
    scored = spark.createDataFrame(list(enumerate(other)), "doc_id int, text string")
    rows = hidden_markov.score_texts(scored, model).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [len(some) for some in words]
    assert [row.n_known for row in rows] == [sum(word in counts for word in some) for some in words]
    assert {row.train_tokens for row in rows} == {total}
    for row, some in zip(rows, words):
        plain = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in some)
        assert row.base_score == pytest.approx(plain)


def test_the_chances_of_all_first_words_add_up(spark):
    """The words met, one that never came up for each class, and the end share a chance of 1."""
    docs, model = learned(spark, TEXTS[3:8], passes=1)
    met = sorted({word for text in TEXTS[3:8] for word in text.encode().lower().split()})
    start = model.parameters.start @ model.parameters.emissions.T
    counts = model.counts
    rare = {row.word: row.n for row in model.rare.collect()}
    total = float(start[hidden_markov.END] + start[1 + hidden_markov.ENDINGS :].sum())
    for word in met:
        key = int(hidden_markov.hashes_of([word]).view(np.int64)[0])
        if key in rare:
            at = hidden_markov.endings_of([word])[0]
            total += start[at] * (rare[key] + 1) / (counts.class_counts[at] + counts.kinds[at] + 1)
    for at in range(1, 1 + hidden_markov.ENDINGS):
        total += start[at] / (counts.class_counts[at] + counts.kinds[at] + 1)
    assert total == pytest.approx(1, abs=1e-4)


def test_states_learn_what_plain_counts_cannot(spark):
    draw = np.random.default_rng(2)
    english, german = "the cat and a dog ran to my old house".split(), "die katze und der hund lief zu mir nach hause".split()
    texts = [" ".join(draw.choice([english, german][i % 2], 40)) for i in range(300)]
    _, model = learned(spark, texts[:200])
    held_out = spark.createDataFrame(list(enumerate(texts[200:])), "doc_id long, text string")
    for row in hidden_markov.score_texts(held_out, model).collect():
        assert row.score > row.base_score + 5


def test_no_training_documents(spark):
    docs, model = learned(spark, [])
    assert hidden_markov.score_texts(docs, model).collect() == []
    row = hidden_markov.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
