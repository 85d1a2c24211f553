import random

import pytest

from marketframe.llm import jaccard_join
from marketframe.llm.components import connected_components


def sets_of(text, words):
    parts = (text or "").encode().lower().split()
    width = min(words, len(parts))
    return {tuple(parts[i : i + width]) for i in range(len(parts) - width + 1)} if parts else set()


def groups_by_pairs(texts, words, percent):
    sets = [sets_of(text, words) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def varied_texts(draw, families=6, copies=9):
    texts = [None, "", "one", "One", "one two", " \n"]
    passage = [f"p{i}" for i in range(30)]
    for family in range(families):
        size = draw.choice([8, 13, 20, 27, 60, 200])
        words = [f"w{family}x{draw.randrange(10**6)}" for _ in range(size)]
        for _ in range(copies):
            copy = list(words)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(size)] = f"e{draw.randrange(10**6)}"
            texts.append(" ".join(copy[: draw.choice([size, size, size - 1])]))
        texts.append(" ".join(words + passage))
    return texts + texts[-3:]


@pytest.mark.parametrize("blocks", [1, 8])
@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_those_of_all_pairs(make_docs, monkeypatch, percent, blocks):
    monkeypatch.setattr(jaccard_join, "SHARED_SHINGLES", 32_768 if blocks == 1 else 100)
    texts = varied_texts(random.Random(percent))
    found = jaccard_join.group_near_copies(make_docs(texts), 4, percent).collect()
    expected = groups_by_pairs(texts, 4, percent)
    first = {}
    for row in sorted(found, key=lambda row: row.doc_id):
        first.setdefault(row.root if row.root is not None else f"blank {row.doc_id}", row.doc_id)
        group = first[row.root if row.root is not None else f"blank {row.doc_id}"]
        assert group == expected[row.doc_id], texts[row.doc_id]
        assert row.n_shingles == len(sets_of(texts[row.doc_id], 4))
    assert len(found) == len(texts)


def test_one_of_each_group_stays(make_docs):
    base = " ".join(f"w{i}" for i in range(100))
    texts = [base, base + " end", base, None, "", "another text", "another text"]
    docs = make_docs(texts, ids=[5, 3, 3, None, 7, 8, 8])
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((str(row.doc_id), row.text in (None, "")) for row in kept.collect()) == [
        ("3", False), ("7", True), ("8", False), ("None", True),
    ]
    assert jaccard_join.keep_one_of_each(make_docs([])).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 4)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row.node: row.root for row in found} == {
        **{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 140)},
    }
