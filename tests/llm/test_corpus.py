"""Benchmark leaks, source mixes and shards."""

import random
import weakref
from collections import Counter
from math import log

import pytest

from marketframe.llm import decontaminate, mixing, sharding
from marketframe.llm.mixing import MixTarget


def words_of(text):
    return (text or "").encode().lower().split()


def runs(text, width):
    words = words_of(text)
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if width else set()


def containment(item, text):
    """Share of an item's runs of five words, or of all its words if they are fewer, in a text."""
    width = min(5, len(words_of(item)))
    return len(runs(item, width) & runs(text, width)) / max(1, len(runs(item, width)))


def test_leaks_equal_those_of_all_pairs(make_docs, spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 2000)
    draw = random.Random(6)
    items = [" ".join(f"i{k}w{j}" for j in range(draw.choice([1, 2, 3, 4, 5, 9, 60]))) for k in range(40)] + [None, ""]
    texts = [None, "", items[0]]
    for _ in range(80):
        words = [f"t{draw.randrange(10**6)}" for _ in range(draw.choice([0, 30, 400]))]
        leaked = draw.choice(items[:40]).split()
        for _ in range(draw.randrange(4)):
            leaked[draw.randrange(len(leaked))] = "changed"
        texts.append(" ".join(words + leaked + words[:7]))
    table = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")
    docs = make_docs(texts)
    found = {(r.doc_id, r.item_id): r.containment for r in decontaminate.find_leaks(docs, table).collect()}
    expected = {
        (d, i): containment(item, text)
        for d, text in enumerate(texts) for i, item in enumerate(items) if containment(item, text) >= 0.8
    }
    assert found == pytest.approx(expected)
    clean = decontaminate.drop_leaks(docs, table)
    assert {row.doc_id for row in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert clean.columns == docs.columns
    assert decontaminate.find_leaks(docs, table.where("false")).count() == 0


def test_short_items_are_found_inside_documents_whatever_their_ids(make_docs, spark):
    docs = make_docs(["Q: Capital of France Paris is it", "capital of France", "Paris is the capital", None])
    for kind, ids in (("string", ["a", "b", None]), ("int", [7, 8, None])):
        items = zip(ids, ["capital of France Paris", "paris", "of Paris"])
        table = spark.createDataFrame(list(items), f"item_id {kind}, text string")
        found = decontaminate.find_leaks(docs, table)
        assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(0, ids[0]), (0, ids[1]), (2, ids[1])]
        assert dict(found.dtypes)["item_id"] == kind


def test_driver_holds_the_items_of_one_pass_only(make_docs, spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 300)
    build, built = decontaminate.ItemIndex.build, []

    def watched(*args):
        assert not any(index() for index in built)
        index = build(*args)
        built.append(weakref.ref(index))
        return index

    monkeypatch.setattr(decontaminate.ItemIndex, "build", watched)
    items = [" ".join(f"i{k}w{j}" for j in range(20)) for k in range(9)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = make_docs(items)
    assert decontaminate.find_leaks(docs, table).count() == len(items)
    assert decontaminate.drop_leaks(docs, table).count() == 0
    assert len(built) > 4


def test_mix_reaches_entropy_and_budget(make_docs):
    draw = random.Random(8)
    sources = ["big"] * 3000 + ["mid"] * 600 + ["small"] * 400
    texts = [" ".join(["w"] * draw.randint(1, 40)) + f" {i}" for i in range(4000)]
    docs = make_docs(texts, sources=sources)
    rows = mixing.mix_sources(docs, MixTarget(entropy=0.9, repeats=4)).collect()
    tokens = Counter()
    for row in rows:
        tokens[row.source] += len(row.text.split())
    total = sum(tokens.values())
    assert total == pytest.approx(sum(len(text.split()) for text in texts), rel=0.01)
    entropy = -sum(n / total * log(n / total) for n in tokens.values())
    assert entropy / log(3) == pytest.approx(0.9, abs=0.01)
    # Every pass but the last takes every document of the source once.
    times = Counter(row.doc_id for row in rows)
    for source in ("big", "mid", "small"):
        own = [times[i] for i in range(4000) if sources[i] == source]
        assert max(own) - min(own) <= 1


def test_mix_keeps_to_its_repeats(make_docs):
    docs = make_docs([f"a b c {i}" for i in range(1010)], sources=["big"] * 1000 + ["small"] * 10)
    rows = mixing.mix_sources(docs, MixTarget(entropy=1.0, repeats=3)).collect()
    assert max(Counter(row.doc_id for row in rows).values()) == 3


def test_mix_of_odd_documents(make_docs):
    docs = make_docs([None, "", "a b", "a b", "c"], ids=[None, 1, 2, 2, 3], sources=[None, "x", "x", "x", None])
    mixed = mixing.mix_sources(docs)
    assert set(mixed.columns) == set(docs.columns)
    assert mixed.count() >= 1
    assert mixing.mix_sources(make_docs([None, ""])).count() == 2
    assert mixing.mix_sources(make_docs([])).count() == 0


def test_shards_are_balanced_and_gapless(make_docs):
    draw = random.Random(9)
    texts = ["copy " * 50] * 1000 + [f"{i} " * draw.randint(1, 100) for i in range(3000)] + [None, ""]
    rows = sharding.assign_shards(make_docs(texts), 8).collect()
    sizes, slots = Counter(), {}
    for row in rows:
        assert row.placed.size == len((row.text or "").encode()) + 1
        sizes[row.placed.shard] += row.placed.size
        slots.setdefault(row.placed.shard, []).append(row.placed.slot)
    assert len(rows) == len(texts) and len(sizes) == 8
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sharding.assign_shards(make_docs([]), 8).count() == 0
    assert sharding.assign_shards(make_docs(["same"] * 5, ids=[1] * 5), 2).count() == 5


def test_a_further_shard_moves_few_texts():
    loads = {arc: 100 for arc in range(sharding.ARCS)}

    def homes(shards):
        return {(arc, start): shard for arc, start, _, shard in sharding.fill_ring(loads, shards, 0.1)}

    before, after = homes(8), homes(9)
    moved = sum(before[key] != after[key] for key in before.keys() & after.keys())
    assert moved < 0.35 * len(before)
    most = max(
        sum(end - start for _, start, end, s in sharding.fill_ring(loads, 8, 0.1) if s == shard)
        for shard in range(8)
    )
    assert most <= 1.1 * sum(loads.values()) / 8 + 1
