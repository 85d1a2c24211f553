"""The strongest phrases, compared with a plain search through all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from marketframe.llm import collocations


def all_phrases(rows, wanted, least=collocations.LEAST_COUNT):
    """What the miner should return, from counts of all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items() if len(q) > len(p)):
                continue
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:wanted], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def texts(seed, languages=("en", "de", None)):
    """Random words in which some runs of words come up again and again."""
    draw = random.Random(seed)
    rows = []
    for lang in languages:
        words = [f"{lang or 'x'}{i}é"[: 2 + i % 5] for i in range(60)]
        runs = [draw.choices(words, k=draw.randint(2, 4)) for _ in range(25)]
        for _ in range(120):
            parts = [draw.choice(runs) if draw.random() < 0.5 else draw.choices(words, k=2) for _ in range(20)]
            signs = draw.choices([" ", "  ", "\t", ". ", ",", "\n", "\x0b", "　"], [12, 1, 1, 1, 1, 1, 1, 1], k=20)
            text = "".join(" ".join(p) + s for p, s in zip(parts, signs))
            rows.append((lang, text.title() if draw.random() < 0.2 else text))
    return rows


@pytest.mark.parametrize("wanted", [5, 40, 2000])
def test_equals_a_search_through_all_phrases(spark, wanted):
    rows = [*texts(wanted), ("en", None), ("en", ""), (None, " \t. ,")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = sorted(map(tuple, collocations.strongest_phrases(docs, wanted).collect()))
    assert found == all_phrases(rows, wanted)


def test_no_documents_and_only_rare_words(spark):
    for rows in ([], [("en", "a few words")]):
        docs = spark.createDataFrame(rows, "lang string, text string")
        assert collocations.strongest_phrases(docs).collect() == []


def test_ties_go_by_letters(spark):
    rows = [("en", " . ".join(f"{word} x{word}" for word in "edcba"))] * 10
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.strongest_phrases(docs, 3).orderBy("rank").collect()
    assert [row.phrase for row in found] == ["a xa", "b xb", "c xc"]


def test_scores_of_huge_counts_are_exact(spark):
    a, left, right = 123_456_789_012_345, 223_456_789_012_347, 323_456_789_012_349
    row = spark.range(1).selectExpr(f"{a}L as a", f"{left}L as l", f"{right}L as r")
    assert row.select(collocations._score("a", "l", "r")).first()[0] == 1_000_000 * a * a // (left * right)
