"""Matching tokens of two tokenizers, compared with whole texts encoded at once."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from marketframe.llm import counting, token_alignment
from marketframe.llm.token_alignment import Alignment, TokenPair, align_tokens

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

ODD = [
    None, "", " ", "  ", "a", "a ", " a", "a  b ", "\n", "a\n b\r\nc\x0b", "naïve café", "日本語のテキスト。 　次",
    "龘 😀👩‍👩‍👧 é", "<|endoftext|> <s> </s> <unk> <0x41>", "▁x y", "\x00a", "a\xa0b \x85 c", "don't 's 'S",
    "=" * 500, "a" * 3000, "1234567890 " * 50, "    x",
]


def texts(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    parts = ["the", "The", "straße", "déjà", "слово", "日本", "龘", "😀", " ", "  ", "\n", "\t", ".", ",", "'s", "12", " ", "x"]
    return ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def pair():
    return TokenPair(*PATHS)


def plain_groups(pair, text):
    """Groups from the bytes of all tokens of the whole text."""
    if not text:
        return []
    a = pair.a.encode(" " + text, add_special_tokens=False).ids
    b = pair.b.encode(text)
    sides = [[pair.a_bytes[i] for i in a], [pair.b_bytes[i] for i in b]]
    if any(b"".join(side) != (" " + text).encode() for side in sides):
        return []
    ends = [[sum(map(len, side[: i + 1])) for i in range(len(side))] for side in sides]
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, end in zip(ids, at) if last < end <= cut] for ids, at in zip((a, b), ends)))
        last = cut
    return groups


def shown(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_groups_equal_those_of_whole_texts(pair):
    some = [*ODD, *texts(1, 1500)]
    found = Alignment.of(pair, pair.encode(some)).shown(pair, len(some))
    for text, groups in zip(some, found):
        assert groups == shown(plain_groups(pair, text)), repr(text)


def test_cuts_agree_with_the_spans_that_the_tokenizers_report(pair):
    """Between characters, a cut stands where both report the end of a token."""
    for text in texts(3, 300):
        a = pair.a.encode(" " + text, add_special_tokens=False).offsets
        b = pair.b.encode(text, return_type="offset_mapping")["offsets"]
        clean = [{end + i for (_, end), (start, _) in zip(spans, spans[1:]) if start >= end > 0} for i, spans in enumerate((a, b))]
        cuts, at = set(), 0
        for group, _ in plain_groups(pair, text):
            at += sum(len(pair.a_bytes[i]) for i in group)
            cuts.add(at)
        size = {i: len((" " + text)[:i].encode()) for i in range(len(text) + 2)}
        assert {size[i] for i in clean[0] & clean[1]} <= cuts


@pytest.mark.parametrize("large", [token_alignment.LARGE_GROUP, 1])
def test_links_of_large_groups(pair, monkeypatch, large):
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", large)
    for text in ["龘" * 50 + "é日本", "a" * 301 + "=" * 77, *texts(4, 50)]:
        links = Counter((i << 20 | j) for a, b in plain_groups(pair, text) for i in a for j in b)
        found = Counter()
        for key, times, _ in zip(*Alignment.of(pair, pair.encode([text])).links()):
            found[int(key)] += int(times)
        assert found == links


@pytest.mark.parametrize("parts", [counting.FREQUENT_PARTS, 50])
def test_numbers_equal_a_count_over_all_links(spark, pair, monkeypatch, parts):
    monkeypatch.setattr(token_alignment, "is_frequent", lambda n, total: counting.is_frequent(n, total, parts))
    rows = [*enumerate([*ODD, *texts(2, 60), *["the same text"] * 30]), (3, "twice"), (3, "twice"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = Counter(map(tuple, align_tokens(docs, *PATHS).collect()))
    groups = [plain_groups(pair, text) for _, text in rows]
    links = [[(i, j) for a, b in some for i in a for j in b] for some in groups]
    held = Counter(link for some in links for link in set(some))
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    expected = Counter()
    for (doc_id, _), some, pairs in zip(rows, groups, links):
        expected[(
            doc_id, sum(len(a) for a, _ in some), sum(len(b) for _, b in some), len(some), len(pairs),
            sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs),
            sha256(shown(some).encode()).hexdigest() if some else "",
        )] += 1
    assert found == expected


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id string, text string, pair long, n long")
    assert align_tokens(docs, *PATHS).collect() == []
