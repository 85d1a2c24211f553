"""Token counts, languages, quality and URL verdicts."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from marketframe.llm import language_id, quality, queries, token_counts, url_filter
from marketframe.llm.labelled_urls import labelled_urls
from marketframe.llm.url_filter import Rule

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "the", " ", "  ", "\n", "\t", ".", "!!", "é", "日本", "23", "'s", "'ll", "<|endoftext|>",
         "<|endof", "\xa0", "\x85", "　", "😀", "word"]


def test_token_counts_equal_the_tokenizer():
    tokenizer = token_counts.load_tokenizer(TOKENIZER)
    counter = token_counts.TokenCounter(TOKENIZER, chunk=64, overlap=8)
    draw = random.Random(2)
    for _ in range(1500):
        text = "".join(draw.choices(PARTS, k=draw.choice([5, 60, 150])))
        expected = len(tokenizer.encode(text, add_special_tokens=False))
        assert counter.count_long(text) == expected
        assert counter.count([text]) == [expected]


def test_huge_texts_without_spaces_are_counted_in_chunks(monkeypatch):
    counter = token_counts.TokenCounter(TOKENIZER, chunk=2000, overlap=16)
    lengths = []
    plain = counter._token_ends
    monkeypatch.setattr(counter, "_token_ends", lambda *a: lengths.append(a[2] - a[1]) or plain(*a))
    draw = random.Random(8)
    for parts in (["日本語", "テキスト", "。", "\n", "次の行"], ["word", "12", "--", "don't", "\t", "é", "\u3000"]):
        text = "".join(draw.choices(parts, k=20_000))
        assert counter.count_long(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    assert max(lengths) <= 2000


def test_token_counts_of_odd_texts(make_docs):
    texts = [None, "", " ", "x" * 100_000, "word " * 30_000]
    rows = token_counts.count_tokens(make_docs(texts), TOKENIZER).collect()
    tokenizer = token_counts.load_tokenizer(TOKENIZER)
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert rows[0].n_bytes == 0 and rows[-1].over_limit


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    held_out = F.col("doc_id") % 5 == 0
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.where(held_out), model, keep=("doc_id", "lang"))
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_mixtures_and_odd_texts(make_docs, spark):
    draw = random.Random(5)

    def prose(letters, words):
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(words))

    labelled = spark.createDataFrame(
        [("xx", prose("abcde", 3000)), ("yy", prose("vwxyz", 3000)), (None, "text"), ("xx", None)],
        "lang string, text string",
    )
    model = language_id.learn_languages(labelled)
    shares = model.shares(prose("abcde", 300) + " " + prose("vwxyz", 100))
    assert np.allclose(shares, [0.75, 0.25], atol=0.03)
    rows = language_id.identify_languages(make_docs([None, "", "12 !", prose("vwxyz", 9)]), model).collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "yy"]
    nothing = language_id.learn_languages(labelled.where("false"))
    assert language_id.identify_languages(make_docs(["text"]), nothing).first().lang_pred == "und"


def slow_statistics(text):
    """The counts by their definitions, one word at a time."""
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = text.split("\n")
    dup = sum(1 for i, x in enumerate(lines) if x.strip(" \t\x0b\x0c\r") and x in lines[:i])
    return [len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dup, len(covered)]


def test_statistics_equal_their_definitions():
    draw = random.Random(7)
    for _ in range(300):
        text = "".join(draw.choices(["a ", "b ", "é\xa0", "# ", "\n", "a b a b\n", "\r", "c "], k=draw.choice([3, 30, 90])))
        assert quality.text_statistics(text)[0] == slow_statistics(text)
    assert quality.text_statistics(None)[0] == [0] * 5


def test_trees_learn_and_stay_monotonic():
    draw = np.random.default_rng(1)
    rows = draw.random((3000, 3))
    labels = (rows[:, 0] + 0.3 * draw.random(3000) + (np.abs(rows[:, 1] - 0.5) < 0.2) > 0.8).astype(float)
    trees = quality.fit_trees(rows[:2000], labels[:2000], [1, 0, -1])
    assert ((trees.chances(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.9
    for feature, direction in ((0, 1), (2, -1)):
        line = np.repeat(draw.random((50, 1, 3)), 40, axis=1)
        line[:, :, feature] = np.linspace(0, 1, 40)
        steps = np.diff(trees.chances(line.reshape(-1, 3)).reshape(50, 40), axis=1)
        assert (steps * direction >= -1e-12).all()


def test_quality_of_labelled_documents(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in ("documents", "labels"))
    trees = quality.fit_quality(docs, labels.where("doc_id % 3 <> 0"))
    found = quality.score_quality(docs, trees).join(labels.where("doc_id % 3 = 0"), "doc_id")
    judged = found.where("not base_failed")
    assert judged.where("kept = (quality = 1)").count() >= 0.97 * judged.count()


def test_quality_without_labels_or_texts(make_docs, spark):
    labels = spark.createDataFrame([(None, 1), (0, None)], "doc_id long, quality int")
    docs = make_docs([None, "", " ".join(f"w{i}" for i in range(50))])
    trees = quality.fit_quality(docs, labels)
    assert [row.kept for row in quality.score_quality(docs, trees).collect()] == [False, False, True]
    kept = quality.keep_good(docs, trees)
    assert kept.columns == docs.columns and kept.count() == 1


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("allow", "org", "/fr/"))


def test_rules_decide_before_the_classifier(spark):
    urls = [
        "https://a.Example.NET/en/1?x", "http://example.net/de", "http://net", "http://x.org/fr/#t",
        "http://notexample.net.org/fr", None, "no scheme", "http://h.com?q=://x/y", "http://" + "a" * 50_000,
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([], "host string, path string, blocked boolean")
    rows = url_filter.judge_urls(pages, RULES, url_filter.fit_urls(labelled)).collect()
    assert [row.rule for row in rows] == ["example.net/en/", "net/", None, "org/fr/", *[None] * 5]
    assert [row.verdict for row in rows] == ["allow", "block", "allow", "allow", *["allow"] * 5]
    assert [(row.host, row.path) for row in rows[:8]] == [
        ("a.example.net", "/en/1"), ("example.net", "/de"), ("net", ""), ("x.org", "/fr/"),
        ("notexample.net.org", "/fr"), ("", ""), ("", ""), ("h.com", ""),
    ]


def test_classifier_on_held_out_urls(spark):
    draw = random.Random(4)
    rows = [
        (f"{draw.choice(['cheap', 'casino'] if bad else ['news', 'city'])}{i}.com", f"/{i}", bad)
        for i in range(1200)
        for bad in [draw.random() < 0.4]
    ]
    model = url_filter.fit_urls(spark.createDataFrame(rows[:900], "host string, path string, blocked boolean"))
    assert sum((model.chance(h, p) >= 0.5) == bad for h, p, bad in rows[900:]) >= 290


def test_hosts_made_of_labelled_words_are_blocked(spark, mid_dir):
    """The labels hold the words of these hosts, though in other names. So this shows that known
    words are recognised in new names, not that unknown kinds of bad hosts are found."""
    bad = ("casino-win", "free-bets", "cheap-pills", "ads-track", "spam-farm", "adult-x")
    judged = queries.url_verdicts(spark, mid_dir).where("rule is null").collect()
    blocked = {True: [], False: []}
    for row in judged:
        blocked[any(name in row.host for name in bad)].append(row.verdict == "block")
    assert sum(blocked[True]) >= 0.9 * len(blocked[True])
    assert sum(blocked[False]) <= 0.25 * len(blocked[False])


def test_labelled_names_that_share_no_word_with_the_rest(spark):
    """Names are left out in turn, with all others that share a part of three letters or more with
    them. Most harmless ones are still allowed; few bad ones are found without a known word."""
    rows = labelled_urls()
    names = sorted({host.split(".")[-2] for host, _, _ in rows})
    parts = {name: {part for part in re.split("[-0-9]", name) if len(part) > 2} for name in names}
    right = {True: [], False: []}
    for turn in range(4):
        left_out = set(names[turn::12])
        words = set().union(*[parts[name] for name in left_out])
        close = {name for name in names if any(word in name for word in words)} | left_out
        kept = [row for row in rows if row[0].split(".")[-2] not in close]
        model = url_filter.fit_urls(spark.createDataFrame(kept, "host string, path string, blocked boolean"))
        for host, path, is_bad in rows:
            if host.split(".")[-2] in left_out:
                right[is_bad].append((model.chance(host, path) >= 0.5) == is_bad)
    assert sum(right[False]) >= 0.7 * len(right[False])
