"""Quality of documents: fixed rules, then gradient-boosted trees over text statistics.

The trees are grown here, by second-order boosting on binned features. Chosen features
are monotonic: more symbols or repeated lines can only lower the score. For scoring, all
trees lie in flat arrays of nodes, through which the rows of a batch descend together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from marketframe.llm.text import filter_texts, map_texts, shingle_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

_SPACES = " \t\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))

#: Features of the trees, with the direction in which each may move the score:
#: -1 only down as it grows, 1 only up, 0 either way.
FEATURES = {
    "n_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "upper_share": -1,
    "digit_share": 0,
    "distinct_share": 0,
    "words_per_line": 0,
    "end_marks_per_word": 0,
}

#: Labelled documents that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000

#: Probability of good quality under which a document is rejected.
LEAST_CHANCE = 0.35


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a
    text, and its features in the order of FEATURES."""
    text = text or ""
    words = word_hashes(text, lower=False)
    n_words = len(words)
    if n_words == 0:
        return [0, 0, sum(map(text.count, SYMBOLS)), 0, 0], [0.0] * len(FEATURES)
    word_chars = len(text) - sum(map(text.count, _SPACES))
    n_symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    n_dup_lines = len(lines) - len(set(lines))
    n_repeat_words = repeated_words(words)
    data = text.encode("utf-8", "surrogatepass")
    counts = [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words]
    features = [
        n_words,
        word_chars / n_words,
        n_symbols / n_words,
        n_dup_lines / len(lines),
        n_repeat_words / n_words,
        (len(data) - len(data.translate(None, _UPPER))) / word_chars,
        (len(data) - len(data.translate(None, _DIGITS))) / word_chars,
        len(np.unique(words)) / n_words,
        n_words / len(lines),
        sum(map(text.count, ".!?")) / n_words,
    ]
    return counts, features


def repeated_words(words: np.ndarray) -> int:
    """Words inside windows of eight words that occur twice or more."""
    if len(words) <= WINDOW_WORDS:
        return 0
    windows = shingle_hashes(words, WINDOW_WORDS)
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[where] > 1)
    if len(starts) == 0:
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW_WORDS, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def fails_rules(n_words: int, n_repeat_words: int) -> bool:
    return n_words < 20 or 100 * n_repeat_words > 30 * n_words


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth as flat node arrays; the children of node i of a tree are
    2i + 1 and 2i + 2, and a row goes right where its feature exceeds the threshold."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves
    start: float

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of features."""
        trees, inner = self.feature.shape
        offset = np.arange(trees) * inner
        node = np.zeros((len(rows), trees), np.int64)
        at = np.arange(len(rows))[:, None]
        feature, threshold = self.feature.ravel(), self.threshold.ravel()
        for _ in range(int(np.log2(inner + 1))):
            here = node + offset
            node = 2 * node + 1 + (rows[at, feature[here]] > threshold[here])
        leaves = self.value.ravel()[node - inner + np.arange(trees) * (inner + 1)]
        return 1 / (1 + np.exp(-self.start - leaves.sum(axis=1)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    directions: list[int],
    trees: int = 80,
    depth: int = 3,
    rate: float = 0.15,
    bins: int = 64,
    smooth: float = 5.0,
) -> BoostedTrees:
    """Boosted trees for 0/1 labels.

    ``directions`` holds -1, 0 or 1 per feature. A split against its feature's direction
    is not taken, and the values below a split stay on their side of its midpoint, which
    keeps the whole score monotonic. Without rows the chance is a half everywhere.
    """
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(rows) == 0:
        return BoostedTrees(feature, threshold, value, 0.0)
    good = np.clip(labels.mean(), 0.01, 0.99)
    start = float(np.log(good / (1 - good)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)], axis=1)
    score = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(inner):
            mine = np.flatnonzero(node == at)
            low, high = bounds[at]
            best = (1e-6, None)
            total, weight = slope[mine].sum(), curve[mine].sum()
            for f, cuts in enumerate(edges):
                if len(cuts) == 0 or len(mine) == 0:
                    continue
                left = np.cumsum(np.bincount(binned[mine, f], slope[mine], bins))[: len(cuts)]
                left_weight = np.cumsum(np.bincount(binned[mine, f], curve[mine], bins))[: len(cuts)]
                a = np.clip(left / (left_weight + smooth), low, high)
                b = np.clip((total - left) / (weight - left_weight + smooth), low, high)
                gain = a * left + b * (total - left) - (
                    a * a * (left_weight + smooth) + b * b * (weight - left_weight + smooth)
                ) / 2 - total**2 / (weight + smooth) / 2
                gain[(b - a) * directions[f] < 0] = -np.inf
                cut = int(np.argmax(gain))
                if gain[cut] > best[0]:
                    best = (gain[cut], (f, cut, a[cut], b[cut]))
            sides = (bounds[at], bounds[at])
            if best[1]:
                f, cut, a, b = best[1]
                feature[tree, at], threshold[tree, at] = f, edges[f][cut]
                middle = (a + b) / 2
                if directions[f]:
                    sides = ((low, middle), (middle, high))[:: directions[f]]
                node[mine] = 2 * at + 1 + (binned[mine, f] > cut)
            else:
                node[mine] = 2 * at + 1
            bounds[2 * at + 1], bounds[2 * at + 2] = sides
        leaf = node - inner
        slopes = np.bincount(leaf, slope, inner + 1)
        raw = slopes / (np.bincount(leaf, curve, inner + 1) + smooth)
        limits = np.array([bounds[inner + i] for i in range(inner + 1)])
        value[tree] = rate * np.clip(raw, limits[:, 0], limits[:, 1])
        score += value[tree][leaf]
    return BoostedTrees(feature, threshold, value, start)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Trees fitted on at most ``sample_rows`` documents with a quality label (1 is good).

    The sample is the same in every run. A doc_id labelled both ways counts as bad; null
    ids and labels are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    names = list(FEATURES)
    rows = (
        map_texts(
            texts,
            ", ".join(f"{name} double" for name in names),
            lambda texts: np.array([text_statistics(text)[1] for text in texts], float).T,
            keep=("doc_id", "label"),
        )
        .limit(sample_rows)
        .toPandas()
        .sort_values(["doc_id", *names])
    )
    return fit_trees(rows[names].to_numpy(float), rows["label"].to_numpy(), [*FEATURES.values()])


def _judge(texts: list[str | None], trees: BoostedTrees) -> tuple[list, np.ndarray, np.ndarray]:
    found = [text_statistics(text) for text in texts]
    counts = [row for row, _ in found]
    failed = np.array([fails_rules(row[0], row[4]) for row in counts], bool)
    return counts, failed, trees.chances(np.array([row for _, row in found], float))


def score_quality(
    docs: DataFrame, trees: BoostedTrees, least_chance: float = LEAST_CHANCE
) -> DataFrame:
    """Statistics and verdict of each document's whole text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (by the fixed rules), kept (neither the rules nor the trees reject it)
    and chance (of good quality). A null or blank text has no words and fails the rules.
    """

    def score(texts):
        counts, failed, chance = _judge(texts, trees)
        return [*zip(*counts), failed, ~failed & (chance >= least_chance), chance]

    return map_texts(
        docs,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, chance double",
        score,
    )


def keep_good(
    docs: DataFrame, trees: BoostedTrees, least_chance: float = LEAST_CHANCE
) -> DataFrame:
    """The documents that neither the rules nor the trees reject, with all their columns."""

    def keep(texts):
        _, failed, chance = _judge(texts, trees)
        return ~failed & (chance >= least_chance)

    return filter_texts(docs, keep)
