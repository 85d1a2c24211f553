"""Languages of texts, as mixtures.

A language is a distribution over hashed letter trigrams. A document is taken as a
mixture of languages: expectation-maximisation finds the shares under which its
trigrams are most likely. How many languages it holds is decided by penalised
likelihood, so that a further language must explain more than it costs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketframe.llm.text import map_texts, slices

BINS = 1 << 15

#: Rounds of expectation-maximisation, and the share below which a language is left out.
ROUNDS = 12
LEAST_SHARE = 0.02

#: Log-likelihood a language must add per unit of log(trigrams) to be taken in.
PENALTY = 4.0

UNKNOWN = "und"

_SPACE = 32


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def trigram_bins(text: str) -> np.ndarray:
    """Bins of the letter trigrams of a text; any run of other characters is one space."""
    data = f" {text.lower()} ".encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(data, np.uint32)
    letter = _letters()[codes]
    letter_or_first = letter.copy()
    letter_or_first[1:] |= letter[:-1]
    codes = np.where(letter, codes, _SPACE)[letter_or_first].astype(np.uint32)
    if not letter.any():
        return np.empty(0, np.int64)
    codes = np.concatenate([np.array([_SPACE], np.uint32), codes])
    mixed = codes[:-2] * np.uint32(0x9E3779B1)
    mixed = (mixed ^ codes[1:-1]) * np.uint32(0x85EBCA6B)
    mixed = (mixed ^ codes[2:]) * np.uint32(0xC2B2AE35)
    return (mixed >> np.uint32(17)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities, one row per bin and one column per language."""

    languages: tuple[str, ...]
    chances: np.ndarray

    def shares(self, text: str | None) -> np.ndarray:
        """Share of each language in a text; all zero without letters or languages."""
        none = np.zeros(len(self.languages))
        bins = trigram_bins(text) if text else ()
        if not len(bins) or not self.languages:
            return none
        counts = np.bincount(bins, minlength=BINS)
        present = np.flatnonzero(counts)
        weights, chances = counts[present].astype(float), self.chances[present]
        order = np.argsort(-self._mixture(weights, chances)[0], kind="stable")
        alone = weights @ np.log(chances)
        first = int(np.argmax(alone))
        chosen, best = [first], alone[first]
        shares = np.ones(1)
        cost = PENALTY * np.log(weights.sum() + 1)
        for language in order:
            if language == first:
                continue
            trial = [*chosen, int(language)]
            found, likelihood = self._mixture(weights, chances[:, trial])
            if likelihood - best <= cost or found.min() < LEAST_SHARE:
                break
            chosen, best, shares = trial, likelihood, found
        none[chosen] = shares
        return none

    @staticmethod
    def _mixture(weights: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, float]:
        """Most likely shares by expectation-maximisation, with their log-likelihood."""
        total = weights.sum()
        shares = np.full(chances.shape[1], 1 / chances.shape[1])
        for _ in range(ROUNDS):
            shares = shares * ((weights / (chances @ shares)) @ chances) / total
        return shares, float(weights @ np.log(chances @ shares))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of every text with a language.

    Rows with a null text or lang are left out. Only one number per language and bin
    reaches the driver, however many documents there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                found = np.bincount(trigram_bins(text), minlength=BINS)
                counts[lang] = counts[lang] + found if lang in counts else found
        for lang, found in counts.items():
            bins = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(bins)), pa.array(bins), pa.array(found[bins])],
                ["lang", "bin", "n"],
            )

    rows = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), "text")
        .mapInArrow(count, "lang string, bin long, n long")
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(rows["lang"].unique()))
    counts = np.full((BINS, len(languages)), 0.05)
    np.add.at(counts, (rows["bin"].to_numpy(int), np.searchsorted(languages, rows["lang"])), rows["n"])
    return LanguageModel(languages, counts / counts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, keep=("doc_id",)) -> DataFrame:
    """Main language of each document's whole text.

    Returns the ``keep`` columns, lang_pred (``und`` for a text that is null or has no
    letter, or when no language is known), score (the language's share of the text) and
    languages (all languages found, with their shares). Repeated rows give repeated results.
    """
    # Read by reference from each worker's copy, not pickled again with every task.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts):
        names, scores, mixtures = [], [], []
        for text in texts:
            shares = shared.value.shares(text)
            top = int(np.argmax(shares)) if shares.any() else None
            names.append(UNKNOWN if top is None else shared.value.languages[top])
            scores.append(0.0 if top is None else min(1.0, float(shares[top])))
            mixtures.append(
                ",".join(
                    f"{shared.value.languages[i]}:{shares[i]:.3f}"
                    for i in np.argsort(-shares, kind="stable")
                    if shares[i] > 0
                )
            )
        return names, scores, mixtures

    return map_texts(docs, "lang_pred string, score double, languages string", score, keep)
