"""Verdicts on URLs: rules for known hosts, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path. It is
fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketframe.llm.text import finish, slices

BINS = 1 << 16
GRAM_SIZES = (3, 4, 5)

#: Labelled URLs that the classifier is fitted on, at most.
SAMPLE_ROWS = 10_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without a ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"\A[^?#]*", 0)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits a URL, as a struct of rule and verdict; null if none does."""
    fitting = [
        F.when(
            ((host == rule.host) | F.endswith(host, F.lit("." + rule.host)))
            & F.startswith(path, F.lit(rule.path)),
            F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    nothing = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*fitting, nothing)


def gram_bins(host: str, path: str) -> np.ndarray:
    """Distinct bins of the character n-grams of host and path, each part on its own."""
    found = []
    for part, text in enumerate((f"^{host}$", f"{path}$")):
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint64)
        for size in GRAM_SIZES:
            if len(data) >= size:
                count = len(data) - size + 1
                packed = np.full(count, 2 * size + part, np.uint64)
                for i in range(size):
                    packed = (packed << np.uint64(8)) | data[i : i + count]
                found.append(finish(packed) % np.uint64(BINS))
    return np.unique(np.concatenate([np.empty(0, np.uint64), *found])).astype(np.int64)


@dataclass(frozen=True)
class UrlClassifier:
    weights: np.ndarray
    bias: float

    def chance(self, host: str, path: str) -> float:
        """Probability that the URL is to be blocked."""
        bins = gram_bins(host, path)
        score = self.bias + self.weights[bins].sum() / np.sqrt(max(1, len(bins)))
        return float(1 / (1 + np.exp(-score)))


def fit_urls(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> UrlClassifier:
    """A classifier fitted on rows of host, path and blocked (boolean).

    It takes at most ``sample_rows`` different URLs, the same in every run. Without rows, or
    with one label only, it gives that label (or allow) to every URL.
    """
    rows = (
        labelled.where("blocked is not null")
        .groupBy("host", "path")
        .agg(F.max("blocked").alias("blocked"))
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(sample_rows)
        .toPandas()
    )
    weights = np.zeros(BINS)
    labels = rows["blocked"].to_numpy(float)
    if len(rows) == 0 or labels.min() == labels.max():
        return UrlClassifier(weights, 5.0 if len(rows) and labels[0] else -5.0)
    grams = [gram_bins(host, path) for host, path in zip(rows["host"], rows["path"])]
    sizes = np.array([len(g) for g in grams])
    bins, owners = np.concatenate(grams), np.repeat(np.arange(len(grams)), sizes)
    scale = 1 / np.sqrt(np.maximum(1, sizes))
    bias, speed, bias_speed = 0.0, np.zeros(BINS), 0.0
    for _ in range(200):
        score = bias + np.bincount(owners, weights[bins], len(rows)) * scale
        slope = (labels - 1 / (1 + np.exp(-score))) / len(rows)
        speed = 0.9 * speed + np.bincount(bins, (slope * scale)[owners], BINS) - 1e-5 * weights
        bias_speed = 0.9 * bias_speed + slope.sum()
        weights, bias = weights + 4 * speed, bias + bias_speed / 2
    return UrlClassifier(weights, float(bias))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], classifier: UrlClassifier) -> DataFrame:
    """Verdict on the URL of each page.

    Returns page_id, host, path, rule (the longest that fits, or null), verdict (allow or
    block: the rule's, or else the classifier's) and chance (of a block, by the classifier).
    A null URL or one without ``://`` has an empty host and path, and is judged as such.
    Repeated pages give repeated results.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fits", longest_rule(F.col("host"), F.col("path"), rules))
    shared = pages.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            urls = zip(part.column("host").to_pylist(), part.column("path").to_pylist())
            chances = pa.array([shared.value.chance(*url) for url in urls], pa.float64())
            yield part.append_column("chance", chances)

    fields = ", ".join(f"{name} {kind}" for name, kind in judged.dtypes)
    method = F.when(F.col("chance") >= 0.5, "block").otherwise("allow")
    return judged.mapInArrow(score, fields + ", chance double").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", method).alias("verdict"), "chance",
    )
