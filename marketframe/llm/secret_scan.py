"""Secrets in texts: known patterns, and strings too random to be words.

Three patterns catch secrets that announce themselves. The rest is found by
entropy: a window slides over every long unbroken string, its Shannon entropy is
kept up to date from the counts of its characters, and the string counts as a
secret where the entropy passes the limit of the window's character class. Strings
on the allow list (identifiers, words joined by hyphens, paths) are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from math import log2

from pyspark.sql import DataFrame

from marketframe.llm import spans as sp
from marketframe.llm.text import map_texts

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

_UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
#: A part of a path: a UUID, a word, a word of under 20 characters with one short number in it
#: (covid19vaccine), or a short mix of letters and digits. A longer mix may be a token, so the
#: string that holds it is judged by its entropy.
_WORD_WITH_NUMBER = r"(?![a-z0-9]{20})[a-z]++[0-9]{1,4}+[a-z]*+"
_PART = rf"(?>(?:{_UUID}|[a-z]++|{_WORD_WITH_NUMBER}|[a-z0-9]{{1,9}})(?![a-z0-9]))"

_WORDS = r"(?:(?>[A-Z]?[a-z]++)++|[A-Z]++|[0-9]{1,4}+)"

#: Strings that look random but are no secrets.
ALLOWED = (
    _UUID,
    r"[0-9+/_=-]+",  # numbers, dates and rules
    rf"/?{_WORDS}(?:[-_/+=]++{_WORDS})*+[-_/+=]*",  # words, also written together (aLongName)
    rf"/?(?:{_PART}[-_/]++)++[a-z]+",  # path or slug
)

WINDOW = 20

#: Least bits per character in a window, by the class its characters fall in.
LIMITS = {"hex": 3.0, "one_case": 3.6, "mixed": 3.7, "letters": 3.8}

_HEX_CHARS = frozenset("0123456789abcdefABCDEF")
_BITS = [0.0, *(n * log2(n) for n in range(1, 4096))]


def base_spans(text: str) -> list[sp.Span]:
    """Matches of the three patterns, leftmost and non-overlapping per kind."""
    found = []
    if "=" in text or ":" in text:
        found += [
            (m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6
        ]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return found


def random_stretches(
    string: str, window: int = WINDOW, limits: dict[str, float] = LIMITS
) -> list[tuple[int, int]]:
    """Stretches of a string covered by windows whose entropy passes their class's limit.

    With c(x) the count of character x in a window of w characters, the entropy is
    log2(w) - sum(c log2 c) / w; moving on by one character changes two terms.
    """
    counts: dict[str, int] = {}
    total = 0.0
    other = upper = lower = digits = 0
    found: list[tuple[int, int]] = []

    def count(char: str, by: int) -> None:
        nonlocal total, other, upper, lower, digits
        before = counts.get(char, 0)
        counts[char] = before + by
        total += _BITS[before + by] - _BITS[before]
        other += by * (char not in _HEX_CHARS)
        upper += by * char.isupper()
        lower += by * char.islower()
        digits += by * char.isdigit()

    for end, char in enumerate(string, 1):
        count(char, 1)
        if end > window:
            count(string[end - window - 1], -1)
        if end >= window:
            if not digits:  # letters of one case are too much like words to be judged
                kind = "letters" if upper and lower else None
            elif other == 0:
                kind = "hex"
            else:
                kind = "mixed" if upper and lower else "one_case"
            if kind and log2(window) - total / window >= limits[kind]:
                start = end - window
                if found and found[-1][1] >= start:
                    found[-1] = (found[-1][0], end)
                else:
                    found.append((start, end))
    return found


class SecretScanner:
    """Finds pattern and entropy spans of a text."""

    def __init__(
        self,
        window: int = WINDOW,
        limits: dict[str, float] = LIMITS,
        allowed: Iterable[str] = ALLOWED,
    ):
        self.window, self.limits = window, limits
        self.allowed = re.compile("|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)")

    def added_spans(self, text: str, base: Sequence[sp.Span]) -> list[sp.Span]:
        """High-entropy stretches that the patterns have not marked wholly."""
        added = []
        for match in CANDIDATE.finditer(text):
            if not self.allowed.fullmatch(match[0]):
                added += [
                    (match.start() + start, "entropy", match.start() + end)
                    for start, end in random_stretches(match[0], self.window, self.limits)
                ]
        return sp.not_covered(added, base)


def scan_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Secrets of each document, searched over its whole text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the pattern
    spans), spans (all spans as ``kind:start:end``) and n_entropy. Random letters of one
    case without any digit are taken for words. A null or empty text has no spans. Repeated
    rows give repeated results.
    """
    scanner = scanner or SecretScanner()

    def score(texts):
        rows = []
        for text in texts:
            text = text or ""
            base = base_spans(text)
            added = scanner.added_spans(text, base)
            kinds = [kind for _, kind, _ in base]
            rows.append((
                kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                sp.digest(sp.render(base, KINDS)), sp.render([*base, *added], KINDS), len(added),
            ))
        return list(zip(*rows))

    return map_texts(
        docs,
        "n_assign long, n_access long, n_hex long, base_sha256 string, spans string,"
        " n_entropy long",
        score,
    )
