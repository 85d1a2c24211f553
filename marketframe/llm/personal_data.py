"""Personal data in texts, disguised or plain.

Plain identifiers (mail and IP addresses, card and phone numbers) are matched in the
text itself. Disguised ones are first undone by transducers: look-alike characters
become ASCII, invisible ones go, spelled digits become digits, and "(at)" and "dot"
become their signs. Each transducer records where every stretch of its output came
from, so what the same matchers find in the plain form maps back to source positions.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame

from marketframe.llm import spans as sp
from marketframe.llm.text import map_texts

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def find_emails(text: str) -> list[tuple[int, int]]:
    """Mail addresses, found from their @ so that long unbroken texts stay linear."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    digits = _NO_DIGIT.sub("", text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def find_identifiers(text: str) -> list[sp.Span]:
    """Plain identifiers, leftmost and non-overlapping per kind."""
    found = [(start, "email", end) for start, end in find_emails(text)]
    found += [(m.start(), "ip", m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), "card", m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [
            (m.start(), "phone", m.end())
            for m in _PHONE.finditer(text)
            if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15
        ]
    return found


# Transducers

#: Cyrillic and Greek letters drawn like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαοινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhqwABEKMHOPCTYXIJSaoivpABEZHIKMNOPTYX"))

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}

_INVISIBLE = "­​-‏⁠﻿"
_WORD = f"(?a:{'|'.join(DIGIT_WORDS)})"
#: Digit words in a row, or one alone that does not begin a sentence. Whether they are part of a
#: number is left to the matchers.
_SPELLED = rf"\b{_WORD}(?:[ ,-]{{1,2}}{_WORD})+\b|(?<!\. )\b{_WORD}\b"
_PLUS = rf"\bplus[ -]+(?=[0-9]|{_WORD}\b)"
_BRACKETED = r"[(\[{{<]\s?{}\s?[)\]}}>]\s?"
_AT, _DOT = r"\s?" + _BRACKETED.format("at"), r"\s?" + _BRACKETED.format("dot")
#: " at " and " dot " only count as signs inside "name at host dot domain".
_SPOKEN = rf" (?:(?<=[\w.+-] )at (?=[\w-]+(?: dot |{_DOT}|\.)[\w-])|(?<=[\w-] )dot (?=[\w-]))"

#: "jane at example.com" may as well be "music at example.com". It is an address after words
#: that announce one, unless it says whom to reach there ("mail us at").
_ANNOUNCED = re.compile(
    r"(?:\b(?:write|mail|e-?mail|send|reply|forward)\b(?: \w+){0,3} to|\b(?:e-?mail|mail|address)(?: address)?(?: is|:)|"
    r"\bcontact) (?!(?:us|me|him|her|them|it|you) )[\w.+-]+ \Z",
    re.IGNORECASE,
)
_PLAIN_HOST = re.compile(r"[\w-]+\.[\w-]")

_SIGNS = rf"(?P<invisible>[{_INVISIBLE}]+)|(?P<at>{_AT})|(?P<dot>{_DOT})|(?P<spoken>{_SPOKEN})"
_DISGUISED_SIGNS = re.compile(_SIGNS, re.IGNORECASE)
_DISGUISED_DIGITS = re.compile(rf"{_SIGNS}|(?P<plus>{_PLUS})|(?P<spelled>{_SPELLED})", re.IGNORECASE)
_DIGIT_WORD = re.compile(_WORD, re.IGNORECASE)
#: One search for each form of disguise in a case-folded text, much faster than all at once.
_HIDDEN = re.compile(f"[{_INVISIBLE}]")
_BRACKETED_SIGN = re.compile(_BRACKETED.format("(?:at|dot)"))
_SPOKEN_SIGN = re.compile(_SPOKEN)
#: A digit word with a digit or another digit word next to it, but for signs and "dot".
_GAP = rf"(?:[\s,.()\[\]{{}}<>{_INVISIBLE}-]|dot)++"
_SPELLED_DIGIT = re.compile(rf"\b{_WORD}{_GAP}(?:[0-9]|{_WORD}\b)|[0-9]{_GAP}{_WORD}\b|{_PLUS}")


def _has_disguised_signs(text: str, folded: str) -> bool:
    return (
        not text.isascii() and _HIDDEN.search(text) is not None
        or _BRACKETED_SIGN.search(folded) is not None
        or _SPOKEN_SIGN.search(folded) is not None
    )


@lru_cache(1)
def _plain_characters() -> dict[int, str]:
    """Characters that stand for one ASCII character: look-alikes, and styled forms
    (full width, mathematical, circled) by their compatibility form."""
    table = {ord(char): plain for char, plain in LOOK_ALIKES.items()}
    for low, high in ((0x2460, 0x24FF), (0xFF01, 0xFF5E), (0x1D400, 0x1D7FF)):
        for code in range(low, high + 1):
            plain = unicodedata.normalize("NFKC", chr(code))
            if len(plain) == 1 and plain.isascii():
                table[code] = plain
    return table


_FOLDED = re.compile("[Ͱ-ϿЀ-ԯ①-⓿！-～\U0001d400-\U0001d7ff]")


class Transduced:
    """A rewritten text that knows the source position of each character."""

    def __init__(self, source: str, pattern: re.Pattern, rewrite: Callable):
        #: Parallel lists: output start, source start, source end, copied unchanged.
        self.at, self.start, self.end, self.copied = [], [], [], []
        self._parts, self._length, done = [], 0, 0
        for match in pattern.finditer(source):
            self._add(source[done : match.start()], done, match.start(), True)
            for text, start, end in rewrite(match):
                self._add(text, start, end, False)
            done = match.end()
        self._add(source[done:], done, len(source), True)
        self.text = "".join(self._parts)

    def _add(self, text: str, start: int, end: int, copied: bool) -> None:
        if text:
            self.at.append(self._length)
            self.start.append(start)
            self.end.append(end)
            self.copied.append(copied)
            self._parts.append(text)
            self._length += len(text)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Where the output characters ``start`` to ``end`` came from."""
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        begin = self.start[first] + (start - self.at[first]) * self.copied[first]
        if self.copied[last]:
            return begin, self.start[last] + end - self.at[last]
        return begin, self.end[last]


def _rewrite(match: re.Match) -> list[tuple[str, int, int]]:
    kind = match.lastgroup
    if kind == "invisible":
        return []
    if kind == "plus":
        return [("+", match.start(), match.end())]
    if kind == "spelled":
        return [
            (DIGIT_WORDS[word[0].lower()], match.start() + word.start(), match.start() + word.end())
            for word in _DIGIT_WORD.finditer(match[0])
        ]
    if kind == "spoken":
        kind, text, at = match[0].strip().lower(), match.string, match.start()
        if kind == "at" and _PLAIN_HOST.match(text, match.end()) and not _ANNOUNCED.search(text[max(0, at - 99) : at + 1]):
            return [(match[0], at, match.end())]
    return [("@" if kind == "at" else ".", match.start(), match.end())]


def _undone(text: str, disguise: re.Pattern) -> list[sp.Span]:
    """Identifiers of a text without its disguises, at their source positions."""
    plain = Transduced(text, disguise, _rewrite)
    found = []
    for start, kind, end in find_identifiers(plain.text):
        start, end = plain.source_span(start, end)
        found.append((start, kind, end))
    return found


def disguised_spans(text: str, base: list[sp.Span]) -> list[sp.Span]:
    """Identifiers that only show once disguises are undone, at their source positions.

    Digit words are undone in a second reading. There, words before or after a plain mail
    address could seem to belong to it ("one two@example.com"), so plain addresses stand.
    """
    plain = text
    if not text.isascii() and _FOLDED.search(text):
        plain = text.translate(_plain_characters())  # one character for one
    folded = plain.casefold()
    added = []
    if plain is not text or _has_disguised_signs(plain, folded):
        added = sp.not_covered(_undone(plain, _DISGUISED_SIGNS), base)
    if _SPELLED_DIGIT.search(folded):
        emails = [span for span in base if span[1] == "email"]
        spelled = [
            span for span in sp.not_covered(_undone(plain, _DISGUISED_DIGITS), [*base, *added])
            if span[1] != "email" or not any(s < span[2] and span[0] < e for s, _, e in emails)
        ]
        added = sp.not_covered(added, spelled) + spelled
    return added


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each document, searched over its whole text.

    Returns doc_id, n_email, n_ip, n_card, n_phone (plain identifiers), base_sha256
    (digest of their spans), spans (all spans as ``kind:start:end``) and n_disguised.
    A null or empty text has no spans. Repeated rows give repeated results.
    """

    def score(texts):
        rows = []
        for text in texts:
            text = text or ""
            base = find_identifiers(text)
            added = disguised_spans(text, base)
            kinds = [kind for _, kind, _ in base]
            rows.append((
                *(kinds.count(kind) for kind in KINDS),
                sp.digest(sp.render(base, KINDS)), sp.render([*base, *added], KINDS), len(added),
            ))
        return list(zip(*rows))

    return map_texts(
        docs,
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string,"
        " n_disguised long",
        score,
    )
