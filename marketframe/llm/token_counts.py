"""Exact token counts of whole texts, however long.

Huge documents are encoded in overlapping chunks. Two neighbouring chunks are spliced
at a position where both have a token boundary and a run of letters, digits or signs
ends: no token of a byte-level vocabulary spans such a place, whatever stands further
left or right. Where an overlap holds no such position it is doubled, in the end to the rest
of the text. Shorter documents are encoded whole; as they are full of words met
before, their stable pieces are looked up and only new ones are encoded.
"""

from __future__ import annotations

import os
import re
from collections import ChainMap
from collections.abc import Sequence
from functools import lru_cache
from unicodedata import category

import numpy as np
from pyspark.sql import DataFrame

from marketframe.llm.text import map_texts

#: Characters of a chunk, and of the overlap of two chunks at first.
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256

#: Pieces whose counts a worker remembers; the counts of further ones are not kept.
REMEMBERED = 1_000_000

_SPACE_AFTER_SPACE = re.compile(r"\s ")


@lru_cache(4)
def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenCounter:
    """Counts tokens as the tokenizer gives them, without added begin or end tokens."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer = load_tokenizer(path)
        self.chunk, self.overlap = chunk, overlap
        self.seen: dict[str, int] = {}
        #: Strings that are one token wherever they stand.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of some texts."""
        short = [i for i, text in enumerate(texts) if len(text) <= self.chunk]
        starts, pieces = [], []
        for i in short:
            first, *rest = stable_pieces(texts[i])
            starts.append(first)
            pieces.append(rest)
        new = [piece for piece in set().union(*pieces) if piece not in self.seen]
        known = dict(zip(new, self._sizes([" " + piece for piece in new])))
        if len(self.seen) + len(known) <= REMEMBERED:
            self.seen.update(known)
            known = self.seen
        elif known:
            known = ChainMap(known, self.seen)
        else:
            known = self.seen
        counts = dict.fromkeys(range(len(texts)), 0)
        for i, first, rest in zip(short, self._sizes(starts), pieces):
            counts[i] = first + sum(map(known.__getitem__, rest))
        for i in counts.keys() - set(short):
            counts[i] = self.count_long(texts[i])
        return list(counts.values())

    def _sizes(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def count_long(self, text: str) -> int:
        """Token count of one text, encoded chunk by chunk."""
        total, start = 0, 0
        ends = self._token_ends(text, start, start + self.chunk)
        while start + self.chunk < len(text):
            stop, overlap = start + self.chunk, self.overlap
            while True:
                overlap = min(overlap, self.chunk // 2)
                following = self._token_ends(text, stop - overlap, stop - overlap + self.chunk)
                cut = common_boundary(text, stop - overlap, stop, ends, following, self.special)
                if cut is not None:
                    break
                if overlap == self.chunk // 2:
                    return total + len(self._token_ends(text, start, len(text)))
                overlap *= 2
            total += int(np.searchsorted(ends, cut, "right"))
            # The next chunk starts within the overlap; its tokens up to the cut are counted.
            total -= int(np.searchsorted(following, cut, "right"))
            start, ends = stop - overlap, following
        return total + len(ends)

    def _token_ends(self, text: str, start: int, stop: int) -> np.ndarray:
        """Where the tokens of text[start:stop] end, as positions in the text."""
        offsets = self.tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
        return np.fromiter((end for _, end in offsets), np.int64, len(offsets)) + start


def stable_pieces(text: str) -> list[str]:
    """The text cut at each space that follows a character other than white space.

    Every piece but the first stands without its leading space. Tokens never span such
    a cut, so the counts of the pieces add up.
    """
    parts = text.split(" ")
    if not text.startswith(" ") and not _SPACE_AFTER_SPACE.search(text):
        return parts
    pieces = parts[:1]
    for part in parts[1:]:
        if pieces[-1] and not pieces[-1][-1].isspace():
            pieces.append(part)
        else:
            pieces[-1] += " " + part
    return pieces


def common_boundary(
    text: str, start: int, stop: int, left: np.ndarray, right: np.ndarray, special: Sequence[str] = ()
) -> int | None:
    """A stable position inside text[start:stop] where a token of both encodings ends, and not
    within one of the ``special`` strings.

    The last one is taken, as far as possible from where the right encoding began.
    """
    for at in np.intersect1d(left, right)[::-1].tolist():
        if start < at < stop and is_stable(text[at - 1], text[at]):
            if not any(string in text[max(0, at - len(string) + 1) : at + len(string) - 1] for string in special):
                return at
    return None


def is_stable(before: str, after: str) -> bool:
    """Whether tokens always end between two characters: one that is not white space, and one of
    another kind (letter, digit, white space or sign). An apostrophe may belong to what follows."""
    kinds = [" " if char.isspace() else category(char)[0] for char in (before, after)]
    kinds = [kind if kind in " LN" else "sign" for kind in kinds]
    return kinds[0] != " " and kinds[0] != kinds[1] and before != "'"


@lru_cache(1)
def _counter(path: str) -> TokenCounter:
    """The counter of this worker; it stays between tasks, with what it remembers."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Tokens of each document's whole text by a tokenizer file.

    ``tokenizer_path`` must be readable on every executor. Returns doc_id, n_bytes
    (UTF-8), n_tokens and over_limit (more than ``limit`` tokens). Strings of special
    tokens inside a text count as the tokenizer reads them by default. A null or empty
    text has no bytes and no tokens. Repeated rows give repeated results.
    """

    def score(texts):
        texts = [text or "" for text in texts]
        tokens = _counter(tokenizer_path).count(texts)
        sizes = [len(text.encode("utf-8", "surrogatepass")) for text in texts]
        return sizes, tokens, [n > limit for n in tokens]

    return map_texts(docs, "n_bytes long, n_tokens long, over_limit boolean", score)
