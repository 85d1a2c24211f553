"""Spans found in texts, as ``(start, kind, end)`` in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

Span = tuple[int, str, int]


def render(spans: Sequence[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of each span, by start and then kind in the order of ``kinds``."""
    ordered = sorted(spans, key=lambda s: (s[0], kinds.index(s[1]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def digest(rendered: str) -> str:
    return sha256(rendered.encode()).hexdigest()


def not_covered(added: Sequence[Span], taken: Sequence[Span]) -> list[Span]:
    """Those of ``added`` that ``taken`` does not cover wholly, each kept whole; both may be
    unordered. A span that is taken in part only is kept, as the rest of it would be lost."""
    blocks: list[list[int]] = []
    for start, end in sorted((start, end) for start, _, end in taken):
        if blocks and start <= blocks[-1][1]:
            blocks[-1][1] = max(blocks[-1][1], end)
        else:
            blocks.append([start, end])
    kept, i = [], 0
    for span in sorted(added):
        while i < len(blocks) and blocks[i][1] <= span[0]:
            i += 1
        if i == len(blocks) or span[0] < blocks[i][0] or blocks[i][1] < span[2]:
            kept.append(span)
    return kept
