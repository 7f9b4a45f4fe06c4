"""Marked passages of a text: their digest and text forms, and replacing them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

Span = tuple[str, int, int]


def spell(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merge(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def replace(text: str, ranges: Iterable[tuple[int, int]], by: str = "") -> str:
    """The text with each (merged) range replaced."""
    out, at = [], 0
    for start, end in merge(ranges):
        out += [text[at:start], by]
        at = end
    return "".join([*out, text[at:]])
