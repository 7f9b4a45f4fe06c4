"""Words as runs of letters and digits, and their positions."""

from __future__ import annotations

import re

#: Digits, letters and everything beyond ASCII belong to words; A-Z count as a-z; the rest separates.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; none for null."""
    return text.encode().translate(_FOLD).split() if text else []


def word_positions(text: str) -> list[tuple[int, int]]:
    """Start and end, in code points, of each word that :func:`words` returns."""
    return [m.span() for m in _WORD.finditer(text)]
