"""Find and redact credentials: fixed key formats, and values in a credential context that are hard to guess.

The second kind is judged by the number of guesses an attacker would need. A value is cut into words, dates, repeats,
keyboard walks and brute-force stretches so that the product of the pieces' guesses is smallest (dynamic programming
over prefixes); placeholders such as "changeme123" come out cheap and are left alone, random keys are not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.llm import spans
from flowpulse.llm.batches import LONG, SPANS, map_texts, rewrite_texts
from flowpulse.llm.tables import stored

#: Formats that always count, in the order in which they are listed at the same place.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

#: A credential's name, up to the end of its word or of its part of a longer name (SECRET_KEY, tokenProd, password1).
_NAME = r"(?i:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credential|api[_ -]?key|access[_ -]?key|private[_ -]?key|auth(?:orization)?|bearer)s?)(?:\b|(?=[_0-9])|(?<=[a-z])(?=[A-Z]))"
#: The last credential name in an identifier with what follows it there, a separator and the value.
CONTEXT = re.compile(_NAME + rf"(?:(?!{_NAME})[A-Za-z0-9_-])*+" + r"""["']?(?:\x20*(?::=|=>|[:=])\x20*|\x20(?i:is|bearer)\x20)["']?([^\s"'<>,;|]{6,})""", re.ASCII)
#: Power of ten of the guesses from which a value in such a context is a secret.
MIN_GUESSES = 10.0

#: Words that attackers try first, most common first: a word's rank is its number of guesses.
COMMON_WORDS = (
    "password 123456 qwerty admin welcome letmein secret changeme example test user login master default dragon monkey "
    "football baseball sunshine princess shadow superman batman trustno hello freedom whatever computer internet summer "
    "winter spring autumn monday friday january love money server database root guest system access token value string "
    "your here none null true false placeholder sample dummy name pass word key api"
).split()
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")

#: Words counted over the documents that are known besides, most common first (a few MB in each process), and their letters.
VOCABULARY, _LONGEST = 50_000, 24
#: A whole word in lower case, but none that a name and a separator precede: that may be a credential itself.
_WORD = rf"""(?<![^\s("'])(?<![:=>]\s{{0,3}}["'(]{{0,1}})(?<!\b(?:is|bearer)\s["'(]{{0,1}})\p{{L}}{{3,{_LONGEST}}}+(?![^\s.,;:!?)"'])"""

_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_PLACE = {c: (row, column) for row, keys in enumerate(KEYBOARD_ROWS) for column, c in enumerate(keys)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")
_DATE_GUESSES, _WALK_GUESSES, _PIECE = math.log10(365 * 100), math.log10(47 * 4), math.log10(2)


def brute_force(c: str) -> float:
    """Power of ten of the guesses for one character by itself."""
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def word_ranks(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """Guesses for a word: its rank among the words that attackers try first, or by the number of ``docs`` that use it."""
    used = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(_WORD), F.lit(0)))
    counted = stored(docs.select(F.explode(used).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    least, room = None, VOCABULARY
    for n, words in sorted(counted.groupBy("n").agg(F.count("*")).collect(), reverse=True):
        room -= words
        if room < 0:
            break
        least = n
    common = sorted(counted.where(F.col("n") >= F.lit(least)).collect(), key=lambda row: (-row.n, row.word))
    return {row.word: rank for rank, row in enumerate(common, 1)} | _RANK


def pieces(value: str, start: int, ranks: dict[str, int]) -> Iterator[tuple[int, float]]:
    """Ends and guesses (as powers of ten) of the recognisable pieces that begin at ``start``."""
    lower = value[start : start + _LONGEST].lower()
    for size in range(3, len(lower) + 1):
        if rank := ranks.get(lower[:size]):
            yield start + size, math.log10(rank + 1) + (value[start : start + size] != lower[:size]) * _PIECE
    if date := _DATE.match(value, start):
        yield date.end(), _DATE_GUESSES
    end = start + 1
    while end < len(value) and value[end] == value[start]:
        end += 1
    if end - start >= 3:
        yield end, brute_force(value[start]) + math.log10(end - start)
    end, step = start + 1, None
    while end < len(value) and (a := _PLACE.get(value[end - 1].lower())) and (b := _PLACE.get(value[end].lower())):
        move = (b[0] - a[0], b[1] - a[1])
        if abs(move[0]) + abs(move[1]) != 1 or step not in (None, move):
            break
        step, end = move, end + 1
    if end - start >= 3:
        yield end, _WALK_GUESSES + math.log10(end - start)


def guesses(value: str, ranks: dict[str, int] = _RANK) -> float:
    """Power of ten of the guesses for a value by its cheapest cut into pieces; 0 for an empty one.

    Linear in the length, but for repeats and walks, which are entered at their first character only.
    """
    best = [0.0] + [math.inf] * len(value)
    skip = 0
    for i, c in enumerate(value):
        best[i + 1] = min(best[i + 1], best[i] + brute_force(c))
        if i >= skip:
            for end, cost in pieces(value, i, ranks):
                best[end] = min(best[end], best[i] + cost + _PIECE)
                skip = end if end - i > _LONGEST else skip
    return best[-1]


def fixed_formats(text: str) -> list[spans.Span]:
    """Assignments, access keys and hexadecimal runs, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def hard_values(text: str, min_guesses: float, ranks: dict[str, int]) -> list[spans.Span]:
    """Values in a credential context that take more guesses."""
    return [("guess", *m.span(1)) for m in CONTEXT.finditer(text) if guesses(m[1], ranks) >= min_guesses]


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_guesses: float = MIN_GUESSES) -> DataFrame:
    """doc_id, and the spans of the fixed formats (``fixed``) and of hard-to-guess credential values (``guessed``).

    Offsets are code points, ends exclusive. Null and empty texts have no spans.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text))

    def prepare() -> Callable[[list], dict]:
        as_rows = lambda found: [{"kind": kind, "start": start, "end": end} for kind, start, end in found]
        return lambda texts: {"fixed": [as_rows(fixed_formats(t or "")) for t in texts], "guessed": [as_rows(hard_values(t or "", min_guesses, ranks.value)) for t in texts]}

    return map_texts(docs, {"fixed": SPANS, "guessed": SPANS}, prepare, doc_id, text)


def redact_secrets(docs: DataFrame, text: str = "text", by: str = "[SECRET]", min_guesses: float = MIN_GUESSES) -> DataFrame:
    """``docs``, all rows and columns kept, with every secret in ``text`` replaced; null texts stay null."""
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text))

    def clean(content: str | None) -> str | None:
        found = [*fixed_formats(content), *hard_values(content, min_guesses, ranks.value)] if content else []
        return spans.replace(content, [s[1:] for s in found], by) if found else content

    return rewrite_texts(docs, lambda: lambda texts: ([clean(t) for t in texts], [True] * len(texts)), text)
