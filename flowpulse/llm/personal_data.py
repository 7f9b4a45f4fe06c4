"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict formats always count. Beyond them, generous generators propose overlapping spans (a card number that follows
another number, a phone number without country code, "name (at) host (dot) org"); boosted trees score each by its format
and context, and per kind a threshold calibrated on held-out documents selects the spans to add. No one labels such spans
by hand: the trees learn from the strict formats found, from these written in the looser forms that people use, and from
dates, order numbers and prices that resemble them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.llm.batches import SPANS, map_texts
from flowpulse.llm.boosting import BoostedTrees
from flowpulse.llm.samples import pick, sample_by_hash
from flowpulse.llm.spans import Span

KINDS = ("email", "ip", "card", "phone")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]|[(\[](?:at|AT)[)\]]")

#: Documents whose candidates train the trees, and the candidates used of them.
SAMPLE_DOCUMENTS, SAMPLE_CANDIDATES = 20_000, 50_000
#: Share of right spans that a kind's threshold must reach on held-out candidates, and how many it needs to say so.
PRECISION, LEAST_HELD_OUT = 0.97, 20

_MAILBOX_AT = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[(\[](?:at|AT)[)\]])\x20?[A-Za-z0-9-]{1,63}")
_DOT_PART = re.compile(r"\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[A-Za-z0-9-]{1,63}")
_LOOSE_PHONE = re.compile(r"(?<![0-9+])[(+]?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![0-9])")
_DIGITS = re.compile(r"[0-9]+")
#: Words before a value that tell what it is, by kind.
CUES = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write|correo|courriel)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address|client)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|t[eé]l[eé]phone|tel[eé]fono)\b"),
    "other": re.compile(r"(?i)\b(?:order|invoice|item|account|article|isbn|ref|id|bestellung|rechnung|commande|facture|pedido|factura)\b"),
}
NO_CUE = 99.0

#: Looser forms of a phone number to learn from. What stands before "|" is context; c is the country code, x, y and z are the number.
PHONE_FORMS = (
    "|({x}) {y}-{z}", "|({x}) {y} {z}", "|(0{x}) {y} {z}", "|0{x} {y} {z}", "|00{c} {x} {y}{z}", "tel |00{c} {x} {y}{z}", "tel. |({x}) {y} {z}",
    "Phone: |0{x} {y} {z}", "Phone: |{x} {y} {z}", "Phone: |{x}{y}{z}", "call me on |{x}-{y}-{z}", "my mobile number is |0{x}{y}{z}",
    "|0{x:.1} {y:.2} {z:.2} {x:.2} {y:.2}",
)
#: Numbers that are none: order numbers, dates and times, large and fractional amounts, lists.
OTHER_NUMBERS = (
    "|{x}{y}{z}", "|{y}{z}", "order |{x}{y}{z}", "order |0{x} {y} {z}", "invoice no. |{x}-{y}-{z}", "call about order |{x}{y}{z}", "|20{z:.2}-0{y:.1}-1{x:.1}",
    "|20{z:.2}-0{y:.1}-1{x:.1} 1{z:.1}", "|1{x:.1}.0{y:.1}.20{z:.2}", "|0{x:.1}.0{y:.1}.20{z:.2}", "|{y:.1} {x} 000", "|{x:.1}.{y}{z}", "|0.{x}{y}{z}",
    "|20{z:.2}0{y:.1}1{x:.1}", "|20{z:.2}0{y:.1}1{x:.1} 0{x}{y:.2}", "|1{x:.1} 2{y:.1} 3{z:.1} 4{x:.1} 5{y:.1}", "|19{x:.2} 19{y:.2} 20{z:.2}",
)
#: Spelled-out mail addresses; who is the mailbox, name its letters, host and top the last two parts of the host.
MAIL_FORMS = (
    "|{who} (at) {host} (dot) {top}", "|{name} (at) {host} (dot) {top}", "|{name}[at]{host}[dot]{top}", "|{name} [at] {host}.{top}", "|{name}(at){host}.{top}",
    "|{who} @ {host}.{top}", "|{name} @ {host}.{top}",
)
#: Prose and prices with an "at" that make no address.
OTHER_ATS = (
    "|{name} @ {host}. {name}", "|{name} (at) {host}. {host}", "|{name} (at) {host} (dot) {top}. {host}", "|{name} @ {host}.{top}. {name}", "|3 @ 12.50",
    "|{name} @ 10.30", "|{name} (at) 9.15",
)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses from left to right, each found from its "@", so that long texts take linear time."""
    last = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > last and MAILBOX.match(text[begin - 1]):
            begin -= 1
        host = HOST.match(text, at + 1) if begin < at else None
        if host:
            yield begin, host.end()
            last = host.end()
        at = text.find("@", max(at + 1, last))


def valid_ip(match: str) -> bool:
    return all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in match.split("."))


def strict_formats(text: str) -> list[Span]:
    """Spans that always count, by kind as listed and then start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if valid_ip(m[0])]
    found += [("card", *m.span()) for m in CARD.finditer(text) if valid_card(m[0])]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def valid_card(match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return 16 <= len(digits) <= 19 and luhn(digits)


def candidates(text: str) -> list[Span]:
    """Everything that might be personal data; spans may overlap."""
    found = [("ip", *m.span()) for m in IP.finditer(text)]
    found += [("phone", *m.span()) for m in _LOOSE_PHONE.finditer(text)]
    for mailbox in _MAILBOX_AT.finditer(text):
        part = _DOT_PART.match(text, mailbox.end())
        for _ in range(5):
            if part is None:
                break
            found.append(("email", mailbox.start(), part.end()))
            part = _DOT_PART.match(text, part.end())
    for run in CARD.finditer(text):
        groups = [m.span() for m in _DIGITS.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            digits = 0
            for begin, end in groups[i : i + 19]:
                digits += end - begin
                if digits > 19:
                    break
                if digits >= 13:
                    found.append(("card", start, end))
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate. What precedes it is read up to 40 characters back, as a cue stands close."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - 40) : start]
    groups = [len(g) for g in _DIGITS.findall(value)] or [0]
    digits = re.sub("[^0-9]", "", value)
    beside = (text[start - 1 : start] if start else "", text[end : end + 1])
    return [
        KINDS.index(kind), len(value), len(digits), len(groups), max(groups), min(groups), groups[0], groups[-1], len(set(digits)),
        value.startswith("+"), "(" in value, value.count(" "), value.count("-"), value.count("."), "@" in value, digits.startswith("0"), digits.startswith("00"),
        re.search(r"[^\x20]\.\x20", value) is not None, re.search(r"[A-Za-z]{2}\Z", value) is not None,
        0 < len(digits) <= 19 and luhn(digits), kind == "ip" and valid_ip(value),
        beside[0].isalnum(), beside[1].isalnum(), beside[0] in ".-+/" and beside[0] != "", re.match(r"[\x20-]?[0-9]", text[end : end + 2]) is not None,
        *(distance(cue, before) for cue in CUES.values()),
    ]


def distance(cue: re.Pattern, before: str) -> float:
    """Characters between the last such word and the value that follows."""
    return min((float(len(before) - m.end()) for m in cue.finditer(before)), default=NO_CUE)


def mark(text: str, spans: Iterable[Span]) -> bytearray:
    """One byte for each character, 1 inside the spans: overlaps are found in time of a span's own length."""
    marks = bytearray(len(text))
    for _, start, end in spans:
        marks[start:end] = b"\1" * (end - start)
    return marks


def known_labels(text: str) -> Iterator[tuple[Span, bool]]:
    """Candidates that the strict formats settle: yes for one of these, no for a number of like form that breaks their rules."""
    strict = strict_formats(text)
    known, others = set(strict), mark(text, (s for s in strict if s[0] != "phone"))
    for span in sorted({*strict, *candidates(text)}):
        kind, start, end = span
        digits = sum(map(str.isdigit, text[start:end])) if span not in known else 0
        if span in known:
            yield span, True
        elif kind == "ip" or kind == "card" and 16 <= digits <= 19 and not valid_card(text[start:end]):
            yield span, False
        elif kind == "phone" and (digits > 15 or others.find(0, start, end) < 0 or text[end : end + 1].isalnum() or start and text[start - 1].isalnum()):
            yield span, False


def reworded(text: str, span: Span) -> Iterator[tuple[str, Span, bool]]:
    """A phone number or mail address in its looser forms, and what merely resembles them, each with the text around it."""
    kind, start, end = span
    if kind == "phone":
        code, number = re.match(r"\+([0-9]{1,3})(.*)", text[start:end], re.DOTALL).groups()
        number = re.sub("[^0-9]", "", number)
        parts = {"c": code, "x": number[:3], "y": number[3:6], "z": number[6:]}
        right, wrong = (PHONE_FORMS, OTHER_NUMBERS) if len(number) >= 8 else ((), ())
    elif kind == "email":
        who, host = text[start:end].split("@")
        parts = {"who": who, "name": re.sub("[^A-Za-z]", "", who) or "name", **dict(zip(("host", "top"), host.split(".")[-2:], strict=True))}
        right, wrong = MAIL_FORMS, OTHER_ATS
    else:
        return
    for form, label in [*((f, True) for f in right), *((f, False) for f in wrong)]:
        context, value = form.format(**parts).split("|")
        before = text[max(0, start - 40) : start] + context
        yield before + value + text[end : end + 2], (kind, len(before), len(before) + len(value)), label


def examples(text: str | None) -> list[list[float]]:
    """Features and label of every candidate of a text whose label is known, and of the forms derived from them."""
    if not text or not _TELLING.search(text):
        return []
    rows = []
    for span, label in known_labels(text):
        rows.append([*map(float, features(text, span)), float(label)])
        if label:
            rows += [[*map(float, features(other, s)), float(told)] for other, s, told in reworded(text, span)]
    return rows


class SpanSelector:
    """Trees and one threshold a kind."""

    def __init__(self, rows: np.ndarray, held: np.ndarray) -> None:
        """rows: features, then the label; those marked in ``held`` set the thresholds, the others train the trees."""
        self.trees = BoostedTrees().fit(rows[~held, :-1], rows[~held, -1])
        scores, labels, kinds = self.trees.predict(rows[held, :-1]), rows[held, -1], rows[held, 0]
        self.thresholds = np.array([lowest_precise(scores[kinds == k], labels[kinds == k]) for k in range(len(KINDS))])

    def select(self, text: str, strict: list[Span]) -> list[Span]:
        """Candidates above their threshold that overlap neither a strict format nor a better candidate."""
        taken = mark(text, strict)
        found = [c for c in candidates(text) if taken.find(1, c[1], c[2]) < 0]
        if not found:
            return []
        x = np.array([features(text, c) for c in found], dtype=float)
        scores = self.trees.predict(x)
        added: list[Span] = []
        for i in np.lexsort(([c[1] - c[2] for c in found], -scores)):
            kind, start, end = found[i]
            if scores[i] >= self.thresholds[int(x[i, 0])] and taken.find(1, start, end) < 0:
                added.append(found[i])
                taken[start:end] = b"\1" * (end - start)
        return added


def lowest_precise(scores: np.ndarray, labels: np.ndarray) -> float:
    """The lowest score, a half at least, from which PRECISION of the rows are right; above 1 if the rows can't show it."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    last_of_score = np.append(np.diff(scores[order]) != 0, True)[: len(order)]
    good = np.flatnonzero((right >= PRECISION) & last_of_score & (np.arange(len(order)) + 1 >= LEAST_HELD_OUT))
    return max(0.5, float(scores[order][good[-1]])) if len(good) else 2.0


def train_selector(docs: DataFrame, doc_id: str, text: str) -> SpanSelector:
    """Trees from a bounded sample: the documents with the smallest id hashes, whole texts, and their candidates."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    chosen = [row.doc_id for row in sample_by_hash(rows.select("doc_id").distinct(), SAMPLE_DOCUMENTS).collect()]
    matrix = ("array<array<double>>", pa.list_(pa.list_(pa.float64())))
    found = map_texts(pick(rows, chosen), {"rows": matrix}, lambda: lambda texts: {"rows": [examples(t) for t in texts]})
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 2
    taken = found.select("doc_id", held.alias("held"), F.posexplode("rows")).orderBy(F.xxhash64("doc_id", "pos"), "doc_id", "pos").limit(SAMPLE_CANDIDATES).select("col", "held").collect()
    width = len(features("", ("email", 0, 0))) + 1
    return SpanSelector(np.array([r[0] for r in taken], dtype=float).reshape(-1, width), np.array([r[1] for r in taken], dtype=bool))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, the spans of strict formats (``strict``) and those that the trees add (``added``).

    Offsets are code points, ends exclusive. Null and empty texts have no spans.
    """
    selector = docs.sparkSession.sparkContext.broadcast(train_selector(docs, doc_id, text))

    def prepare() -> Callable[[list], dict]:
        as_rows = lambda found: [{"kind": kind, "start": start, "end": end} for kind, start, end in found]

        def find(texts: list) -> dict[str, list]:
            telling = [t if t and _TELLING.search(t) else "" for t in texts]
            strict = [strict_formats(t) if t else [] for t in telling]
            return {"strict": [as_rows(s) for s in strict], "added": [as_rows(selector.value.select(t, s)) if t else [] for t, s in zip(telling, strict, strict=True)]}

        return find

    return map_texts(docs, {"strict": SPANS, "added": SPANS}, prepare, doc_id, text)
