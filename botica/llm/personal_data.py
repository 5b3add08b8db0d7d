"""Find emails, IP addresses, card and phone numbers, disguised ones included.

Plain identifiers are matched in the text itself. A transducer then rewrites
disguises to what they stand for: look-alike letters of other scripts, full-width and
invisible characters, "at" and "dot" spelled out, and digits written as
words. It notes for every character it emits which source characters it came
from, so identifiers found in the rewritten text are reported, and masked, at
their place in the original.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from io import StringIO
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botica.llm.buffers import batches_of

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Letters of other scripts that look like the Latin letter under them.
_LOOK_ALIKES = str.maketrans(
    "авеіјкмнорсԁѕтухһԛԝАВЕІЈКМНОРСЅТУХαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeijkmhopcdstyxhqwABEIJKMHOPCSTYXaeiknoptuxABEZHIKMNOPTYX",
)
_INVISIBLE = "­​‌‍⁠﻿"

_DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_SPELLINGS = "|".join(form for word in _DIGIT_WORDS for form in (word, word.capitalize(), word.upper()))
_SPELLED = rf"\b(?:[Pp]lus[ -]+)?(?:{_SPELLINGS})(?:[ ,-]+(?:{_SPELLINGS}))*\b|\b[Pp]lus[ -]+(?=[0-9])"
_BRACKETED = r"(?<!\s)\s*[\[({<]\s*(?:at|AT|At|@|dot|DOT|Dot|\.)\s*[\])}>]\s*"
_SPACED = r"(?<=[A-Za-z0-9]) (?:at|AT) (?=[A-Za-z0-9-]+(?: (?:dot|DOT) [A-Za-z0-9-]+)+)|(?<=[A-Za-z0-9]) (?:dot|DOT) (?=[A-Za-z0-9])"

_SWAPPED = "".join(map(chr, _LOOK_ALIKES)) + "！-～"
_SIGNS = rf"(?P<swapped>[{_SWAPPED}])|(?P<hidden>[{_INVISIBLE}])|(?P<mark>{_BRACKETED}|{_SPACED})"
_DISGUISE = re.compile(_SIGNS)
_DISGUISE_OR_DIGIT = re.compile(rf"{_SIGNS}|(?P<spelled>{_SPELLED})")
_SPELLED_PART = re.compile(rf"[Pp]lus[ -]+|{_SPELLINGS}|[ ,-]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by start and then kind; those of one kind never overlap."""
    found = [Span("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            found.append(Span("card", *m.span()))
    if "+" in text:
        found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


class Sources:
    """Source span of every character of a rewritten text.

    Holds an entry for each rewritten character and each copied run, not for each
    character, so a long text with few disguises takes little memory.
    """

    def __init__(self) -> None:
        self._at, self._start, self._end = array("q"), array("q"), array("q")

    def add(self, at: int, start: int, end: int = -1) -> None:
        """The character at ``at`` stands for start:end; without an end, a copied run begins there."""
        self._at.append(at)
        self._start.append(start)
        self._end.append(end)

    def __getitem__(self, at: int) -> tuple[int, int]:
        i = bisect_right(self._at, at) - 1
        if self._end[i] >= 0:
            return self._start[i], self._end[i]
        start = self._start[i] + at - self._at[i]
        return start, start + 1


def undisguise(text: str, disguise: re.Pattern[str]) -> tuple[str, Sources] | None:
    """The rewritten text and where its characters came from; None if nothing is disguised."""
    out, sources = StringIO(), Sources()
    sources.add(0, 0)
    done = 0
    for m in disguise.finditer(text):
        a, b = m.span()
        out.write(text[done:a])
        done = b
        if m.lastgroup == "swapped":
            c = ord(m[0])
            parts = [(chr(c - 0xFEE0) if c > 0xFF00 else m[0].translate(_LOOK_ALIKES), a, b)]
        elif m.lastgroup == "mark":
            parts = [("." if "dot" in m[0].lower() or "." in m[0] else "@", a, b)]
        elif m.lastgroup == "spelled":
            words = ((part[0].lower(), a + part.start(), a + part.end()) for part in _SPELLED_PART.finditer(m[0]))
            parts = [("+" if w.startswith("plus") else _DIGIT_WORDS.get(w, ""), i, j) for w, i, j in words]
        else:
            parts = []
        for letter, start, end in parts:
            if letter:
                sources.add(out.tell(), start, end)
                out.write(letter)
        sources.add(out.tell(), b)
    if not done:
        return None
    out.write(text[done:])
    return out.getvalue(), sources


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only once disguises are rewritten.

    One may overlap a plain identifier, since what stands before or after a disguise
    can be an identifier by itself; those that lie within a plain one of their kind are left out.
    The text is also read with its digit words left alone, since one that merely follows a
    number ("... 1111 one day") would spoil it.
    """
    found = set()
    for disguise in (_DISGUISE, _DISGUISE_OR_DIGIT):
        rewritten = undisguise(text, disguise)
        if rewritten is None:
            continue
        clear, sources = rewritten
        for kind, a, b in plain_spans(clear):
            span = Span(kind, sources[a][0], sources[b - 1][1])
            if clear[a:b] != text[span.start : span.end] and not any(
                p.kind == kind and p.start <= span.start and span.end <= p.end for p in plain
            ):
                found.add(span)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])


def _find(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        text = text.as_py() or ""
        plain = plain_spans(text)
        spans = [(s, False) for s in plain] + [(s, True) for s in disguised_spans(text, plain)]
        spans.sort(key=lambda x: (x[0].start, KINDS.index(x[0].kind), x[0].end))
        rows.append([{**s._asdict(), "disguised": d} for s, d in spans])
    return pa.array(rows, pa.list_(_SPAN))


def _mask(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        text = text.as_py()
        if text:
            plain = plain_spans(text)
            parts, done = [], 0
            for kind, start, end in sorted([*plain, *disguised_spans(text, plain)], key=lambda s: (s.start, -s.end)):
                if start >= done:
                    parts += [text[done:start], f"<{kind}>"]
                done = max(done, end)
            text = "".join([*parts, text[done:]])
        rows.append(text)
    return pa.array(rows, pa.string())


def personal_spans(text: Column) -> Column:
    """Array of (kind, start, end, disguised) by start and kind, in code points with end exclusive.

    Null and empty texts have an empty array.
    """
    return F.arrow_udf(_find, "array<struct<kind:string,start:int,end:int,disguised:boolean>>")(text)


def _mask_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _ in batches_of(batches, "text"):
        yield rows.set_column(rows.schema.get_field_index("text"), "text", _mask(rows.column("text")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """docs with every identifier in ``text`` replaced by its kind, as in ``<email>``; a null stays null.

    Other columns are kept. Rewritten texts leave the task in small slices, so
    memory does not grow with the rows that arrive together.
    """
    return docs.mapInArrow(_mask_rows, docs.schema)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of docs (doc_id, text); other columns are not read."""
    return docs.select("doc_id", personal_spans(F.col("text")).alias("spans"))
