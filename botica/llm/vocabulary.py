"""Exact tokens of byte-level BPE vocabularies, one piece of text at a time.

A tokenizer file of the ``tokenizers`` library first splits a text into
pieces and then merges each piece by itself. Here the splitting runs over whole
slices of text with numpy, and each distinct piece is merged once and
remembered. Two kinds of file are read: pieces that keep the space before a
word, and lower-cased pieces without white space whose last token carries a
word-end mark.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cached_property, lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from botica.llm.buffers import TextSlice, span_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)

#: After an apostrophe these letters make a piece of their own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

_WORD_END = b"\xff"
_REMEMBERED = 300_000


@lru_cache
def character_classes(end: int) -> np.ndarray:
    """The class of every code point below ``end``, as the library's own patterns have it."""
    classes = np.full(end, OTHER, np.uint8)
    for low, high in ((0, min(end, 0xD800)), (0xE000, end)):
        text = "".join(map(chr, range(low, high)))
        for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for _, (a, b) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
                classes[low + a : low + b] = kind
    return classes


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache
def newer_characters() -> np.ndarray:
    """For every code point whether Python's Unicode tables lack it; the library may know a lower case for it."""
    return np.array([unicodedata.category(chr(i)) == "Cn" for i in range(0x110000)])


def _is_at(points: np.ndarray, at: np.ndarray, text: str, borders: np.ndarray) -> np.ndarray:
    """Whether ``text`` stands at each place without crossing a border."""
    fits = at + len(text) <= len(points)
    for k, c in enumerate(text):
        where = np.minimum(at + k, len(points) - 1)
        fits &= (points[where] == ord(c)) & ~borders[where]
    return fits


class Vocabulary:
    """The pieces and tokens of one tokenizer file, given as its text."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.word_ends = bool(model["end_of_word_suffix"])
        self.word_end = _WORD_END if self.word_ends else b""
        suffix = model["end_of_word_suffix"] or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._library = Tokenizer.from_str(content)
        letters = byte_letters()
        self._letters = {byte: letter for letter, byte in letters.items()}
        self.strings: dict[bytes, int] = {}
        for token, number in model["vocab"].items():
            if token in self.specials:
                continue
            ended = suffix and token.endswith(suffix)
            body = bytes(letters[c] for c in (token.removesuffix(suffix) if ended else token))
            self.strings[body + _WORD_END if ended else body] = number
        self.size = 1 + max([*self.strings.values(), *self.specials.values()])
        self._special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))).encode())

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """The bytes of every id; ids without a token have none."""
        table = [b""] * self.size
        for body, number in [*self.strings.items(), *((s.encode(), i) for s, i in self.specials.items())]:
            table[number] = body
        return table

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece, by the merges of the file."""
        if piece in self.specials:
            return [self.specials[piece]]
        letters = piece.encode().decode("latin-1").translate(self._letters)
        return [token.id for token in self._library.model.tokenize(letters)] if letters else []

    @cached_property
    def _letter_points(self) -> np.ndarray:
        """The code point of the letter that stands for each byte."""
        return np.array([ord(self._letters[byte]) for byte in range(256)], "<u4")

    def merge_all(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece as :meth:`merge` gives them, with all bytes turned to letters at once."""
        if not pieces:
            return []
        # No piece holds the byte 255, as UTF-8 never does.
        data = np.frombuffer(b"\xff".join([p.encode() for p in pieces]), np.uint8)
        letters = self._letter_points[data].tobytes().decode("utf-32-le").split(self._letters[255])
        tokenize = self._library.model.tokenize
        found = [[token.id for token in tokenize(x)] if x else [] for x in letters]
        for i, piece in enumerate(pieces):
            if piece in self.specials:
                found[i] = [self.specials[piece]]
        return found

    def _normalised_text(self, text: str) -> str:
        if newer_characters()[np.frombuffer(text.encode("utf-32-le"), "<u4")].any():
            return self._library.normalizer.normalize_str(text)
        # Lower-casing goes character by character: no final form of sigma.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _normalised(self, piece: TextSlice) -> TextSlice:
        """Composed, lower-cased characters, with special strings left as they are."""
        if not (piece.data & 0x80).any() and not self._special.search(piece.data.tobytes()):
            upper = (piece.data >= 65) & (piece.data <= 90)
            return TextSlice(piece.first, piece.data + upper.astype(np.uint8) * np.uint8(32), piece.offsets)
        whole, out = piece.data.tobytes(), []
        for a, b in zip(piece.offsets[:-1], piece.offsets[1:], strict=True):
            text, done, parts = whole[a:b], 0, []
            for m in [*self._special.finditer(text), None]:
                plain = text[done : m.start() if m else len(text)].decode()
                parts.append(self._normalised_text(plain).encode())
                if m:
                    parts.append(m[0])
                    done = m.end()
            out.append(b"".join(parts))
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in out])]).astype(np.int64)
        return TextSlice(piece.first, np.frombuffer(b"".join(out), np.uint8), offsets)

    def split(self, piece: TextSlice) -> Pieces:
        """The pieces of every text of a slice."""
        if self.word_ends:
            piece = self._normalised(piece)
        content = piece.data.tobytes()
        text = content.decode()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        n = len(points)
        char_at = np.zeros(len(content) + 1, np.int64)
        np.cumsum((piece.data & 0xC0) != 0x80, out=char_at[1:])
        offsets = char_at[piece.offsets]
        specials = [(int(char_at[m.start()]), int(char_at[m.end()])) for m in self._special.finditer(content)]
        borders = np.zeros(n + 1, bool)
        borders[offsets] = True
        for a, b in specials:
            borders[[a, b]] = True

        planes = 1 + (int(points.max()) >> 16) if n else 1
        kinds = character_classes(planes << 16)[points]
        starts = borders.copy()
        starts[1:n] |= kinds[1:] != kinds[:-1]
        if self.word_ends:
            starts[:n] |= kinds == NUMBER
        else:
            after = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~borders[1:n]) + 1
            starts[after - 1] = True
            starts[after] = points[after - 1] != 32
        marks = np.flatnonzero(starts[:n] & (points == 39))
        for ending in ENDINGS:
            at = marks[_is_at(points, marks + 1, ending, borders)]
            end = at + 1 + len(ending)
            starts[at + 1] = False
            starts[end] |= (end < n) & (kinds[np.minimum(end, n - 1)] == LETTER)
        for a, b in specials:
            starts[a + 1 : b] = False
        begins = np.flatnonzero(starts[:n])
        ends = np.append(begins[1:], n)
        if self.word_ends:
            solid = kinds[begins] != SPACE
            begins, ends = begins[solid], ends[solid]
        return Pieces(text, points, begins, ends, np.searchsorted(begins, offsets))


class Pieces:
    """Pieces of a slice in order; text i has the pieces bounds[i]:bounds[i + 1]."""

    def __init__(self, text: str, points: np.ndarray, begins: np.ndarray, ends: np.ndarray, bounds: np.ndarray):
        self.bounds = bounds
        hashes = span_hashes(points, begins, ends)
        self.codes, self.hashes = pd.factorize(hashes)
        self._first = np.empty(len(self.hashes), np.int64)
        self._first[self.codes[::-1]] = np.arange(len(begins) - 1, -1, -1)
        self._text, self._begins, self._ends = text, begins, ends

    def string(self, i: int) -> str:
        """Distinct piece i as text."""
        k = self._first[i]
        return self._text[self._begins[k] : self._ends[k]]


class PieceMemory:
    """Values of distinct pieces, found by hash and worked out once per task."""

    def __init__(self, values_of):
        self._values_of = values_of
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[int, int] = {}
        self._values = np.zeros(1 << 16, np.int32)
        self._ends = np.zeros(1 << 14, np.int64)

    def look_up(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(values, begin, end): distinct piece i has the values begin[i]:end[i]."""
        if len(self._rows) > _REMEMBERED:
            self._clear()
        keys = pieces.hashes.tolist()
        rows = np.fromiter(map(self._rows.get, keys, repeat(-1)), np.int64, len(keys))
        unknown = np.flatnonzero(rows < 0)
        if len(unknown):
            first, new = len(self._rows), unknown.tolist()
            found = self._values_of([pieces.string(i) for i in new])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ends = np.cumsum(lengths) + self._ends[first]
            while len(self._ends) <= first + len(new):
                self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
            while len(self._values) < ends[-1]:
                self._values = np.concatenate([self._values, np.zeros_like(self._values)])
            self._values[self._ends[first] : ends[-1]] = np.fromiter(chain.from_iterable(found), np.int32, lengths.sum())
            self._ends[first + 1 : first + 1 + len(new)] = ends
            rows[unknown] = np.arange(first, first + len(new))
            self._rows.update(zip([keys[i] for i in new], range(first, first + len(new)), strict=True))
        return self._values, self._ends[rows], self._ends[rows + 1]

    def all_values(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Values of all pieces in order, and where each text begins among them."""
        values, begin, end = self.look_up(pieces)
        lengths = (end - begin)[pieces.codes]
        after = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(after[-1]) + np.repeat(begin[pieces.codes] - after[:-1], lengths)
        return values[at], after[pieces.bounds]


@lru_cache(4)
def vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)
