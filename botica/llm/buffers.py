"""Whole columns of text as byte arrays inside a task.

Arrow hands a task its texts as one byte buffer with offsets. The helpers here
cut such a batch into slices of bounded size (never cutting a text), find the
words of a slice and hash words and word sequences with numpy, so no Python
string is made per word. Memory follows the slice, or the longest single text
when that is larger.

A word is a run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; the longest table so far is kept."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit of 64-bit hashes over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every span, the same wherever the span stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    terms = values.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _powers_of(_BASE, len(values))
    np.cumsum(terms, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(values) + 1)[starts])


def rolling_sums(values: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """For hashes of edited sequences: running sums of value * base**place, base**place, and 1 / base.

    The difference of two sums is the hash of the values between them; dividing by
    the base moves them one place down.
    """
    power = _powers_of(_BASE, int(places.max()) + 1 if len(places) else 0)[places]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power, out=sums[1:])
    return sums, power, np.uint64(_INVERSE)


@dataclass
class TextSlice:
    """Consecutive texts of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in order: byte spans, and for text i the words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Slices of about ``limit`` bytes; nulls read as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def lower_ascii(piece: TextSlice) -> TextSlice:
    """The slice with A-Z lower-cased; all other bytes stay."""
    return TextSlice(piece.first, _LOWER[piece.data], piece.offsets)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of all byte values that is true inside the given ranges, ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def find_words(piece: TextSlice, letters: np.ndarray = ~_SPACES) -> Words:
    """Longest runs of bytes that ``letters`` holds true for, none across two texts."""
    return runs_of(piece, letters[piece.data])


def runs_of(piece: TextSlice, inside: np.ndarray) -> Words:
    """Longest runs of bytes marked in ``inside``, none across two texts."""
    n = len(inside)
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    before[piece.offsets] = False
    starts = np.flatnonzero(after[:n] & ~before[:n])
    after[piece.offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, piece.offsets))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive word hashes (text borders are not seen)."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out *= np.uint64(_BASE)
        out += words[j : j + n]
    return mixed(out)


def starts_of_runs(bounds: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words start a run of ``length`` words inside their own text."""
    fits = np.zeros(total + 1, np.int64)
    lasts = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    np.add.at(fits, bounds[:-1], 1)
    np.add.at(fits, lasts, -1)
    return np.cumsum(fits[:-1]) > 0


def batches_of(batch_stream: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, TextSlice]]:
    """Each slice of each batch, with the rows of the batch it covers."""
    for batch in batch_stream:
        if batch.num_rows:
            for piece in text_slices(batch.column(column)):
                yield batch.slice(piece.first, len(piece)), piece


def list_array(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Row i holds values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))
