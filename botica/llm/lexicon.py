"""A minimal acyclic transducer from frequent pieces of text to their token ids.

Pieces that share an ending share the states that spell it. Every arc carries
the number of pieces that sort before those it leads to, so the sum along a path is
the piece's place in sorted order, where its ids are kept. All of it is one
array of integers in one file, which tasks map into memory.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from botica.llm.shared_arrays import shared_array

_LONGEST = 48


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer as one int64 array: six lengths, then the six parts."""
    words = sorted(w for w in entries if 0 < len(w) <= _LONGEST)
    known: dict[tuple, int] = {}
    size: list[int] = []
    # The states along the last word: whether a word ends there, and arcs (byte, target).
    path: list[tuple[bool, list]] = [(False, [])]
    last = b""

    def settle(down_to: int) -> None:
        while len(path) > down_to:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in known:
                known[state] = len(known)
                size.append(final + sum(size[target] for _, target in arcs))
            if path:
                path[-1][1].append((last[len(path) - 1], known[state]))

    for word in words:
        settle(len(os.path.commonprefix([word, last])) + 1)
        path += [(k == len(word), []) for k in range(len(path), len(word) + 1)]
        last = word
    settle(0)

    keys, targets, skips = [], [], []
    for number, (final, arcs) in enumerate(known):
        before = int(final)
        for byte, target in arcs:
            keys.append(number << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += size[target]
    finals = [final for final, _ in known]
    ids = [entries[w] for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    parts = [np.array(x, np.int64) for x in (keys, targets, skips, finals, ends, [i for x in ids for i in x])]
    return np.concatenate([[len(x) for x in parts], *parts]).astype(np.int64)


class Lexicon:
    def __init__(self, packed: np.ndarray):
        borders = np.cumsum([6, *packed[:6]])
        self._keys, self._targets, self._skips, self._finals, self._ends, self._ids = (
            packed[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True)
        )

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in sorted order, or -1 for a word that is not in the lexicon."""
        places = np.full(len(words), -1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.flatnonzero((lengths > 0) & (lengths <= _LONGEST))
        if not len(self._keys) or not len(rows):
            return places
        letters = np.array([words[i] for i in rows], f"S{_LONGEST}").view(np.uint8).reshape(len(rows), _LONGEST)
        lengths = lengths[rows]
        state, place = np.full(len(rows), len(self._finals) - 1), np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        for k in range(_LONGEST):
            done = live[lengths[live] == k]
            hit = done[self._finals[state[done]] == 1]
            places[rows[hit]] = place[hit]
            live = live[lengths[live] > k]
            if not len(live):
                break
            key = state[live] << 8 | letters[live, k]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            live, arc = live[self._keys[arc] == key], arc[self._keys[arc] == key]
            place[live] += self._skips[arc]
            state[live] = self._targets[arc]
        else:
            hit = live[self._finals[state[live]] == 1]
            places[rows[hit]] = place[hit]
        return places

    def ids(self, place: int) -> np.ndarray:
        return self._ids[self._ends[place] : self._ends[place + 1]]


@lru_cache(2)
def shared_lexicon(name: str) -> Lexicon:
    """In a task: the lexicon of that name, mapped into memory."""
    return Lexicon(shared_array(name))
