"""CRC-32 of many short byte strings at once."""

from __future__ import annotations

import numpy as np


def _table() -> np.ndarray:
    """What the low byte of the register adds to it, for the reflected polynomial EDB88320."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(0xEDB88320), values >> 1).astype(np.uint32)
    return values


_TABLE = _table()


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The unsigned CRC-32 of data[start:end] for every span.

    Spans of equal length form the rows of one byte matrix, and the checksums
    of all its rows advance together, column by column. ``before`` gives, for each
    span, the CRC-32 of what precedes it.
    """
    out = np.zeros(len(starts), np.uint32) if before is None else before.astype(np.uint32)
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    borders = np.flatnonzero(np.diff(lengths[order])) + 1
    for rows in np.split(order, borders) if len(order) else []:
        length = int(lengths[rows[0]])
        crc, first = ~out[rows], starts[rows]
        # Very long spans come alone or nearly so; their matrix is built a piece at a time.
        for a in range(0, length, 256):
            matrix = data[(first + a)[None, :] + np.arange(min(256, length - a))[:, None]]
            for column in matrix:
                crc = _TABLE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out
