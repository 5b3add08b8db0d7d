"""Find benchmark items inside documents by greedy string tiling.

Words are compared with A-Z lower-cased. Rolling Karp-Rabin hashes of SEED
consecutive words find where a document and a benchmark item agree; agreeing
seeds on one diagonal form a match. The longest match whose words are still
free in both texts is marked as a tile, again and again, until no match of SEED
words is left. The share of an item's words under tiles is its coverage, so a
passage whose sentences were put in another order is still found.

The benchmark is the small side. It is dealt into blocks of about BLOCK_WORDS
words, each sent to the tasks and held against all documents, so its size has
no limit and no block outgrows a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica.llm.buffers import (
    TextSlice,
    batches_of,
    find_words,
    lower_ascii,
    sequence_hashes,
    span_hashes,
    starts_of_runs,
    text_slices,
)

SEED = 5
BLOCK_WORDS = 1_000_000

_SIEVE_BITS = 22
_RESULT = "doc_id long, item_id long, matched_words long, item_words long, coverage double"


@dataclass
class Seeds:
    """Seeds of a benchmark block, ascending by hash: the item each is from and its place there."""

    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    #: Most often that one item has the same seed.
    repeats: int
    #: Items shorter than a seed, by their number of words: hashes of the whole item, ascending, and the items.
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _word_hashes(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    piece = lower_ascii(piece)
    words = find_words(piece)
    return span_hashes(piece.data, words.starts, words.ends), words.bounds


def _run_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, place in the text) of every run of ``length`` words."""
    hashes = sequence_hashes(words, length)
    at = np.flatnonzero(starts_of_runs(bounds, length, len(words))[: len(hashes)])
    text = np.searchsorted(bounds, at, "right") - 1
    return hashes[at], text, at - bounds[text]


def seeds_of(ids: list[int], texts: list[str]) -> Seeds:
    parts, lengths, short = [], [], {n: [] for n in range(1, SEED)}
    for piece in text_slices(pa.array(texts, pa.large_string())):
        words, bounds = _word_hashes(piece)
        counts = np.diff(bounds)
        lengths.append(counts)
        for n in [SEED, *short]:
            hashes, text, place = _run_hashes(words, bounds, n)
            if n == SEED:
                parts.append((hashes, text + piece.first, place))
            else:
                whole = counts[text] == n
                short[n].append((hashes[whole], text[whole] + piece.first))
    hashes, items, places = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((places, items, hashes))
    hashes, items, places = hashes[order], items[order], places[order]
    firsts = np.flatnonzero(np.append(True, (np.diff(hashes) != 0) | (np.diff(items) != 0))) if len(hashes) else []
    whole_items = {}
    for n, found in short.items():
        keys, numbers = (np.concatenate(x) for x in zip(*found, strict=True))
        if len(keys):
            order = np.argsort(keys, kind="stable")
            whole_items[n] = keys[order], numbers[order]
    repeats = int(np.diff([*firsts, len(hashes)]).max(initial=1))
    return Seeds(hashes, items, places, np.concatenate(lengths), np.array(ids, np.int64), repeats, whole_items)


def tiles(item_at: np.ndarray, doc_at: np.ndarray) -> list[tuple[int, int, int]]:
    """(place in the item, place in the document, words) of each tile.

    item_at and doc_at are the places of agreeing seeds. Of equally long
    matches the one that stands first in the item, then in the document, is
    marked first.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    i, d = item_at[order], doc_at[order]
    breaks = np.flatnonzero((np.diff(i) != 1) | (np.diff(d) != 1)) + 1
    firsts = np.concatenate([[0], breaks])
    lengths = np.diff(np.concatenate([firsts, [len(i)]])) + SEED - 1
    queue = [(-int(n), int(i[f]), int(d[f])) for f, n in zip(firsts, lengths, strict=True)]
    heapq.heapify(queue)
    in_item, in_doc, found = set(), set(), []
    while queue:
        n, at_item, at_doc = heapq.heappop(queue)
        free = [at_item + k not in in_item and at_doc + k not in in_doc for k in range(-n)]
        if all(free):
            found.append((at_item, at_doc, -n))
            in_item.update(range(at_item, at_item - n))
            in_doc.update(range(at_doc, at_doc - n))
            continue
        start = 0
        for k, is_free in enumerate([*free, False]):
            if not is_free:
                if k - start >= SEED:
                    heapq.heappush(queue, (start - k, at_item + start, at_doc + start))
                start = k + 1
    return found


def _ends_of_repeats(hashes: np.ndarray, text: np.ndarray, place: np.ndarray, keep: int) -> np.ndarray:
    """Which seeds to look at: of one that follows itself again and again, only the first and last ``keep``.

    An item repeats no seed often enough to need those between.
    """
    n = len(hashes)
    new = np.append(True, (np.diff(hashes) != 0) | (np.diff(text) != 0) | (np.diff(place) != 1))[:n]
    firsts = np.flatnonzero(new)
    lengths = np.diff(np.append(firsts, n))
    since = np.arange(n) - np.repeat(firsts, lengths)
    return (since < keep) | (np.repeat(lengths, lengths) - since <= keep)


def _agreeing(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, k) for every asked[i] == keys[k]; keys ascend."""
    low = np.searchsorted(keys, asked)
    count = np.searchsorted(keys, asked, "right") - low
    return np.repeat(np.arange(len(asked)), count), np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)


def _found(piece: TextSlice, seeds: Seeds, sieve: np.ndarray, percent: int) -> list[tuple[int, int, int]]:
    """(text, item, matched words) wherever enough of an item stands in a text."""
    words, bounds = _word_hashes(piece)
    found = []
    for n, (keys, items) in seeds.short.items():
        hashes, text, _ = _run_hashes(words, bounds, n)
        hit, key = _agreeing(keys, hashes)
        if len(hit):
            found += [(int(t), int(i), n) for t, i in np.unique(np.stack([text[hit], items[key]]), axis=1).T]
    hashes, text, place = _run_hashes(words, bounds, SEED)
    likely = np.flatnonzero(sieve[hashes >> np.uint64(64 - _SIEVE_BITS)])
    likely = likely[_ends_of_repeats(hashes[likely], text[likely], place[likely], SEED * seeds.repeats)]
    hit, seed = _agreeing(seeds.hashes, hashes[likely])
    hit = likely[hit]
    item, item_at = seeds.items[seed], seeds.places[seed]
    order = np.lexsort((item_at, item, text[hit]))
    hit, item, item_at = hit[order], item[order], item_at[order]
    borders = np.flatnonzero((np.diff(text[hit]) != 0) | (np.diff(item) != 0)) + 1
    for a, b in zip([0, *borders], [*borders, len(hit)], strict=True):
        if a == b:
            continue
        length = int(seeds.lengths[item[a]])
        reach = np.minimum(np.diff(item_at[a:b]), SEED).sum() + SEED
        if 100 * reach < percent * length:
            continue
        matched = sum(n for _, _, n in tiles(item_at[a:b], place[hit[a:b]]))
        if 100 * matched >= percent * length:
            found.append((int(text[hit[a]]), int(item[a]), matched))
    return found


def _search(
    batches: Iterable[pa.RecordBatch], seeds: Seeds, percent: int, drop: bool = False
) -> Iterator[pa.RecordBatch]:
    """What is found in each row, or with ``drop`` the whole rows in which nothing is."""
    sieve = np.zeros(1 << _SIEVE_BITS, bool)
    sieve[seeds.hashes >> np.uint64(64 - _SIEVE_BITS)] = True
    for rows, piece in batches_of(batches, "text"):
        text, item, matched = np.array(_found(piece, seeds, sieve, percent), np.int64).reshape(-1, 3).T
        if drop:
            clean = np.ones(len(piece), bool)
            clean[text] = False
            yield rows.filter(pa.array(clean))
            continue
        length = seeds.lengths[item]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(text)), *map(pa.array, (seeds.ids[item], matched, length, matched / length))],
            ["doc_id", "item_id", "matched_words", "item_words", "coverage"],
        )


def _blocks(items: DataFrame, block_words: int) -> Iterator[Seeds]:
    """The items (item_id, text), dealt into blocks of about ``block_words`` words."""
    words = items.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit(" "))) + 1)).first()[0] or 0
    blocks = int(words // block_words) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield seeds_of([r.item_id or 0 for r in rows], [r.text for r in rows])


def contaminated(
    docs: DataFrame, benchmark: DataFrame, percent: int = 80, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Every (doc_id, item_id) where tiles cover at least ``percent`` of the item's words.

    Also returns matched_words, item_words and coverage. Items of fewer than SEED
    words are found where all their words follow each other. Documents and items
    without words are never found. Repeated documents or items give repeated rows.
    Items without an id can't be named and are left out; a null doc_id stays null.
    Other columns of either table are not read.
    """
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    found = [
        docs.select("doc_id", "text").mapInArrow(partial(_search, seeds=seeds, percent=percent), _RESULT)
        for seeds in _blocks(items, block_words)
    ]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], _RESULT)


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, percent: int = 80, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """docs without the rows in which :func:`contaminated` finds an item, also one without an id.

    Rows are dropped in the pass that reads them, so no text is moved, and each
    row is judged by its own text, whatever its doc_id. No column is added or changed.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    for seeds in _blocks(items, block_words):
        docs = docs.mapInArrow(partial(_search, seeds=seeds, percent=percent, drop=True), docs.schema)
    return docs
