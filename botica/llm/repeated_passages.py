"""Remove passages that an earlier document already holds.

A window is a run of WINDOW consecutive words. A document loses every word
that lies in a window which also stands in a document with a smaller id. The work
is dealt out by content, so equal windows always meet and no document is held
against all others:

0. Whole copies of an earlier text are set aside; every window of theirs is known to
   be held before.
1. The smallest hash among a window's runs of ANCHOR words is its anchor. Equal
   windows have equal anchors, so only anchors seen in two documents matter.
2. Stretches of text around those anchors are dealt by anchor. Each shard of
   them is compiled into an FM-index, through which all its windows are streamed;
   the range of suffixes found for a window names the documents that hold it.
3. The spans found are joined back to the texts.

Copies inside one slice of documents are settled there: only the smallest id
asks for the others' sake, so a passage that a third of all documents share
arrives at its shard once per slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botica.llm.buffers import (
    TextSlice,
    Words,
    batches_of,
    find_words,
    sequence_hashes,
    span_hashes,
    starts_of_runs,
)
from botica.llm.fm_index import FMIndex
from botica.llm.tables import stored

WINDOW = 13
ANCHOR = 5
SHARD_WORDS = 500_000

_STRETCHES = "anchor long, spread int, doc_id long, text_key long, start int, n_windows int, words binary"


def _windows(piece: TextSlice, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words, word hashes, and for every window its first word, text and anchor)."""
    words = find_words(piece)
    hashes = span_hashes(piece.data, words.starts, words.ends)
    runs = sequence_hashes(hashes, min(ANCHOR, window))
    n = max(0, len(hashes) - window + 1)
    anchors = runs[:n].copy()
    for k in range(1, window - min(ANCHOR, window) + 1):
        np.minimum(anchors, runs[k : k + n], out=anchors)
    at = np.flatnonzero(starts_of_runs(words.bounds, window, len(hashes))[:n])
    return words, hashes, at, np.searchsorted(words.bounds, at, "right") - 1, anchors[at].view(np.int64)


def _anchors(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows, piece in batches_of(batches, "text"):
        _, _, _, text, anchor = _windows(piece, window)
        ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
        order = np.lexsort((ids[text], anchor))
        anchor, doc = anchor[order], ids[text][order]
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]
        new = new_anchor | np.append(True, doc[1:] != doc[:-1])[: len(anchor)]
        anchor, doc, leads = anchor[new], doc[new], new_anchor[new]
        group = np.cumsum(leads) - 1
        repeated = np.bincount(group)[group] > 1 if len(group) else leads
        # Only the first document of an anchor has to meet those of other slices.
        spread = np.where(leads, 0, 1 + np.arange(len(leads)) % 997)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(spread, pa.int32()), pa.array(doc), pa.array(repeated)],
            ["anchor", "spread", "doc_id", "repeated"],
        )


def _text_keys(piece: TextSlice) -> np.ndarray:
    """Tells texts apart that stand under one doc_id."""
    return span_hashes(piece.data, piece.offsets[:-1], piece.offsets[1:]).view(np.int64)


def _by_text(text: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return anchor ^ (text * 0x5851F42D4C957F2D)


def _stretches(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor, for the anchors that each row names.

    Of equal stretches in a slice, only those of the smallest id carry their
    words to the index; the others already repeat that document.
    """
    for rows, piece in batches_of(batches, "text"):
        words, hashes, at, text, anchor = _windows(piece, window)
        lists = rows.column("anchors")
        owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
        wanted = lists.flatten().to_numpy(zero_copy_only=False)
        known = np.isin(_by_text(text, anchor), _by_text(owner, wanted))
        at, text, anchor = at[known], text[known], anchor[known]
        opens = np.ones(len(at), bool)
        opens[1:] = (np.diff(at) != 1) | (np.diff(anchor) != 0) | (np.diff(text) != 0)
        first = np.flatnonzero(opens)
        n_windows = np.diff(np.append(first, len(at)))
        start, text, anchor = at[first], text[first], anchor[first]
        end = start + n_windows + window - 1
        ids = rows.column("doc_id").to_numpy(zero_copy_only=False)[text]
        _, content = np.unique(span_hashes(hashes, start, end), return_inverse=True)
        lowest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(lowest, content, ids)
        asks = ids == lowest[content]
        data = hashes.tobytes()
        spans = [data[8 * a : 8 * b] if ask else None for a, b, ask in zip(start, end, asks, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchor),
                pa.array(np.where(asks, 0, 1 + np.arange(len(asks)) % 997), pa.int32()),
                pa.array(ids),
                pa.array(_text_keys(piece)[text]),
                pa.array(start - words.bounds[text], pa.int32()),
                pa.array(n_windows, pa.int32()),
                pa.array(spans, pa.binary()),
            ],
            ["anchor", "spread", "doc_id", "text_key", "start", "n_windows", "words"],
        )


def _found_earlier(spans: pa.Table, window: int) -> np.ndarray:
    """For every window of a shard's stretches, in order: whether a smaller id holds it too."""
    ids = spans.column("doc_id").to_numpy()
    n_windows = spans.column("n_windows").to_numpy().astype(np.int64)
    lengths = n_windows + window - 1
    words = np.frombuffer(b"".join(x.as_buffer() for x in spans.column("words")), np.uint64)
    known, symbols = np.unique(words, return_inverse=True)
    # Symbol 0 closes each stretch.
    text = np.insert(symbols + 1, np.cumsum(lengths), 0)
    index = FMIndex(text, len(known) + 1, window)
    begins = np.cumsum(lengths + 1) - lengths - 1
    starts = np.repeat(begins - np.cumsum(n_windows) + n_windows, n_windows) + np.arange(n_windows.sum())
    low, high = index.find(text, starts, window)
    holders = np.append(np.repeat(ids, lengths + 1)[index.order], np.iinfo(np.int64).max)
    ranges, which = np.unique(low, return_inverse=True)
    tops = np.zeros(len(ranges), np.int64)
    tops[which] = high
    earliest = np.minimum.reduceat(holders, np.stack([ranges, tops], 1).ravel())[::2]
    return earliest[which] < np.repeat(ids, n_windows)


def _match(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word spans [start, end) that an earlier document holds, from one partition of stretches."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    silent = pa.compute.is_null(table.column("words"))
    told = table.filter(silent)
    start = told.column("start").to_numpy()
    yield _spans(told, np.arange(len(start)), start, start + told.column("n_windows").to_numpy() + window - 1)

    asking = table.filter(pa.compute.invert(silent)).sort_by("anchor")
    anchor = asking.column("anchor").to_numpy()
    total = np.cumsum(asking.column("n_windows").to_numpy().astype(np.int64) + window - 1)
    shard = np.searchsorted(anchor, anchor)
    shard = (total[shard] // SHARD_WORDS) if len(shard) else shard
    borders = np.append(np.flatnonzero(np.append(True, np.diff(shard) != 0)[: len(shard)]), len(shard))
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        part = asking.slice(a, b - a)
        n_windows = part.column("n_windows").to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(n_windows)), n_windows)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        hit = np.flatnonzero(_found_earlier(part, window))
        row, place = row[hit], place[hit]
        opens = np.ones(len(hit), bool)
        opens[1:] = (np.diff(row) != 0) | (np.diff(place) != 1)
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(hit)) - 1
        start = part.column("start").to_numpy()[row[first]]
        yield _spans(part, row[first], start + place[first], start + place[last] + window)


def _spans(table: pa.Table, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    ids, keys = (table.column(c).combine_chunks().take(pa.array(rows)) for c in ("doc_id", "text_key"))
    return pa.RecordBatch.from_arrays(
        [ids, keys, pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["doc_id", "text_key", "start", "end"]
    )


def _cut(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows, piece in batches_of(batches, "text"):
        words = find_words(piece)
        lists = [rows.column(c).fill_null([]) for c in ("keys", "starts", "ends")]
        text = np.repeat(np.arange(len(rows)), lists[0].value_lengths().to_numpy(zero_copy_only=False))
        key, start, end = (x.flatten().to_numpy(zero_copy_only=False) for x in lists)
        own = key == _text_keys(piece)[text]
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, (words.bounds[text] + start)[own], 1)
        np.add.at(change, (words.bounds[text] + end)[own], -1)
        kept = np.cumsum(change[:-1]) == 0
        copies = rows.column("is_copy").fill_null(False).to_numpy(zero_copy_only=False)
        kept &= ~np.repeat(copies & (words.counts >= window), words.counts)
        n_kept = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
        begin, length = words.starts[kept], (words.ends - words.starts)[kept] + 1
        after = np.concatenate([[0], np.cumsum(length)])
        at = np.arange(after[-1]) + np.repeat(begin - after[:-1], length)
        # Each kept word takes the byte behind it along, which becomes the space between words.
        data = np.append(piece.data, np.uint8(32))[at]
        data[after[1:] - 1] = 32
        whole, bounds = data.tobytes(), after[n_kept]
        texts = [whole[a : max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array(words.counts, pa.int64()),
                pa.array(words.counts - np.diff(n_kept), pa.int64()),
                pa.array(texts, pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of docs (doc_id, text).

    ``kept_text`` holds the words left, joined by single spaces. Windows are
    judged on the texts as given, not on what is left of them. Texts that are null
    or shorter than a window lose nothing. Rows without a doc_id have no place in
    the order: they lose nothing and take nothing from others. Repeated rows share an
    id and so never shorten each other. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    # The three joins below ask for the texts in the same way, so Spark shuffles them once.
    named = docs.where("doc_id IS NOT NULL")
    same_text = [F.xxhash64("text").alias("a"), F.crc32("text").alias("b"), F.length("text").alias("c")]
    texts = named.where("text IS NOT NULL").select("doc_id", *same_text)
    copies = stored(
        texts.join(texts.groupBy("a", "b", "c").agg(F.min("doc_id").alias("first")), ["a", "b", "c"])
        .groupBy("doc_id")
        .agg(F.every(F.col("first") < F.col("doc_id")).alias("is_copy"))
        .where("is_copy"),
        "copies",
    )
    anchors = named.join(copies, "doc_id", "left_anti").mapInArrow(
        partial(_anchors, window=window), "anchor long, spread int, doc_id long, repeated boolean"
    )
    same = Window.partitionBy("anchor", "spread")
    shared = (
        anchors.withColumn("low", F.min("doc_id").over(same))
        .withColumn("high", F.max("doc_id").over(same))
        .where("repeated OR low < high")
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    spans = (
        named.join(shared, "doc_id")
        .mapInArrow(partial(_stretches, window=window), _STRETCHES)
        .repartition("anchor", "spread")
        .mapInArrow(partial(_match, window=window), "doc_id long, text_key long, start int, end int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("text_key", "start", "end")).alias("spans"))
        .select("doc_id", *(F.col(f"spans.{c}").alias(f"{c}s".replace("text_", "")) for c in ("text_key", "start", "end")))
        .join(copies, "doc_id", "full")
    )
    cut = partial(_cut, window=window)
    columns = "doc_id long, n_words long, n_removed long, kept_text string"
    unnamed = docs.where("doc_id IS NULL").selectExpr(
        "doc_id", "text", "array() :: array<long> AS keys", "array() :: array<int> AS starts",
        "array() :: array<int> AS ends", "false AS is_copy",
    )
    return (
        named.join(spans, "doc_id", "left")
        .mapInArrow(cut, columns)
        .unionByName(unnamed.mapInArrow(cut, columns))
    )
