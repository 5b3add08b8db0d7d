"""Group words with their likely misspellings over the vocabulary of a corpus.

Two words are near if one edited character turns one into the other. Letters are
hashed to SYMBOLS symbols, which makes the full neighbourhood of a word small: it
is itself, every deletion and every replacement by another symbol. An
insertion is the other word's deletion, and a replacement is looked up from the
lower symbol only, so each pair meets once. Neighbourhoods are joined with
the reduced vocabulary by hash, and the original words decide.

Neighbours are never spelled out: a polynomial hash gives that of each edited
word from the word's own, so a word of a million letters costs a million steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica.llm.buffers import TextSlice, Words, batches_of, byte_class, lower_ascii, rolling_sums, runs_of, span_hashes
from botica.llm.tables import stored

SYMBOLS = 8
MIN_LENGTH = 7

#: Distinct words that a task counts before it passes them on.
_COUNTED = 200_000
#: Neighbours that leave a task together.
_SENT = 1 << 20

_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC3))


def letter_runs(piece: TextSlice) -> Words:
    """Longest runs of A-Z, a-z and U+00C0 to U+00FF."""
    inside = _LETTERS[piece.data]
    # U+00C0 to U+00FF are the two-byte characters that begin with C3.
    inside[1:] |= piece.data[:-1] == 0xC3
    return runs_of(piece, inside)


def characters_before(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte, and in all."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for _, piece in batches_of(batches, "text"):
        piece = lower_ascii(piece)
        words, before = letter_runs(piece), characters_before(piece.data)
        long = np.flatnonzero(before[words.ends] - before[words.starts] >= MIN_LENGTH)
        starts, ends = words.starts[long], words.ends[long]
        codes, distinct = pd.factorize(span_hashes(piece.data, starts, ends))
        example = np.empty(len(distinct), np.int64)
        example[codes] = np.arange(len(codes))
        for k, n in zip(example.tolist(), np.bincount(codes, minlength=len(distinct)).tolist(), strict=True):
            counts[piece.data[starts[k] : ends[k]].tobytes().decode()] += n
        if len(counts) > _COUNTED:
            yield counted()
            counts.clear()
    yield counted()


def vocabulary_counts(docs: DataFrame, min_count: int = 2) -> DataFrame:
    """(word, n): runs of at least MIN_LENGTH letters, A-Z lower-cased, that occur ``min_count`` times or more."""
    counted = docs.select("text").mapInArrow(_count_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def neighbour_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, hash) of every reduced neighbour, and the hash of each reduced word itself."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    symbols = (points % SYMBOLS + 1).astype(np.uint64)
    sums, power, back = rolling_sums(symbols, np.arange(len(points)) - starts[word])
    own = sums[ends] - sums[starts]

    # Within a run of one symbol every deletion gives the same word.
    first = np.ones(len(points), bool)
    first[1:] = (symbols[1:] != symbols[:-1]) | (word[1:] != word[:-1])
    at = np.flatnonzero(first)
    owners = [word[at]]
    hashes = [sums[at] - sums[starts[word[at]]] + (sums[ends[word[at]]] - sums[at + 1]) * back]
    for step in range(1, SYMBOLS):
        at = np.flatnonzero(symbols + np.uint64(step) <= SYMBOLS)
        owners.append(word[at])
        hashes.append(own[word[at]] + np.uint64(step) * power[at])
    return np.concatenate(owners), np.concatenate(hashes).view(np.int64), own.view(np.int64)


def _reduce(batches: Iterable[pa.RecordBatch], edited: bool) -> Iterator[pa.RecordBatch]:
    """(hash, word, n) of the reduced words; if ``edited``, also of their neighbours, which ``edits`` marks."""
    for batch in batches:
        lengths = np.fromiter(map(len, batch.column("word").to_pylist()), np.int64, batch.num_rows)
        sent, first = np.concatenate([[0], np.cumsum(lengths)]) * SYMBOLS // 2, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(sent, sent[first] + _SENT)) - 1)
            rows = batch.slice(first, last - first)
            owners, hashes, own = neighbour_hashes(rows.column("word").to_pylist())
            if edited:
                rows = rows.take(pa.array(np.concatenate([np.arange(len(own)), owners])))
                own = np.concatenate([own, hashes])
            edits = pa.array(np.arange(len(own)) >= last - first)
            yield pa.RecordBatch.from_arrays([pa.array(own), edits, *rows.columns], ["hash", "edits", "word", "n"])
            first = last


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each two words of a vocabulary (word, n) that one edited character parts, once."""
    schema = "hash long, edits boolean, word string, n long"
    rows = vocabulary.select("word", "n")
    met = rows.mapInArrow(partial(_reduce, edited=True), schema)
    reduced = rows.mapInArrow(partial(_reduce, edited=False), schema)
    reduced = reduced.select("hash", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (
        met.join(reduced, "hash")
        .where((F.col("edits") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "n", "near", "near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following forms (word, form) from each word ends.

    Every step leads to a more frequent word, so there are no loops. Steps double each time.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(onward, "root", "left").select("word", "root", "next"), "roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return reached
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(docs: DataFrame, min_count: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of docs (text).

    Words are runs of at least MIN_LENGTH letters with A-Z lower-cased, which occur
    ``min_count`` times or more (n). ``form`` is the most frequent near word,
    among equals the first in character order, if it occurs at least ``times`` times as often; form_n
    is its count. ``root`` follows forms to the last one and is the word itself
    where there is none. Null and empty texts have no words; repeated rows count
    each. Other columns are not read.
    """
    vocabulary = stored(vocabulary_counts(docs, min_count), "vocabulary")
    near = stored(near_words(vocabulary), "near-words")
    both = near.unionByName(near.toDF("near", "near_n", "word", "n"))
    best = both.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    form_n = -F.col("best.less")
    is_form = form_n >= times * F.col("n")
    judged = stored(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, form_n).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
