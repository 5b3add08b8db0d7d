"""Token ids in Simple-8b files, in the order of the documents.

Each 64-bit word has a selector in its top 4 bits and, below it, as many ids
as fit at the width the selector names. Two selectors stand for long runs
of zeros; the last one is an escape: the next word is one id by itself, so any
64-bit id can be stored. Blocks of BLOCK_IDS ids start on a word of their own,
and a row keeps where, so all blocks of a row are packed and unpacked side by
side.

A file is Parquet with one row for a run of documents. Spark writes it, so it can
live in any store, and a task that is lost leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botica.llm.bpe import build_lexicon, piece_ids
from botica.llm.buffers import batches_of, list_array
from botica.llm.vocabulary import vocabulary

BLOCK_IDS = 256

#: Ids in a word and bits for each, by selector. Selector 15 is the escape.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 64])

#: The smallest ids that need a wider word, and the first selector for ids from each on.
_LIMITS = np.array([1 << int(w) for w in WIDTHS[1:15]], np.uint64)
_NARROWEST = np.array([0, *range(2, 16)], np.int8)

_SCHEMA = (
    "part int, row int, first_id long, doc_ids array<long>, lengths array<int>, block_starts array<int>, words binary"
)


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each place, the selector that packs the most ids of its block from there on."""
    blocks = -(-len(ids) // BLOCK_IDS)
    # The first selector wide enough for each id. No word reaches beyond its block.
    widest = np.full(blocks * BLOCK_IDS, 15, np.int8)
    widest[: len(ids)] = _NARROWEST[np.searchsorted(_LIMITS, ids, "right")]
    widest = widest.reshape(blocks, BLOCK_IDS)
    found, reach = np.full_like(widest, 15), 1
    for s in range(14, -1, -1):
        # Two shorter reaches, one after the other, make the longer one.
        step = COUNTS[s] - reach
        np.maximum(widest[:, :-step], widest[:, step:], out=widest[:, :-step])
        widest[:, -step:] = 15
        np.copyto(found, np.int8(s), where=widest <= s)
        reach = COUNTS[s]
    return found.ravel()[: len(ids)]


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, block_starts): ids packed in blocks, and the word each block starts at."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    selector = _selectors(ids)
    firsts = np.arange(0, n, BLOCK_IDS)
    at, ends = firsts, np.minimum(firsts + BLOCK_IDS, n)
    begins = np.zeros(n, bool)
    while len(at):
        begins[at] = True
        at = at + COUNTS[selector[at]]
        at, ends = at[at < ends], ends[at < ends]
    start = np.flatnonzero(begins)
    chosen = selector[start]
    escaped = chosen == 15
    place = np.arange(len(start)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(start) + int(escaped.sum()), np.uint64)
    for s in range(15):
        rows = np.flatnonzero(chosen == s)
        word = np.full(len(rows), s << 60, np.uint64)
        for k in range(COUNTS[s] if WIDTHS[s] else 0):
            word |= ids[start[rows] + k] << np.uint64(k * WIDTHS[s])
        words[place[rows]] = word
    words[place[escaped]] = np.uint64(15 << 60)
    words[place[escaped] + 1] = ids[start[escaped]]
    return words, place[np.searchsorted(start, firsts)]


def unpack(words: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """All ids of packed words, every block read at the same time."""
    ends = np.append(block_starts[1:], len(words))
    header = np.zeros(len(words), bool)
    at, last = block_starts.copy(), ends
    while len(at):
        header[at] = True
        at = at + 1 + (words[at] >> np.uint64(60) == 15)
        at, last = at[at < last], last[at < last]
    place = np.flatnonzero(header)
    selector = (words[place] >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    first = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        if s == 15:
            ids[first[rows]] = words[place[rows] + 1]
        elif WIDTHS[s]:
            mask = np.uint64((1 << int(WIDTHS[s])) - 1)
            for k in range(COUNTS[s]):
                ids[first[rows] + k] = words[place[rows]] >> np.uint64(k * WIDTHS[s]) & mask
    return ids


def _write(batches: Iterable[pa.RecordBatch], content: str, lexicon: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, row, first_id = TaskContext.get().partitionId(), 0, 0
    memory = piece_ids(content, lexicon)
    for rows, piece in batches_of(batches, "text"):
        ids, bounds = memory.all_values(vocabulary(content).split(piece))
        ids = np.insert(ids, bounds[1:], end_id)
        words, blocks = pack(ids)
        lengths = np.diff(bounds) + 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()),
                pa.array([row], pa.int32()),
                pa.array([first_id], pa.int64()),
                pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                list_array(lengths, np.array([0, len(lengths)]), pa.int32()),
                list_array(blocks, np.array([0, len(blocks)]), pa.int32()),
                pa.array([words.astype("<u8").tobytes()], pa.binary()),
            ],
            ["part", "row", "first_id", "doc_ids", "lengths", "block_starts", "words"],
        )
        row, first_id = row + 1, first_id + len(ids)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encodes docs (doc_id, text) and writes their ids to ``path`` in ascending order of doc_id.

    ``end_id`` follows each document, so a null or empty text has that one id.
    Rows without a doc_id come first; repeated ones stand side by side. Other
    columns are not read. Documents are spread over files by ranges of doc_id.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    lexicon = build_lexicon(docs, content)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write = partial(_write, content=content, lexicon=lexicon, end_id=end_id)
    ordered.mapInArrow(write, _SCHEMA).write.parquet(path)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            get = lambda name, row=row, batch=batch: batch.column(name)[row]
            words = np.frombuffer(get("words").as_buffer(), "<u8")
            ids = unpack(words, get("block_starts").values.to_numpy().astype(np.int64)).astype("<u4")
            lengths = get("lengths").values.to_numpy().astype(np.int64)
            ends = np.cumsum(lengths)
            offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32))
            tokens = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)])
            starts = get("first_id").as_py() + get("part_start").as_py() + ends - lengths
            yield pa.RecordBatch.from_arrays(
                [get("doc_ids").values, pa.array(starts), pa.array(lengths), tokens],
                ["doc_id", "start", "n_tokens", "tokens"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of every document in the files.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers and
    ``start`` counts the ids of all documents before this one.
    """
    files = spark.read.schema(_SCHEMA).parquet(path)
    # One row for each file, so both the window and the broadcast are bounded by their number.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        files.groupBy("part")
        .agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
        .select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0).cast("long")).alias("part_start"))
    )
    return files.join(F.broadcast(starts), "part").mapInArrow(
        _read, "doc_id long, start long, n_tokens long, tokens binary"
    )
