"""Byte-pair encoding of whole documents through a compiled lexicon, and decoding.

The pieces that are frequent in the corpus are compiled with their ids into a
shared-suffix transducer (see :mod:`botica.llm.lexicon`). Tasks look pieces up
there and merge only those it lacks, so ids are always exactly those of the
``tokenizers`` library.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica.llm.buffers import batches_of, list_array
from botica.llm.lexicon import compile_lexicon, shared_lexicon
from botica.llm.shared_arrays import share_array
from botica.llm.tables import most_frequent, stored
from botica.llm.vocabulary import PieceMemory, vocabulary

LEXICON_PIECES = 50_000


def _count_pieces(batches: Iterable[pa.RecordBatch], content: str, keep: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for _, piece in batches_of(batches, "text"):
        pieces = vocabulary(content).split(piece)
        times = np.bincount(pieces.codes, minlength=len(pieces.hashes))
        counts.update({pieces.string(i): int(times[i]) for i in np.flatnonzero(times > 1)})
        if len(counts) > 4 * keep:
            counts = Counter(dict(counts.most_common(2 * keep)))
    top = counts.most_common(keep)
    yield pa.RecordBatch.from_arrays(
        [pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"]
    )


def build_lexicon(docs: DataFrame, content: str, pieces: int = LEXICON_PIECES) -> str:
    """Compiles about the ``pieces`` most frequent pieces of docs and shares them with all tasks.

    Every text is counted. Each task forwards only its own most frequent
    pieces, which may miss a piece near the limit; that costs a merge, never a
    different id.
    """
    counted = docs.select("text").mapInArrow(
        partial(_count_pieces, content=content, keep=pieces), "piece string, n long"
    )
    totals = stored(counted.groupBy("piece").agg(F.sum("n").alias("n")), "pieces")
    words = [r.piece for r in most_frequent(totals, "n", pieces).select("piece").collect()]
    vocab = vocabulary(content)
    return share_array(docs.sparkSession, compile_lexicon({w.encode(): vocab.merge(w) for w in words}))


def piece_ids(content: str, lexicon: str) -> PieceMemory:
    """In a task: ids of pieces, from the lexicon where it has them, else merged."""
    vocab, compiled = vocabulary(content), shared_lexicon(lexicon)

    def ids_of(pieces: list[str]) -> list:
        places = compiled.find([p.encode() for p in pieces]).tolist()
        merged = iter(vocab.merge_all([p for p, k in zip(pieces, places, strict=True) if k < 0]))
        return [compiled.ids(k).tolist() if k >= 0 else next(merged) for k in places]

    return PieceMemory(ids_of)


def _encode(batches: Iterable[pa.RecordBatch], content: str, lexicon: str) -> Iterator[pa.RecordBatch]:
    memory = piece_ids(content, lexicon)
    for rows, piece in batches_of(batches, "text"):
        ids, bounds = memory.all_values(vocabulary(content).split(piece))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), list_array(ids, bounds, pa.int32())], ["doc_id", "ids"]
        )


def encode(docs: DataFrame, tokenizer_file: str, pieces: int = LEXICON_PIECES) -> DataFrame:
    """(doc_id, ids) for every row of docs (doc_id, text), ids as array<int>.

    Special strings inside a text become their special ids, as in the library;
    none are added. A null text has no ids. Repeated rows are encoded each;
    other columns are not read.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    lexicon = build_lexicon(docs, content, pieces)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode, content=content, lexicon=lexicon), "doc_id long, ids array<int>"
    )


def _decode(batches: Iterable[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    tokens = vocabulary(content).token_bytes
    table = np.frombuffer(b"".join(tokens), np.uint8)
    ends = np.cumsum([0, *map(len, tokens)])
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            rows = batch.slice(first, 256)
            lists = rows.column("ids").fill_null([])
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            lengths = (ends[1:] - ends[:-1])[ids]
            after = np.concatenate([[0], np.cumsum(lengths)])
            at = np.arange(after[-1]) + np.repeat(ends[ids] - after[:-1], lengths)
            data = table[at].tobytes()
            bounds = after[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])]
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"]
            )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, text) for every row of encoded (doc_id, ids).

    Special ids read as their strings. Ids that cut a character apart leave the
    replacement character, as in the library. Null ids give an empty text.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, content=content), "doc_id long, ids array<int>, text string"
    )
