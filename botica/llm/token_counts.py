"""Count the tokens of whole documents, mostly without merging.

Before any text is read, every string of the vocabulary is put through the
merges by itself: those that come out as one token are proven to count 1
wherever they stand as a piece of their own. Tasks count these pieces directly
and merge only the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from botica.llm.buffers import batches_of
from botica.llm.vocabulary import PieceMemory, Vocabulary, vocabulary


def whole_tokens(vocab: Vocabulary) -> set[str]:
    """Strings that are one token when they are a piece of their own."""
    end = vocab.word_end
    strings = [body.removesuffix(end).decode("utf-8", "ignore") for body in vocab.strings if body.endswith(end)]
    return {s for s in strings if s and len(vocab.merge(s)) == 1}


def _count(batches: Iterable[pa.RecordBatch], content: str, whole: set[str]) -> Iterator[pa.RecordBatch]:
    vocab = vocabulary(content)

    def counts_of(pieces: list[str]) -> list:
        merged = iter(vocab.merge_all([p for p in pieces if p not in whole]))
        return [[1 if p in whole else len(next(merged))] for p in pieces]

    memory = PieceMemory(counts_of)
    for rows, piece in batches_of(batches, "text"):
        counts, bounds = memory.all_values(vocab.split(piece))
        sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(piece.offsets)), pa.array(np.diff(sums[bounds]))],
            ["doc_id", "n_bytes", "n_tokens"],
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of docs (doc_id, text).

    Counts equal those of the ``tokenizers`` library without added special
    tokens. A null text counts as empty; repeated rows are counted each; other
    columns are not read.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    whole = whole_tokens(vocabulary(content))
    return docs.select("doc_id", "text").mapInArrow(
        partial(_count, content=content, whole=whole), "doc_id long, n_bytes long, n_tokens long"
    )
