"""Draw documents that resemble a target text collection, by hashed n-gram importance weights.

Each run of one to three words is a feature and falls into one of BUCKETS
buckets by its CRC-32. How much more often a bucket occurs in the target than in
the corpus gives its gain, and the gains of a document's features add up
to its weight. Gumbel noise seeded by the document's id turns the highest scores
into a weighted draw without replacement.

Checksums are worked out in bulk (see :mod:`botica.llm.checksums`), once for each
distinct feature of a slice of text. Only the bucket counts reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica.llm.buffers import TextSlice, batches_of, byte_class, find_words, lower_ascii, span_hashes
from botica.llm.checksums import crc32_of_spans
from botica.llm.tables import stored
from botica.operators.customers import consecutive_ids

BUCKETS = 10_000
LONGEST = 3

#: Digits, lower-case letters and every character outside ASCII.
_LETTERS = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def feature_buckets(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every feature of a slice, and the number of words per text."""
    piece = lower_ascii(piece)
    words = find_words(piece, _LETTERS)
    lengths = words.ends - words.starts
    # The words again, one space apart, so that every feature is one span of bytes.
    ends = np.cumsum(lengths + 1)
    begins = ends - lengths - 1
    joined = np.append(piece.data, np.uint8(32))[np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts - begins, lengths + 1)]
    joined[ends - 1] = 32
    text = np.repeat(np.arange(len(piece)), words.counts)
    owner, first, last = [], [], []
    for n in range(1, LONGEST + 1):
        whole = np.flatnonzero(text[n - 1 :] == text[: len(text) - n + 1]) if len(text) >= n else np.zeros(0, np.int64)
        owner.append(text[whole])
        first.append(begins[whole])
        last.append(ends[whole + n - 1] - 1)
    owner, first, last = np.concatenate(owner), np.concatenate(first), np.concatenate(last)
    codes, distinct = pd.factorize(span_hashes(joined, first, last))
    example = np.empty(len(distinct), np.int64)
    example[codes] = np.arange(len(codes))
    buckets = crc32_of_spans(joined, first[example], last[example]) % np.uint32(BUCKETS)
    return owner, buckets[codes].astype(np.int64), words.counts


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for _, piece in batches_of(batches, "text"):
        counts += np.bincount(feature_buckets(piece)[1], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counted = texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * s_all / ((s + 1.0) * t_all) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weigh(batches: Iterable[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for rows, piece in batches_of(batches, "text"):
        owner, buckets, n_words = feature_buckets(piece)
        weights = np.zeros(len(piece), np.int64)
        np.add.at(weights, owner, gains[buckets])
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array(n_words.astype(np.int64)),
                pa.array(np.bincount(owner, minlength=len(piece)).astype(np.int64)),
                pa.array(weights),
            ],
            ["doc_id", "n_words", "n_features", "weight"],
        )


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of docs (doc_id, text).

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred,
    rounded down, are drawn: those with the highest scores, equal ones by smaller
    doc_id. They are ranked from 1; the rank of all others is null. Null and
    empty texts have no features and the weight 0. Rows without a doc_id have
    no score and are never drawn; repeated rows are drawn each. An empty target leaves
    the choice to the noise and to common buckets. Other columns of docs
    and target (text) are not read.
    """
    docs = docs.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = docs.mapInArrow(partial(_weigh, gains=gains), "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "weights")
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    drawn = scored.where(eligible).count() * percent // 100
    ranked = consecutive_ids(scored.where(eligible), [F.desc("score"), F.asc("doc_id")], 0, "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
