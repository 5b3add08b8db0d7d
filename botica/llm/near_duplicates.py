"""Near-duplicate documents by b-bit MinHash.

Every document becomes the set of its distinct word shingles and a MinHash
signature of PERMUTATIONS minima. Of each minimum only the low BITS bits are
kept, packed into 64-bit words; counting equal groups of bits estimates the
similarity of two sets once chance collisions are taken off. Candidates are
documents that agree on all minima of a band.

Documents with equal sets are one representative from the start. No bucket of
candidates is expanded into all its pairs (see :mod:`botica.llm.set_links`), and
where pairs are formed, the packed bits decide which are worth comparing.

Every link is confirmed on the full shingle sets. Shingles are told apart by
48-bit hashes. A pair at exactly 0.8 shares no band with a probability of about
1 in 100,000; its estimate falls short far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botica.llm.buffers import batches_of, list_array, mixed
from botica.llm.set_links import (
    IDENTITY,
    collected_sets,
    links_in_buckets,
    set_identities,
    shingle_sets,
    with_components,
)
from botica.llm.tables import stored, stored_alone

PERMUTATIONS = 256
BITS = 2
BANDS = 22
ROWS_PER_BAND = 4

#: How far below the wanted similarity an estimate may lie, with a standard error of 0.03 at 0.8.
MARGIN = 0.2

_FACTORS = np.random.default_rng(7).integers(0, 1 << 32, (2, PERMUTATIONS), np.uint64).astype(np.uint32)
_FACTORS[0] |= 1


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest value under each permutation, a row per set; no set may be empty."""
    spread = (mixed(values) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), PERMUTATIONS), np.uint32)
    turned = np.empty_like(spread)
    for k in range(PERMUTATIONS):
        np.multiply(spread, _FACTORS[0, k], out=turned)
        turned += _FACTORS[1, k]
        out[:, k] = np.minimum.reduceat(turned, starts)
    return out


def _packed_low_bits(minima: np.ndarray) -> np.ndarray:
    low = mixed(minima.astype(np.uint64)) & np.uint64((1 << BITS) - 1)
    per_word = 64 // BITS
    low = low.reshape(len(minima), -1, per_word) << (np.arange(per_word, dtype=np.uint64) * np.uint64(BITS))
    return np.bitwise_or.reduce(low, axis=2).view(np.int64)


def _band_hashes(minima: np.ndarray) -> np.ndarray:
    rows = minima[:, : BANDS * ROWS_PER_BAND].astype(np.uint64).reshape(len(minima), BANDS, ROWS_PER_BAND)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for r in range(ROWS_PER_BAND):
        out = mixed(out ^ rows[:, :, r]) + np.uint64(r + 1)
    return out.view(np.int64)


def _sign(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for rows, piece in batches_of(batches, "text"):
        values, bounds = shingle_sets(piece, shingle)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        bits = np.zeros((len(piece), PERMUTATIONS * BITS // 64), np.int64)
        bands = np.zeros((len(full), BANDS), np.int64)
        if len(full):
            minima = _minima(values, bounds[full])
            bits[full], bands = _packed_low_bits(minima), _band_hashes(minima)
        has_bands = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)])
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array(sizes, pa.int64()),
                *map(pa.array, set_identities(values, bounds)),
                list_array(bits.ravel(), np.arange(len(piece) + 1) * bits.shape[1], pa.int64()),
                list_array(bands.ravel(), has_bands, pa.int64()),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "bits", "bands"],
        )


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: size and identity of its shingle set, packed low bits and band hashes."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_sign, shingle=shingle),
        "doc_id long, n_shingles long, set_a long, set_b long, bits array<long>, bands array<long>",
    )


def similarity_estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed low bits, less the agreement expected by chance."""
    lanes = int("01" * 32, 2)
    differing = F.lit(0)
    for i in range(PERMUTATIONS * BITS // 64):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        differing = differing + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(lanes)))
    chance = 1 / (1 << BITS)
    return (1 - differing / PERMUTATIONS - chance) / (1 - chance)


def likely_pairs(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose packed bits allow the similarity; signed is (rep, bits)."""
    bits_a, bits_b = (signed.select(F.col("rep").alias(x), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    estimate = similarity_estimate(F.col("bits_a"), F.col("bits_b"))
    return pairs.join(bits_a, "a").join(bits_b, "b").where(estimate >= percent / 100 - MARGIN).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of docs (doc_id, text).

    Documents are linked when 100 * |intersection| >= percent * |union| of
    their shingle sets; component_id is the smallest doc_id reachable over
    links and ``kept`` marks it. Texts that are null or hold no word have an
    empty set, link with nothing and are kept. Rows without a doc_id can't be
    named in a result and are left out; a doc_id that occurs twice with
    different texts joins the links of both, and one that repeats gives as many
    rows. Other columns are not read.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    signed = stored(signatures(docs, shingle), "signatures")
    reps = stored(
        signed.where("n_shingles > 0")
        .groupBy(*IDENTITY)
        .agg(F.min_by(F.struct("doc_id", "bits", "bands"), "doc_id").alias("first"))
        .select(*IDENTITY, F.col("first.doc_id").alias("rep"), "first.bits", "first.bands"),
        "representatives",
    )
    members = reps.select("rep", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    buckets = stored(members.join(shared, "bucket"), "buckets")
    sets = stored(collected_sets(docs, buckets, shingle), "sets")
    links = links_in_buckets(buckets, sets, percent, partial(likely_pairs, signed=reps, percent=percent))
    return with_components(signed, reps, links).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """docs with one document of each group of near-duplicates, the one with the smallest doc_id.

    Rows that repeat both doc_id and text are one row in the result. Rows
    without a doc_id are kept, as groups can't name them. No column is added or changed.
    """
    spark = docs.sparkSession

    def found() -> DataFrame:
        ids = near_duplicates(docs, shingle, percent).groupBy("doc_id")
        flags = ids.agg(F.bool_or(~F.col("kept")).alias("copy"), F.count(F.lit(1)).alias("n"))
        return flags.where("copy OR n > 1").select("doc_id", "copy")

    # Stored, so that Spark knows how many ids there are before it decides whether to move the texts.
    found = stored_alone(spark, "copies", found)
    repeated = stored(found.where("NOT copy").select("doc_id"), "repeated")
    once = docs.join(found, "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    )
