"""Exact similarity join of documents by their word shingles.

Similar sets of similar size differ in few elements. Shingle hashes are split into
ranges, the segments; sets are cut at these ranges and indexed by the content of
each segment. With more segments than differences, one must be equal
in both sets (the pigeonhole principle). The number of segments follows the size of
the sets, in bands that double. Small sets have few, larger segments, which are also
indexed with any one element left out, so a segment of theirs may differ by one.

What a match costs depends on how many sets share it. A set can do without its most
common segments as long as enough others are left for the principle to hold; where
they aren't, as among copies of one page, they stay. So the cost falls
and no similar pair is lost. Candidates are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botica.llm.buffers import batches_of, list_array, mixed
from botica.llm.set_links import (
    IDENTITY,
    PAIRED,
    collected_sets,
    links_in_buckets,
    set_identities,
    shingle_sets,
    similar_pairs,
    with_components,
)
from botica.llm.tables import stored

#: Bands of smaller sets than this have segments that may differ by one element.
SMALL = 64
#: Elements per segment of the largest sets of a band.
PER_SEGMENT, PER_SMALL_SEGMENT = 3, 6

_BAND_BITS = 6


def segment_keys(
    values: np.ndarray, bounds: np.ndarray, band: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set, key) of every indexed segment when set i is cut as sets of band[i] are, and ``spare``.

    A band b holds the sets of 2**b to 2**(b+1) - 1 elements. ``spare`` tells for each set how
    many differences more than needed its segments can bear. Sets that are short
    of segments, as chance may have it, have a negative one and are also indexed by the elements of
    which two similar sets must share one.
    """
    sizes = np.diff(bounds)
    top = np.int64(2) << band
    small = top <= SMALL
    segments = np.maximum(top // np.where(small, PER_SMALL_SEGMENT, PER_SEGMENT), 1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    segment = (values >> np.uint64(16)) * segments[owner].astype(np.uint64) >> np.uint64(32)
    first = np.ones(len(values), bool)
    first[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
    held = np.diff(np.append(starts, len(values)))
    of_set = owner[starts]
    terms = mixed(values)
    sums = np.add.reduceat(terms, starts)
    place = mixed(segment[starts] << np.uint64(_BAND_BITS) | band[of_set].astype(np.uint64))
    sets, keys = [of_set], [sums ^ place]

    pliable = small[of_set] & (held > 1)
    run = np.cumsum(first) - 1
    dropped = np.flatnonzero(pliable[run])
    sets.append(owner[dropped])
    keys.append((sums[run[dropped]] - terms[dropped]) ^ place[run[dropped]])

    # The largest difference to a similar set that is cut in this band.
    own = sizes < top
    partner = np.where(own, 100 * sizes // percent, top - 1)
    needed = (100 - percent) * (sizes + partner) // (100 + percent) + 1
    spare = np.bincount(of_set, 1 + pliable, len(sizes)).astype(np.int64) - needed
    for i in np.flatnonzero((spare < 0) & (sizes > 0)):
        prefix = terms[bounds[i] : bounds[i] + sizes[i] + percent * -sizes[i] // 100 + 1]
        sets.append(np.full(len(prefix), i))
        keys.append(~prefix)
    sets = np.concatenate(sets)
    keys = mixed(np.concatenate(keys)) >> np.uint64(_BAND_BITS) << np.uint64(_BAND_BITS)
    return sets, (keys | band[sets].astype(np.uint64)).view(np.int64), spare


def _cuts(values: np.ndarray, bounds: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(chosen, set, key, spare) for the sets' own bands, then for the next lower band that similar sets may have."""
    sizes = np.diff(bounds)
    band = np.frexp(sizes)[1].astype(np.int64) - 1
    chosen = np.flatnonzero(sizes)
    while len(chosen):
        picked = np.repeat(np.isin(np.arange(len(sizes)), chosen), sizes)
        limits = np.concatenate([[0], np.cumsum(sizes[chosen])])
        yield chosen, *segment_keys(values[picked], limits, band[chosen], percent)
        band = band - 1
        largest = (np.int64(2) << np.maximum(band[chosen], 0)) - 1
        chosen = chosen[(band[chosen] >= 0) & (100 * largest >= percent * sizes[chosen])]


def _measure(batches: Iterable[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    for rows, piece in batches_of(batches, "text"):
        values, bounds = shingle_sets(piece, shingle)
        cuts = [(chosen, spare) for chosen, _, _, spare in _cuts(values, bounds, percent)]
        owners = np.concatenate([chosen for chosen, _ in cuts] or [np.zeros(0, np.int64)])
        order = np.argsort(owners, kind="stable")
        spare = np.concatenate([x for _, x in cuts] or [owners])[order]
        columns = [rows.column("doc_id"), pa.array(np.diff(bounds)), *map(pa.array, set_identities(values, bounds))]
        columns.append(list_array(spare, np.searchsorted(owners[order], np.arange(len(piece) + 1)), pa.int32()))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *IDENTITY, "spare"])


def _index(batches: Iterable[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    for rows, piece in batches_of(batches, "text"):
        for chosen, sets, keys, _ in _cuts(*shingle_sets(piece, shingle), percent):
            ids = rows.column("doc_id").take(pa.array(chosen[sets]))
            yield pa.RecordBatch.from_arrays([pa.array(keys), ids], ["bucket", "rep"])


def candidates(docs: DataFrame, reps: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) and buckets (bucket, rep) of documents that may be similar; every similar pair is in one of them.

    reps has the size (n_shingles) and the spare differences of each document (rep).
    """
    index = docs.mapInArrow(partial(_index, shingle=shingle, percent=percent), "bucket long, rep long")
    together = F.count(F.lit(1)).over(Window.partitionBy("bucket"))
    met = stored(index.withColumn("n", together).where("n > 1"), "segments")

    # A match in a segment that may differ by one can stand for two differences.
    band = F.col("bucket").bitwiseAND(F.lit((1 << _BAND_BITS) - 1)).cast("int")
    bears = F.when(F.col("band") < SMALL.bit_length() - 1, 2).otherwise(1)
    crowded = met.where(F.col("n") > PAIRED).withColumn("band", band)
    lost = crowded.groupBy("rep", "band").agg(F.sum(bears).alias("lost"))
    cut = reps.select("rep", "n_shingles", F.posexplode("spare").alias("below", "spare"))
    cut = cut.withColumn("band", (F.floor(F.log2("n_shingles") + 1e-9) - F.col("below")).cast("int"))
    left = F.col("spare") - F.coalesce("lost", F.lit(0))
    budgets = stored(
        cut.join(lost, ["rep", "band"], "left").select("rep", "band", left.alias("left"), F.ceil((left + 1) / bears).alias("least")),
        "budgets",
    )
    buckets = crowded.join(budgets.where("left >= 0"), ["rep", "band"], "left_anti").select("bucket", "rep")

    # Similar sets meet in all segments but those that their differences can spoil.
    few = met.where(F.col("n") <= PAIRED)
    pairs = (
        few.select("bucket", F.col("rep").alias("a"))
        .join(few.select("bucket", F.col("rep").alias("b")), "bucket")
        .where("a < b")
        .groupBy("a", "b", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    for side in "ab":
        pairs = pairs.join(budgets.select(F.col("rep").alias(side), "band", "least"), [side, "band"]).where("shared >= least").drop("least")
    return pairs.select("a", "b").distinct(), buckets


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs (doc_id, text).

    Documents are linked when 100 * |intersection| >= percent * |union| of their sets of
    word shingles; component_id is the smallest doc_id reachable over links. A text
    with fewer words than a shingle has its whole word sequence as its one shingle. Texts that are null or
    hold no word have an empty set and link with nothing. Rows without a doc_id can't be named
    in a result and are left out; a doc_id with several texts joins the links of all, and repeated rows
    stay. Other columns are not read.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    measured = stored(
        docs.mapInArrow(
            partial(_measure, shingle=shingle, percent=percent),
            "doc_id long, n_shingles long, set_a long, set_b long, spare array<int>",
        ),
        "measured",
    )
    reps = stored(
        measured.where("n_shingles > 0")
        .groupBy(*IDENTITY)
        .agg(F.min("doc_id").alias("rep"), F.first("spare").alias("spare")),
        "representatives",
    )
    copies = measured.join(reps.select(F.col("rep").alias("doc_id")), "doc_id", "left_anti").select("doc_id")
    first = docs.join(copies, "doc_id", "left_anti").select("doc_id", "text")
    pairs, buckets = (stored(x, "candidates") for x in candidates(first, reps, shingle, percent))
    named = pairs.select(F.explode(F.array("a", "b")).alias("rep")).unionByName(buckets.select("rep"))
    sets = stored(collected_sets(first, named, shingle), "sets")
    links = similar_pairs(pairs, sets, percent).unionByName(links_in_buckets(buckets, sets, percent))
    return with_components(measured, reps, links)
