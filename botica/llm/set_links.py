"""Word shingle sets, and the similar ones among candidates that share a bucket.

A bucket may hold a large share of all sets, so it is not expanded into its
pairs. Where few members are not linked to the rest yet, these are compared with every
other. Elsewhere all are compared with one hub, the member that meets most others, which links most copies
of a page. Sets that are not linked to their hub stay open, and how they differ from it
tells what else they can be similar to. Say x is open and h its hub:

- If x and y share nothing that h lacks, they have at most as much in common as x and
  h. So y must be smaller than h, by more the further x is from h, and must lack nearly
  the same of it. Few sets qualify; these are compared.
- Otherwise x and y share an element that h lacks. Those elements are the buckets of
  the next round. Copies that were each edited in their own way share none, however
  many there are.

Only sets that no chain of links ties together yet are compared, so a family whose members
are mostly linked costs little in later rounds. Hubs follow one fixed order, so the rounds
come to an end; how many members count as few grows with each, so there are not many.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botica.llm.buffers import (
    TextSlice,
    batches_of,
    find_words,
    list_array,
    lower_ascii,
    mixed,
    sequence_hashes,
    span_hashes,
    starts_of_runs,
)
from botica.llm.components import connected_components
from botica.llm.tables import stored

#: Columns that are equal for equal sets.
IDENTITY = ["n_shingles", "set_a", "set_b"]

#: Buckets in which up to so many members are still to be linked compare those with all others.
PAIRED = 8

#: Where pairs can be told apart before their sets are compared, all that are left are formed
#: once they are so few per set and no bucket has more members to link.
PAIRS_PER_SET = 32
LEFT_IN_BUCKET = 256


def shingle_sets(piece: TextSlice, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of every text, ascending within a text, and their bounds.

    A text with fewer words than a shingle has its whole word sequence as its
    one shingle; a text without words has none.
    """
    piece = lower_ascii(piece)
    words = find_words(piece)
    hashes = span_hashes(piece.data, words.starts, words.ends)
    values = sequence_hashes(hashes, shingle)
    at = np.flatnonzero(starts_of_runs(words.bounds, shingle, len(hashes))[: len(values)])
    text = np.searchsorted(words.bounds, at, "right") - 1
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < shingle))
    whole = span_hashes(hashes, words.bounds[short], words.bounds[short + 1])
    values = np.concatenate([values[at], whole]) >> np.uint64(16)
    keys = np.unique((np.concatenate([text, short]).astype(np.uint64) << np.uint64(48)) | values)
    bounds = np.searchsorted(keys, np.arange(len(piece) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), bounds


def set_identities(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of every set, equal for equal sets; zero for empty ones."""
    out = np.zeros((2, len(bounds) - 1), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[0, full] = np.add.reduceat(mixed(values), bounds[full])
        out[1, full] = np.add.reduceat(mixed(values + np.uint64(1 << 50)), bounds[full])
    return out[0].view(np.int64), out[1].view(np.int64)


def _collect_sets(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for rows, piece in batches_of(batches, "text"):
        values, bounds = shingle_sets(piece, shingle)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), list_array(values.view(np.int64), bounds, pa.int64())], ["rep", "shingles"]
        )


def collected_sets(docs: DataFrame, named: DataFrame, shingle: int) -> DataFrame:
    """(rep, shingles) for the documents that ``named`` (rep, ...) names."""
    # Stored, so that Spark knows how few they are before it decides whether to move the texts.
    named = stored(named.select(F.col("rep").alias("doc_id")).distinct(), "named")
    return docs.join(named, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        partial(_collect_sets, shingle=shingle), "rep long, shingles array<long>"
    )


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) with both sets."""
    # Stored, so that Spark knows how few they are: then only the sets they name are moved.
    pairs = stored(pairs.select("a", "b").distinct(), "pairs")
    left, right = (
        pairs.join(sets.select(F.col("rep").alias(x), F.col("shingles").alias(f"set_{x}")), x) for x in "ab"
    )
    return left.join(right, ["a", "b"])


def _similar(shared: Column, total: Column, percent: int) -> Column:
    return 100 * shared >= percent * (total - shared)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar, decided on the full sets in whole numbers."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    met = _with_sets(pairs, sets).select(
        "a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total")
    )
    return met.where(_similar(F.col("shared"), F.col("total"), percent)).select("a", "b")


def _by_size(members: DataFrame, percent: int) -> DataFrame:
    """The buckets, split so that sizes in one are comparable; similar sets still meet in one."""
    step = F.floor(F.log(F.col("n_shingles") + 0.5) / math.log(100 / percent)) if percent < 100 else F.col("n_shingles")
    steps = F.explode(F.array(step, step - 1) if percent < 100 else F.array(step))
    return members.withColumn("step", steps).withColumn("bucket", F.xxhash64("bucket", "step")).drop("step")


def _seen_from_hubs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per pair of a member (a) and its hub (b): what a has beside the hub, what it lacks, and two distances.

    ``short`` tells how far the two are from being similar, not above zero if they are, and
    ``smaller`` how much smaller a is, both in the same unit: 100 + percent for one shared element.
    """
    met = _with_sets(pairs, sets).select(
        "a",
        "b",
        F.size("set_a").alias("n_a"),
        F.size("set_b").alias("n_b"),
        F.array_except("set_a", "set_b").alias("added"),
        F.array_except("set_b", "set_a").alias("lacking"),
    )
    shared = F.col("n_a") - F.size("added")
    short = percent * (F.col("n_a") + F.col("n_b")) - (100 + percent) * shared
    seen = met.select("a", "b", short.alias("short"), (percent * (F.col("n_b") - F.col("n_a"))).alias("smaller"), "added", "lacking")
    return seen


def _open_groups(seen: DataFrame) -> DataFrame:
    """seen around hubs that some member is not linked to, with the nearest such member and the smallest set."""
    hubs = seen.groupBy("b").agg(
        F.min(F.when(F.col("short") > 0, F.col("short"))).alias("nearest"), F.max("smaller").alias("smallest")
    )
    return seen.join(hubs.where("nearest IS NOT NULL"), "b")


def _pairs_of_smaller(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that can be similar by what both lack of their hub."""
    one = 100 + percent
    needed = F.floor((F.col("smaller") - F.col("nearest")) / one).cast("int") + 1
    smaller = groups.where("smaller >= nearest").select(
        "b", F.col("a").alias("y"), "smaller", F.explode(F.slice("lacking", 1, needed)).alias("edit")
    )
    opened = groups.where("short > 0 AND short <= smallest").select(
        "b", F.col("a").alias("x"), "short", F.explode("lacking").alias("edit")
    )
    pairs = smaller.join(opened, ["b", "edit"]).where("x != y AND short <= smaller")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _buckets_of_added(groups: DataFrame, percent: int) -> DataFrame:
    """Buckets (bucket, rep) of sets that share an element which their hub lacks, one of them being open."""
    one = 100 + percent
    opened = F.col("short") > 0
    must_share = F.ceil(F.when(opened, F.col("short") - F.col("smallest")).otherwise(F.col("nearest") - F.col("smaller")) / one)
    # Elements that no other member has come first, then the others by how many have them: a set
    # can do without as many of the last as it must share, less one.
    spare = F.greatest(must_share, F.lit(1)) - 1
    added = groups.select("a", "b", opened.alias("opened"), spare.alias("spare"), F.explode("added").alias("edit"))
    holders = added.groupBy("b", "edit").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    common_last = Window.partitionBy("b", "a").orderBy(F.desc("holders"), F.desc("edit"))
    added = added.join(holders, ["b", "edit"]).withColumn("place", F.row_number().over(common_last)).where("place > spare")
    added = added.select(F.xxhash64("b", "edit").alias("bucket"), F.col("a").alias("rep"), "opened")
    worth = added.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bool_or("opened").alias("opened"))
    return added.join(worth.where("n > 1 AND opened").select("bucket"), "bucket", "left_semi").drop("opened")


def _different_buckets(ranked: DataFrame) -> DataFrame:
    """(bucket, hub, largest) of buckets with members still to link, one for all that hold the same.

    Versions of a page that share a paragraph share all its shingles, and so meet in many equal buckets.
    """
    member = F.xxhash64("rep")
    halves = [F.shiftright(member, 32), member.bitwiseAND(F.lit((1 << 32) - 1))]
    buckets = ranked.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("in_bucket"),
        F.max(F.struct("company", "rep")).alias("hub"),
        F.max(F.struct("size", "component")).alias("largest"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        *(F.sum(half).alias(f"members_{i}") for i, half in enumerate(halves)),
    )
    same = buckets.where("lowest < highest").groupBy("in_bucket", "hub", "largest", "members_0", "members_1")
    return same.agg(F.min("bucket").alias("bucket")).select("bucket", "hub", "largest")


def _few_pairs_left(placed: DataFrame, sets: int) -> bool:
    """Whether the pairs of members still to link with all others of their buckets are few for so many sets."""
    to_link = F.count(F.when(F.col("component") != F.col("largest.component"), 1))
    buckets = placed.groupBy("bucket").agg(to_link.alias("n"), F.count(F.lit(1)).alias("size"))
    most, pairs = buckets.agg(F.max("n"), F.sum(F.col("n") * F.col("size"))).first()
    return most is None or (most <= LEFT_IN_BUCKET and pairs <= PAIRS_PER_SET * sets)


def _components_so_far(links: list[DataFrame]) -> DataFrame:
    """(rep, component, size) of all sets that have a link."""
    found = stored(connected_components(reduce(DataFrame.unionByName, links)), "components")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").withColumnRenamed("node", "rep")


def links_in_buckets(
    buckets: DataFrame, sets: DataFrame, percent: int, likely: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Links (a, b) that connect all similar sets which share a bucket.

    buckets is (bucket, rep) and sets (rep, shingles), both stored and without
    nulls. Two sets are similar if 100 * |intersection| >= percent * |union|. Not every
    similar pair is returned, but the components are those of all such pairs.
    ``likely`` may drop pairs (a, b) before they are compared; with it the last
    pairs are all formed at once, which saves rounds that find few links.
    """
    crowds = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    company = buckets.join(crowds, "bucket").groupBy("rep").agg(F.sum("n").alias("company"))
    size = F.size("shingles")
    sizes = sets.groupBy("rep").agg(F.max(size).alias("n_shingles"), F.min(size).alias("n_least"))
    known = stored(company.join(sizes, "rep"), "company")
    known_sets = known.count() if likely else 0
    likely = likely or (lambda pairs: pairs)
    alone = {"component": F.col("rep"), "size": F.lit(1).cast("long")}
    members, links, paired = buckets.select("bucket", "rep").withColumns(alone), [], PAIRED
    while True:
        ranked = _by_size(members.join(known, "rep"), percent)
        sized = ranked.select("bucket", "rep", "component", "n_shingles", "n_least")
        placed = stored(sized.join(_different_buckets(ranked), "bucket"), "placed")
        # Two sets that are not linked yet can't both be in the largest component.
        outside = placed.where("component != largest.component")
        to_link = outside.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
        last = known_sets > 0 and _few_pairs_left(placed, known_sets)
        few = placed.join(to_link if last else to_link.where(F.col("n") <= paired), "bucket")
        few = few.select("bucket", "rep", "component", "n_shingles", "n_least")
        outside = outside.select("bucket", *(F.col(c).alias(f"other_{c}") for c in few.columns[1:]))
        pairs = (
            few.join(outside, "bucket")
            .where("component != other_component")
            .where(100 * F.col("n_shingles") >= percent * F.col("other_n_least"))
            .where(100 * F.col("other_n_shingles") >= percent * F.col("n_least"))
            .select(F.least("rep", "other_rep").alias("a"), F.greatest("rep", "other_rep").alias("b"))
        )
        links.append(stored(similar_pairs(likely(pairs.distinct()), sets, percent), "links"))
        if last:
            return reduce(DataFrame.unionByName, links)
        # A hub that has a hub of its own in another bucket passes its members on, so that a
        # group of copies gathers around few hubs.
        many = placed.join(to_link.where(F.col("n") > paired), "bucket")
        leaders = many.groupBy(F.col("rep").alias("first")).agg(F.max("hub").alias("leader"))
        with_hubs = (
            many.select(F.col("rep").alias("a"), F.col("hub.rep").alias("first"))
            .join(leaders, "first")
            .select("a", F.col("leader.rep").alias("b"))
        )
        seen = stored(_seen_from_hubs(with_hubs.where("a != b").distinct(), sets, percent), "seen-from-hubs")
        links.append(seen.where("short <= 0").select("a", "b"))
        groups = stored(_open_groups(seen), "open-groups")
        links.append(stored(similar_pairs(likely(_pairs_of_smaller(groups, percent)), sets, percent), "links"))
        members = stored(_buckets_of_added(groups, percent), "buckets")
        if members.isEmpty():
            return reduce(DataFrame.unionByName, links)
        linked = {name: F.coalesce(name, value) for name, value in alone.items()}
        members = members.join(_components_so_far(links), "rep", "left").withColumns(linked)
        paired *= 2


def with_components(measured: DataFrame, reps: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of measured (doc_id and IDENTITY).

    reps names one document (rep) for each set, and links (a, b) are between those.
    """
    groups = connected_components(links).withColumnRenamed("node", "rep")
    classes = reps.join(groups, "rep", "left").select(*IDENTITY, F.coalesce("component", "rep").alias("component"))
    return measured.join(classes, IDENTITY, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
