"""Score documents with a language model that mixes bit predictors.

A text is predicted bit by bit. For each of the last 1 to 5 bytes of context,
counts tell how often the next bit was 0 or 1. A logistic mixer weighs these
predictions, with a set of weights for each number of contexts that have been
seen before; an adaptive map then corrects the mixed probability by how such
predictions turned out. The logarithms of all bits add up to the probability of
the text, and so to its bits per byte.

Runs of six bytes are counted over the whole corpus and stay a Spark table, so
the model grows with the text and no two contexts share counts. Runs that agree
in their last GROUPED bytes of context meet in one task, which has all counts of
their longer contexts; those of shorter contexts are few and go to every task.
Tasks learn the weights online, leaving out the run they are predicting; the
tasks' weights are averaged after each round.

Each distinct run is predicted once. Tasks hold the predictions of the most
frequent runs and leave the others to a join.

For comparison every document also gets a score by its words alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botica.llm.buffers import TextSlice, batches_of, find_words, list_array, lower_ascii, span_hashes
from botica.llm.shared_arrays import share_array, shared_array
from botica.llm.tables import most_frequent, stored

ORDERS = (1, 2, 3, 4, 5)
GROUPED = 3
ROUNDS = 2
FREQUENT_RUNS = 1 << 21
FREQUENT_WORDS = 200_000

_BLOCK = 1 << 18
_CHUNK = 1 << 14
_HELD_KEYS = 1 << 21
_SPREADS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_BUCKETS = 33
_END_BYTE = 10
_END_WORD = 0


class _Tally:
    """Counts of 64-bit keys in a task; parts are merged as they pile up."""

    def __init__(self):
        self._parts, self._held = [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Takes keys in; hands the counts on when there are too many to hold."""
        self._parts.append(np.unique(keys, return_counts=True))
        self._held += len(self._parts[-1][0])
        if self._held > _HELD_KEYS:
            self._merge()
            if self._held > _HELD_KEYS // 2:
                yield from self.counts()

    def _merge(self) -> None:
        keys, which = np.unique(np.concatenate([k for k, _ in self._parts]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([n for _, n in self._parts]), len(keys)).astype(np.int64)
        self._parts, self._held = [(keys, counts)], len(keys)

    def counts(self) -> Iterator[pa.RecordBatch]:
        if self._parts:
            self._merge()
            keys, counts = self._parts[0]
            self._parts, self._held = [], 0
            for a in range(0, len(keys), 1 << 16):
                part = slice(a, a + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(counts[part])], ["key", "n"])


def _tokens(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and where each text begins among them."""
    words = find_words(piece)
    hashes = span_hashes(piece.data, words.starts, words.ends)
    return np.insert(hashes, words.bounds[1:], _END_WORD), words.bounds + np.arange(len(words.bounds))


def _runs(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words, a space after each and an end, packed with the five bytes before it."""
    words = find_words(piece)
    lengths = words.ends - words.starts + 1
    after = np.concatenate([[0], np.cumsum(lengths)])
    data = np.append(piece.data, np.uint8(32))[np.arange(after[-1]) + np.repeat(words.starts - after[:-1], lengths)]
    data[after[1:] - 1] = 32
    data = np.insert(data, after[words.bounds[1:]], _END_BYTE).astype(np.uint64)
    bounds = after[words.bounds] + np.arange(len(words.bounds))
    runs, place = data.copy(), np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for k in ORDERS:
        inside = np.flatnonzero(place >= k)
        runs[inside] |= data[inside - k] << np.uint64(8 * k)
    return runs, bounds


def _count(batches: Iterable[pa.RecordBatch], keys_of) -> Iterator[pa.RecordBatch]:
    tally = _Tally()
    for _, piece in batches_of(batches, "text"):
        yield from tally.add(keys_of(lower_ascii(piece))[0])
    yield from tally.counts()


def bit_totals(runs: np.ndarray, n: np.ndarray, order: int) -> np.ndarray:
    """Counts by the last ``order`` bytes of context, a column for each distinct context and byte.

    The first row holds the context and byte, ascending; the others how often the
    context was followed by a byte that begins with the same 0 to 8 bits.
    """
    keys, which = np.unique(_with_context(runs, order), return_inverse=True)
    weights = np.bincount(which, n, len(keys))
    rows = [keys.astype(np.float64)]
    for depth in range(9):
        begins = keys >> np.uint64(8 - depth)
        opens = np.append(True, begins[1:] != begins[:-1])[: len(keys)]
        rows.append(np.add.reduceat(weights, np.flatnonzero(opens))[np.cumsum(opens) - 1] if len(keys) else weights)
    return np.stack(rows)


def _with_context(runs: np.ndarray, order: int) -> np.ndarray:
    return runs & np.uint64((1 << 8 * (order + 1)) - 1)


def _bit_counts(runs: np.ndarray, totals: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(zeros, ones) after each context at each of a run's 8 bits, and the bits."""
    bits = (runs[:, None] >> np.arange(7, -1, -1, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
    zeros, ones = np.empty((2, len(ORDERS), len(runs), 8), np.float32)
    for k, (order, table) in enumerate(zip(ORDERS, totals, strict=True)):
        seen = table[1:, np.searchsorted(table[0], _with_context(runs, order).astype(np.float64))].T
        same, other = seen[:, 1:], seen[:, :-1] - seen[:, 1:]
        ones[k], zeros[k] = np.where(bits == 1, same, other), np.where(bits == 1, other, same)
    return zeros, ones, bits


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Blocks of rows sorted by ``near``, none of whose values is split between two blocks."""
    held, size, enough = [], 0, _BLOCK
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= enough:
            rows = pa.Table.from_batches(held).combine_chunks()
            near = rows.column("near").to_numpy()
            whole = int(np.searchsorted(near, near[-1]))
            if whole:
                yield rows.slice(0, whole)
            held, size = rows.slice(whole).to_batches(), size - whole
            enough = max(_BLOCK, 2 * size)
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _counted(batches: Iterable[pa.RecordBatch], short: list[str]) -> Iterator[tuple]:
    """(rows, places among them, n, zeros, ones, bits) of mixed chunks of runs."""
    shared = [shared_array(name) for name in short]
    for rows in _whole_groups(batches):
        runs, n = rows.column("key").to_numpy().view(np.uint64), rows.column("n").to_numpy()
        totals = shared + [bit_totals(runs, n, order) for order in ORDERS if order >= GROUPED]
        steps = -(-len(runs) // _CHUNK)
        for a in range(steps):
            places = np.arange(a, len(runs), steps)
            yield rows, places, n[places], *_bit_counts(runs[places], totals)


class Mixer:
    """Weights for each number of known contexts, and the map that corrects what they give."""

    def __init__(self, weights: np.ndarray | None = None, turned_out: np.ndarray | None = None):
        sets = len(ORDERS) + 1
        self.weights = np.full((sets, len(ORDERS)), 0.3) if weights is None else weights
        #: For each set and bucket of predictions: bits seen, and how many were 1.
        self.turned_out = np.zeros((2, sets, _BUCKETS)) if turned_out is None else turned_out

    def predict(self, zeros: np.ndarray, ones: np.ndarray):
        """(probability of a 1, inputs, weight set, bucket) from each context's counts."""
        inputs = np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))
        known = (zeros + ones > 0).sum(0)
        score = np.clip(np.einsum("k...,...k->...", inputs, self.weights[known].astype(np.float32)), -11, 11)
        p = 1 / (1 + np.exp(-score))
        bucket = np.rint((np.clip(score, -8, 8) + 8) * ((_BUCKETS - 1) / 16)).astype(np.int64)
        seen, were_one = self.turned_out[:, known, bucket]
        return np.clip((p + (were_one + 4 * p) / (seen + 4)) / 2, 1e-6, 1 - 1e-6), inputs, known, bucket

    def learn(self, zeros: np.ndarray, ones: np.ndarray, bits: np.ndarray, n: np.ndarray) -> None:
        p, inputs, known, bucket = self.predict(zeros, ones)
        for chosen in range(len(self.weights)):
            rows = known == chosen
            if rows.any():
                x, weight, q = inputs[:, rows], n[rows], p[rows]
                push = (x * (weight * (bits[rows] - q))).sum(1)
                self.weights[chosen] += push / (1 + (x * x * (weight * q * (1 - q))).sum(1)) / len(ORDERS)
        np.add.at(self.turned_out[0], (known, bucket), n)
        np.add.at(self.turned_out[1], (known, bucket), n * bits)


def _learn(batches: Iterable[pa.RecordBatch], short: list[str], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    mixer, total = Mixer(weights.copy()), 0
    for _, _, n, zeros, ones, bits in _counted(batches, short):
        known = n > 0
        n, zeros, ones, bits = n[known], zeros[:, known], ones[:, known], bits[known]
        weight = np.broadcast_to(n[:, None], bits.shape).astype(np.float64)
        mixer.learn(np.maximum(zeros - (1 - bits), 0), np.maximum(ones - bits, 0), bits, weight)
        total += int(n.sum())
    if total:
        values = np.concatenate([mixer.weights.ravel() * total, mixer.turned_out.ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(values)), pa.int32()), pa.array(values), pa.array(np.full(len(values), total))],
            ["place", "value", "n"],
        )


def _predict(batches: Iterable[pa.RecordBatch], short: list[str], mixer: Mixer) -> Iterator[pa.RecordBatch]:
    """log10 of the probability of each run's last byte after the others."""
    for rows, places, _, zeros, ones, bits in _counted(batches, short):
        p, *_ = mixer.predict(zeros, ones)
        taken = rows.select(["key", "uses"]).take(pa.array(places)).combine_chunks().to_batches()[0]
        yield taken.append_column("log", pa.array(np.log10(np.where(bits == 1, p, 1 - p)).sum(1).astype(np.float64)))


def _places(runs: np.ndarray, spread: int, slots: int) -> np.ndarray:
    return (runs * np.uint64(spread) >> np.uint64(32)).astype(np.int64) & (slots - 1)


def lookup_table(runs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Runs and their values, each at one of its few places; of runs that want one place the first gets it."""
    slots = 1 << max(10, int(2 * len(runs)).bit_length())
    table = np.full((slots, 2), -1, np.int64)
    for spread in _SPREADS:
        place, first = np.unique(_places(runs, spread, slots), return_index=True)
        free = table[place, 0] == -1
        place, first = place[free], first[free]
        table[place, 0], table[place, 1] = runs[first].view(np.int64), values[first].view(np.int64)
        runs, values = np.delete(runs, first), np.delete(values, first)
    return table


def look_up(table: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of every run, 0 where the table lacks it, and the places of those it lacks."""
    out, missing = np.zeros(len(runs)), np.arange(len(runs))
    for spread in _SPREADS:
        rows = table[_places(runs[missing], spread, len(table))]
        found = rows[:, 0] == runs[missing].view(np.int64)
        out[missing[found]] = rows[found, 1].view(np.float64)
        missing = missing[~found]
    return out, missing


def _score(batches: Iterable[pa.RecordBatch], predictions: str, words: str) -> Iterator[pa.RecordBatch]:
    predicted, (known, counts) = shared_array(predictions), shared_array(words)
    known, first_row = known.view(np.uint64), TaskContext.get().partitionId() << 33
    for rows, piece in batches_of(batches, "text"):
        piece = lower_ascii(piece)
        runs, ends = _runs(piece)
        logs, missing = look_up(predicted, runs)
        score = np.add.reduceat(logs, ends[:-1])
        tokens, bounds = _tokens(piece)
        at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
        frequent = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
        found = np.where(frequent, np.log10((counts[at] if len(known) else 0) + 0.1), 0)
        rare = np.concatenate([[0], np.cumsum(~frequent)])[bounds]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(first_row + np.arange(len(piece))),
                rows.column("doc_id"),
                pa.array(np.diff(bounds)),
                pa.array(np.diff(ends)),
                pa.array(score),
                pa.array(np.add.reduceat(found, bounds[:-1])),
                pa.array(np.add.reduceat(frequent.astype(np.int64), bounds[:-1])),
                list_array(tokens[~frequent].view(np.int64), rare, pa.int64()),
                list_array(runs[missing].view(np.int64), np.searchsorted(missing, ends), pa.int64()),
            ],
            ["row", "doc_id", "n_tokens", "n_bytes", "score", "frequent_log", "n_frequent", "rare", "rare_runs"],
        )
        first_row += len(piece)


def predicted_runs(marked: DataFrame) -> DataFrame:
    """(key, uses, log) of every distinct run in marked (text, in_training), learned from the training rows."""
    parts = [
        marked.where(chosen)
        .select("text")
        .mapInArrow(partial(_count, keys_of=_runs), "key long, uses long")
        .withColumn("n", F.col("uses") if learned else F.lit(0).cast("long"))
        for chosen, learned in (("in_training", True), ("NOT in_training", False))
    ]
    runs = stored(
        parts[0].unionByName(parts[1]).groupBy("key").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n")), "runs"
    )
    last = F.col("key").bitwiseAND(F.lit((1 << 8 * GROUPED) - 1))
    few = runs.groupBy(last.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    keys, n = few.column("key").to_numpy().view(np.uint64), few.column("n").to_numpy()
    short = [share_array(marked.sparkSession, bit_totals(keys, n, order)) for order in ORDERS if order < GROUPED]

    near = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * GROUPED) - 1))
    grouped = runs.withColumn("near", near).repartition("near").sortWithinPartitions("near", "key")
    mixer = Mixer()
    for _ in range(ROUNDS):
        learned = grouped.mapInArrow(
            partial(_learn, short=short, weights=mixer.weights), "place int, value double, n long"
        )
        rows = learned.groupBy("place").agg(F.sum("value"), F.sum("n")).orderBy("place").collect()
        if rows:
            values, n = np.array([r[1] for r in rows]), rows[0][2]
            size = mixer.weights.size
            mixer = Mixer(
                (values[:size] / n).reshape(mixer.weights.shape), values[size:].reshape(mixer.turned_out.shape)
            )
    return stored(
        grouped.mapInArrow(partial(_predict, short=short, mixer=mixer), "key long, uses long, log double"), "predictions"
    )


def _most_used(predictions: DataFrame) -> np.ndarray:
    """Lookup table of the runs used most, FREQUENT_RUNS at most."""
    top = most_frequent(predictions, "uses", FREQUENT_RUNS).toArrow().sort_by([("uses", "descending")])
    return lookup_table(top.column("key").to_numpy().view(np.uint64), top.column("log").to_numpy())


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Scores every row of docs (doc_id, text), learning from those where ``training`` holds.

    Returns doc_id, n_tokens (words and an end), n_known (tokens
    that occur in training), train_tokens, base_score (log10 probability by
    smoothed word counts), score (log10 probability by the mixed model, over the
    lower-cased words with single spaces and an end) and bits_per_byte. A null text
    is scored as empty, which is an end alone. Where ``training`` is null the
    row is not learned from. Repeated rows count and are scored each; other
    columns are read only by ``training``.
    """
    marked = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("in_training"))
    learned = marked.where("in_training")
    predictions = predicted_runs(marked)
    predicted = share_array(docs.sparkSession, _most_used(predictions))
    words = stored(
        learned.select("text").mapInArrow(partial(_count, keys_of=_tokens), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
        "words",
    )
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = sorted((r.key % (1 << 64), r.n) for r in most_frequent(words, "n", FREQUENT_WORDS).collect())
    frequent = np.array([[k for k, _ in top], [n for _, n in top]], np.uint64).view(np.int64).reshape(2, -1)
    shared = share_array(docs.sparkSession, frequent)
    scored = stored(
        marked.select("doc_id", "text").mapInArrow(
            partial(_score, predictions=predicted, words=shared),
            "row long, doc_id long, n_tokens long, n_bytes long, score double, frequent_log double, "
            "n_frequent long, rare array<long>, rare_runs array<long>",
        ),
        "scores",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(words, "key", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_log"), F.count("n").alias("n_rare"))
    )
    rare_runs = (
        scored.select("row", F.explode("rare_runs").alias("key"))
        .join(predictions, "key")
        .groupBy("row")
        .agg(F.sum("log").alias("rare_score"))
    )
    nothing = F.lit(0)
    score = F.col("score") + F.coalesce("rare_score", nothing)
    every = float(np.log10(totals[0] + 0.1 * (totals[1] + 1)))
    return scored.join(rare, "row", "left").join(rare_runs, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", nothing)).alias("n_known"),
        F.lit(int(totals[0])).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + F.coalesce("rare_log", nothing) - F.col("n_tokens") * every).alias("base_score"),
        score.alias("score"),
        (-score / F.lit(float(np.log10(2))) / F.col("n_bytes")).alias("bits_per_byte"),
    )
