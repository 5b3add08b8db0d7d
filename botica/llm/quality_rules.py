"""Quality rules learned as a decision list over statistics of each text.

Rules are found one after another on labelled documents. A rule starts empty and
takes on the threshold that best parts low from good quality among the
documents it still covers, until it covers no good one or nothing helps. It is
then cut back as far as documents it has not seen ask for, and kept if nearly all it
covers there are of low quality. Documents a rule covers are set aside before
the next one is sought. The outcome is an ordered Spark expression that people can
read. Everything is built from SQL functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botica.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"

#: Most labelled documents that rules are learned from.
LABELLED_ROWS = 50_000
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.95
MIN_COVERED = 3
_BINS = 24


def _with(value: Column, use) -> Column:
    """use(value) with value worked out once, also where ``use`` reads it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words stand in a run of three that occurs at least twice."""

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("run"), i.alias("at")),
        )

    def met_again(runs: Column) -> Column:
        same = lambda run, other: F.coalesce(run == F.get(runs, other)["run"], F.lit(False))
        return F.filter(runs, lambda x, k: same(x["run"], k - 1) | same(x["run"], k + 1))

    places = F.sort_array(F.transform(_with(F.sort_array(_with(words, windows)), met_again), lambda x: x["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"), (i + 3).alias("end")),
        lambda a: a["n"],
    )
    return F.when(F.size(words) < 3, 0).otherwise(covered)


def statistics_of(text: Column) -> Column:
    """A struct of counts, all longs; a null text counts as empty.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an
    earlier one), n_repeat_words, n_capitals.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))

    def counted(read: Column) -> Column:
        counts = {
            "n_words": F.size(read["words"]),
            "word_chars": left(SPACES),
            "n_symbols": left(r"[^#*$%&|<>]+"),
            "n_dup_lines": F.size(read["lines"]) - F.size(F.array_distinct(read["lines"])),
            "n_repeat_words": _repeated_words(read["words"]),
            "n_capitals": left(r"[^A-Z!]+"),
        }
        return F.struct(*(c.cast("long").alias(name) for name, c in counts.items()))

    return _with(F.struct(words.alias("words"), lines.alias("lines")), counted)


def text_statistics(docs: DataFrame) -> DataFrame:
    """docs with the counts of :func:`statistics_of` for its ``text`` in one column, ``statistics``."""
    return docs.withColumn("statistics", statistics_of(F.col("text")))


def features(statistics: Column) -> dict[str, Column]:
    """What rules may set thresholds on, all between documents of any length comparable."""
    share = lambda part, whole: F.when(statistics[whole] > 0, statistics[part] / statistics[whole]).otherwise(0.0)
    return {
        "n_words": statistics["n_words"].cast("double"),
        "chars_per_word": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "dup_lines_per_word": share("n_dup_lines", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.6g}"

    def on(self, columns: dict[str, Column]) -> Column:
        value = columns[self.feature]
        return value >= self.threshold if self.at_least else value < self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document is of low quality if all conditions of one hold."""

    rules: tuple[tuple[Condition, ...], ...]

    def __str__(self) -> str:
        return "\n".join(" AND ".join(map(str, rule)) for rule in self.rules)

    def rule_number(self, columns: dict[str, Column]) -> Column:
        """The first rule that holds, counted from 1, or null."""
        number = F.lit(None).cast("int")
        for i in range(len(self.rules), 0, -1):
            number = F.when(_all(self.rules[i - 1], columns), i).otherwise(number)
        return number


def _all(rule, columns: dict[str, Column]) -> Column:
    held = F.lit(True)
    for condition in rule:
        held &= condition.on(columns)
    return held


def _bin(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds the value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= value)) if thresholds else F.lit(0)


def _grow(rows: DataFrame, names: list[str], thresholds: dict[str, list[float]]) -> tuple[Condition, ...]:
    """Adds the condition with the highest information gain until only low quality is covered."""
    rule: tuple[Condition, ...] = ()
    columns = {name: F.col(name) for name in names}
    while len(rule) < MAX_CONDITIONS:
        bins = F.array(*(_bin(columns[n], thresholds[n]) for n in names))
        counts = (
            rows.where(_all(rule, columns))
            .select("low", F.posexplode(bins).alias("feature", "bin"))
            .groupBy("feature", "bin")
            .agg(F.sum(F.col("low").cast("long")).alias("low"), F.count("low").alias("n"))
            .collect()
        )
        low, n = (sum(r[k] for r in counts if r.feature == 0) for k in ("low", "n"))
        if not low or low == n:
            break
        best = (0.0, None)
        for f, name in enumerate(names):
            for b, threshold in enumerate(thresholds[name], 1):
                above = [sum(r[k] for r in counts if r.feature == f and r.bin >= b) for k in ("low", "n")]
                for at_least, (p, m) in ((True, above), (False, (low - above[0], n - above[1]))):
                    if p >= MIN_COVERED:
                        gain = p * (math.log2(p / m) - math.log2(low / n))
                        best = max(best, (gain, Condition(name, at_least, threshold)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def _prune(rows: DataFrame, names: list[str], rule: tuple[Condition, ...]) -> tuple[Condition, ...]:
    """The beginning of the rule that does best on other documents; empty if none does well enough."""
    columns = {name: F.col(name) for name in names}
    sums = []
    for k in range(1, len(rule) + 1):
        held = _all(rule[:k], columns)
        sums += [F.count_if(held & F.col("low")), F.count_if(held)]
    found = rows.agg(*sums).first() if sums else []
    scored = [
        ((2 * found[2 * k] - found[2 * k + 1]) / found[2 * k + 1], found[2 * k], -k)
        for k in range(len(rule))
        if found[2 * k + 1] >= MIN_COVERED and found[2 * k] >= MIN_PRECISION * found[2 * k + 1]
    ]
    return rule[: 1 - max(scored)[2]] if scored else ()


def _picked(labels: DataFrame, rows: int) -> DataFrame:
    """(order, doc_id, low) of the labelled documents to learn from, at most ``rows``, picked by a hash of their id."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("order"), "doc_id", (F.col("quality") == 0).alias("low")
    )
    # Hashes are even, so little more than the wanted rows are sorted.
    share = min(1.0, 1.2 * rows / max(known.count(), 1))
    return known.where(F.col("order") <= int(share * (1 << 30))).orderBy("order", "doc_id", "low").limit(rows)


def learn_rules(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DecisionList:
    """A decision list from docs (doc_id, text) and labels (doc_id, quality, 0 for low).

    At most ``labelled_rows`` labels are used, picked by a hash of their doc_id;
    only the documents they name are measured. Rows with a null label are left
    out. Without labels of both kinds the list is empty.
    """
    picked = F.broadcast(_picked(labels, labelled_rows))
    labelled = text_statistics(docs.select("doc_id", "text").join(picked, "doc_id"))
    columns = features(F.col("statistics"))
    names = list(columns)
    rows = stored(labelled.select("order", "low", *(c.alias(n) for n, c in columns.items())), "labelled")
    steps = [k / _BINS for k in range(1, _BINS)]
    # Thresholds come from both kinds of documents, as low quality is the rarer one.
    quantiles = [rows.where(kind).agg(*(F.percentile_approx(n, steps) for n in names)).first() for kind in ("low", "NOT low")]
    thresholds = {n: sorted({t for q in quantiles for t in q[i] or []}) for i, n in enumerate(names)}
    seen = F.pmod("order", F.lit(3)) > 0
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < MAX_RULES:
        rule = _prune(rows.where(~seen), names, _grow(rows.where(seen), names, thresholds))
        if not rule:
            break
        rules.append(rule)
        rows = rows.where(~_all(rule, {n: F.col(n) for n in names}))
    return DecisionList(tuple(rules))


def base_failed(statistics: Column) -> Column:
    """Too short, or more than half of it repeats itself."""
    n_words = statistics["n_words"]
    return (n_words < 50) | (100 * statistics["n_repeat_words"] > 50 * n_words)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs with ``statistics``, ``base_failed``, ``rule`` (the number of the rule that rejects it) and ``kept``.

    Every row of docs (doc_id, text, ...) is judged. Columns of docs that have
    one of these names are replaced. Null and empty texts have no words and so fail.
    """
    rules = learn_rules(docs, labels)
    statistics = F.col("statistics")
    judged = text_statistics(docs).withColumns(
        {"base_failed": base_failed(statistics), "rule": rules.rule_number(features(statistics))}
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that :func:`judge_quality` keeps, in one pass and with no column added or changed."""
    rules = learn_rules(docs, labels)
    kept = lambda s: ~base_failed(s) & rules.rule_number(features(s)).isNull()
    return docs.where(_with(statistics_of(F.col("text")), kept))
