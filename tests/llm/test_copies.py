import random
import re
from itertools import combinations

import pytest

from botica.llm import set_links
from botica.llm.components import connected_components
from botica.llm.contamination import contaminated, without_contaminated
from botica.llm.near_duplicates import likely_pairs, near_duplicates
from botica.llm.repeated_passages import remove_repeated_passages
from botica.llm.set_links import links_in_buckets
from botica.llm.similarity_join import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, rep string, spans int"


def prose(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(3, 3), (None, 5), (8, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}, 3: 3}


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        at, kind = rng.randrange(len(words)), rng.random()
        if kind < 0.6:
            words[at] = f"x{rng.randrange(10**6)}"
        elif kind < 0.8 and len(words) > 2:
            del words[at]
        else:
            words.insert(at, f"x{rng.randrange(10**6)}")
    return words


def components(sets, similar):
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and similar(sets[a], sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def similar(x, y):
    return 100 * len(x & y) >= 80 * len(x | y)


@pytest.mark.parametrize("find", [near_duplicates, similar_documents])
def test_groups_of_similar_texts_match_brute_force(spark, find):
    rng = random.Random(4)
    texts = {0: None, 1: "", 2: "one two", 3: "ONE two", 4: " \n", 5: "w " * 9000}
    licence = [f"c{k}" for k in range(30)]
    # Many copies around one text, copies of copies, small texts, and unlike texts that share a passage.
    for size, copies, edits in ((130, 40, 7), (60, 12, 3), (12, 25, 1), (7, 12, 1), (300, 6, 9)):
        base = prose(rng, size)
        for copy in range(copies):
            words = edited(rng, base, rng.randrange(edits + 1))
            texts[len(texts)] = " ".join(words)
            base = words if copy % 10 == 9 else base
    for _ in range(15):
        texts[len(texts)] = " ".join(prose(rng, 40) + licence)
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(2, texts[2], "x", 1), (None, texts[9], "x", 1)]
    sets = {}
    for i, text in texts.items():
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = components(sets, similar)
    got = find(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) - 1
    for r in got:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
    assert find(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_bucket_of_many_sets_is_linked_completely(spark):
    rng = random.Random(11)
    whole = set(range(1000, 1100))
    sets = {i: whole - set(rng.sample(range(1000, 1100), rng.randrange(20))) for i in range(60)}
    # Beginnings of one set, which reach each other only over those between them.
    sets |= {100 + k: set(range(1000, 1040 + k)) for k in range(0, 60, 2)}
    sets |= {200 + k: {*range(1000, 1080), *range(5000 + k // 12 * 50, 5030 + k // 12 * 50), 9000 + k} for k in range(48)}
    buckets = spark.createDataFrame([(7, i) for i in sets], "bucket long, rep long")
    stored_sets = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "rep long, shingles array<long>")
    links = [(r.a, r.b) for r in links_in_buckets(buckets, stored_sets, 80).collect()]
    assert all(similar(sets[a], sets[b]) for a, b in links)
    linked = {frozenset(x) for x in links}
    names = {frozenset(s): i for i, s in sets.items()}
    given = {i: {names[frozenset(s)]} | {i} for i, s in sets.items()}
    found = components(given, lambda x, y: any(frozenset((a, b)) in linked for a in x for b in y))
    assert found == components(sets, similar)


def test_the_last_pairs_are_compared_at_once(spark, monkeypatch):
    # Copies that each lack a few elements of one set, and have some of their own that others share.
    rng = random.Random(8)
    sets = {i: set(rng.sample(range(100), 88)) | set(rng.sample(range(100, 130), 6)) for i in range(1, 15)}
    steps = []

    def counted(df, name, store=set_links.stored):
        steps.append(name)
        return store(df, name)

    monkeypatch.setattr(set_links, "stored", counted)
    buckets = spark.createDataFrame([(5, i) for i in sets], "bucket long, rep long")
    shingles = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "rep long, shingles array<long>")
    links = links_in_buckets(buckets, shingles, 80, likely=lambda pairs: pairs)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in sets} == components(sets, similar)
    assert steps.count("placed") == 1 and "seen-from-hubs" not in steps


def test_a_low_estimate_does_not_drop_a_pair(spark):
    # 57 of 256 minima differ, an estimate of 0.70, as some pairs at 0.8 have.
    bits = [int("01" * 32, 2), int("01" * 25, 2), *[0] * 6]
    signed = spark.createDataFrame([(1, [0] * 8), (2, bits), (3, [-1] * 8)], "rep long, bits array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert [tuple(r) for r in likely_pairs(pairs, signed, 80).collect()] == [(1, 2)]


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for i in range(150)}
    texts |= {200: None, 201: "", 202: "a b c\n\td"}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(None, texts[5], "x", 1), (7, texts[7], "x", 1)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows)
    for r in got:
        own = words[5 if r.doc_id is None else r.doc_id]
        gone = {
            k + j
            for k in range(len(own) - 12)
            if r.doc_id is not None and first[tuple(own[k : k + 13])] < r.doc_id
            for j in range(13)
        }
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_benchmark_items_are_found_also_when_reordered(spark):
    rng = random.Random(6)
    item, other = prose(rng, 40), prose(rng, 40)
    docs = [
        (1, " ".join(prose(rng, 300) + item + prose(rng, 10)), "x", 1),
        (2, " ".join(item[20:] + prose(rng, 50) + [w.upper() for w in item[:20]]), "x", 1),
        (3, " ".join(item[:20] + prose(rng, 50)), "x", 1),
        (4, None, "x", 1),
        (5, "", "x", 1),
        (6, " ".join(prose(rng, 500)), "x", 1),
    ]
    docs = spark.createDataFrame(docs, SCHEMA)
    items = [(None, " ".join(item)), (1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short"), (5, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (10, 1_000_000):
        got = {(r.doc_id, r.item_id): r.matched_words for r in contaminated(docs, items, block_words=block_words).collect()}
        assert got == {(1, 1): 40, (2, 1): 40}
    assert {r.doc_id for r in without_contaminated(docs, items).collect()} == {3, 4, 5, 6}
    assert contaminated(docs, items.limit(0)).count() == 0
