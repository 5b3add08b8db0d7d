import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from botica.llm.checksums import crc32_of_spans
from botica.llm.importance_resampling import BUCKETS, resample
from botica.llm.spelling_variants import group_variants

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_checksums_of_spans_equal_zlib():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    starts = np.array([0, 3, 3, 10, 4990, 7, 5000])
    ends = np.array([0, 4, 9, 1500, 5000, 4000, 5000])
    assert crc32_of_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]
    before = np.arange(7) * 1_000_003
    wanted = [zlib.crc32(data[a:b], int(c)) for a, b, c in zip(starts, ends, before)]
    assert crc32_of_spans(data, starts, ends, before).tolist() == wanted


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(a) == len(b)) :] == long[same + 1 :]


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcdeé") for _ in range(8)) for _ in range(12)] + ["aaaaaaaa", "ÀÉÎÕÜßÿa"]
    words = []
    for stem in stems:
        words += [stem] * rng.randrange(1, 400)
        for _ in range(25):
            at = rng.randrange(len(stem))
            other = stem[:at] + rng.choice(["", "a", "é", stem[at] + "b"]) + stem[at + 1 :]
            words += [other] * rng.randrange(1, 6) + [other[1:]] * rng.randrange(3)
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]).replace("ab", "Ab") for i in range(0, len(words), 50)]
    texts += [None, "", "1 2 _", "x" * 3000 + " " + "x" * 3000 + " " + "x" * 3001, "x" * 3001]
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n > 1 and len(w) >= 7}
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(b, key=lambda v: (-counts[v], v)) for w, b in beside.items() if b}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = {r.word: r for r in group_variants(docs).collect()}
    assert got.keys() == counts.keys() and form
    for word, r in got.items():
        root = word
        while root in form:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.root) == (counts[word], len(beside[word]), form.get(word), root)
        assert r.form_n == counts.get(form.get(word))
    assert group_variants(docs.limit(0)).count() == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def test_drawn_documents_match_the_formula(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["Río", "a1", "b,c", "tree", "stone"]) for _ in range(rng.randrange(50)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "z" * 70_000 + " é")]
    target = ["tree stone tree stone río", None, ""]
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s, t = corpus.total() + BUCKETS, wanted.total() + BUCKETS
    expected, long = {}, []
    for i, text in rows:
        n_words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(buckets), weight, score, None]
        if n_words >= 20:
            long.append(i)
    long.sort(key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(long[: 10 * len(long) // 100], 1):
        expected[i][3] = rank
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, rank int")
    texts = spark.createDataFrame([(x,) for x in target], "text string")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in resample(docs, texts, percent=10).collect()}
    assert got == expected
    # Rows without an id are never drawn, and repeated ones are drawn each.
    odd = spark.createDataFrame([(None, rows[3][1] + " a" * 30), (1, "a " * 30), (1, "a " * 30)], "doc_id long, text string")
    drawn = [(r.doc_id, r["rank"]) for r in resample(odd, texts, percent=100).collect()]
    assert sorted(drawn, key=str) == [(1, 1), (1, 2), (None, None)]
    assert resample(docs.limit(0), texts).count() == 0
