import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from botica.llm import contamination, near_duplicates
from botica.llm.jobs import BYTE_TOKENIZER, tokenizer
from tokenizers import Tokenizer

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "st", "r", "l")]


def text_of(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ITEM = text_of("item", 20)
SCHEMA = "doc_id long, text string, n_chars long, rule string, _words int, kept boolean, bits string"


def rows_of(documents):
    return [(i, t, len(t or ""), "mine", 5, False, "b") for i, t in documents]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    near = text_of(1).split()
    near[60] = "other"
    documents = [
        (1, text_of(1)), (2, text_of(1)), (3, " ".join(near)),
        (4, text_of(4)), (4, text_of(4)), (4, text_of(5)),
        (6, None), (7, ""), (8, "too short"), (9, "a b c " * 60),
        (10, f"{text_of(10)} {ITEM} {text_of(11)}"), (None, f"{text_of(12)} {ITEM}"), (None, text_of(13)),
        # a made-up address
        (14, f"{text_of(14)} ann@example.com"), (15, text_of(15, 40_000)),
    ]
    spark.createDataFrame(rows_of(documents), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(1, 1), (8, 0), (None, 0), (4, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, ITEM), (None, text_of("other")), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_on_odd_rows(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    left = {
        "quality rules": [None, None, 1, 2, 3, 4, 4, 4, 10, 14, 15],
        "near-duplicates": [None, None, 1, 4, 4, 10, 14, 15],
        "benchmark decontamination": [None, 1, 4, 4, 14, 15],
        "personal data": [None, 1, 4, 4, 14, 15],
        "encoding": [None, 1, 4, 4, 14, 15],
    }
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
        rows = docs.collect()
        assert sorted((r.doc_id for r in rows), key=lambda i: i or 0) == left[name], name
        if name == "encoding":
            break
        assert docs.columns == columns
        assert {(r.rule, r._words, r.kept, r.bits) for r in rows} == {("mine", 5, False, "b")}
        assert all(r.n_chars == len(r.text) for r in rows)
        docs = spark.createDataFrame(rows, SCHEMA)
    library = Tokenizer.from_file(tokenizer(BYTE_TOKENIZER))
    ids = {r.doc_id: r.ids for r in rows}
    assert ids[14] == library.encode(f"{text_of(14)} <email>", add_special_tokens=False).ids
    assert corpus_pipeline.run(spark, data_dir).count() == len(left["encoding"])


def test_each_stage_on_an_empty_table(spark, data_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0


def test_tables_made_on_the_way_are_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("botica.llm.tables.new_work_dir", lambda _, job: str(tmp_path / f"{job}-{len(os.listdir(tmp_path))}-{random.random()}"))
    docs = spark.createDataFrame(rows_of([(1, text_of(1)), (2, text_of(1)), (3, text_of(3))]), SCHEMA)
    assert {r.doc_id for r in near_duplicates.without_copies(docs).collect()} == {1, 3}
    assert sorted(os.listdir(p)[0] for p in tmp_path.iterdir()) == ["copies", "repeated"]


def covered(item, text, least=5):
    """Words of the item under tiles, found by comparing every place with every other."""
    a, b = item.lower().split(), text.lower().split()
    if len(a) < least:
        return len(a) if a and any(b[i : i + len(a)] == a for i in range(len(b))) else 0
    in_a, in_b, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and i + k not in in_a and j + k not in in_b:
                    k += 1
                best = max(best, (k, -i, -j))
        k, i, j = best[0], -best[1], -best[2]
        if k < least:
            return total
        total += k
        in_a.update(range(i, i + k))
        in_b.update(range(j, j + k))


def test_tiling_equals_brute_force(spark):
    rng = random.Random(4)
    some = lambda n, letters: " ".join(rng.choice(letters) for _ in range(n))
    items = [(i, some(rng.randint(0, 24), "ab" if i % 3 else "abcdefgh")) for i in range(24)] + [(90, "a " * 12), (91, "A b a")]
    texts = []
    for i in range(40):
        words = rng.choice(items)[1].split()
        cut = rng.randint(0, len(words))
        moved = words[cut:] + [some(3, "xyz")] + words[:cut]
        texts.append((i, " ".join([some(4, "abc"), *moved, some(6, "abx")])))
    texts += [(80, "a " * 90), (81, "b " + "a " * 70 + "b"), (82, None), (83, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for d, text in texts:
        for i, item in items:
            matched = covered(item, text or "")
            if matched and 100 * matched >= 80 * len(item.split()):
                expected[d, i] = matched
    for block_words in (40, 1_000_000):
        got = contamination.contaminated(docs, benchmark, block_words=block_words).collect()
        assert {(r.doc_id, r.item_id): r.matched_words for r in got} == expected and len(got) == len(expected)
        left = contamination.without_contaminated(docs, benchmark, block_words=block_words)
        assert {r.doc_id for r in left.collect()} == {d for d, _ in texts} - {d for d, _ in expected}


def test_one_word_repeated_through_a_long_text(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("so "), 350_000).alias("text"))
    items = spark.createDataFrame([(1, "so " * 60), (2, "so " * 30 + "it goes " * 30)], "item_id long, text string")
    assert [r.item_id for r in contamination.contaminated(docs, items).collect()] == [1]
