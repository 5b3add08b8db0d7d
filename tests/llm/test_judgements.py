import random
import time
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from botica.llm import context_mixing, quality_rules
from botica.llm.personal_data import disguised_spans, mask_personal_data, plain_spans
from botica.llm.url_filter import absolute_url, judge_pages, page_links

RULES = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("net", "/es/", "block")]


def test_rules_and_aliases_decide_on_pages(spark):
    link = '<html><link href="{}" rel="canonical"></html>'
    pages = [
        (1, "http://a.SHOP.com/en/1?x", None, "n"),
        (2, "http://shop.com/fr", "", "n"),
        (3, "https://b.org/1#top", link.format("http://c.org/1"), "n"),
        (4, "https://c.org/1/", link.format("//d.net/es/9"), "n"),
        (5, "https://e.org/1", link.format("http://x.com/ok"), "n"),
        (6, "https://f.org/1", '<meta http-equiv="refresh" content="0; url=https://e.org/1">', "n"),
        (7, "https://f.org/1", link.format("https://g.net/es/1"), "n"),
        (8, "not a url", None, "n"),
        (9, None, None, "n"),
        (10, "https://z.org/", None, "n"),
        (10, "https://z.org/", None, "n"),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = judge_pages(pages, rules).collect()
    assert len(rows) == 11
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got[1] == ("a.shop.com", "/en/1", "shop.com/en/", "block")
    assert got[2] == ("shop.com", "/fr", "com/", "allow")
    assert got[3] == ("b.org", "/1", None, "block") and got[4][3] == "block"
    # An allowed member outweighs a blocked one.
    assert got[5][3] == got[6][3] == got[7][3] == "allow"
    assert got[8] == got[9] == ("", "", None, "allow")
    assert judge_pages(pages.limit(0), rules).count() == 0


def test_relative_links_lead_to_pages_of_the_same_site(spark):
    page = "https://a.org/x/y/z.html?p=1"
    cases = {
        "index.html": "https://a.org/x/y/index.html",
        "../en/": "https://a.org/x/en/",
        "../../../..": "https://a.org/",
        "./b/./c?u=../d": "https://a.org/x/y/b/c?u=../d",
        "?id=1": "https://a.org/x/y/z.html?id=1",
        "/login?next=http://x.com/": "https://a.org/login?next=http://x.com/",
        "//b.org/1": "https://b.org/1",
        "http://b.org/1": "http://b.org/1",
        "mailto:ann": None,
    }
    links = spark.createDataFrame([(page, t) for t in cases], "source string, target string")
    found = links.select("target", absolute_url(F.col("source"), F.col("target")).alias("url")).collect()
    assert {r.target: r.url for r in found} == cases

    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://q.net/fr/1", refresh.format("../es/1")),
        (2, "http://q.org", refresh.format("/login?next=http://q.net/es/1")),
    ]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in judged} == {1: "block", 2: "allow"}


def test_entities_in_links_are_decoded(spark):
    link = '<link rel="canonical" href="http://q.net/es/?a=1&amp;b=2&#38;c=&amp;lt;">'
    pages = spark.createDataFrame([("http://r.org/1", link)], "url string, html string")
    assert [r.target for r in page_links(pages).collect()] == ["http://q.net/es/?a=1&b=2&c=&lt;"]


def test_statistics_of_texts(spark):
    texts = [None, "", "a b c a b c", "x  y\n# z\n\nx  y\n \n", "a a a a", "é|é $"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    got = {r.doc_id: tuple(r.statistics)[:5] for r in quality_rules.text_statistics(docs).collect()}
    assert got == {
        0: (0, 0, 0, 0, 0), 1: (0, 0, 0, 0, 0), 2: (6, 6, 0, 0, 6), 3: (6, 6, 1, 1, 0), 4: (4, 4, 0, 0, 4), 5: (2, 4, 2, 0, 0),
    }


def test_learned_rules_hold_on_other_documents(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        low = i % 4 == 0
        # made-up junk: low quality texts are full of symbols
        words = [rng.choice(["river", "stone", "tree", "of", "a"]) + ("#$" if low else "") + str(rng.random()) for _ in range(80)]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, 0 if low else 1) if i < 600 else (i, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rule string")
    judged = quality_rules.judge_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in judged if r.doc_id >= 600)
    none = quality_rules.judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert none.where("NOT kept").count() == 0


def test_disguised_identifiers_map_back_to_the_source(spark):
    # made-up identifiers, plain and disguised
    cases = {
        "to ann@mail.example.com now": ("email", "ann@mail.example.com", False),
        "to ann [at] mail (dot) example (dot) com now": ("email", "ann [at] mail (dot) example (dot) com", True),
        "to аnn@mаil.com now": ("email", "аnn@mаil.com", True),
        "call plus one five five five one two three four five six seven!": (
            "phone", "plus one five five five one two three four five six seven", True,
        ),
        "card ４１１１ 1111 1111 1111.": ("card", "４１１１ 1111 1111 1111", True),
        "from 10.0.0.255 on": ("ip", "10.0.0.255", False),
        "v 10.0.0.256, look at home": None,
    }
    for text, wanted in cases.items():
        plain = plain_spans(text)
        found = [(s.kind, text[s.start : s.end], False) for s in plain]
        found += [(s.kind, text[s.start : s.end], True) for s in disguised_spans(text, plain)]
        assert found == ([wanted] if wanted else [])
    docs = spark.createDataFrame([(t,) for t in [*cases, None, ""]], "text string")
    got = {r.given: r.text for r in mask_personal_data(docs.select("text", F.col("text").alias("given"))).collect()}
    assert got[None] is None and got[""] == ""
    for text, wanted in cases.items():
        assert got[text] == (text.replace(wanted[1], f"<{wanted[0]}>") if wanted else text)


def test_language_model_learns_from_training_documents_only(spark):
    rng = random.Random(9)
    words = [f"{a}{b}{c}" for a in "bdk" for b in "aei" for c in ("n", "st", "r")]
    rows = [(i, " ".join(rng.choice(words) for _ in range(60)), 1.0) for i in range(200)]
    rows += [(900, "zq xv jjw qqz vvx wwj", 1.0), (901, None, 1.0), (902, "", 1.0), (None, "ban", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = {r.doc_id: r for r in context_mixing.score_documents(docs, F.col("doc_id") < 150).collect()}
    assert len(got) == len(rows)
    held_out = [got[i].bits_per_byte for i in range(150, 200)]
    assert max(held_out) < 2 < got[900].bits_per_byte
    assert got[900].n_known == 1 and got[160].n_known == 61 and got[0].train_tokens == 150 * 61
    assert got[901].n_tokens == 1 and got[901].score == got[902].score < 0


def test_each_context_has_counts_of_its_own(spark, monkeypatch):
    rng = random.Random(10)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = context_mixing.predicted_runs(docs.withColumn("in_training", F.lit(True)))
    seen = {(" ".join(t.split()) + " \n")[max(0, i - 5) : i + 1] for t in texts for i in range(len(" ".join(t.split())) + 2)}
    assert runs.count() == runs.select("key").distinct().count() == len(seen)

    keys = np.array([0x6161, 0x6162, 0x6261], np.uint64)
    _, seen_after, *_, same = context_mixing.bit_totals(keys, np.array([3, 2, 5]), 1)
    assert list(seen_after) == [5, 5, 5] and list(same) == [3, 2, 5]

    # Scores do not depend on how many predictions the tasks hold.
    whole = {r.doc_id: r.score for r in context_mixing.score_documents(docs, F.col("doc_id") < 30).collect()}
    monkeypatch.setattr(context_mixing, "FREQUENT_RUNS", 50)
    part = {r.doc_id: r.score for r in context_mixing.score_documents(docs, F.col("doc_id") < 30).collect()}
    assert all(abs(whole[i] - part[i]) < 1e-6 for i in whole)


def test_a_long_text_with_a_disguise_takes_little_memory():
    text = "word\r\n" * 200_000 + "ana at mail dot example"
    tracemalloc.start()
    try:
        spans = disguised_spans(text, plain_spans(text))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [text[s.start : s.end] for s in spans] == ["ana at mail dot example"]
    assert peak < 16 * len(text)


def test_invisible_characters_do_not_hide_a_number():
    # a made-up card number with an invisible character in it
    text = "card 4111 1111\u200b 1111 1111 end"
    assert [(s.kind, text[s.start : s.end]) for s in disguised_spans(text, plain_spans(text))] == [
        ("card", "4111 1111\u200b 1111 1111")
    ]


def test_a_plain_part_does_not_hide_the_disguised_whole(spark):
    # made-up addresses with a Cyrillic letter in the local part or the top-level domain
    texts = ["to ivаn@example.com now", "to john@example.cоm now"]
    for text in texts:
        spans = disguised_spans(text, plain_spans(text))
        assert [(s.kind, text[s.start : s.end]) for s in spans] == [("email", text[3:-4])]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text for r in mask_personal_data(docs).collect()} == {"to <email> now"}


def test_numbers_partly_or_briefly_spelled_are_found():
    # made-up numbers
    cases = {
        "call +1 415 five five five 2671 now": ("phone", "+1 415 five five five 2671"),
        "call plus 1 415 555 two six seven 1 now": ("phone", "plus 1 415 555 two six seven 1"),
        "from one nine two dot one six eight dot one dot one on": ("ip", "one nine two dot one six eight dot one dot one"),
        "from 10.zero.0.seven on": ("ip", "10.zero.0.seven"),
        "card ４１１１ 1111 1111 1111 one day": ("card", "４１１１ 1111 1111 1111"),
        "one of two, three or four. Five": None,
    }
    for text, wanted in cases.items():
        found = [(s.kind, text[s.start : s.end]) for s in disguised_spans(text, plain_spans(text))]
        assert found == ([wanted] if wanted else [])


def test_long_runs_of_spaces_or_digits_do_not_stall():
    started = time.perf_counter()
    for text in (" " * 1_000_000 + "[at]", "7" * 1_000_000 + ".1", "1 " * 300_000):
        disguised_spans(text, plain_spans(text))
    assert time.perf_counter() - started < 20
