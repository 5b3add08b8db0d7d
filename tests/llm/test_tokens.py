import json
import os
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from botica.llm import bpe, token_counts, token_files
from botica.llm.buffers import text_slices
from botica.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer
from botica.llm.lexicon import Lexicon, compile_lexicon
from botica.llm.vocabulary import Vocabulary

TEXTS = [
    None, "", " ", "  two  spaces\n\n end ", "it's they'll 'street' we'RE", "Σίσυφος İstanbul é ½ 12345",
    "a <|endoftext|> b<|endoftext|>", "\ua7cb and \ua7dc", "漢字 😀\u0085x y", "the the the " * 3000, "x" * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 7) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)


def expected(name):
    library = Tokenizer.from_file(tokenizer(name))
    library.no_truncation()
    library.no_padding()
    return library, [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_encoding_and_decoding_equal_the_library(docs):
    library, ids = expected(BYTE_TOKENIZER)
    file = tokenizer(BYTE_TOKENIZER)
    rows = bpe.decode(bpe.encode(docs, file, pieces=20), file).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.ids == ids[row.doc_id]
        assert row.text == library.decode(ids[row.doc_id], skip_special_tokens=False)


def test_token_counts_equal_the_library(docs):
    _, ids = expected(WORD_TOKENIZER)
    for row in token_counts.count_tokens(docs, tokenizer(WORD_TOKENIZER)).collect():
        assert row.n_tokens == len(ids[row.doc_id])
        assert row.n_bytes == len((TEXTS[row.doc_id] or "").encode())


def test_texts_with_accents_are_split_nearly_as_fast_as_plain_ones():
    with open(tokenizer(WORD_TOKENIZER), encoding="utf-8") as file:
        vocab = Vocabulary(file.read())

    def seconds(text):
        (piece,) = text_slices(pa.array([text]), 1 << 22)
        taken = []
        for _ in range(4):
            began = time.process_time()
            vocab.split(piece)
            taken.append(time.process_time() - began)
        return min(taken)

    plain = "plain words of a text " * 40_000
    assert seconds(plain + "é") < 5 * seconds(plain)


def test_strings_that_no_merge_reaches_are_not_one_token():
    with open(tokenizer(WORD_TOKENIZER), encoding="utf-8") as file:
        changed = json.load(file)
    changed["model"]["vocab"]["qzqz</w>"] = len(changed["model"]["vocab"])
    content = json.dumps(changed)
    ids = Tokenizer.from_str(content).encode("qzqz", add_special_tokens=False).ids
    vocab = Vocabulary(content)
    assert len(ids) > 1 and vocab.merge("qzqz") == ids
    whole = token_counts.whole_tokens(vocab)
    assert "qzqz" not in whole and "the" in whole


def test_pieces_merged_together_have_the_same_ids():
    with open(tokenizer(BYTE_TOKENIZER), encoding="utf-8") as file:
        vocab = Vocabulary(file.read())
    pieces = ["the", "<|endoftext|>", "", " Σίσυφος", "\n\n", "ÿ", "漢字😀", "qzxv" * 20]
    assert vocab.merge_all(pieces) == [vocab.merge(p) for p in pieces]
    assert vocab.merge_all([]) == []


def test_token_files_round_trip(spark, docs, tmp_path):
    _, ids = expected(BYTE_TOKENIZER)
    path = os.path.join(tmp_path, "tokens")
    token_files.write_token_files(docs, path, tokenizer(BYTE_TOKENIZER))
    start = 0
    for row in sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start):
        assert row.start == start
        assert np.frombuffer(row.tokens, "<u4").tolist() == [*ids[row.doc_id], 0]
        start += row.n_tokens


def test_packed_ids_unpack_at_every_width():
    random = np.random.default_rng(3)
    for top in (1, 2, 100, 50_000, 1 << 40, 1 << 63):
        for n in (0, 1, 255, 256, 257, 3000):
            ids = random.integers(0, top, n).astype(np.uint64)
            ids[random.random(n) < 0.3] = 0
            assert (token_files.unpack(*token_files.pack(ids)) == ids).all()


def test_lexicon_finds_its_words_and_no_others():
    words = {w.encode(): [i, i + 1] for i, w in enumerate(["a", "walking", "talking", "talk", "king", "é", "x" * 48])}
    packed = compile_lexicon(words)
    lexicon = Lexicon(packed)
    asked = [*words, b"", b"talkin", b"talkings", b"b", b"x" * 49]
    found = [lexicon.ids(k).tolist() if k >= 0 else None for k in lexicon.find(asked)]
    assert found == [*words.values(), None, None, None, None, None]
    assert packed[3] < sum(map(len, words))
    assert (Lexicon(compile_lexicon({})).find([b"a"]) == -1).all()


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    file = tokenizer(BYTE_TOKENIZER)
    assert bpe.decode(bpe.encode(none, file), file).count() == 0
    assert token_counts.count_tokens(none, tokenizer(WORD_TOKENIZER)).count() == 0
    token_files.write_token_files(none, os.path.join(tmp_path, "none"), file)
    assert token_files.read_token_files(spark, os.path.join(tmp_path, "none")).count() == 0
