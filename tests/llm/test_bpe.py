"""The codec against the tokenizer library itself."""

from __future__ import annotations

import hashlib
import random

import pytest

from skysieve.llm.bpe import BpeCodec, bpe_round_trip, encode_documents, read_tokenizer

ODD = ["", None, " \t\n", "it's  a\x0btest\x0c!", "<|endoftext|>a<|startoftext|> x", "é ́a",
       "\xa0a b　", "ΣΑΣ Σ", "ﬁx 12345 ½", "İstanbul", "\x85a\x1cb\x00", "😀👨‍👩‍👧", "a" * 50]


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(read_tokenizer(), piece_chars=8, cached_words=500)


def test_equals_library(codec):
    expected = [codec.tokenizer.encode(t or "", add_special_tokens=False) for t in ODD]
    got = codec.encode(ODD)
    assert [list(i) for i in got] == [e.ids for e in expected]
    assert [codec.decode(i) for i in got] == [codec.tokenizer.decode(e.ids, skip_special_tokens=False) for e in expected]


def test_long_words_equal_one_encoding(codec):
    rng = random.Random(5)
    for alphabet in ("ab", "theinrs", "aéü1!", "the and ing ".replace(" ", "")):
        for _ in range(150):
            word = "".join(rng.choice(alphabet) for _ in range(rng.randrange(9, 300)))
            assert codec.encode_unsplit(word) == codec.tokenizer.encode(word, add_special_tokens=False).ids
    mixed = "abc'sDEF<|endoftext|>" * 20 + "Ωé" * 30
    assert codec.encode_unsplit(mixed) == codec.tokenizer.encode(mixed, add_special_tokens=False).ids


def test_words_are_encoded_by_piece(codec):
    """Words with the same pieces share them, so a corpus has far fewer pieces to encode than words."""
    fresh = BpeCodec(read_tokenizer())
    words = [f"{a}{b}{c}" for a in ("It's", "Größe", "x<|endoftext|>", "a_b") for b in ",.;!?" for c in ("", "No", "7z")]
    assert [i.tolist() for i in fresh.encode([" ".join(words)])] == [
        codec.tokenizer.encode(" ".join(words), add_special_tokens=False).ids]
    assert len(fresh.words) < len(words)


def test_documents(spark, odd, codec):
    rows = bpe_round_trip(spark, odd).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for row in rows[::7]:
        ids = codec.tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        text = codec.tokenizer.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, None, None)], "doc_id int, text string, ids int")
    assert [len(r.ids) for r in encode_documents(docs, read_tokenizer()).collect()] == [2, 2, 0]
    assert encode_documents(docs.limit(0), read_tokenizer(), decoded=True).count() == 0
