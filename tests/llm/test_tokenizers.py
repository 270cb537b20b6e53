"""Ids against the libraries' own results, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paysift.llm import byte_bpe, queries
from paysift.llm.word_bpe import WordBpe


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe(queries.tokenizer_file("byte_bpe_50k.tiktoken"))


def test_cutting_long_texts_changes_no_id(bpe):
    rng = random.Random(5)
    words = ["the", "don't", "x  y", "\n\n", "café", " ", "12", "...", "\u2003", "well,"]
    text = " ".join(rng.choices(words, k=60_000))
    assert len(text) > 2 * byte_bpe.PART_CHARS
    assert bpe.encode(text) == bpe._encoding.encode_ordinary(text)


def test_very_long_gaps(bpe):
    for gap in (" ", "\n"):
        text = "a" + gap * 150_000 + "b c" + gap * 120_000
        assert bpe.encode(text) == bpe._encoding.encode_ordinary(text)
        longer = "a" + gap * 1_500_000 + "b"  # the library alone fails on this one
        assert bpe.decode(bpe.encode(longer)) == longer.encode()


def test_round_trip_query(spark, corpus_dir, odd_docs, bpe):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = queries.byte_bpe_round_trip(spark, corpus_dir).collect()
    assert len(rows) == 11
    for r in rows:
        ids = bpe._encoding.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_word_ids_equal_the_library():
    raw = queries.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(raw.decode())
    library.encode_special_tokens = True
    rng = random.Random(3)
    letters = [*map(chr, range(128)), *"éÉñß÷×ÀÿØøÞþ“Σİ", "'s", "'re", "'LL", "  ", "The", "''s", "<|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(20_000)] + [None, "x" * 5000, " "]
    for text, ids in zip(texts, WordBpe(raw).encode_batch(pa.array(texts)), strict=True):
        assert np.array_equal(ids, library.encode(text or "", add_special_tokens=False).ids), text
