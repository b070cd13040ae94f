"""Byte-level BPE against the tiktoken library."""

import os
import random

import pytest
import tiktoken

from centerline.llm.byte_bpe import ByteBpe, encode_bytes, parts, read_ranks
from centerline.llm.words import character_kinds
from tests.llm.corpora import as_rows, both, documents, made_up_rows

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LIBRARY = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=read_ranks(FILE), special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    return ByteBpe(read_ranks(FILE), character_kinds())


def assert_as_library(encoder, texts):
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == LIBRARY.encode_ordinary(text), repr(text[:80])
        assert encoder.decode(ids, encoder.offsets(ids)) == text.encode()


def test_every_code_point_is_cut_as_in_the_library(encoder):
    every = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x110000)]]
    assert_as_library(encoder, ["a" + "a ".join(every[k:k + 9000]) for k in range(0, len(every), 9000)])


def test_random_endings_blanks_and_long_words_are_cut_as_in_the_library(encoder):
    rng = random.Random(1)
    letters = "''''stmdrevelSa1 2\n\t 　!?é\0\x1c\x85"
    assert_as_library(encoder, ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(5000)])
    assert_as_library(encoder, ["a" * 30_000, "\n" * 5000, " " * 300 + "x", "x" + " " * 300, "", "abcab" * 99])


def test_long_texts_are_encoded_in_parts(encoder, monkeypatch):
    monkeypatch.setattr("centerline.llm.byte_bpe.PART_CHARS", 50)
    text = "some  words \n and  a" * 40 + "x" * 200
    assert "".join(parts(text, 50)) == text and len(list(parts(text, 50))) > 5
    assert_as_library(encoder, [text, "b " * 60, text])


@both
def test_documents_encode_and_decode_as_in_the_library(spark, rows):
    got = encode_bytes(documents(spark, rows), FILE)
    rows = made_up_rows() if rows is None else rows
    want = []
    for row in rows:
        ids = LIBRARY.encode_ordinary(row[1] or "")
        pieces = LIBRARY.decode_tokens_bytes(ids)
        want.append((row[0], ids, [sum(map(len, pieces[:k])) for k in range(len(pieces))] if len(ids) < 5000 else None,
                     bytearray((row[1] or "").encode())))
    assert [(i, ids, at if len(ids) < 5000 else None, text) for i, ids, at, text in as_rows(got)] == sorted(want, key=repr)
