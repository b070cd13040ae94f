"""Encoding against the tokenizers library, the lexicon, and packing."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from centerline.llm import encoding, packing
from centerline.llm.lexicon import Lexicon, compile_lexicon
from centerline.llm.word_bpe import WordBpe
from tests.llm.corpora import as_rows, both, documents, made_up_rows

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)


def expected(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def test_hard_texts_encode_as_in_the_library():
    texts = ["Don't STOP", "<|endoftext|>a<|startoftext|> b", "ΑΣ ΑΣΑ Σ", "a\x1cb c d", "²½٣一二", "é é",
             "thin" * 400, "!?" * 90, "İstanbul ǅ ﬁ", "👍🏽 ok", ""]
    encoder = WordBpe(encoding.tokenizer_text(FILE))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == expected(text), text
        assert encoder.decode(ids) == LIBRARY.decode(expected(text), skip_special_tokens=False)


def test_a_word_is_merged_once_whatever_stands_beside_it(monkeypatch):
    encoder = WordBpe(encoding.tokenizer_text(FILE))
    merge, merged = encoder.merge, []
    monkeypatch.setattr(encoder, "merge", lambda pieces: merged.extend(pieces) or merge(pieces))
    for text in ("Harbour, light", "(harbour) LIGHT.", "light; harbour!"):
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == expected(text)
    assert merged.count("harbour") == merged.count("light") == 1


def test_every_code_point_encodes_as_in_the_library():
    every = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x110000)]]
    encoder = WordBpe(encoding.tokenizer_text(FILE))
    for around in ("a{}b", "-{}-", "e{0}\u0301{0}Z"):  # among letters, among symbols, with a mark to combine
        texts = [around.format(c) for c in every if c not in "{}"]
        library = LIBRARY.encode_batch(texts, add_special_tokens=False)
        wrong = [ascii(t) for t, own, e in zip(texts, encoder.encode(texts), library)
                 if own != np.array(e.ids, "<u4").tobytes()]
        assert not wrong


@both
def test_documents_encode_and_decode_as_in_the_library(spark, rows):
    got = as_rows(encoding.encode_documents(documents(spark, rows), FILE))
    rows = made_up_rows() if rows is None else rows
    assert got == sorted(((r[0], bytearray(np.array(expected(r[1]), "<u4").tobytes()),
                           LIBRARY.decode(expected(r[1]), skip_special_tokens=False)) for r in rows), key=repr)


def test_lexicon_finds_its_words_only_and_shares_states(tmp_path):
    words = {a + b: f"{a}{b}".encode() * 2 for a in ("re", "un", "é", "") for b in ("do", "doing", "done", "tie")}
    compile_lexicon(words, str(tmp_path / "words"))
    lexicon = Lexicon(str(tmp_path / "words"))
    assert lexicon.lookup([*words, "red", "undon", "x", "", "doingx"]) == words
    assert len(lexicon.final) < 20  # the endings are stored once
    compile_lexicon({}, str(tmp_path / "none"))
    assert Lexicon(str(tmp_path / "none")).lookup(["a"]) == {}


@both
def test_packing_places_every_token_once_without_gaps(spark, rows):
    pieces = packing.pack_documents(documents(spark, rows), FILE).collect()
    rows = made_up_rows() if rows is None else rows
    want = []
    for r in rows:
        ids = np.array([*expected(r[1]), 1], "<u4")
        want += [(r[0], k, len(ids[k:k + 2048]), zlib.crc32(ids[k:k + 2048].tobytes()), len(ids))
                 for k in range(0, len(ids), 2048)]
    assert sorted((tuple(p)[:5] for p in pieces), key=repr) == sorted(want, key=repr)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values(), default=0) <= 2048


def test_patterns_cover_the_demand_with_little_waste():
    demand = {3: 400, 5: 333, 11: 90, 17: 41, 31: 7}
    patterns = packing.cutting_patterns(demand, 32)
    for size, n in demand.items():
        assert sum(p.get(size, 0) * times for p, times in patterns) == n
    assert all(sum(s * n for s, n in p.items()) <= 32 for p, _ in patterns)
    assert sum(times for _, times in patterns) <= 1.05 * sum(s * n for s, n in demand.items()) / 32 + 2
