"""Byte-level BPE: documents to token ids and back.

Words are found with array scans (``words.py``); each word is merged on its
own by the ranks of byte strings and remembered, so most words are a lookup.
Every token keeps the byte offset where it stands in the text, and decoding
puts the tokens' bytes back at these offsets.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from centerline.llm.texts import map_texts
from centerline.llm.words import character_kinds, word_starts

#: Words remembered between blocks, and the longest that is worth it.
MEMO_WORDS, MEMO_CHARS = 500_000, 64
#: Longer words are merged with a heap.
SHORT_BYTES = 100
#: Characters that are cut into words at a time, and tokens decoded at a time.
PART_CHARS, PART_TOKENS = 2_000_000, 500_000

_NEVER = 2**31


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Byte strings and their ranks, which are also their ids (lines of base64 and number)."""
    with open(rank_file, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters; a cut is before a space that ends a word."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class ByteBpe:
    """An exact encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], kinds: np.ndarray):
        self.ranks, self.kinds = ranks, kinds
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self._memo: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: the adjacent pair of lowest rank is joined first, the leftmost of several."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        return self._merge_long(word) if len(word) > SHORT_BYTES else self._merge_short(word)

    def _merge_short(self, word: bytes) -> list[int]:
        rank = self.ranks.get
        cut = list(range(len(word) + 1))
        pairs = [rank(word[i:i + 2], _NEVER) for i in range(len(word) - 1)]
        while pairs and (best := min(pairs)) < _NEVER:
            i = pairs.index(best)
            del cut[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(word[cut[i]:cut[i + 2]], _NEVER)
            if i:
                pairs[i - 1] = rank(word[cut[i - 1]:cut[i + 1]], _NEVER)
        return [self.ranks[word[a:b]] for a, b in zip(cut, cut[1:])]

    def _merge_long(self, word: bytes) -> list[int]:
        """The same in n log n steps."""
        ranks, n = self.ranks, len(word)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the piece that begins at each byte
        heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = end[i]
            if j < 0 or j >= n or end[j] != stop:
                continue  # one of the two pieces has changed since
            end[i], end[j] = stop, -1
            if stop < n:
                before[stop] = i
                joined = ranks.get(word[i:end[stop]])
                if joined is not None:
                    heapq.heappush(heap, (joined, i, end[stop]))
            if i:
                joined = ranks.get(word[before[i]:stop])
                if joined is not None:
                    heapq.heappush(heap, (joined, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i:end[i]]])
            i = end[i]
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null is empty."""
        out: list[list[bytes]] = [[] for _ in texts]
        block, chars = [], 0
        for k, text in enumerate(texts):
            for part in parts(text or ""):
                block.append((k, part))
                chars += len(part)
                if chars >= PART_CHARS:
                    self._encode_block(block, out)
                    block, chars = [], 0
        self._encode_block(block, out)
        return [np.frombuffer(b"".join(ids), "<u4") for ids in out]

    def _encode_block(self, block: list[tuple[int, str]], out: list[list[bytes]]) -> None:
        if not block:
            return
        text = "\0".join([part for _, part in block] + [""])
        ends = np.cumsum([len(part) + 1 for _, part in block]) - 1
        starts = word_starts(text, ends, self.kinds)
        at = starts.tolist()
        words = [text[a:b] for a, b in zip(at, at[1:])] + ["\0"]
        unseen = set(words).difference(self._memo)
        if len(self._memo) + len(unseen) > MEMO_WORDS:
            self._memo, unseen = {}, set(words)
        self._memo.update((w, np.array(self.merge(w.encode()), "<u4").tobytes()) for w in unseen)
        ids = list(map(self._memo.__getitem__, words))
        first = 0
        for (k, _), last in zip(block, np.searchsorted(starts, ends).tolist()):
            out[k].append(b"".join(ids[first:last]))
            first = last + 1
        for word in unseen:
            if len(word) > MEMO_CHARS:
                del self._memo[word]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte where each token begins."""
        sizes = self.sizes[ids]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The text's bytes: each token's bytes at its offset."""
        if not len(ids):
            return b""
        out = np.empty(int(offsets[-1] + self.sizes[ids[-1]]), np.uint8)
        for k in range(0, len(ids), PART_TOKENS):
            some, at = ids[k:k + PART_TOKENS], offsets[k:k + PART_TOKENS]
            sizes = self.sizes[some]
            place = np.arange(at[0], at[-1] + sizes[-1])
            out[at[0]:at[0] + len(place)] = self.bytes[place + np.repeat(self.starts[some] - at, sizes)]
        return out.tobytes()


def encode_bytes(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, offsets, decoded) for every row of ``docs`` (doc_id, text).

    ``ids`` are those of the tiktoken library without special tokens, ``offsets``
    the byte where each token begins, ``decoded`` the bytes that the ids stand
    for. A null text is encoded as an empty one; repeated rows and null ids stay
    as they are; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((read_ranks(rank_file), character_kinds()))

    def make():
        encoder = ByteBpe(*shared.value)

        def encode(texts):
            ids = encoder.encode(texts)
            offsets = [encoder.offsets(i) for i in ids]
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            return {"ids": _lists(ends, np.concatenate(ids).astype(np.int32)),
                    "offsets": _lists(ends, np.concatenate(offsets)),
                    "decoded": [encoder.decode(i, at) for i, at in zip(ids, offsets)]}
        return encode

    return map_texts(docs.select("doc_id", "text"), make, "ids array<int>, offsets array<bigint>, decoded binary")


def _lists(ends: pa.Array, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(ends, pa.array(values))
