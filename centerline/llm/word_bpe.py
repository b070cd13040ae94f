"""Byte-pair encoding of whole texts for tokenizers with word ends.

The tokenizer file (``tokenizers`` JSON format) gives the vocabulary, the
ranked merges and the added tokens. Words are cut out at white space and at
added tokens, normalized (NFC, lower case) and cut into pieces by the split
pattern; each piece is merged on its own, so a word always has the same ids.
Encoding with a lexicon is a lookup of words: frequent ones in its automaton
(``lexicon.py``), the rest by exact merging here, for all unseen words of a
block of texts at once. Without one, ordinary texts are cut into pieces whole,
as far fewer pieces than words differ.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

WORD_END = "</w>"
#: Longer pieces are merged one by one with a heap instead of in a matrix.
MATRIX_LIMIT = 48
#: Words, and pieces, remembered between blocks; each memo starts afresh beyond this size.
MEMO_WORDS = 600_000
#: Characters of text encoded at a time.
BLOCK_CHARS = 2_000_000

_NO_MERGE = np.int32(2**31 - 1)
_SPACE = regex.compile(r"\p{White_Space}+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class WordBpe:
    """An exact encoder and decoder built from the text of a tokenizer file."""

    def __init__(self, tokenizer_json: str, lexicon=None):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.lexicon = lexicon
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added_ids = {i: np.array([i], "<u4").tobytes() for i in self.added.values()}
        self._added_split = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._library_normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self._library_split = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)

        self.tokens = [""] * (max([*vocab.values(), *self.added.values()]) + 1)
        for token, i in [*vocab.items(), *self.added.items()]:
            self.tokens[i] = token
        alphabet = _byte_alphabet()
        self._inner = np.array([vocab[c] for c in alphabet], np.int32)
        self._final = np.array([vocab[c + WORD_END] for c in alphabet], np.int32)

        self._size = len(self.tokens)
        keys = np.array([vocab[a] * self._size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self._merge_keys, self._merge_ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._memo: dict[str, bytes] = {}
        self._merged_pieces: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The text cut at white space, which no piece and no merge ever crosses."""
        if any(c in text for c in _SEPARATORS):  # split() takes these as white space, the tokenizer doesn't
            return [w for w in _SPACE.split(text) if w]
        return text.split()

    def pieces(self, word: str) -> list[str | int]:
        """The pieces of a word, normalized, with the ids of added tokens between them."""
        if self._added_split.search(word):
            return [x for k, part in enumerate(self._added_split.split(word))
                    for x in ([self.added[part]] if k % 2 else self.pieces(part))]
        if not word.isprintable() or not unicodedata.is_normalized("NFC", word):
            # Here Unicode versions differ, in new characters and marks, so the library's own tables decide.
            word = self._library_normalizer.normalize_str(word)
            return [piece for piece, _ in self._library_split.pre_tokenize_str(word)]
        word = word.replace("Σ", "σ").lower()
        return [word] if word.isalpha() else self._pieces.findall(word)

    def text_pieces(self, text: str) -> list[str] | None:
        """The pieces of a whole text; None if it has added tokens or characters that need a look at single words."""
        line = " ".join(text.split())
        if (any(c in text for c in _SEPARATORS) or any(token in line for token in self.added)
                or not line.isprintable() or not unicodedata.is_normalized("NFC", line)):
            return None
        return self._pieces.findall(line.replace("Σ", "σ").lower())

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        block, chars = [], 0
        for text in texts:
            block.append(text or "")
            chars += len(block[-1])
            if chars >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        if self.lexicon:
            return self._encode_by_words(texts)
        cut = [self.text_pieces(t) for t in texts]
        if len(self._merged_pieces) > MEMO_WORDS:
            self._merged_pieces = {}
        unseen = set().union(*filter(None, cut)).difference(self._merged_pieces)
        self._merged_pieces.update(self.merge(list(unseen)))
        ids = self._merged_pieces.__getitem__
        others = iter(self._encode_by_words([t for t, pieces in zip(texts, cut) if pieces is None]))
        return [next(others) if pieces is None else b"".join(map(ids, pieces)) for pieces in cut]

    def _encode_by_words(self, texts: list[str]) -> list[bytes]:
        split = [self.words(t) for t in texts]
        if len(self._memo) > MEMO_WORDS:
            self._memo = {}
        unseen = set().union(*split).difference(self._memo)
        if self.lexicon:
            self._memo.update(self.lexicon.lookup(list(unseen)))
            unseen.difference_update(self._memo)
        self._memo.update(self.encode_words(unseen))
        ids = self._memo.__getitem__
        return [b"".join(map(ids, words)) for words in split]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word, by exact merging of its pieces."""
        whole, cut = {}, {}  # most words are one piece: letters only
        for w in words:
            low = w.lower()
            if low.isalpha() and low.isascii():
                whole[w] = low
            else:
                cut[w] = self.pieces(w)
        pieces = set(whole.values()).union(*cut.values()).difference(self._added_ids)
        ids = self._added_ids | self.merge(list(pieces))
        return ({w: ids[p] for w, p in whole.items()}
                | {w: b"".join([ids[p] for p in pieces]) for w, pieces in cut.items()})

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids joined by spaces (the file names no decoder of its own)."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def merge(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each piece by its ranked merges, lowest rank first, then leftmost."""
        by_length: dict[int, list[tuple[str, bytes]]] = defaultdict(list)
        for piece in pieces:
            raw = piece.encode()
            by_length[len(raw)].append((piece, raw))
        out = {}
        for length, group in by_length.items():
            names, raws = zip(*group)
            raw = np.frombuffer(b"".join(raws), np.uint8).reshape(-1, length)
            ids = self._inner[raw]
            ids[:, -1] = self._final[raw[:, -1]]
            if length > MATRIX_LIMIT:
                out.update(zip(names, map(self._merge_long, ids.tolist())))
            else:
                for rows, merged in self._merge_matrix(ids):
                    blob = merged.astype("<u4").view(f"V{4 * merged.shape[1]}").ravel().tolist()
                    out.update(zip(map(names.__getitem__, rows.tolist()), blob))
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self._size + right
        at = np.minimum(np.searchsorted(self._merge_keys, key), len(self._merge_keys) - 1)
        return np.where(self._merge_keys[at] == key, self._merge_ranks[at], _NO_MERGE)

    def _merge_matrix(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges one pair in every row at a time; yields (row numbers, ids) as rows finish."""
        rows = np.arange(len(ids))
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1 and len(rows):
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), best]
            done = rank == _NO_MERGE
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, best, rank = (x[~done] for x in (rows, ids, ranks, best, rank))
                if not len(rows):
                    return
            at, column = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, column + (column > best[:, None]), axis=1)
            ids[at, best] = self._merged[rank]
            column = column[:-1]
            ranks = np.take_along_axis(ranks, column + (column >= best[:, None]), axis=1)
            for first, there in ((best - 1, best > 0), (best, best < ids.shape[1] - 1)):
                r, c = at[there], first[there]
                ranks[r, c] = self._rank(ids[r, c], ids[r, c + 1])
        if len(rows):
            yield rows, ids

    def _merge_long(self, ids: list[int]) -> bytes:
        """The same merges for one long piece, in n log n steps over linked symbols."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        symbols = np.array(ids)
        first = self._rank(symbols[:-1], symbols[1:]).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = int(self._merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n:
                    r = int(self._rank(np.array([ids[x]]), np.array([ids[y]]))[0])
                    if r != _NO_MERGE:
                        heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()
