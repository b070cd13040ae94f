"""A lexicon of words with id outputs as a minimal acyclic transducer.

Words that end alike share their last states. Each edge carries how many
words sort before those behind it, so the edges of a word add up to its
place in the sorted list, and that place finds its output ids: states are
shared although every word keeps an output of its own. The compiled lexicon
is one flat file that workers map into memory and share.
"""

from __future__ import annotations

import numpy as np

_ARRAYS = (("edge_key", np.int64), ("edge_to", np.int32), ("edge_before", np.int32),
           ("final", np.bool_), ("output_start", np.int64), ("outputs", np.uint8))


def compile_lexicon(entries: dict[str, bytes], path: str) -> None:
    """Writes the automaton of ``entries`` (word to output bytes) to a local file."""
    words = sorted((w.encode(), out) for w, out in entries.items() if w)
    known: dict[tuple, int] = {}
    below: list[int] = []  # words reachable from each finished state
    edges: list[tuple[int, int, int, int]] = []
    final: list[bool] = []

    def finish(is_final: bool, out: list[tuple[int, int]]) -> int:
        """The number of the one state with this behavior."""
        shape = (is_final, *out)
        if shape not in known:
            state = known[shape] = len(below)
            count = int(is_final)
            for label, to in out:
                edges.append((state * 256 + label, to, count, 0))
                count += below[to]
            below.append(count)
            final.append(is_final)
        return known[shape]

    path_states: list[list] = [[False, []]]
    last = b""
    for word, _ in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(path_states) > shared + 1:
            done = finish(*path_states.pop())
            path_states[-1][1].append((last[len(path_states) - 1], done))
        path_states.extend([False, []] for _ in range(len(word) - shared))
        path_states[-1][0] = True
        last = word
    while len(path_states) > 1:
        done = finish(*path_states.pop())
        path_states[-1][1].append((last[len(path_states) - 1], done))
    finish(*path_states.pop())  # the root is finished last

    key, to, before, _ = np.array(sorted(edges), np.int64).reshape(-1, 4).T
    sizes = [len(out) for _, out in words]
    arrays = (key, to, before, final, np.concatenate([[0], np.cumsum(sizes)]),
              np.frombuffer(b"".join(out for _, out in words), np.uint8))
    with open(path, "wb") as file:
        file.write(np.array([len(a) for a in arrays] + [max(map(len, (w for w, _ in words)), default=0)],
                            np.int64).tobytes())
        for array, (_, kind) in zip(arrays, _ARRAYS):
            blob = np.asarray(array, kind).tobytes()
            file.write(blob + bytes(-len(blob) % 8))


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        head = np.fromfile(path, np.int64, len(_ARRAYS) + 1)
        self.longest, at = int(head[-1]), 8 * len(head)
        for (name, kind), size in zip(_ARRAYS, head):
            width = int(size) * np.dtype(kind).itemsize
            setattr(self, name, np.memmap(path, kind, "r", at, (int(size),)) if size else np.zeros(0, kind))
            at += width + -width % 8

    def lookup(self, words: list[str]) -> dict[str, bytes]:
        """The outputs of the words that the lexicon holds; all words walk the automaton together."""
        raw = [w.encode() for w in words]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        live = np.flatnonzero((length > 0) & (length <= self.longest))
        if not len(live) or not len(self.edge_key):
            return {}
        text = np.frombuffer(b"".join(raw), np.uint8)
        start = np.cumsum(length) - length
        state = np.full(len(raw), len(self.final) - 1, np.int64)
        place = np.zeros(len(raw), np.int64)
        found = []
        for k in range(self.longest):
            key = state[live] * 256 + text[start[live] + k]
            edge = np.minimum(np.searchsorted(self.edge_key, key), len(self.edge_key) - 1)
            hit = self.edge_key[edge] == key
            live, edge = live[hit], edge[hit]
            state[live] = self.edge_to[edge]
            place[live] += self.edge_before[edge]
            over = length[live] == k + 1
            ended = live[over]
            found.append(ended[self.final[state[ended]]])
            live = live[~over]
            if not len(live):
                break
        found = np.concatenate(found)
        begin, end = self.output_start[place[found]], self.output_start[place[found] + 1]
        return {words[i]: self.outputs[a:b].tobytes() for i, a, b in zip(found.tolist(), begin.tolist(), end.tolist())}
