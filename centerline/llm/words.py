"""Cutting texts into words for byte-level BPE, with array operations only.

Each character gets a kind from a table over all code points. A small state
machine reads the kinds and says where a word begins. Its transition functions
form a finite set closed under composition, and composition is associative, so
the state before every character comes from a parallel prefix scan over the
whole block of texts instead of a walk through it.

The words are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Kinds of characters. A blank is the last of its run if a visible character follows.
OTHER, LETTER, NUMBER, BLANK, SPACE, LAST_BLANK, LAST_SPACE, SHORT_ENDING, LONG_ENDING, END = range(10)
#: What the machine remembers: the run it is in, or the letters that an ending ('s, 'll) still takes.
CLOSED, LETTERS, NUMBERS, OTHERS, JOINING, BLANKS, TWO_LEFT, ONE_LEFT = range(8)
STATES, KINDS = 8, 10


def character_kinds() -> np.ndarray:
    """OTHER, LETTER, NUMBER, BLANK or SPACE for every code point, as the tiktoken library sees it.

    Unicode versions differ between libraries, so the library's own engine is
    asked: it encodes only what a pattern matches.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        engine = tiktoken.Encoding("kinds", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)},
                                   special_tokens={})
        found = engine.decode(engine.encode_ordinary(every))
        kinds[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    kinds[ord(" ")] = SPACE
    return kinds


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of this kind, and whether a word begins with it."""
    if kind == END:
        return CLOSED, True
    if kind == LAST_SPACE:
        return JOINING, True
    if kind == LAST_BLANK:
        return CLOSED, True
    if kind in (BLANK, SPACE):
        return BLANKS, state != BLANKS
    if kind == LETTER and state in (TWO_LEFT, ONE_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else CLOSED), False
    if kind in (SHORT_ENDING, LONG_ENDING) and state not in (OTHERS, JOINING):
        return (ONE_LEFT if kind == SHORT_ENDING else TWO_LEFT), True
    run = {LETTER: LETTERS, NUMBER: NUMBERS}.get(kind, OTHERS)
    return run, state not in (run, JOINING)


@lru_cache(maxsize=1)
def _machine() -> tuple[np.ndarray, ...]:
    """(function of each kind, composition table, function and state to state, state and kind to beginning)."""
    steps = [[_step(s, k) for s in range(STATES)] for k in range(KINDS)]
    functions = [tuple(range(STATES))]  # the identity comes first
    number = {functions[0]: 0}

    def add(function: tuple) -> int:
        if function not in number:
            number[function] = len(functions)
            functions.append(function)
        return number[function]

    of_kind = [add(tuple(to for to, _ in step)) for step in steps]
    composed: dict[tuple[int, int], int] = {}
    while len(composed) < len(functions) ** 2:
        for a in range(len(functions)):
            for b in range(len(functions)):
                if (a, b) not in composed:
                    composed[a, b] = add(tuple(functions[b][s] for s in functions[a]))
    table = np.array([[composed[a, b] for b in range(len(functions))] for a in range(len(functions))], np.intp)
    begins = np.array([[steps[k][s][1] for k in range(KINDS)] for s in range(STATES)])
    return np.array(of_kind, np.intp), table, np.array(functions, np.uint8), begins


def compose_prefixes(functions: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The composition of each position's function with all before it."""
    n = len(functions)
    if n < 64:
        out = functions.copy()
        for i in range(1, n):
            out[i] = table[out[i - 1], out[i]]
        return out
    width = int(np.sqrt(n)) + 1
    rows = -(-n // width)
    grid = np.zeros(rows * width, np.intp)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)  # all rows advance together
    for k in range(1, width):
        grid[k] = table[grid[k - 1], grid[k]]
    before = np.concatenate([[0], compose_prefixes(grid[-1], table)[:-1]])
    return table[before, grid].T.ravel()[:n]


def word_starts(text: str, ends: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the words of ``text`` begin.

    ``text`` may hold several texts, each closed by a character whose place is
    in ``ends``; such a place counts as a word of its own.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kind = kinds[codes]
    kind[ends] = END
    blank = (kind == BLANK) | (kind == SPACE)
    visible_next = np.append(~blank[1:] & (kind[1:] != END), False)
    kind[blank & visible_next] += LAST_BLANK - BLANK
    quote = np.flatnonzero(codes == ord("'"))
    quote = quote[kind[quote] == OTHER]
    after = np.append(codes, [0, 0])
    first, second = after[quote + 1], after[quote + 2]
    kind[quote[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    two = [(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")]
    kind[quote[two[0] | two[1] | two[2]]] = LONG_ENDING
    of_kind, table, functions, begins = _machine()
    reached = functions[compose_prefixes(of_kind[kind], table), CLOSED]
    return np.flatnonzero(begins[np.append(np.uint8(CLOSED), reached[:-1]), kind])
