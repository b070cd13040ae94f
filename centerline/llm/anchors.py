"""Which windows of a token sequence can repeat: content-defined anchors.

A window is ``width`` consecutive tokens of a document. Each window has an
anchor: of the ``lead``-token strings inside it, the one with the smallest
code (the leftmost, if several). Equal windows have equal anchors at equal
places, so windows only need comparing where their anchors match, and
consecutive windows with the same anchor travel as one stretch of text. That
leaves a row for every ``width`` / 2 tokens or so instead of one for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from centerline.llm.texts import blocks

#: Windows of one document looked at together; longer documents are cut into such parts.
PART = 1 << 19
COMPARED_AT_ONCE = 50_000
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

KEY = ("_id", "_copy")
NO_ID = 2**63 - 1
STRETCHES = "array<struct<lead: bigint, whole: bigint, start: bigint, windows: int, copies: int>>"


@lru_cache(maxsize=2)
def powers_of(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the code's base and of its inverse modulo 2 ** 64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n + 1, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return tuple(both)


def scramble(code: np.ndarray) -> np.ndarray:
    code = (code ^ (code >> np.uint64(32))) * _MIX
    return code ^ (code >> np.uint64(29))


def stretches(codes: np.ndarray, width: int, lead: int) -> tuple[np.ndarray, ...]:
    """(lead code, code of the whole stretch, first window, number of windows) of each anchor.

    ``codes`` has a random-looking 64-bit code for each token.
    """
    found = [_part(codes[a:a + PART + width - 1], a, width, lead)
             for a in range(0, len(codes) - width + 1, PART)]
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(x) for x in zip(*found))


def _part(codes: np.ndarray, first: int, width: int, lead: int) -> tuple[np.ndarray, ...]:
    size = 1 << max(12, int(len(codes)).bit_length())
    powers, inverse = powers_of(size)
    before = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=before[1:])
    leads = scramble((before[lead:] - before[:-lead]) * inverse[:len(codes) - lead + 1])
    least = (leads & ~_PLACE) | np.arange(len(leads), dtype=np.uint64)
    span, choices = 1, width - lead + 1
    while span < choices:  # the least code of each window, in doubling steps
        step = min(span, choices - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & _PLACE).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    windows = np.diff(np.concatenate([start, [len(anchor)]]))
    end = start + windows + width - 1
    whole = scramble((before[end] - before[start]) * inverse[start])
    return leads[anchor[start]].view(np.int64), whole.view(np.int64), start + first, windows


def stretch_rows(docs: DataFrame, codes: Callable[[str], np.ndarray], width: int, lead: int,
                 later_only: bool = False) -> DataFrame:
    """(_id, _copy, found) for each keyed document: its stretches, as an array.

    Equal stretches within a block of texts are combined before anything is
    shuffled: the first one stands for all (``copies`` of them), the others
    are known to be repeated (``copies`` 0) and get a leading code of their
    own, so no leading code gathers a row from each copy of a popular text.
    With ``later_only`` only stretches of larger ids than the first count as
    repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                found = [stretches(codes(t), width, lead) for t in block.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [block.column("_id"), block.column("_copy"),
                     _combined(found, block.column("_id").to_numpy(), later_only)], [*KEY, "found"])

    return docs.select(*KEY, "text").mapInArrow(run, f"_id bigint, _copy int, found {STRETCHES}")


def _combined(found: list[tuple[np.ndarray, ...]], ids: np.ndarray, later_only: bool) -> pa.Array:
    sizes = [len(f[0]) for f in found]
    leads, whole, start, windows = (np.concatenate(x) for x in zip(*found))
    owner = np.repeat(ids, sizes)
    order = np.lexsort((owner, whole, leads))
    equal = (leads[order][1:] == leads[order][:-1]) & (whole[order][1:] == whole[order][:-1])
    begin = np.flatnonzero(np.append(True, ~equal)) if len(order) else np.zeros(0, int)
    count = np.diff(np.append(begin, len(order)))
    copies = np.zeros(len(order), np.int32)
    if later_only:
        copies[order] = owner[order] == np.repeat(owner[order[begin]], count)
    else:
        copies[order[begin]] = count
    known = copies == 0
    spread = (whole[known].view(np.uint64) + np.flatnonzero(known).astype(np.uint64)) * _MIX
    leads = leads.copy()
    leads[known] = scramble(spread + np.uint64(int(ids.sum()) & (2**63 - 1))).view(np.int64)
    rows = pa.StructArray.from_arrays(
        [pa.array(leads), pa.array(whole), pa.array(start.astype(np.int64)), pa.array(windows.astype(np.int32)),
         pa.array(copies)], ["lead", "whole", "start", "windows", "copies"])
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), rows)


def equal_classes(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A number for each string of ``width`` bytes at ``at``, the same for equal strings; -1 if it is alone.

    Multikey quicksort, eight bytes to a key: strings that agree so far are
    sorted by their next eight bytes; those alone drop out, and a group is
    finished as soon as all its neighbors agree to the full width.
    """
    out = np.full(len(at), -1, np.int64)
    strings = np.lib.stride_tricks.sliding_window_view(data, width)
    live, group, given = np.arange(len(at)), np.zeros(len(at), np.int64), 0
    for depth in range(0, width, 8):
        take = min(depth, width - 8)
        word = np.ascontiguousarray(strings[at[live], take:take + 8]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((word, group))
        live, group, word = live[order], group[order], word[order]
        same = (group[1:] == group[:-1]) & (word[1:] == word[:-1])
        left, right = np.append(False, same), np.append(same, False)
        group = np.cumsum(~left)
        paired = left | right
        live, group = live[paired], group[paired]
        if not len(live):
            break
        inside = np.flatnonzero(group[1:] == group[:-1])
        differ = np.zeros(len(inside), bool)
        for k in range(0, len(inside), COMPARED_AT_ONCE):
            some = inside[k:k + COMPARED_AT_ONCE]
            differ[k:k + COMPARED_AT_ONCE] = (strings[at[live[some]]] != strings[at[live[some + 1]]]).any(axis=1)
        open_groups = np.zeros(group[-1] + 1, bool)
        open_groups[group[inside[differ]]] = True
        done = ~open_groups[group]
        out[live[done]] = group[done] + given
        given += int(group[-1]) + 1
        live, group = live[~done], group[~done]
        if not len(live):
            break
    return out


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edge = np.diff(np.concatenate([[0], marked.view(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key: the id and a hash of the text, so rows that share an id stay apart.

    Rows equal in both share a key, and what holds for one holds for the other.
    A null id counts as larger than any other, a null text as empty.
    """
    return (docs.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)))
            .withColumn("_copy", F.hash("text")))


def sorted_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Sorted rows in tables that never split equal values of ``column``, of a few thousand rows if they can."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut or (held and held[-1].column(column)[-1].as_py() != values[-1]):
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
