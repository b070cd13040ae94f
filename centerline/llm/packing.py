"""Packing tokenized documents into fixed-length training sequences.

Documents are cut into full sequences and one remainder each. Which
remainders share a sequence is a cutting-stock problem over the histogram of
their lengths: a linear program over patterns (how many pieces of each length
class fill one sequence), whose columns are generated by a knapsack dynamic
program. The histogram has a fixed number of classes, so the program is the
same size for any corpus. Its rounded patterns are dealt to the pieces by
their rank within each class, which is arithmetic on a table of counts.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from centerline.llm.encoding import tokenizer_text, worker_encoder
from centerline.llm.texts import map_texts
from centerline.operators.ordering import number_within_groups, stored

SEQUENCE = 2048
#: Lengths are rounded up to a multiple of this many tokens in the program.
GRAIN = 16
#: The program ends when its patterns are proven to be this close to the fewest sequences.
GAP = 0.005


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """The pattern of highest value that fits, by dynamic programming over the room."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(int(sizes[0]), room + 1):
        fits = np.searchsorted(sizes, c, side="right")
        worth = best[c - sizes[:fits]] + values[:fits]
        k = int(worth.argmax())
        best[c], choice[c] = max((best[c - 1], -1), (worth[k], k))
    pattern, c = np.zeros(len(sizes)), room
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[choice[c]] += 1
            c -= sizes[choice[c]]
    return pattern


def cutting_patterns(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """(pieces of each size, times used) so that every piece of ``demand`` is in one pattern.

    Column generation from single-size patterns; the solution is rounded
    down, and what remains (less than one sequence for each pattern) is
    packed first-fit, largest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), int)
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes], float)
    columns = np.diag((room // sizes).astype(float))
    while True:
        times = np.maximum(np.linalg.solve(columns, need), 0)
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        entering = best_pattern(prices, sizes, room)
        bound = max(need @ sizes / room, times.sum() / max(prices @ entering, 1))
        if times.sum() <= (1 + GAP) * bound:
            break
        step = np.linalg.solve(columns, entering)
        ratio = np.where(step > 1e-9, times / np.where(step > 1e-9, step, 1), np.inf)
        columns[:, ratio.argmin()] = entering

    left = need.astype(int)
    used = []
    for k in range(len(sizes)):
        pattern = columns[:, k].astype(int)
        n = min([int(times[k] + 1e-6), *(left[pattern > 0] // pattern[pattern > 0])])
        if n > 0:
            left = left - n * pattern
            used.append(({int(s): int(a) for s, a in zip(sizes, pattern) if a}, n))
    while left.any():
        free, pattern = room, {}
        for k in reversed(range(len(sizes))):
            n = min(int(left[k]), free // int(sizes[k]))
            if n:
                pattern[int(sizes[k])] = n
                left[k] -= n
                free -= n * int(sizes[k])
        used.append((pattern, 1))
    return used


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): each document cut at multiples of a sequence."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_file))
    end, width = np.uint32(end_id).astype("<u4").tobytes(), 4 * SEQUENCE

    def make():
        encoder = worker_encoder(shared)

        def cut(texts):
            ids = [i + end for i in encoder.encode(texts)]
            return {"doc_tokens": [len(i) // 4 for i in ids],
                    "pieces": [[(a // 4, min(width, len(i) - a) // 4, zlib.crc32(i[a:a + width]))
                                for a in range(0, len(i), width)] for i in ids]}
        return cut

    return map_texts(docs.select("doc_id", "text"), make, "doc_tokens bigint, pieces array<struct<"
                     "start: bigint, length: bigint, ids_crc32: bigint>>") \
        .select("doc_id", "doc_tokens", F.inline("pieces"))


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document's tokens, each with a final id 1, in sequences of at most 2048.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset (gapless from 0 in each sequence). A null text counts
    as empty and so is the one token that ends it; repeated rows and null ids
    are packed like any other; other columns are not read.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_file)
                    .withColumn("_size", F.ceil(F.col("length") / GRAIN).cast("int")), "pieces")
    demand = {r["_size"]: r["count"] for r in pieces.groupBy("_size").count().collect()}
    deals, sequence, dealt = [], 0, dict.fromkeys(demand, 0)
    for pattern, times in cutting_patterns(demand, SEQUENCE // GRAIN):
        for size, n in pattern.items():
            deals.append((size, dealt[size], dealt[size] + n * times, n, sequence))
            dealt[size] += n * times
        sequence += times
    # At most one row for each pair of a pattern and a size class: a fixed bound.
    deals = F.broadcast(spark.createDataFrame(
        deals, "_size int, _from bigint, _to bigint, _each bigint, _first bigint"))
    ranked = number_within_groups(pieces, ["_size"], [F.col("doc_id"), F.col("start")], "_rank")
    rank = F.col("_rank") - 1
    placed = (ranked.join(deals, "_size").where((rank >= F.col("_from")) & (rank < F.col("_to")))
              .withColumn("sequence_id", F.col("_first") + F.expr("(_rank - 1 - _from) div _each")))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
