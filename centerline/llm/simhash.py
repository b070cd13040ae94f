"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering.

Two 64-bit fingerprints link when at most 4 bits differ. Cut into 5 segments
on a ring, such a pair has a segment from where the differing bits of 1, 2,
3... consecutive segments never exceed their share of the 4: the first
segment is equal, the first two differ in 1 bit at most, the first three in
2, the first four in 3. Fingerprints therefore meet only under an equal
segment together with a nearly equal next one, and the longer chains are
checked before the full distance. Copies share one fingerprint throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from centerline.llm.texts import map_texts
from centerline.operators.directory import connected_components
from centerline.operators.ordering import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
#: First bit and width of each segment of the ring.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; a text without words has 0."""
    found = (text or "").encode().lower().split()  # both take ASCII letters and white space only
    if not found:
        return 0
    joined = b" ".join(found)
    end = np.cumsum([len(w) + 1 for w in found])
    start = np.append(0, end[:-1])[:max(1, len(found) - words + 1)]
    end = end[-len(start):] - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(start.tolist(), end.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[k:k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _segment(prints: np.ndarray, k: int) -> np.ndarray:
    first, width = SEGMENTS[k % len(SEGMENTS)]
    return (prints >> np.uint64(first)) & np.uint64((1 << width) - 1)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under its segments: with the next one as it is, and with one set bit cleared.

    Of two next segments that differ in a bit, one has it set; so the pair meets once.
    """
    for batch in batches:
        prints = batch.column("print").to_numpy().view(np.uint64)
        for k in range(len(SEGMENTS)):
            own, after = _segment(prints, k), _segment(prints, k + 1)
            head = (np.uint64(k) << np.uint64(26)) | (own << np.uint64(13))
            for bit in (0, *(1 << b for b in range(SEGMENTS[(k + 1) % len(SEGMENTS)][1]))):
                has = np.flatnonzero((after & np.uint64(bit)) == bit)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((head | (after ^ np.uint64(bit)))[has].view(np.int64)),
                     pa.array(prints[has].view(np.int64))], ["key", "print"])


def _near(prints: np.ndarray, one: np.uint64, k: int) -> np.ndarray:
    """Which fingerprints link to ``one``: chains from segment ``k`` on first, then all bits."""
    differ = prints ^ one
    live = np.arange(len(prints))
    so_far = np.zeros(len(prints), np.uint8)
    for step in range(1, len(SEGMENTS) + 1):
        so_far = so_far + np.bitwise_count(_segment(differ[live], k + step - 1))
        within = so_far <= step * MAX_BITS // len(SEGMENTS)
        live, so_far = live[within], so_far[within]
    return live


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Enough links to connect what is linked under each key, instead of all pairs.

    Starting anywhere, every fingerprint reached leaves the rest to be searched,
    so a dense group of n costs n links and few comparisons.
    """
    from centerline.llm.anchors import sorted_groups

    for table in sorted_groups(batches, "key"):
        keys, prints = table.column("key").to_numpy(), table.column("print").to_numpy().view(np.uint64)
        cuts = np.append(np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)), len(keys))
        hubs, members = [], []
        for c in np.flatnonzero(np.diff(cuts) > 1):
            rest, k = prints[cuts[c]:cuts[c + 1]], int(keys[cuts[c]] >> 26)
            while len(rest) > 1:
                reached, rest = [rest[0]], rest[1:]
                while reached and len(rest):
                    hub = reached.pop()
                    near = _near(rest, hub, k)
                    if len(near):
                        hubs.append(np.full(len(near), hub))
                        members.append(rest[near])
                        reached.extend(rest[near])
                        rest = np.delete(rest, near)
        if hubs:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hubs).view(np.int64)),
                                              pa.array(np.concatenate(members).view(np.int64))], ["hub", "member"])


def linked_prints(prints: DataFrame) -> DataFrame:
    """(print, label) for each distinct fingerprint that links to another: equal labels are connected."""
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stored(prints.mapInArrow(_keys, "key bigint, print bigint")
                   .repartition(parts, "key").sortWithinPartitions("key")
                   .mapInArrow(_links, "hub bigint, member bigint").distinct(), "links")
    members = links.select(F.lit("").alias("kind"), F.col("hub").alias("value"),
                           F.explode(F.array("hub", "member")).alias("profile_id")).distinct()
    return connected_components(members, members.select("profile_id").distinct()).select(
        F.col("profile_id").alias("print"), "label")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, print, component, component_id) for every row of ``docs`` (doc_id, text).

    ``print`` is the 64-bit fingerprint as a signed integer, ``copy`` a hash of
    the text, ``component`` a number for the group of linked documents and
    ``component_id`` its smallest document id. A null text counts as empty
    and has the fingerprint 0; null ids are never the smallest; repeated rows
    are copies. Other columns are not read.
    """
    def make():
        return lambda texts: {"print": np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)}

    prints = stored(map_texts(docs.select("doc_id", F.xxhash64("text").alias("copy"), "text"), make, "print bigint"),
                    "prints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("_first"))
    labelled = first.join(linked_prints(first.select("print")), "print", "left") \
        .withColumn("component", F.coalesce("label", "print"))
    smallest = labelled.groupBy("component").agg(F.min("_first").alias("component_id"))
    return (prints.join(labelled.join(smallest, "component").select("print", "component", "component_id"), "print")
            .select("doc_id", "copy", "print", "component", "component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row, of the smallest id, for each group of near-duplicate ``docs``, with all its columns."""
    ids = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    kept = (near_duplicates(docs).groupBy("component").agg(F.min(F.struct(ids.alias("_id"), "copy")).alias("_kept"))
            .select("_kept._id", F.col("_kept.copy").alias("_copy")))
    found = docs.withColumn("_id", ids).withColumn("_copy", F.xxhash64("text")).join(kept, ["_id", "_copy"], "left_semi")
    return found.dropDuplicates(["_id", "_copy"]).select(*docs.columns)
