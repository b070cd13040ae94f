"""Near copies and repeated passages against brute force."""

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from centerline.llm import simhash, suffix_array, suffix_tree
from tests.llm.corpora import as_rows, both, documents, made_up_rows

NO_ID = 2**63 - 1


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_byte_repeats(rows, width=200):
    raws = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(raw[k:k + width] for _, raw in raws for k in range(len(raw) - width + 1))
    out = []
    for i, raw in raws:
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - width + 1):
            if seen[raw[k:k + width]] > 1:
                gone[k:k + width] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((i, bytearray(np.frombuffer(raw, np.uint8)[~gone].tobytes()), len(raw), int(gone.sum()), spans))
    return sorted(out, key=repr)


def without_seen_words(rows, width=13):
    first = {}
    for r in rows:
        w = words(r[1])
        for k in range(len(w) - width + 1):
            key = tuple(w[k:k + width])
            first[key] = min(first.get(key, NO_ID), NO_ID if r[0] is None else r[0])
    out = []
    for r in rows:
        w, gone = words(r[1]), set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k:k + width])] < (NO_ID if r[0] is None else r[0]):
                gone.update(range(k, k + width))
        out.append((r[0], " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out, key=repr)


@both
def test_repeated_bytes_go_and_nothing_else(spark, rows):
    got = as_rows(suffix_array.remove_repeats(documents(spark, rows)))
    assert got == without_byte_repeats(made_up_rows() if rows is None else rows)


@both
def test_texts_without_repeats_keep_their_columns(spark, rows):
    docs = documents(spark, rows)
    cleaned = suffix_array.without_repeats(docs)
    assert cleaned.columns == docs.columns
    want = without_byte_repeats(made_up_rows() if rows is None else rows)
    assert as_rows(cleaned.select("doc_id", "text")) == sorted(
        ((w[0], w[1].decode(errors="ignore")) for w in want), key=repr)


@both
def test_words_seen_in_earlier_documents_go(spark, rows):
    got = as_rows(suffix_tree.remove_seen_passages(documents(spark, rows)))
    assert got == without_seen_words(made_up_rows() if rows is None else rows)


def test_prefixes_grow_until_groups_are_small(spark):
    codes = [bytes([1] * 8 + [k % 2] * 8 + [k] * 8 + [9] * 80) for k in range(40)]
    suffixes = spark.createDataFrame([(bytearray(c),) for c in codes], "words binary")
    groups = suffix_tree.with_prefixes(suffixes, group=5).groupBy("prefix").count()
    assert groups.count() == 40 and groups.agg(F.sum("count")).first()[0] == 40


def near_copies(rows):
    prints = []
    for r in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        shingles = [" ".join(w[k:k + 4]) for k in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and label[a] != label[b]:
                label = [label[b] if x == label[a] else x for x in label]
    smallest = {}
    for r, x in zip(rows, label):
        smallest[x] = min(smallest.get(x, NO_ID), NO_ID if r[0] is None else r[0])
    return [(r[0], p, smallest[x]) for r, p, x in zip(rows, prints, label)], len(smallest)


@both
def test_near_copies_as_by_comparing_all_pairs(spark, rows):
    found = simhash.near_duplicates(documents(spark, rows))
    got = sorted(((r.doc_id, r.print % 2**64, NO_ID if r.component_id is None else r.component_id)
                  for r in found.collect()), key=repr)
    want, groups = near_copies(made_up_rows() if rows is None else rows)
    assert got == sorted(want, key=repr)
    kept = simhash.drop_near_copies(documents(spark, rows))
    assert kept.count() == groups and kept.columns == documents(spark, rows).columns


def test_links_connect_chains_of_small_steps(spark):
    """Fingerprints two bits apart in a row: the ends differ in far more than 4 bits."""
    chain = [0xF0F0F0F0F0F0F0F0]
    for k in range(0, 60, 2):
        chain.append(chain[-1] ^ (3 << k))
    signed = [(int(np.uint64(c).view(np.int64)),) for c in [*chain, 0x0F0F00FF00FF0F0F]]
    labels = simhash.linked_prints(spark.createDataFrame(signed, "print bigint")).collect()
    assert len(labels) == len(chain) and len({r.label for r in labels}) == 1
