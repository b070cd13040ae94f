"""Small corpora that the tests make up, with the rows that real tables have by accident."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, start string"
WORDS = [a + b for a in ("an", "ber", "co", "du", "el", "fon", "gri") for b in ("ta", "Ro", "mi", "é", "x,")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", "\n", "'s")) for _ in range(words))


def made_up_rows(seed: int = 1) -> list[tuple]:
    """Copies, near copies, shared passages, nulls, repeated ids and rows, a long text, clashing extra columns."""
    rng = random.Random(seed)
    shared = prose(rng, 60)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += [t + " end" for t in texts[:6]] + texts[:4]
    texts += [prose(rng, 30) + " " + shared + " " + prose(rng, 30) for _ in range(5)]
    texts += [None, "", " \n\t", "ab" * 900, "x", prose(rng, 9000), "é" * 300 + " 👍 " + "é" * 300]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (5, prose(rng, 50)), (None, texts[7]), (None, None)]
    return [(i, t, rng.choice(("en", None)), "s", len(t or ""), "extra", None) for i, t in rows]


def documents(spark, rows=None):
    return spark.createDataFrame(made_up_rows() if rows is None else rows, SCHEMA).repartition(3)


def as_rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


both = pytest.mark.parametrize("rows", [None, []], ids=["odd rows", "no rows"])
