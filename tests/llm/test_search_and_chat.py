"""Exact nearest vectors and collapsed conversations. The chat turns are made up for the tests."""

import numpy as np
import pytest

from centerline.llm.conversations import render_conversations
from centerline.llm.vector_search import nearest

VECTORS = "vec_id bigint, embedding array<float>, score string"


@pytest.mark.parametrize("spread", [0.1, 30.0])
def test_nearest_vectors_are_exact_with_ties_and_odd_rows(spark, spread):
    rng = np.random.default_rng(7)
    made = rng.normal(0, spread, (700, 12)).astype(np.float32)
    made[100:160] = made[5]  # ties
    rows = [(i, v.tolist(), "") for i, v in enumerate(made)]
    odd = [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 12, ""), (903, [float("inf")] * 12, ""),
           (None, [1.0] * 12, ""), (1000, [], "")]
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(3)
    got = nearest(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    whole = np.vstack([np.floor(1024 * made.astype(float)).astype(np.int64), np.zeros((1, 12), np.int64)])
    ids = np.array([*range(700), 1000])
    want = []
    for q in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[q]
        best = [r for r in np.lexsort((ids, -scores)) if r != q][:10]
        want += [(int(ids[q]), k + 1, int(ids[r]), int(scores[r])) for k, r in enumerate(best)]
    assert [tuple(r) for r in got] == want


def test_nearest_of_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0], ""), (7, [2.0], "")], VECTORS)
    assert [tuple(r) for r in nearest(two, two.where("vec_id = 0")).collect()] == [(0, 1, 7, 2 * 1024**2)]
    assert nearest(two.limit(0), two.limit(0)).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    full = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    logged = {1: full[:1], 2: full[:2], 3: full, 4: full, 5: [("user", "hi"), ("assistant", "no")],
              6: [("user", "hello"), ("assistant", "hi")], None: [("user", "lost")]}
    rows = [(c, t, role, text, "extra") for c, turns in logged.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows[::-1], "conv_id bigint, turn bigint, role string, text string, place string")
    got = {r.conv_id: (r.n_turns, r.rendered) for r in render_conversations(table, "{role}:{text};").collect()}
    assert got == {3: (4, "user:hi;assistant:hello;user:;:bye;"), 5: (2, "user:hi;assistant:no;"),
                   6: (2, "user:hello;assistant:hi;"), None: (1, "user:lost;")}
    assert render_conversations(table.limit(0)).count() == 0
