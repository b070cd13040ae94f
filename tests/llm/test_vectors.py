"""Hard negatives and whitening against plain versions over small vectors."""

import math
import random

import numpy as np
import pytest

from centerline.llm.exact_eigen import characteristic_polynomial, largest_eigenpairs
from centerline.llm.hard_negatives import mine_hard_negatives
from centerline.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, x string"


def made_up_vectors(count: int = 400, width: int = 20, huge: bool = False) -> list[tuple]:
    """Clusters with equal vectors, nulls, non-finite components, a shorter vector and a repeated row."""
    rng = random.Random(7)
    centers = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.15) for c in centers[i % 6]], rng.choice((i % 6, 3)), "s", None)
            for i in range(count)]
    rows += [(count + i, rows[i][1], 1, "s", None) for i in range(30)]
    rows += [(1000, None, 1, "s", None), (1001, rows[0][1], None, "s", None), (1002, [0.1, None] * 10, 1, "s", None),
             (1003, [math.nan] * width, 1, "s", None), (1004, [math.inf] * width, 2, "s", None), (1005, [0.5, 0.25], 2, "s", None),
             (1006, [], 2, "s", None), rows[5]]
    if huge:
        rows.append((1007, [-1e30] * width, 2, "s", None))
    return rows


def integers(rows: list[tuple], width: int = 20) -> list[tuple]:
    """(id, label, integer vector) of the usable rows."""
    return [(r[0], r[2], [max(-2**26, min(2**26, math.floor(256 * float(np.float32(c))))) for c in r[1]] + [0] * (width - len(r[1])))
            for r in rows if r[1] is not None and all(c is not None and math.isfinite(c) for c in r[1])]


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    usable = [r for r in integers(rows) if r[1] is not None]
    out = []
    for i, label, x in {r[0]: r for r in usable if r[0] % every == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(x, y)), j, other) for j, other, y in usable if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(j, -n) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(i, positive, k, j, -p, n) for k, (j, n) in enumerate(fits, 1)]
    return out


@pytest.mark.parametrize("huge", [False, True])
def test_hard_negatives_are_those_of_a_full_comparison(spark, huge, monkeypatch):
    rows = made_up_vectors(huge=huge)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mine_hard_negatives(table, table.where("vec_id % 4 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives(rows, 4))
    monkeypatch.setattr("centerline.llm.hard_negatives.ANCHORS", 40)
    got = mine_hard_negatives(table, table.where("vec_id % 4 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives(rows, 4))


def test_no_anchors_or_no_rows_give_no_negatives(spark):
    table = spark.createDataFrame(made_up_vectors(30), SCHEMA)
    assert mine_hard_negatives(table, table.where("false")).count() == 0
    assert mine_hard_negatives(table.where("false"), table).count() == 0
    assert mine_hard_negatives(table, table.where("vec_id = 1006")).count() == 0


def test_whitened_components_follow_the_covariance(spark):
    rows = made_up_vectors()
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    usable = integers(rows)
    fit = np.array(sorted({tuple(x) for _, _, x in usable}))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(usable)
    expected = {(i, k): (n, sum(int(n * a - s) ** 2 for a, s in zip(x, sums)),
                         abs((np.array(x) - fit.mean(axis=0)) @ vectors[:, -k]) / values[-k] ** 0.5, values[-k] / values.sum())
                for i, _, x in usable for k in range(1, 5)}
    for row in got:
        want = expected[row.vec_id, row.component]
        assert (row.n, row.deviation) == want[:2]
        assert math.isclose(abs(row.whitened), want[2], abs_tol=1e-9)
        assert math.isclose(row.explained, want[3], rel_tol=1e-9)
        assert row.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = [(i, [0.5, 0.5], 1, "s", None) for i in range(5)]
    assert whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame(same + [(9, [1.0, -1e30], 1, "s", None)], SCHEMA)).collect()
    assert {(r.component, r.n) for r in line} == {(1, 2)} and len(line) == 6
    assert {round(abs(r.whitened), 6) for r in line} == {1.0}


def test_characteristic_polynomial_and_repeated_roots():
    turned = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)
    assert characteristic_polynomial(turned) == [-9, 15, -7, 1]
    values, vectors = largest_eigenpairs(turned, 3)
    assert values.round(12).tolist() == [3, 3, 1]
    assert np.allclose(vectors @ vectors.T, np.eye(3)) and np.allclose(turned.astype(float) @ vectors.T, vectors.T * values)
