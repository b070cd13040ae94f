"""Names are found in error texts as by testing every text against every name."""

from __future__ import annotations

import random

from centerline.operators.centers import center_errors, names_in_texts


def matches(spark, names, details):
    found = center_errors(spark.createDataFrame([(n,) for n in names], "CenterName string"),
                          spark.createDataFrame(list(enumerate(details)), "sheet_row long, Details string"))
    return sorted((r.CenterName, r.sheet_row) for r in found.collect())


def test_names_match_literally_and_in_any_case(spark):
    names = ["A", "a", "Acme (West)", "acme", "Öl & Gas", "C++", "x/y[1]", "😀 Call", "never seen"]
    details = ["ACME (WEST) failed", "no center", None, "", "öl & gas, c++", "X/Y[1] 😀 call", "acme acme", "ACME (WEST) failed"]
    assert matches(spark, names, details) == sorted(
        (n, row) for row, text in enumerate(details) for n in names if text and n.lower() in text.lower())


def test_random_texts_match_as_by_brute_force(spark):
    rnd = random.Random(5)
    names = sorted({"".join(rnd.choices("abC ", k=rnd.randint(1, 8))) for _ in range(60)})
    details = ["".join(rnd.choices("abc ", k=rnd.randint(0, 60))) for _ in range(80)]
    assert matches(spark, names, details) == sorted(
        (n, row) for row, text in enumerate(details) for n in names if n.lower() in text.lower())


def test_no_names_or_no_texts(spark):
    assert matches(spark, [], ["acme"]) == []
    assert matches(spark, ["acme"], []) == []


def test_a_long_text_takes_one_pass(spark):
    text = "ab" * 200_000 + " acme west"
    names = spark.createDataFrame([("acme west",), ("acme east",)], "name string")
    found = names_in_texts(names, spark.createDataFrame([(1, text)], "text_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, "acme west")]
