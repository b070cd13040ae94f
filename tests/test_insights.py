"""Estimates stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from centerline.functions import clean_text, to_number
from centerline.operators import insights as I
from centerline.plans import insights
from centerline.plans.report_batch import scan_batch
from centerline.spec import report_spec
from tests.conftest import data_dir


def test_distinct_callers_within_ten_percent(spark):
    base = data_dir("sf0.01")
    calls = scan_batch(spark, base, report_spec("ecp"))
    caller = clean_text("FromNumber")
    exact = {r[0]: r[1] for r in calls.groupBy(clean_text("SubId")).agg(
        F.count_distinct(F.when(caller != "", caller))).collect()}
    est = {r.Identifier: r.callers for r in insights.approx_distinct_callers(spark, base).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0) if n == 0 else abs(est[k] - n) <= 0.1 * n


def test_duration_quantiles_within_tolerance(spark):
    base = data_dir("sf0.01")
    calls = scan_batch(spark, base, report_spec("ecp"))
    values = {}
    for r in calls.select(clean_text("SubId").alias("i"), to_number("Duration").alias("s")).collect():
        values.setdefault(r.i, []).append(r.s)
    est = {r.Identifier: (r.p50, r.p90) for r in insights.approx_duration_quantiles(spark, base).collect()}
    for k, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, got in zip((0.5, 0.9), est[k]):
            exact = next(v for v in vals if sum(1 for x in vals if x <= v) >= q * n)
            rank_exact = sum(1 for x in vals if x <= exact)
            rank_got = sum(1 for x in vals if x <= got)
            assert abs(rank_got - rank_exact) <= max(1, 0.01 * n) or abs(got - exact) <= 0.05 * abs(exact)


def test_propensity_scores_and_holdout_auc(spark):
    base = data_dir("sf0.01")
    rows = insights.lead_batches(spark, base)
    scores, held = I.payable_propensity(rows, I.holdout_files(rows))
    assert scores.count() == rows.count()
    lo, hi = scores.agg(F.min("p_payable"), F.max("p_payable")).first()
    assert 0.0 <= lo <= hi <= 1.0
    auc = I.roc_auc(held)
    assert not math.isnan(auc) and auc >= 0.70


def test_roc_auc_matches_pair_count(spark):
    pairs = [(1.0, 0.9), (0.0, 0.8), (1.0, 0.8), (0.0, 0.1), (1.0, 0.5), (0.0, 0.5), (0.0, 0.3)]
    df = spark.createDataFrame(pairs, "label double, p_payable double")
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert math.isclose(I.roc_auc(df), brute)
