"""Quality rules: fixed limits, then robust multivariate outliers by language and source.

Each text is described by a few counts. Texts beyond the fixed limits fail at
once. The others are compared within their language and source: the
minimum-covariance-determinant estimate (the mean and covariance of the half
of the group that lies closest together) gives each text's Mahalanobis
distance, and far outliers are rejected. Texts of a small group are held
against the estimate of their whole language, or of all texts. Every
concentration step is one aggregation: distances are counted in fixed bins
together with the sums that a mean and covariance need, so a group of any size
comes down to a row per bin.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from centerline.llm.anchors import runs, scramble
from centerline.llm.suffix_tree import word_codes
from centerline.llm.texts import map_texts
from centerline.operators.ordering import stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WORDS = 8
SYMBOLS = "#*$%&|<>"

#: Transformed statistics (SQL over the counts), with the least standard deviation that a group is taken to have.
FEATURES = {
    "ln(1 + n_words)": 0.5,
    "word_chars / greatest(n_words, 1)": 0.5,
    "sqrt(n_symbols / greatest(word_chars, 1))": 0.05,
    "ln(1 + n_dup_lines)": 0.5,
    "sqrt(n_repeat_words / greatest(n_words, 1))": 0.1,
}
#: Squared distance from which on a text is an outlier: the chi-square quantile (5 degrees of freedom, one per feature)
#: that one in ten million texts of a normal group exceeds. Half of such a group lies within MEDIAN. Groups have longer
#: tails than normal ones; of the quantiles for 1e-3 to 1e-8, this one gave the fewest wrong verdicts on labelled texts.
CUTOFF, MEDIAN = 40.9, 4.35
#: Concentration steps; each lowers the covariance's determinant until it is at rest. They run from the medians and
#: from some random texts of each group; the start that ends at the smallest determinant counts.
STEPS, RANDOM_STARTS = 5, 3
#: Smaller groups have no reliable estimate of their own: the next wider one judges their texts.
MIN_GROUP = 50
_BINS_PER_DOUBLING = 8
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, code points in words, symbols, lines that repeat an earlier one, words in repeated windows)."""
    text = text or ""
    codes = word_codes(text)
    chars = len(text) - sum(map(text.count, " \t\n\r\x0b\x0c"))
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    repeated = 0
    if len(codes) > REPEAT_WORDS:
        window = codes[:len(codes) - REPEAT_WORDS + 1].copy()
        for k in range(1, REPEAT_WORDS):
            window = scramble(window + codes[k:k + len(window)])
        order = np.argsort(window)
        same = window[order][1:] == window[order][:-1]
        if same.any():
            twice = np.zeros(len(window), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            start, end = runs(twice)
            end = end + REPEAT_WORDS - 1
            repeated = int((np.minimum(end, np.append(start[1:], len(codes))) - start).sum())
    return len(codes), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` to the group's ``center`` under ``inverse``."""
    n = len(FEATURES)
    off = [F.col("x")[i] - F.col("center")[i] for i in range(n)]
    return sum((off[i] * off[j] * F.col("inverse")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def _estimate(bins: pd.DataFrame) -> pd.DataFrame:
    """Center and inverse covariance of the nearer half of a group, from its distance bins."""
    n = len(FEATURES)
    bins = bins.sort_values("bin")
    total = bins["n"].cumsum().to_numpy()
    half = int(np.searchsorted(total, (total[-1] + n + 1) // 2)) + 1 if bins["bin"].nunique() > 1 else len(bins)
    near = bins.iloc[:half]
    count = near["n"].sum()
    center = np.stack(near["sums"]).sum(axis=0) / count
    spread = np.stack(near["products"]).sum(axis=0).reshape(n, n) / count - np.outer(center, center)
    floor = np.array(list(FEATURES.values()))
    # With the least deviations added, statistics that outliers move together don't make their volume vanish.
    volume = np.linalg.slogdet(spread + np.diag(floor ** 2))[1]
    spread += np.diag(np.maximum(floor ** 2 - np.diag(spread), 0))
    middle = 2.0 ** (near["bin"].iloc[-1] / _BINS_PER_DOUBLING)
    grown = max(1.0, middle / MEDIAN) if bins["bin"].nunique() > 1 else 1.0
    return pd.DataFrame({"group": [bins["group"].iloc[0]], "start": [bins["start"].iloc[0]],
                         "volume": [volume], "size": [int(total[-1])], "center": [center],
                         "inverse": [np.linalg.pinv(spread).ravel()], "grown": [grown]})


def _starts(texts: DataFrame) -> DataFrame:
    """(group, start, center, inverse): the medians of each group and some of its texts, with the median deviations."""
    n, floor = len(FEATURES), list(FEATURES.values())
    middle = stored(texts.groupBy("group").agg(
        F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(n)]).alias("middle"),
        F.array(*[F.min_by("x", F.xxhash64("x", F.lit(k))) for k in range(RANDOM_STARTS)]).alias("some")), "middles")
    scale = texts.join(middle, "group").groupBy("group").agg(
        F.first("middle").alias("middle"), F.first("some").alias("some"),
        *[F.greatest(1.4826 * F.percentile_approx(F.abs(F.col("x")[i] - F.col("middle")[i]), 0.5, 1000), F.lit(floor[i]))
          .alias(f"scale{i}") for i in range(n)])
    inverse = F.array(*[1 / F.pow(f"scale{i}", F.lit(2)) if i == j else F.lit(0.0) for i in range(n) for j in range(n)])
    return scale.select("group", inverse.alias("inverse"), F.posexplode(F.concat(F.array("middle"), "some")).alias("start", "center"))


def outlier_estimates(texts: DataFrame) -> DataFrame:
    """(group, size, center, inverse, grown) for each group of ``texts`` (group, x)."""
    n = len(FEATURES)
    schema = ("group string, start int, volume double, size bigint, center array<double>, inverse array<double>, "
              "grown double")
    bin_of = F.floor(_BINS_PER_DOUBLING * F.log2(F.greatest(_distance(), F.lit(1e-3)))).cast("int")
    estimates = stored(_starts(texts), "starts")
    for _ in range(STEPS + 1):
        bins = texts.join(estimates, "group").select("group", "start", "x", bin_of.alias("bin"))
        sums = bins.groupBy("group", "start", "bin").agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(n)]).alias("sums"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(n) for j in range(n)]).alias("products"))
        estimates = stored(sums.groupBy("group", "start").applyInPandas(_estimate, schema), "estimates")
    best = F.min_by(F.struct("size", "center", "inverse", "grown"), F.struct("volume", "start")).alias("best")
    return stored(estimates.groupBy("group").agg(best).select("group", "best.*"), "estimates")


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    Reads doc_id, text, lang and source. A null text has no words and so
    fails; null languages and sources form groups like any other. Repeated
    rows count as often as they occur. Every text has a distance, unless no
    text at all is within the fixed limits.
    """
    names = [c.split(" ")[0] for c in COUNTS.split(", ")]

    def make():
        return lambda texts: dict(zip(names, zip(*map(text_counts, texts))))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = stored(
        map_texts(docs.select("doc_id", "text", "lang", "source"), make, COUNTS)
        .withColumn("base_failed", failed).withColumn("group", F.to_json(F.struct("lang", "source")))
        .withColumn("wider", F.to_json(F.struct("lang"))).withColumn("widest", F.lit("all"))
        .withColumn("x", F.array(*[F.expr(f).cast("double") for f in FEATURES])), "counts")
    passed = counted.where("not base_failed")
    estimates = [outlier_estimates(passed.select("group", "x")),
                 outlier_estimates(passed.select(F.explode(F.array("wider", "widest")).alias("group"), "x"))]
    judged = counted
    for key, found, least in (("group", estimates[0], MIN_GROUP), ("wider", estimates[1], MIN_GROUP),
                              ("widest", estimates[1], 1)):
        fit = F.struct("center", "inverse", "grown").alias(f"by_{key}")
        judged = judged.join(found.where(F.col("size") >= least).select(F.col("group").alias(key), fit), key, "left")
    return (judged.withColumn("by", F.coalesce("by_group", "by_wider", "by_widest")).select("*", "by.*")
            .withColumn("distance", _distance() / F.col("grown"))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) < CUTOFF))
            .select("doc_id", "lang", "source", *names, "base_failed", "distance", "kept"))
