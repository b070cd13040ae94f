"""Estimates and scores over report batches: distinct callers, duration
quantiles and a payable-propensity model.

All three are single aggregations or a distributed model fit; sketches merge
partial results per task, so a dominant identifier adds no hot task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from centerline.functions.numbers import to_number
from centerline.functions.text import clean_text
from centerline.operators.payable import payable_flag


def distinct_callers(calls: DataFrame, identifier_column: str, caller_column: str,
                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trimmed callers per identifier (HyperLogLog++).

    Null and blank callers are not counted; an identifier without any
    countable caller gets 0.
    """
    caller = clean_text(caller_column)
    return (calls.groupBy(clean_text(identifier_column).alias("Identifier"))
                 .agg(F.approx_count_distinct(F.when(caller != "", caller), rsd)
                       .cast("double").alias("callers")))


def duration_quantiles(calls: DataFrame, identifier_column: str, duration_column: str,
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of call seconds per identifier.

    Junk durations count as 0 seconds, as in the payable rule. The rank
    error is at most 1/accuracy of the identifier's rows.
    """
    seconds = to_number(duration_column)
    q = F.percentile_approx(seconds, [0.5, 0.9], accuracy)
    return (calls.groupBy(clean_text(identifier_column).alias("Identifier"))
                 .agg(q.alias("_q"))
                 .select("Identifier", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def holdout_files(rows: DataFrame, share: float = 0.2) -> DataFrame:
    """The last ceil(share * F) of the F batch files in file order.

    Works on the distinct file list, which is small next to the rows.
    """
    from centerline.operators.ordering import number_within_groups

    files = rows.select("upload_file").distinct()
    total = files.agg(F.count(F.lit(1))).scalar()
    ranked = number_within_groups(files, [], [F.col("upload_file").desc()], "_rank")
    return ranked.where(F.col("_rank") <= F.ceil(total * F.lit(share))).select("upload_file")


def lead_features(rows: DataFrame) -> DataFrame:
    """Model inputs from upload columns other than the payable flag and amount."""
    seconds = to_number("Duration")

    def category(value):
        return F.when(value == "", F.lit("(blank)")).otherwise(value)

    return rows.select(
        "upload_file", "row_number",
        F.when(payable_flag("Payable") == "Y", 1.0).when(payable_flag("Payable") == "N", 0.0)
         .alias("label"),
        category(F.lower(clean_text("Disposition"))).alias("disposition"),
        category(F.upper(clean_text("State"))).alias("state"),
        category(F.lower(clean_text("DiabeticOnMedicare"))).alias("diabetic"),
        F.log1p(F.greatest(seconds, F.lit(0.0))).alias("log_seconds"),
        (seconds > 630).cast("double").alias("long_call"),
    )


def payable_propensity(rows: DataFrame, holdout: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a logistic model on labelled rows outside the holdout files; score every row.

    Returns (scores, holdout_labelled_scores). Scores lie in [0, 1].
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = lead_features(rows)
    held = holdout.withColumn("_held", F.lit(True))
    feats = feats.join(held, "upload_file", "left") \
                 .withColumn("_held", F.coalesce("_held", F.lit(False)))
    train = feats.where(F.col("label").isNotNull() & ~F.col("_held"))
    cats = ["disposition", "state", "diabetic"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                                outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["log_seconds", "long_call"],
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                     regParam=0.01))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(feats).withColumn(
        "p_payable", vector_to_array("probability")[1].cast("double"))
    out = scored.select("upload_file", "row_number", "p_payable")
    held_out = scored.where(F.col("_held") & F.col("label").isNotNull()) \
                     .select("upload_file", "row_number", "label", "p_payable")
    return out, held_out


def roc_auc(scored: DataFrame, label: str = "label", score: str = "p_payable") -> float:
    """Area under the ROC curve from ranks (tied scores share their average rank).

    Ranks come from the distributed numbering, so no single task sorts all
    scores.
    """
    from centerline.operators.ordering import number_within_groups

    keyed = scored.select(F.col(label).alias("_y"), F.col(score).alias("_s"),
                          F.monotonically_increasing_id().alias("_id"))
    ranked = number_within_groups(keyed, [], [F.col("_s"), F.col("_id")], "_pos")
    ties = ranked.groupBy("_s").agg(((F.min("_pos") + F.max("_pos")) / 2.0).alias("_avg"),
                                    F.sum("_y").alias("_pos_n"), F.count(F.lit(1)).alias("_n"))
    agg = ties.agg(F.sum(F.col("_pos_n") * F.col("_avg")).alias("r"),
                   F.sum("_pos_n").alias("p"), F.sum("_n").alias("t")).first()
    p, t = agg["p"] or 0, agg["t"] or 0
    neg = t - p
    if p == 0 or neg == 0:
        return math.nan
    return (agg["r"] - p * (p + 1) / 2.0) / (p * neg)
