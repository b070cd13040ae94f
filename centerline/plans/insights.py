"""Analytic jobs over the report batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centerline.operators import insights as I
from centerline.plans.report_batch import scan_batch
from centerline.spec import report_spec


def approx_distinct_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of different callers per ECP center identifier."""
    calls = scan_batch(spark, base_dir, report_spec("ecp"))
    return I.distinct_callers(calls, "SubId", "FromNumber")


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th percentile call seconds per ECP identifier."""
    calls = scan_batch(spark, base_dir, report_spec("ecp"))
    return I.duration_quantiles(calls, "SubId", "Duration")


def lead_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CGM and Med Advantage batches together."""
    return scan_batch(spark, base_dir, report_spec("cgm")).unionByName(
        scan_batch(spark, base_dir, report_spec("medadv")))


def payable_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score how likely each lead is payable, learnt from leads with a clear flag.

    The last fifth of the batch files (in file order) is held out: their
    labels are never used for fitting, so they measure the model.
    """
    rows = lead_batches(spark, base_dir)
    scores, _held = I.payable_propensity(rows, I.holdout_files(rows))
    return scores
