"""Per-center summaries and batch totals of a report run."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from centerline.functions.numbers import percent_label, sum_money
from centerline.operators.payable import payable_flag

SUMMARY_COLUMNS = ("Identifier", "CenterName", "Email", "CC", "TotalRows", "PayableY",
                   "PayableN", "TotalPaidAmount", "ReadyToSend")


def center_summary(enriched: DataFrame, payable_column: str, amount_column: str | None,
                   cc: str = "") -> DataFrame:
    """One row per identifier in the batch, the empty one included.

    Counts rows, rows flagged Y and N, and sums the paid amount over all
    rows (0.0 without an amount column). A center is ready to send when it
    has an email. Aggregation is partial per task, so one identifier with
    most of the rows does not overload a single task.
    """
    flag = payable_flag(payable_column)
    amount = sum_money(amount_column) if amount_column else F.lit(0.0)
    grouped = enriched.groupBy(F.col("Identifier_normalized").alias("Identifier"),
                               F.col("FinalCenterName").alias("CenterName"),
                               F.col("FinalEmail").alias("Email"))
    out = grouped.agg(F.count(F.lit(1)).alias("TotalRows"),
                      F.count_if(flag == "Y").alias("PayableY"),
                      F.count_if(flag == "N").alias("PayableN"),
                      amount.alias("TotalPaidAmount"))
    return out.select("Identifier", "CenterName", "Email", F.lit(cc).alias("CC"), "TotalRows",
                      "PayableY", "PayableN", "TotalPaidAmount",
                      F.when(F.col("Email") != "", "Yes").otherwise("No").alias("ReadyToSend"))


def ordered_summary(summary: DataFrame) -> DataFrame:
    """The summary as delivered: by center name, then identifier (unknown first)."""
    return summary.orderBy("CenterName", "Identifier")


def payable_counts(batch: DataFrame, payable_column: str | None) -> DataFrame:
    """Rows flagged Y and N; other values count in neither."""
    if payable_column is None:
        return batch.sparkSession.createDataFrame([(0, 0)], "PayableY bigint, PayableN bigint")
    flag = payable_flag(payable_column)
    return batch.agg(F.count_if(flag == "Y").alias("PayableY"),
                     F.count_if(flag == "N").alias("PayableN"))


def disposition_summary(enriched: DataFrame, disposition_column: str | None) -> DataFrame:
    """Rows per identifier and disposition exactly as uploaded; nulls left out."""
    if disposition_column is None:
        return enriched.sparkSession.createDataFrame(
            [], "Identifier string, Disposition string, Count bigint")
    return (enriched.where(F.col(disposition_column).isNotNull())
                    .groupBy(F.col("Identifier_normalized").alias("Identifier"),
                             F.col(disposition_column).alias("Disposition"))
                    .agg(F.count(F.lit(1)).alias("Count")))


def batch_totals(summary: DataFrame) -> DataFrame:
    """Headline totals of a run: centers, rows, payable rows, ready centers, conversion."""
    totals = summary.agg(
        F.count(F.lit(1)).alias("Centers"),
        F.coalesce(F.sum("TotalRows"), F.lit(0)).cast("bigint").alias("TotalRows"),
        F.coalesce(F.sum("PayableY"), F.lit(0)).cast("bigint").alias("PayableLeads"),
        F.count_if(F.col("ReadyToSend") == "Yes").alias("ReadyCount"))
    return totals.withColumn("ConversionRate", percent_label("PayableLeads", "TotalRows"))
