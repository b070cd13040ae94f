"""Deciding which rows are payable.

Workbook reports carry their own payable flag, which is kept as delivered.
Call reports are payable when the call lasted longer than a threshold, read
from the duration column at a fixed position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from centerline.functions.numbers import compact_number, to_number
from centerline.functions.text import clean_text
from centerline.spec import ReportSpec

PAYABLE = "Payable"
AUDIT_REASON = "PayableAuditReason"
DURATION_SECONDS = "PayableDurationSeconds"

# Headers these columns carry in written files.
WRITTEN_HEADERS = {AUDIT_REASON: "Payable Audit Reason",
                   DURATION_SECONDS: "Payable Duration Seconds"}

PASSTHROUGH_REASON = "Used Payable value from uploaded report: "
NO_PAYABLE_REASON = "No Payable column found in uploaded report"


def payable_flag(c) -> Column:
    """The payable value trimmed and upper-cased, as counted."""
    return F.upper(clean_text(c))


def payable_rank(c) -> Column:
    """Sort rank of a payable value: Y first, then N, then anything else."""
    flag = payable_flag(c)
    return F.when(flag == "Y", 0).when(flag == "N", 1).otherwise(2)


def _number_label(x: float) -> str:
    return format(x, "g")


def payable_passthrough(batch: DataFrame, payable_column: str | None) -> DataFrame:
    """Keep the uploaded payable value and record where it came from.

    The uploaded column itself is left untouched. Without a payable column
    every row gets an empty ``Payable`` column.
    """
    if payable_column is None:
        return batch.withColumns({PAYABLE: F.lit(""), AUDIT_REASON: F.lit(NO_PAYABLE_REASON)})
    reason = F.concat(F.lit(PASSTHROUGH_REASON), clean_text(payable_column))
    return batch.withColumn(AUDIT_REASON, reason)


def payable_by_duration(batch: DataFrame, upload_cols: list[str], spec: ReportSpec) -> DataFrame:
    """Payable when the duration column, read as seconds, exceeds the threshold.

    The duration is the column at the report's fixed position; junk reads as
    0 seconds. Any uploaded payable value is replaced.
    """
    if len(upload_cols) <= spec.duration_position:
        raise ValueError(
            f"{spec.name} needs at least {spec.duration_position + 1} upload columns "
            f"(duration is column {spec.duration_position + 1}); found {len(upload_cols)}")
    return payable_by_seconds(batch, upload_cols[spec.duration_position], spec)


def payable_by_seconds(batch: DataFrame, duration: str, spec: ReportSpec) -> DataFrame:
    """The same for a duration column given by name."""
    limit = _number_label(spec.payable_threshold)
    seconds = to_number(duration)
    payable = seconds > F.lit(spec.payable_threshold)
    shown = compact_number(F.col(DURATION_SECONDS))
    return (batch.withColumn(DURATION_SECONDS, seconds)
                 .withColumn(PAYABLE, F.when(payable, "Y").otherwise("N"))
                 .withColumn(AUDIT_REASON, F.when(
                     F.col(PAYABLE) == "Y",
                     F.concat(F.lit("Payable: Column K duration "), shown, F.lit(f" > {limit} seconds")))
                     .otherwise(F.concat(F.lit("Not payable: Column K duration "), shown,
                                         F.lit(f" <= {limit} seconds")))))


def apply_payable_rule(batch: DataFrame, upload_cols: list[str], spec: ReportSpec,
                       roles: dict) -> tuple[DataFrame, str]:
    """Add the report's payable columns; returns the batch and its payable column."""
    if spec.payable_rule == "duration":
        return payable_by_duration(batch, upload_cols, spec), PAYABLE
    column = roles.get("payable")
    return payable_passthrough(batch, column), (column or PAYABLE)
