"""Typed views of the three delivery logs.

Logs are stored as text. Timestamps that cannot be read become null and
counts that cannot be read become 0; text columns are kept exactly as
stored, so dashboards can group on them as entered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from centerline.functions.numbers import to_count
from centerline.functions.times import DEFAULT_EXTRA_LAYOUTS, to_time


def _typed(df: DataFrame, columns: list[tuple[str, str]], extra_layouts) -> DataFrame:
    from centerline.sources.tables import conform_table

    if set(c for c, _ in columns) - set(df.columns):
        df = conform_table(df, [c for c, _ in columns])
    out = []
    for name, kind in columns:
        if kind == "time":
            out.append(to_time(name, extra_layouts).alias(name))
        elif kind == "count":
            out.append(to_count(name).alias(name))
        elif kind == "key":
            out.append(F.col(name).cast("bigint").alias(name))
        else:
            out.append(F.col(name).cast("string").alias(name))
    return df.select(*out)


def typed_run_log(run_logs: DataFrame, extra_layouts=DEFAULT_EXTRA_LAYOUTS) -> DataFrame:
    """One row per completed report send with typed time and counts."""
    return _typed(run_logs, [
        ("sheet_row", "key"), ("Timestamp", "time"), ("ReportType", "text"),
        ("TotalRows", "count"), ("PayableLeads", "count"), ("Centers", "count"),
        ("EmailsSent", "count"), ("Mode", "text"), ("MissingEmails", "count")], extra_layouts)


def typed_center_log(center_logs: DataFrame, extra_layouts=DEFAULT_EXTRA_LAYOUTS) -> DataFrame:
    """One row per identifier per completed send with typed time and counts."""
    return _typed(center_logs, [
        ("sheet_row", "key"), ("Timestamp", "time"), ("ReportType", "text"),
        ("CenterName", "text"), ("Identifier", "text"), ("TotalRows", "count"),
        ("PayableLeads", "count"), ("Email", "text"), ("MissingEmail", "count"),
        ("Mode", "text")], extra_layouts)


def typed_error_log(error_logs: DataFrame, extra_layouts=DEFAULT_EXTRA_LAYOUTS) -> DataFrame:
    """One row per send problem with typed time and count."""
    return _typed(error_logs, [
        ("sheet_row", "key"), ("Timestamp", "time"), ("ReportType", "text"),
        ("ErrorType", "text"), ("Details", "text"), ("Count", "count"),
        ("Mode", "text")], extra_layouts)
