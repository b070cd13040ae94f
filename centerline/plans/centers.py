"""Center drill-down jobs: history, errors, alerts and totals per named center."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from centerline.operators import centers as C
from centerline.plans.concurrency import run_concurrently
from centerline.plans.reports import DEFAULT_AS_OF
from centerline.session import new_run_dir
from centerline.sources.logs import typed_center_log, typed_error_log
from centerline.sources.profiles import clean_profiles
from centerline.sources.tables import read_table


def _profiles(spark, base_dir):
    return clean_profiles(read_table(spark, base_dir, "center_profiles"))


def _history(spark, base_dir):
    names = C.profile_by_name(_profiles(spark, base_dir))
    return C.center_history(names, typed_center_log(read_table(spark, base_dir, "center_logs")))


def _errors(spark, base_dir):
    names = C.profile_by_name(_profiles(spark, base_dir))
    return C.center_errors(names, typed_error_log(read_table(spark, base_dir, "error_logs")))


def profile_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each center name with the first directory row carrying it."""
    return C.profile_by_name(_profiles(spark, base_dir)).select("CenterName", "profile_id")


def center_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Center-log rows attached to the directory center whose name they carry."""
    return _history(spark, base_dir).select("CenterName", "sheet_row")


def center_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged errors attached to every center whose name their details contain."""
    return _errors(spark, base_dir).select("CenterName", "sheet_row")


def center_recent_history(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """Each center's newest center-log rows."""
    return C.recent_rows(_history(spark, base_dir), C.HISTORY_COLUMNS, k)


def center_recent_errors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each center's newest errors that mention it."""
    return C.recent_rows(_errors(spark, base_dir), C.ERROR_COLUMNS, k)


def center_alerts(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Directory and activity alerts per center at ``as_of``."""
    centers = C.center_profiles_by_name(_profiles(spark, base_dir))
    return C.center_alerts(centers, C.history_totals(_history(spark, base_dir)), as_of)


def center_drilldown(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Activity totals per named center; writes its alerts, recent history and errors.

    The history is joined once and written as a table; totals, alerts and
    recent rows all read that copy.
    """
    out_dir = out_dir or new_run_dir(spark, "drilldown")
    profiles = _profiles(spark, base_dir)
    names = C.profile_by_name(profiles)
    history_path = os.path.join(out_dir, "_history")
    C.center_history(names, typed_center_log(read_table(spark, base_dir, "center_logs"))) \
     .write.parquet(history_path)
    history = spark.read.parquet(history_path)
    totals = C.history_totals(history)
    alerts = C.center_alerts(C.center_profiles_by_name(profiles), totals, as_of)
    errors = C.center_errors(names, typed_error_log(read_table(spark, base_dir, "error_logs")))
    run_concurrently({
        "alerts": lambda: alerts.write.parquet(os.path.join(out_dir, "alerts")),
        "recent_history": lambda: C.recent_rows(history, C.HISTORY_COLUMNS, 15).write.parquet(
            os.path.join(out_dir, "recent_history")),
        "recent_errors": lambda: C.recent_rows(errors, C.ERROR_COLUMNS, 10).write.parquet(
            os.path.join(out_dir, "recent_errors")),
    })
    alerts = spark.read.parquet(os.path.join(out_dir, "alerts"))
    kpis = C.center_kpis(names, totals, alerts)
    kpis.write.parquet(os.path.join(out_dir, "kpis"))
    return spark.read.parquet(os.path.join(out_dir, "kpis"))


def orphaned_center_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged center names that match no directory center."""
    return C.orphaned_history(_profiles(spark, base_dir),
                              typed_center_log(read_table(spark, base_dir, "center_logs")))
