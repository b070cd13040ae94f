"""Rebuilding the send history from the landed files.

Every file counts as one run at the moment it landed, attributed with the
directory of that moment. The change feed is replayed once into versions of
directory rows, and each file is joined to the versions valid at its time.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from centerline.functions.text import clean_text
from centerline.operators.directory_feed import directory_versions
from centerline.operators.ordering import stored
from centerline.operators.payable import payable_flag
from centerline.plans.report_batch import classify, scan_batch
from centerline.session import new_run_dir
from centerline.sources.profiles import clean_profiles
from centerline.sources.tables import read_table
from centerline.spec import REPORTS, ReportSpec

#: Stands for the change after the last one, for files that landed when all changes were made.
AFTER_ALL = 2**63 - 1
MODE = "BACKFILL"


def next_change(files: DataFrame, changes: DataFrame) -> DataFrame:
    """(file_path, landed_at, next_change): the first change, by id, made later than each file landed.

    Changes of later days are summed up per day, so only those of the file's
    own day are compared with it.
    """
    landed = files.groupBy("file_path").agg(F.min("landed_at").cast("timestamp_ntz").alias("landed_at"))
    landed = landed.withColumn("day", F.to_date("landed_at"))
    made = changes.select("change_id", F.col("changed_at").cast("timestamp_ntz").alias("changed_at"))
    made = made.withColumn("day", F.to_date("changed_at"))
    days = (made.select("day", "change_id").unionByName(landed.select("day", F.lit(None).cast("bigint").alias("change_id")))
            .where("day is not null").groupBy("day").agg(F.min("change_id").alias("first")))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)  # one row per calendar day
    days = days.select("day", F.min("first").over(later).alias("later_day"))
    same_day = (landed.join(made, (landed["day"] == made["day"]) & (made["changed_at"] > landed["landed_at"]))
                .groupBy("file_path").agg(F.min("change_id").alias("same_day")))
    return landed.join(days, "day", "left").join(same_day, "file_path", "left").select(
        "file_path", "landed_at", F.coalesce(F.least("same_day", "later_day"), F.lit(AFTER_ALL)).alias("next_change"))


def file_totals(spark: SparkSession, base_dir: str, spec: ReportSpec) -> DataFrame:
    """Rows and payable rows per file and identifier of one report."""
    rows, _, roles, payable = classify(scan_batch(spark, base_dir, spec), spec)
    return rows.groupBy(F.lit(spec.key).alias("report_key"), F.col("upload_file").alias("file_path"),
                        clean_text(roles["identifier"]).alias("Identifier")).agg(
        F.count(F.lit(1)).alias("TotalRows"), F.count_if(payable_flag(payable) == "Y").alias("PayableLeads"))


def centers_at(asked: DataFrame, versions: DataFrame) -> DataFrame:
    """The center that held each identifier just before a change; the lowest profile_id wins.

    ``asked`` has report_key, Identifier and next_change. Each combination is
    looked up once, however many files share it.
    """
    holders = reduce(DataFrame.unionByName, [versions.where(F.col(spec.profile_column) != "").select(
        F.lit(key).alias("report_key"), F.col(spec.profile_column).alias("Identifier"), "profile_id", "valid_from",
        "valid_until", F.struct("CenterName", F.col("TeamEmail").alias("Email")).alias("center"))
        for key, spec in REPORTS.items()])
    valid = ((F.col("valid_from").isNull() | (F.col("valid_from") < F.col("next_change")))
             & (F.col("valid_until").isNull() | (F.col("valid_until") >= F.col("next_change"))))
    keys = ["report_key", "Identifier", "next_change"]
    return (asked.select(*keys).distinct().join(holders, ["report_key", "Identifier"]).where(valid)
            .groupBy(*keys).agg(F.min_by("center", "profile_id").alias("center")).select(*keys, "center.*"))


def run_history_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per landed file and identifier, as its report would have been logged on landing.

    Writes ``center_history`` (these rows) and ``run_history`` (one row per
    file) to ``out_dir``; the existing logs are only ever read by other jobs.
    """
    out_dir = out_dir or new_run_dir(spark, "backfill")
    changes = read_table(spark, base_dir, "profile_changes")
    versions = stored(directory_versions(clean_profiles(read_table(spark, base_dir, "center_profiles")), changes),
                      "directory-versions")
    totals = reduce(DataFrame.unionByName, [file_totals(spark, base_dir, spec) for spec in REPORTS.values()])
    runs = stored(totals.join(next_change(read_table(spark, base_dir, "upload_files"), changes), "file_path"), "file-runs")
    names = F.create_map(*[F.lit(x) for key, spec in REPORTS.items() for x in (key, spec.name)])
    history = runs.join(centers_at(runs, versions), ["report_key", "Identifier", "next_change"], "left").select(
        "file_path", F.col("landed_at").alias("Timestamp"), names[F.col("report_key")].alias("ReportType"), "Identifier",
        F.coalesce("CenterName", F.lit("")).alias("CenterName"), F.coalesce("Email", F.lit("")).alias("Email"),
        "TotalRows", "PayableLeads").withColumn("MissingEmail", (F.col("Email") == "").cast("bigint"))

    history.write.parquet(os.path.join(out_dir, "center_history"))
    history = spark.read.parquet(os.path.join(out_dir, "center_history"))
    history.groupBy("file_path", "Timestamp", "ReportType").agg(
        F.sum("TotalRows").alias("TotalRows"), F.sum("PayableLeads").alias("PayableLeads"),
        F.count(F.lit(1)).alias("Centers"), F.count_if(F.col("MissingEmail") == 0).alias("EmailsSent"),
        F.lit(MODE).alias("Mode"), F.sum("MissingEmail").alias("MissingEmails")).write.parquet(
        os.path.join(out_dir, "run_history"))
    return history
