"""Streams, delivery logs and ingest survive restarts without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from centerline.plans import  reports
from centerline.sources.logs import typed_error_log
from centerline.sources.tables import read_table
from centerline.streaming import totals
from tests.conftest import assert_same_rows, data_dir


def split_table(src: str, name: str, dest_dir: str, parts: int, repeat_first: bool = False) -> None:
    """Copy a table as several files, optionally delivering the first part twice."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    if repeat_first:
        pq.write_table(table.slice(0, step), os.path.join(folder, f"part-{parts:03d}.parquet"))


def staged_copy(spark, names_split, parts=4):
    base = data_dir("sf0.01")
    dest = tempfile.mkdtemp(prefix="run-")
    for name in ("upload_files", "center_profiles", "error_logs", "call_rows"):
        if name in names_split:
            split_table(base, name, dest, parts, repeat_first=(name == "call_rows"))
        else:
            os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))
    return base, dest


def test_call_totals_stream_restart_equals_batch(spark):
    base, dest = staged_copy(spark, {"call_rows"})
    run_dir = tempfile.mkdtemp(prefix="run-")
    stream = totals.call_center_totals_stream(spark, dest, files_per_batch=1)
    query = (stream.writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
             .foreachBatch(totals._update_writer(os.path.join(run_dir, "updates")))
             .trigger(processingTime="0 seconds").start())
    # Stop after the first micro-batches, then resume from the checkpoint.
    while query.lastProgress is None or query.lastProgress["batchId"] < 1:
        query.awaitTermination(0.5)
    query.stop()
    result = totals.streaming_call_center_totals(spark, dest, run_dir=run_dir, files_per_batch=1)
    expected = reports.report_run_summary(spark, base, "ecp").select(
        "Identifier", "TotalRows", "PayableY", "PayableN")
    assert_same_rows(result.select("Identifier", "TotalRows", "PayableY", "PayableN"), expected)


def test_call_lines_count_once_their_file_is_listed(spark):
    base, dest = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-")
    run_dir = tempfile.mkdtemp(prefix="run-")
    os.symlink(os.path.join(base, "call_rows.parquet"), os.path.join(dest, "call_rows.parquet"))
    listing = pq.read_table(os.path.join(base, "upload_files.parquet"))
    folder = os.path.join(dest, "upload_files.parquet")
    os.makedirs(folder)
    half = listing.num_rows // 2
    pq.write_table(listing.slice(0, half), os.path.join(folder, "part-0.parquet"))
    early = totals.streaming_call_center_totals(spark, dest, run_dir=run_dir).agg(F.sum("TotalRows")).first()[0]
    pq.write_table(listing.slice(half), os.path.join(folder, "part-1.parquet"))
    result = totals.streaming_call_center_totals(spark, dest, run_dir=run_dir)
    expected = reports.report_run_summary(spark, base, "ecp").select(
        "Identifier", "TotalRows", "PayableY", "PayableN")
    assert_same_rows(result, expected)
    assert (early or 0) < expected.agg(F.sum("TotalRows")).first()[0]


def test_error_counts_stream_counts_late_rows(spark):
    base, dest = staged_copy(spark, {"error_logs"}, parts=3)
    result = totals.streaming_error_counts(spark, dest, files_per_batch=1)
    typed = typed_error_log(read_table(spark, base, "error_logs")).where(F.col("Timestamp").isNotNull())
    expected = typed.groupBy(F.to_date("Timestamp").alias("Date"), "ErrorType").agg(
        F.sum("Count").alias("Errors"), F.count(F.lit(1)).alias("Rows"))
    assert_same_rows(result, expected)
