"""Running totals kept current while rows stream in.

Both jobs aggregate without a watermark, because rows of any age must
count. Their state (distinct line keys, running aggregates) lives in the
state store under the query's checkpoint, so a restarted query resumes
where it stopped without losing or double-counting rows. Each micro-batch
writes the aggregates it changed into its own write-once folder of an
updates table; a batch run again after a restart computes the same rows and
keeps the first complete copy, and the current totals are the latest update
of every key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from centerline.functions.text import clean_text, null_tokens_to_null
from centerline.operators.payable import payable_by_duration, payable_flag
from centerline.session import new_run_dir
from centerline.sources.logs import typed_error_log
from centerline.sources.sinks import append_once, read_batches
from centerline.sources.tables import read_table
from centerline.sources.uploads import accepted_files, upload_columns
from centerline.spec import report_spec
from centerline.streaming.sources import stream_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _update_writer(updates_dir: str):
    def write(batch: DataFrame, epoch: int) -> None:
        append_once(batch, updates_dir, f"{epoch:012d}")
    return write


def latest_totals(spark: SparkSession, updates_dir: str, keys: list[str], values: list[str],
                  schema: str) -> DataFrame:
    """Current totals: for every key, its row from the latest micro-batch that changed it."""
    updates = read_batches(spark, updates_dir, schema + ", batch_id string")
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def call_center_totals_stream(spark: SparkSession, base_dir: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Call totals per file and identifier over streaming call lines.

    Lines can arrive before their file is listed, so every file is counted;
    which files are accepted is decided when the totals are read.
    """
    spec = report_spec("ecp")
    lines = stream_table(spark, base_dir, "call_rows", files_per_batch)
    lines = lines.dropDuplicates(["upload_file", "line_number"])
    cols = upload_columns(lines)
    cells = lines.select(*[null_tokens_to_null(c).alias(c) for c in cols], "upload_file",
                         "line_number")
    flagged = payable_by_duration(cells, cols, spec)
    flag = payable_flag("Payable")
    return flagged.groupBy("upload_file", clean_text("SubId").alias("Identifier")).agg(
        F.count(F.lit(1)).alias("TotalRows"), F.count_if(flag == "Y").alias("PayableY"),
        F.count_if(flag == "N").alias("PayableN"))


def error_counts_stream(spark: SparkSession, base_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Errors and rows per calendar day and error type over the streaming error log."""
    errors = typed_error_log(stream_table(spark, base_dir, "error_logs", files_per_batch))
    return (errors.where(F.col("Timestamp").isNotNull())
                  .groupBy(F.to_date("Timestamp").alias("Date"), "ErrorType")
                  .agg(F.sum("Count").cast("bigint").alias("Errors"),
                       F.count(F.lit(1)).alias("Rows")))


def run_to_end(spark: SparkSession, aggregated: DataFrame, run_dir: str, name: str) -> str:
    """Process everything available now, then stop; returns the updates folder.

    Calling again with the same ``run_dir`` resumes from the checkpoint.
    """
    _use_rocksdb(spark)
    updates = os.path.join(run_dir, "updates")
    query = (aggregated.writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
             .foreachBatch(_update_writer(updates))
             .trigger(availableNow=True).queryName(f"{name}_{os.path.basename(run_dir)}")
             .start())
    query.awaitTermination()
    return updates


CALL_TOTALS_SCHEMA = "upload_file string, Identifier string, TotalRows bigint, PayableY bigint, PayableN bigint"
ERROR_COUNTS_SCHEMA = "Date date, ErrorType string, Errors bigint, Rows bigint"


def streaming_call_center_totals(spark: SparkSession, base_dir: str,
                                 run_dir: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Stream call lines into per-identifier totals; returns the totals after the last line."""
    run_dir = run_dir or new_run_dir(spark, "streaming_call_totals")
    updates = run_to_end(spark, call_center_totals_stream(spark, base_dir, files_per_batch),
                         run_dir, "call_totals")
    counts = ["TotalRows", "PayableY", "PayableN"]
    per_file = latest_totals(spark, updates, ["upload_file", "Identifier"], counts, CALL_TOTALS_SCHEMA)
    files = accepted_files(read_table(spark, base_dir, "upload_files"), report_spec("ecp"))
    return (per_file.join(files, "upload_file", "left_semi")
                    .groupBy("Identifier").agg(*[F.sum(c).alias(c) for c in counts]))


def streaming_error_counts(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Stream the error log into daily counts per error type, late rows included."""
    run_dir = run_dir or new_run_dir(spark, "streaming_error_counts")
    updates = run_to_end(spark, error_counts_stream(spark, base_dir, files_per_batch),
                         run_dir, "error_counts")
    return latest_totals(spark, updates, ["Date", "ErrorType"], ["Errors", "Rows"],
                         ERROR_COUNTS_SCHEMA)
