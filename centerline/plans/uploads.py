"""Landing-folder jobs: file verdicts and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centerline.sources import uploads as U
from centerline.sources.tables import read_table


def upload_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict and reason for every landed file, before anything reads it."""
    return U.upload_manifest(read_table(spark, base_dir, "upload_files"))


def changed_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files that are new or changed since they were last processed."""
    return U.changed_uploads(read_table(spark, base_dir, "upload_files"),
                             read_table(spark, base_dir, "processed_files"))
