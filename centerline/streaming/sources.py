"""Streaming sources over a landing folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from centerline.sources.sinks import is_folder
from centerline.sources.tables import KNOWN_SCHEMAS


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of a stored table as they arrive.

    A table stored as a folder is watched as that folder; a single file is
    watched through its parent folder, filtered to its name.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    reader = spark.readStream.schema(KNOWN_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
