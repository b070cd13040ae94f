"""Writers with safe publication: snapshots and append-once batches.

Both rely only on Spark's file commit protocol: a folder's ``_SUCCESS``
marker appears after every data file is in place. Readers only look at
folders that carry it, so they see a previous state or a new one, never a
half-written one, and a rerun after a failure finishes the same batch
instead of adding it twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def complete(spark: SparkSession, path: str) -> bool:
    """A written folder is complete when its commit marker exists."""
    return path_exists(spark, path.rstrip("/") + "/" + SUCCESS)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new snapshot of a table; earlier snapshots are kept."""
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir.rstrip('/')}/snapshots/{version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """The newest complete snapshot folder of a table, or None."""
    root = f"{table_dir.rstrip('/')}/snapshots"
    for name in reversed(list_folders(spark, root)):
        if complete(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {table_dir}")
    return spark.read.parquet(path)


def completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first complete attempt under a write-once folder, or None."""
    root = folder.rstrip("/")
    for name in list_folders(spark, root):
        if name.startswith("attempt=") and complete(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def write_once(df: DataFrame, folder: str) -> bool:
    """Write ``df`` under ``folder`` unless a complete copy is already there.

    Every try writes a fresh ``attempt=...`` sub-folder, so an attempt left
    incomplete by a stopped run is never touched or removed; readers use the
    first complete attempt. Returns True when this call wrote the data.
    """
    spark = df.sparkSession
    if completed_attempt(spark, folder) is not None:
        return False
    attempt = f"attempt={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{attempt}")
    return True


def read_once(spark: SparkSession, folder: str) -> DataFrame:
    path = completed_attempt(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no complete data under {folder}")
    return spark.read.parquet(path)


def append_once(df: DataFrame, table_dir: str, batch_id: str) -> bool:
    """Append ``df`` as batch ``batch_id`` unless that batch is already stored."""
    return write_once(df, f"{table_dir.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """Every stored batch of an append-once table (first complete attempt each), with ``batch_id``."""
    root = table_dir.rstrip("/")
    paths = []
    for name in list_folders(spark, root):
        if name.startswith("batch_id="):
            done = completed_attempt(spark, f"{root}/{name}")
            if done is not None:
                paths.append(done)
    if not paths:
        return spark.createDataFrame([], schema) if schema else None
    # Named in the schema, ids keep their text: Spark would read 007 from a folder name as the number 7.
    known = spark.read.parquet(paths[0]).schema.add("batch_id", "string").add("attempt", "string")
    return spark.read.schema(known).option("basePath", root).parquet(*paths).drop("attempt")
