"""Spark session settings and shared working folders.

Jobs that cut lineage or write outputs do so under the folder the cluster
names in ``spark.checkpoint.dir``. That setting is read from the session; a
private temporary folder is only chosen when it is unset (local runs, tests).
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.centerline.outputDir"
# Session key holding the private folder chosen when the cluster names no
# checkpoint folder. Spark does not let a running session set
# ``spark.checkpoint.dir`` itself, so the choice is kept under this key.
PRIVATE_DIR_CONF = "spark.centerline.checkpointDir"


def build_session(app_name: str = "centerline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; timestamps are handled as wall-clock values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it; otherwise picks a
    fresh private folder for this session (local runs and tests only) and
    records it in the session under ``PRIVATE_DIR_CONF``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(PRIVATE_DIR_CONF, None)
    if not root:
        root = tempfile.mkdtemp(prefix="centerline-")
        spark.conf.set(PRIVATE_DIR_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def output_root(spark: SparkSession) -> str:
    """Where jobs write their reports unless a caller passes a folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_root(spark), "outputs")


def new_run_dir(spark: SparkSession, kind: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    root = base or output_root(spark)
    return os.path.join(root, kind, uuid.uuid4().hex[:12])


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers on every executor.

    Zips the package once per session into a file on the driver and registers
    it with ``addPyFile``; Spark copies it to each executor. Needed
    only by jobs that run Python on executors (pandas UDFs).
    """
    import zipfile

    with _SHIPPING:
        app = spark.sparkContext.applicationId
        if app in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="centerline-package-"), "centerline.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
            for folder, dirs, files in os.walk(package_dir):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        spark.sparkContext.addPyFile(target)
        _SHIPPED.add(app)
