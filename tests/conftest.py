"""Shared fixtures: a local Spark session and the sample table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").appName("centerline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.centerline.outputDir", tempfile.mkdtemp(prefix="centerline-out-"))
    yield session


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        value = datetime.datetime.combine(value, datetime.time())
    if hasattr(value, "isoformat"):
        return str(value)[:19]
    return value


def rows_of(df) -> list[tuple]:
    """Rows of a Spark or pandas DataFrame as comparable tuples."""
    if hasattr(df, "toPandas"):
        records = [tuple(r) for r in df.collect()]
    else:
        records = [tuple(r) for r in df.itertuples(index=False, name=None)]
    return [tuple(_norm(v) for v in r) for r in records]


def assert_same_rows(actual, expected, columns=None):
    a = sorted(rows_of(actual), key=repr)
    e = sorted(rows_of(expected), key=repr)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), f"column counts differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6), (x, y)
            else:
                assert u == v, f"{x}\n!=\n{y}"
