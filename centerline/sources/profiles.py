"""The center directory as every job sees it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from centerline.functions.text import clean_text
from centerline.sources.tables import PROFILE_FIELDS


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """profile_id and the 21 profile fields, each trimmed, none null.

    Absent fields read as empty; no row is dropped, merged or reordered.
    """
    present = set(profiles.columns)
    cols = [F.col("profile_id").cast("bigint").alias("profile_id")]
    for name in PROFILE_FIELDS:
        cols.append((clean_text(name) if name in present else F.lit("")).alias(name))
    return profiles.select(*cols)
