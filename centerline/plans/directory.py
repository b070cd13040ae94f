"""Center directory jobs: clean reads, searches, layouts, edits and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centerline.operators import centers as C
from centerline.operators import directory as Dir
from centerline.sources.sinks import read_snapshot, write_snapshot
from centerline.session import output_root
from centerline.sources.profiles import clean_profiles
from centerline.sources.tables import read_table
from centerline.spec import report_spec

import os


def profiles_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The directory with every value trimmed, as all other jobs see it."""
    return clean_profiles(read_table(spark, base_dir, "center_profiles"))


def _changes(spark, base_dir):
    return read_table(spark, base_dir, "profile_changes")


def profile_search(spark: SparkSession, base_dir: str, q: str = "") -> DataFrame:
    """Directory rows where any field contains ``q``, ignoring case."""
    return Dir.search_profiles(profiles_clean(spark, base_dir), q).select("profile_id", "CenterName")


def profile_mapping(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Every center's contact fields next to one report's identifier."""
    return Dir.profile_mapping(profiles_clean(spark, base_dir), report_spec(report_key).profile_column)


def profile_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each center's basic and payment details as labelled rows."""
    return Dir.profile_fields(C.center_profiles_by_name(profiles_clean(spark, base_dir)))


def profile_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each center's identifier and dialed number per report line."""
    return Dir.profile_identifiers(C.center_profiles_by_name(profiles_clean(spark, base_dir)))


def upsert_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The directory after the change feed's add requests."""
    return Dir.upsert_profiles(profiles_clean(spark, base_dir), _changes(spark, base_dir))


def update_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The directory after the change feed's edit requests."""
    return Dir.update_profiles(profiles_clean(spark, base_dir), _changes(spark, base_dir))


def delete_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The directory after the change feed's delete requests."""
    return Dir.delete_profiles(profiles_clean(spark, base_dir), _changes(spark, base_dir))


def identifier_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers claimed by several directory rows, and the winner."""
    return Dir.identifier_conflicts(profiles_clean(spark, base_dir))


def center_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directory rows grouped by shared identifiers or team email, transitively."""
    return Dir.identity_groups(profiles_clean(spark, base_dir))


def profile_snapshot_write(spark: SparkSession, base_dir: str,
                           table_dir: str | None = None) -> DataFrame:
    """Store the directory as a new snapshot and return it as read back."""
    table_dir = table_dir or os.path.join(output_root(spark), "center_profiles")
    write_snapshot(Dir.conform_snapshot(read_table(spark, base_dir, "center_profiles")), table_dir)
    return read_snapshot(spark, table_dir)


def center_directory_update(spark: SparkSession, base_dir: str,
                            table_dir: str | None = None) -> DataFrame:
    """Apply the change feed in order and store the result as a new directory snapshot.

    The previous snapshot stays readable until the new one is complete.
    """
    from centerline.operators.directory_feed import apply_change_feed

    table_dir = table_dir or os.path.join(output_root(spark), "center_directory")
    result = apply_change_feed(profiles_clean(spark, base_dir), _changes(spark, base_dir))
    write_snapshot(Dir.conform_snapshot(result), table_dir)
    return read_snapshot(spark, table_dir)


def center_directory_update_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which directory rows each change of the feed added, changed, replaced or removed."""
    from centerline.operators.directory_feed import change_effects

    return change_effects(profiles_clean(spark, base_dir), _changes(spark, base_dir))
