"""A report batch: the accepted upload rows of one report, classified and attributed.

Building a batch binds the report's roles to the upload headers, applies the
payable rule and joins the profile lookup. Everything a report run produces
fans out from this one DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from centerline.operators.lookup import enrich, profile_lookup, size_checked_broadcast
from centerline.operators.payable import apply_payable_rule
from centerline.operators.roles import header_roles
from centerline.sources.profiles import clean_profiles
from centerline.sources.tables import read_table
from centerline.sources.uploads import call_upload_scan, lead_workbook_scan, upload_columns
from centerline.spec import ReportSpec, report_spec


@dataclass
class ReportBatch:
    spec: ReportSpec
    raw: DataFrame
    enriched: DataFrame
    upload_cols: list[str]
    roles: dict = field(default_factory=dict)
    payable_column: str = "Payable"

    @property
    def row_key(self) -> str:
        return "line_number" if self.spec.upload_kind == "csv" else "row_number"

    @property
    def payable_added(self) -> bool:
        return self.spec.payable_rule == "passthrough" and self.roles.get("payable") is None


def scan_batch(spark: SparkSession, base_dir: str, spec: ReportSpec) -> DataFrame:
    """The rows a report reads: accepted files only, text as delivered."""
    files = read_table(spark, base_dir, "upload_files")
    if spec.upload_kind == "csv":
        return call_upload_scan(read_table(spark, base_dir, "call_rows"), files, spec)
    return lead_workbook_scan(read_table(spark, base_dir, "lead_rows"), files, spec)


def lookup_for(spark: SparkSession, base_dir: str, spec: ReportSpec) -> DataFrame:
    profiles = clean_profiles(read_table(spark, base_dir, "center_profiles"))
    return profile_lookup(profiles, spec.profile_column)


def classify(raw: DataFrame, spec: ReportSpec) -> tuple[DataFrame, list[str], dict, str]:
    cols = upload_columns(raw)
    roles = header_roles(cols, spec)
    if roles["identifier"] is None:
        raise ValueError(f"{spec.name}: no identifier column among {cols} "
                         f"(looked for {', '.join(spec.identifier_candidates)})")
    classified, payable_column = apply_payable_rule(raw, cols, spec, roles)
    return classified, cols, roles, payable_column


def build_batch(spark: SparkSession, base_dir: str, report_key: str,
                raw: DataFrame | None = None, lookup: DataFrame | None = None) -> ReportBatch:
    """Scan, classify and attribute one report's batch (lazily)."""
    spec = report_spec(report_key)
    raw = raw if raw is not None else scan_batch(spark, base_dir, spec)
    classified, cols, roles, payable_column = classify(raw, spec)
    lookup = lookup if lookup is not None else lookup_for(spark, base_dir, spec)
    enriched = enrich(classified, size_checked_broadcast(lookup), roles["identifier"])
    return ReportBatch(spec=spec, raw=raw, enriched=enriched, upload_cols=cols, roles=roles,
                       payable_column=payable_column)


def materialize(batch: ReportBatch, path: str) -> ReportBatch:
    """Write the enriched batch as a table and continue from the written copy.

    Every output of a run then reads columnar data instead of repeating the
    scan and join, and a lost executor only costs re-reading files.
    """
    spark = batch.enriched.sparkSession
    batch.enriched.write.mode("errorifexists").parquet(path)
    enriched = spark.read.parquet(path)
    raw = enriched.select(*batch.raw.columns)
    return ReportBatch(spec=batch.spec, raw=raw, enriched=enriched, upload_cols=batch.upload_cols,
                       roles=batch.roles, payable_column=batch.payable_column)
