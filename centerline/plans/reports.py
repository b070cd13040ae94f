"""Report jobs: one function per question asked of a report batch.

Each job takes a SparkSession and the folder holding the stored tables, and
returns a DataFrame. Parameters have the defaults the reporting screens use:
the CGM report, test mode on with no test address, and an empty CC.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from centerline.functions.messages import DEFAULT_HTML_TEMPLATE, DEFAULT_TEXT_TEMPLATE
from centerline.operators import delivery, extracts, quality, summary as summ
from centerline.operators.ordering import first_n, number_by_group_size
from centerline.operators.payable import AUDIT_REASON, DURATION_SECONDS, PAYABLE, WRITTEN_HEADERS, payable_flag
from centerline.operators.roles import ROLES, find_column, header_roles
from centerline.plans.report_batch import ReportBatch, build_batch, lookup_for, scan_batch
from centerline.session import new_run_dir
from centerline.sources.logs import typed_center_log
from centerline.sources.tables import read_table
from centerline.sources.uploads import upload_columns
from centerline.spec import REPORT_KEYS, report_spec

DEFAULT_AS_OF = "2025-07-01 00:00:00"


def seconds_label(as_of: str) -> str:
    """``as_of`` written as yyyy-MM-dd HH:mm:ss, whatever ISO form it came in."""
    from datetime import datetime

    return datetime.fromisoformat(as_of).strftime("%Y-%m-%d %H:%M:%S")


def report_summary(batch: ReportBatch, cc: str = "") -> DataFrame:
    return summ.center_summary(batch.enriched, batch.payable_column, batch.roles.get("amount"), cc)


# Scans and lookups -------------------------------------------------------

def lead_workbook_scan(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Detail rows of every accepted workbook of a lead report."""
    return scan_batch(spark, base_dir, report_spec(report_key))


def call_upload_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct line of every accepted call CSV file."""
    return scan_batch(spark, base_dir, report_spec("ecp"))


def profile_lookup(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Identifier -> center for one report; the lowest profile_id wins."""
    return lookup_for(spark, base_dir, report_spec(report_key))


def header_roles_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each report's roles bound to the upload's header names (null when absent)."""
    rows = []
    headers = {
        "workbook": upload_columns(read_table(spark, base_dir, "lead_rows")),
        "csv": upload_columns(read_table(spark, base_dir, "call_rows")),
    }
    for key in REPORT_KEYS:
        spec = report_spec(key)
        roles = header_roles(headers[spec.upload_kind], spec)
        rows += [(key, role, roles[role]) for role in ROLES]
    return spark.createDataFrame(rows, "report_key string, role string, column_name string")


def export_columns_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report, the columns a center's extract keeps, in order."""
    rows = []
    headers = {
        "workbook": upload_columns(read_table(spark, base_dir, "lead_rows")),
        "csv": upload_columns(read_table(spark, base_dir, "call_rows")),
    }
    for key in REPORT_KEYS:
        spec = report_spec(key)
        cols = headers[spec.upload_kind]
        roles = header_roles(cols, spec)
        payable_added = spec.payable_rule == "passthrough" and roles.get("payable") is None
        kept = extracts.export_columns(cols, spec, roles, payable_added)
        rows += [(key, i + 1, WRITTEN_HEADERS.get(name, name)) for i, name in enumerate(kept)]
    return spark.createDataFrame(rows, "report_key string, position bigint, column_name string")


# Row-level views -----------------------------------------------------------

def enriched_leads(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Every batch row with the owning center's name, email, notes and contact."""
    b = build_batch(spark, base_dir, report_key)
    return b.enriched.select("upload_file", F.col(b.row_key).alias("row_number"),
                             "Identifier_normalized", "FinalCenterName", "FinalEmail",
                             "ProfileNotes", "ContactPerson")


def lead_payable_passthrough(spark: SparkSession, base_dir: str,
                             report_key: str = "cgm") -> DataFrame:
    """Each lead's uploaded payable flag and where it came from."""
    b = build_batch(spark, base_dir, report_key)
    return b.enriched.select("upload_file", "row_number",
                             F.col(b.payable_column).alias("Payable"), AUDIT_REASON)


def ecp_payable_by_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's payable decision from its duration, with seconds and reason."""
    b = build_batch(spark, base_dir, "ecp")
    return b.enriched.select("upload_file", "line_number", PAYABLE, DURATION_SECONDS,
                             AUDIT_REASON)


def payable_audit(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Per row: identifier, center, payable value and the reason for it."""
    b = build_batch(spark, base_dir, report_key)
    seconds = (F.col(DURATION_SECONDS) if report_key == "ecp"
               else F.lit(None).cast("double"))
    return b.enriched.select("upload_file", F.col(b.row_key).alias("row_number"),
                             "Identifier_normalized", "FinalCenterName",
                             F.col(b.payable_column).alias("Payable"), AUDIT_REASON,
                             seconds.alias("PayableDurationSeconds"))


def unknown_identifier_rows(spark: SparkSession, base_dir: str,
                            report_key: str = "cgm") -> DataFrame:
    """Batch rows no center claims."""
    b = build_batch(spark, base_dir, report_key)
    return quality.unknown_identifier_rows(b.enriched, b.row_key, b.roles["identifier"])


def duplicate_leads(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Rows whose lead or call key repeats anywhere in the batch."""
    b = build_batch(spark, base_dir, report_key)
    return quality.duplicate_leads(b.raw, b.roles.get("duplicate_key"), b.row_key)


def upload_preview(spark: SparkSession, base_dir: str, report_key: str = "cgm",
                   n: int = 50) -> DataFrame:
    """The first rows of a batch in file order."""
    spec = report_spec(report_key)
    raw = scan_batch(spark, base_dir, spec)
    key = "line_number" if spec.upload_kind == "csv" else "row_number"
    top = first_n(raw.select("upload_file", key), [F.col("upload_file"), F.col(key)], n)
    return top.select("position", "upload_file", F.col(key).alias("row_number"))


# Summary-level views ----------------------------------------------------------

def report_run_summary(spark: SparkSession, base_dir: str, report_key: str,
                       cc: str = "") -> DataFrame:
    """The per-center summary of a report run, computed without writing outputs."""
    return report_summary(build_batch(spark, base_dir, report_key), cc)


def payable_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payable and not-payable rows of each report's batch."""
    parts = []
    for key in REPORT_KEYS:
        b = build_batch(spark, base_dir, key)
        counts = summ.payable_counts(b.enriched, b.payable_column)
        parts.append(counts.select(F.lit(key).alias("report_key"), "PayableY", "PayableN"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def disposition_summary(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Rows per identifier and disposition as uploaded."""
    b = build_batch(spark, base_dir, report_key)
    return summ.disposition_summary(b.enriched, b.roles.get("disposition"))


def batch_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline totals of each report run."""
    parts = []
    for key in REPORT_KEYS:
        totals = summ.batch_totals(report_run_summary(spark, base_dir, key))
        parts.append(totals.select(F.lit(key).alias("report_key"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leads_sold_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whom several centers supplied as payable leads, over all three reports."""
    payable = []
    for key in REPORT_KEYS:
        b = build_batch(spark, base_dir, key)
        phone = find_column(b.upload_cols, ("FromNumber",) if b.spec.upload_kind == "csv" else ("Phone",))
        payable.append(b.enriched.where(payable_flag(b.payable_column) == "Y").select(
            F.col(phone).alias("Phone"), "FinalCenterName", F.col(b.roles["amount"]).alias("PaidAmount")))
    return quality.sold_twice(reduce(DataFrame.unionByName, payable))


def missing_email_centers(spark: SparkSession, base_dir: str, report_key: str = "cgm",
                          cc: str = "") -> DataFrame:
    """Centers of a run that cannot receive their report."""
    return quality.missing_email_centers(report_run_summary(spark, base_dir, report_key, cc))


def exception_report(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Problems that block delivery in a run."""
    b = build_batch(spark, base_dir, report_key)
    return quality.exception_report(report_summary(b), b.enriched)


def review_kpis(spark: SparkSession, base_dir: str, report_key: str = "cgm",
                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The reviewer's headline figures of a run before sending."""
    b = build_batch(spark, base_dir, report_key)
    unknown = quality.unknown_identifier_rows(b.enriched, b.row_key, b.roles["identifier"])
    dups = quality.duplicate_leads(b.raw, b.roles.get("duplicate_key"), b.row_key)
    return quality.review_kpis(b.spec.name, seconds_label(as_of), report_summary(b), unknown, dups)


def export_file_names(spark: SparkSession, base_dir: str, report_key: str = "cgm",
                      extension: str = "xlsx") -> DataFrame:
    """Each center's extract file name."""
    return extracts.export_file_names(report_run_summary(spark, base_dir, report_key), extension)


def center_scorecard(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Seven labelled lines per center for the front of its extract."""
    return extracts.center_scorecard(report_run_summary(spark, base_dir, report_key),
                                     report_spec(report_key).name)


def delivery_manifest(spark: SparkSession, base_dir: str, report_key: str = "cgm",
                      cc: str = "") -> DataFrame:
    """Per identifier, the extract file and the figures its message needs."""
    return delivery.delivery_manifest(report_run_summary(spark, base_dir, report_key, cc), cc)


def delivery_queue(spark: SparkSession, base_dir: str, report_key: str = "cgm",
                   test_mode: bool = True, test_email: str = "", cc: str = "") -> DataFrame:
    """Who would receive each extract, and which centers lack an address."""
    manifest = delivery_manifest(spark, base_dir, report_key, cc)
    return delivery.delivery_queue(manifest, test_mode, test_email)


def outbox_messages(spark: SparkSession, base_dir: str, report_key: str = "cgm",
                    test_mode: bool = True, test_email: str = "", cc: str = "",
                    text_template: str = DEFAULT_TEXT_TEMPLATE, html_template: str = DEFAULT_HTML_TEMPLATE,
                    run_dir: str | None = None) -> DataFrame:
    """One prepared message per center, or the reason it is skipped, written as a table for whoever sends them."""
    manifest = delivery_manifest(spark, base_dir, report_key, cc)
    path = os.path.join(run_dir or new_run_dir(spark, f"{report_key}_outbox"), "outbox")
    delivery.outbox(manifest, report_spec(report_key).name, test_mode, test_email, text_template,
                    html_template).write.parquet(path)
    return spark.read.parquet(path)


def center_dispositions(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Disposition counts routed to the extract that owns them."""
    b = build_batch(spark, base_dir, report_key)
    names = extracts.export_file_names(report_summary(b))
    return extracts.center_dispositions(
        summ.disposition_summary(b.enriched, b.roles.get("disposition")), names)


def batch_history(spark: SparkSession, base_dir: str, report_key: str = "cgm") -> DataFrame:
    """Earlier center-log rows of this report for the run's identifiers."""
    log = typed_center_log(read_table(spark, base_dir, "center_logs"))
    return extracts.batch_history(log, report_run_summary(spark, base_dir, report_key),
                                  report_spec(report_key).name)


def performance_series(spark: SparkSession, base_dir: str, report_key: str = "cgm",
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each identifier's earlier runs, or the current run when it has none."""
    spec = report_spec(report_key)
    summary = report_run_summary(spark, base_dir, report_key)
    log = typed_center_log(read_table(spark, base_dir, "center_logs"))
    history = extracts.batch_history(log, summary, spec.name)
    return extracts.performance_series(history, summary, spec.name, as_of[:10])


def cross_report_center_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per named center and report: identifiers, rows, payable rows and amount paid."""
    parts = []
    for key in REPORT_KEYS:
        s = report_run_summary(spark, base_dir, key).where(F.col("CenterName") != "")
        parts.append(s.groupBy("CenterName").agg(
            F.count(F.lit(1)).alias("Identifiers"),
            F.sum("TotalRows").cast("bigint").alias("TotalRows"),
            F.sum("PayableY").cast("bigint").alias("PayableY"),
            F.sum("TotalPaidAmount").alias("TotalPaidAmount"))
            .select("CenterName", F.lit(key).alias("report_key"), "Identifiers", "TotalRows",
                    "PayableY", "TotalPaidAmount"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_rows(batch: ReportBatch) -> DataFrame:
    """Every batch row with its extract identifier and payables-first position, dealt over the tasks by extract."""
    keys, order = extracts.payables_first_order(batch.payable_column if batch.roles.get("payable")
                                                or batch.spec.payable_rule == "duration" else None,
                                                batch.roles.get("duration"), batch.row_key)
    rows = batch.enriched.withColumns({"Identifier": F.col("Identifier_normalized"), **keys})
    return number_by_group_size(rows, ["Identifier"], order).drop(*keys)
