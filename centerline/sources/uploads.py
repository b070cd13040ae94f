"""Landed uploads: file verdicts, change detection and the report batches.

Uploads arrive as rows already split into cells (``lead_rows`` for workbook
reports, ``call_rows`` for call CSV files) next to a listing of the landing
folder (``upload_files``). A report's batch is the rows of its accepted
files: the first detail sheet of each workbook, or every distinct line of
each CSV file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from centerline.functions.text import clean_text, file_extension, null_tokens_to_null
from centerline.spec import ReportSpec

# Load metadata carried next to the upload cells; never part of an extract.
LOAD_COLUMNS = ("upload_file", "sheet_index", "sheet_name", "row_number", "line_number")

ACCEPTED = "accepted"
REJECTED = "rejected"
REASON_LEGACY = "unsupported legacy workbook"
REASON_WRONG_TYPE = "wrong file type"
REASON_NO_DETAIL = "no detail sheet"


def upload_columns(rows: DataFrame) -> list[str]:
    """The upload's own columns, in file order."""
    return [c for c in rows.columns if c not in LOAD_COLUMNS]


def upload_manifest(files: DataFrame) -> DataFrame:
    """A verdict and reason for every landed file, from its report and extension."""
    ext = file_extension("file_name")
    workbook_report = F.col("report_key").isin("cgm", "medadv")
    accepted = (workbook_report & (ext == "xlsx")) | ((F.col("report_key") == "ecp") & (ext == "csv"))
    return files.select(
        "file_path", "report_key", ext.alias("extension"),
        F.when(accepted, ACCEPTED).otherwise(REJECTED).alias("verdict"),
        F.when(accepted, "").when(workbook_report & (ext == "xls"), REASON_LEGACY)
         .otherwise(REASON_WRONG_TYPE).alias("reason"))


def accepted_files(files: DataFrame, spec: ReportSpec) -> DataFrame:
    """Paths of landed files of one report with the extension it reads."""
    return (files.where((F.col("report_key") == spec.key)
                        & (file_extension("file_name") == spec.accepted_extension))
                 .select(F.col("file_path").alias("upload_file")))


def changed_uploads(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed files that are new or changed since the ledger last saw them.

    A file is already processed when the ledger holds the same report, name
    and size; a same-named ledger entry with another size makes it changed.
    """
    keys = ["report_key", "file_name", "size_bytes"]
    seen = ledger.select(*keys).distinct()
    names = ledger.select("report_key", "file_name").distinct().withColumn("_known", F.lit(True))
    fresh = files.join(seen, keys, "left_anti")
    return (fresh.join(names, ["report_key", "file_name"], "left")
                 .select("file_path", "report_key", "file_name", "size_bytes",
                         F.when(F.col("_known"), "changed").otherwise("new").alias("status")))


def detail_sheets(lead_rows: DataFrame) -> DataFrame:
    """Per workbook, the position of its first sheet named like a detail sheet."""
    is_detail = F.lower(clean_text("sheet_name")).contains("detail")
    return (lead_rows.where(is_detail)
                     .groupBy("upload_file").agg(F.min("sheet_index").alias("sheet_index")))


def _null_cells(df: DataFrame, columns: list[str]) -> list:
    return [null_tokens_to_null(c).alias(c) for c in columns]


def lead_workbook_scan(lead_rows: DataFrame, files: DataFrame, spec: ReportSpec) -> DataFrame:
    """Detail rows of every accepted workbook of one report.

    Only each file's first detail sheet is read; files without one add no
    rows. Null tokens become null, all other text is kept as delivered.
    """
    cols = upload_columns(lead_rows)
    sheets = detail_sheets(lead_rows.join(accepted_files(files, spec), "upload_file", "left_semi"))
    batch = lead_rows.join(sheets, ["upload_file", "sheet_index"], "inner")
    return batch.select(*_null_cells(batch, cols), "upload_file",
                        F.col("row_number").cast("bigint").alias("row_number"))


def call_upload_scan(call_rows: DataFrame, files: DataFrame, spec: ReportSpec) -> DataFrame:
    """Every distinct line of the accepted call CSV files of one report.

    A file that arrived twice delivers each line twice; copies share their
    (file, line) key and are read once.
    """
    cols = upload_columns(call_rows)
    lines = call_rows.join(accepted_files(files, spec), "upload_file", "left_semi")
    lines = lines.dropDuplicates(["upload_file", "line_number"])
    return lines.select(*_null_cells(lines, cols), "upload_file",
                        F.col("line_number").cast("bigint").alias("line_number"))


def rejected_uploads(files: DataFrame, lead_rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """Files of one report that are not read, with the reason.

    Wrong extensions are judged from the listing; an accepted workbook with
    no detail sheet is rejected too.
    """
    manifest = upload_manifest(files.where(F.col("report_key") == spec.key))
    bad = manifest.where(F.col("verdict") == REJECTED).select("file_path", "reason")
    if spec.upload_kind != "workbook":
        return bad
    good = manifest.where(F.col("verdict") == ACCEPTED).select("file_path")
    sheets = detail_sheets(lead_rows).select(F.col("upload_file").alias("file_path"))
    no_detail = good.join(sheets, "file_path", "left_anti").withColumn("reason", F.lit(REASON_NO_DETAIL))
    return bad.unionByName(no_detail)
