"""Reading the stored tables from a folder.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of files). A
table that does not exist reads as no rows with its known columns, so jobs
over a fresh installation see empty logs rather than failing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from centerline.sources.sinks import path_exists

PROFILE_FIELDS = (
    "CenterName", "Country", "Address", "Phone", "ContactPerson", "CommunicationPreference",
    "TeamEmail", "Campaign", "PaymentSource", "PaymentEmail", "PaymentDetails",
    "CGMIdentifier", "CGMDID", "ECPIdentifier", "ECPDID", "BGMIdentifier", "BGMDID",
    "MAIdentifier", "MADID", "Notes", "Active",
)

_PROFILE_COLS = ", ".join(f"`{c}` string" for c in PROFILE_FIELDS)

KNOWN_SCHEMAS = {
    "center_profiles": f"profile_id bigint, {_PROFILE_COLS}",
    "profile_changes": f"change_id bigint, changed_at timestamp, action string, "
                       f"profile_id bigint, {_PROFILE_COLS}",
    "upload_files": "file_path string, report_key string, file_name string, size_bytes bigint, "
                    "modified_at timestamp, landed_at timestamp",
    "processed_files": "batch_id string, report_key string, file_name string, "
                       "size_bytes bigint, processed_at timestamp",
    "run_logs": "sheet_row bigint, Timestamp string, ReportType string, TotalRows string, "
                "PayableLeads string, Centers string, EmailsSent string, Mode string, "
                "MissingEmails string",
    "center_logs": "sheet_row bigint, Timestamp string, ReportType string, CenterName string, "
                   "Identifier string, TotalRows string, PayableLeads string, Email string, "
                   "MissingEmail string, Mode string",
    "error_logs": "sheet_row bigint, Timestamp string, ReportType string, ErrorType string, "
                  "Details string, Count string, Mode string",
    "lead_rows": "CallId string, LeadSource string, FirstName string, LastName string, "
                 "Phone string, State string, CreatedDate string, Payable string, "
                 "PaidAmount string, Duration string, Disposition string, AssignedTo string, "
                 "DiabeticOnMedicare string, Notes string, upload_file string, "
                 "sheet_index bigint, sheet_name string, row_number bigint",
    "call_rows": "CallId string, CallDate string, SubId string, Campaign string, Buyer string, "
                 "FromNumber string, ToNumber string, State string, Disposition string, "
                 "Tags string, Duration string, Agent string, PaidAmount string, "
                 "upload_file string, line_number bigint",
    "raw_uploads": "file_path string, report_key string, file_name string, landed_at timestamp, content binary",
}


def conform_table(df: DataFrame, expected: list[str]) -> DataFrame:
    """Exactly the expected columns, in order, from a table whose header drifted.

    Each expected column takes the column of the same name, else the leftmost
    column whose name starts with it (so ``Notes_1`` can stand in for
    ``Notes``); a column that is absent reads as empty text. Other columns
    are dropped.
    """
    from pyspark.sql import functions as F

    from centerline.operators.roles import conform_names

    mapping = conform_names(df.columns, expected)
    return df.select(*[(F.col(f"`{mapping[c]}`") if mapping[c] else F.lit("")).alias(c)
                       for c in expected])


def table_columns(name: str) -> list[str]:
    """Column names of a known table, in order."""
    return [part.strip().split(" ")[0].strip("`") for part in KNOWN_SCHEMAS[name].split(",")]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table; an absent table is empty with its known columns."""
    path = table_path(base_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if name in KNOWN_SCHEMAS and not path_exists(spark, path):
            return spark.createDataFrame([], KNOWN_SCHEMAS[name])
        raise
