"""Every job that has reference SQL returns exactly what the SQL returns.

The SQL beside the jobs states each result over the stored tables; DuckDB
runs it over the same Parquet files and the Spark job must match row for
row (order aside), on the regular sample and on the one with odd rows.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from centerline.plans import (centers, directory, report_run,
                              reports, uploads)
from centerline.streaming import totals
from tests.conftest import assert_same_rows, data_dir

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "centerline", "plans", "sql")

JOBS = {
    "profiles_clean": directory.profiles_clean,
    "profile_by_name": centers.profile_by_name,
    "profile_lookup": reports.profile_lookup,
    "profile_mapping": directory.profile_mapping,
    "profile_search": directory.profile_search,
    "profile_fields": directory.profile_fields,
    "profile_identifiers": directory.profile_identifiers,
    "identifier_conflicts": directory.identifier_conflicts,
    "delete_profiles": directory.delete_profiles,
    "update_profiles": directory.update_profiles,
    "upsert_profiles": directory.upsert_profiles,
    "upload_manifest": uploads.upload_manifest,
    "changed_uploads": uploads.changed_uploads,
    "lead_workbook_scan": reports.lead_workbook_scan,
    "call_upload_scan": reports.call_upload_scan,
    "cgm_report_run": lambda s, d: reports.report_run_summary(s, d, "cgm"),
    "ecp_report_run": lambda s, d: reports.report_run_summary(s, d, "ecp"),
    "medadv_report_run": lambda s, d: reports.report_run_summary(s, d, "medadv"),
    "enriched_leads": reports.enriched_leads,
    "disposition_summary": reports.disposition_summary,
    "missing_email_centers": reports.missing_email_centers,
    "unknown_identifier_rows": reports.unknown_identifier_rows,
    "duplicate_leads": reports.duplicate_leads,
    "exception_report": reports.exception_report,
    "export_file_names": reports.export_file_names,
    "delivery_manifest": reports.delivery_manifest,
    "delivery_queue": reports.delivery_queue,
    "outbox_messages": reports.outbox_messages,
    "header_roles": reports.header_roles_table,
    "export_columns": reports.export_columns_table,
    "batch_totals": reports.batch_totals,
    "payable_counts": reports.payable_counts,
    "cross_report_center_totals": reports.cross_report_center_totals,
    "center_scorecard": reports.center_scorecard,
    "lead_payable_passthrough": reports.lead_payable_passthrough,
    "upload_preview": reports.upload_preview,
    "center_history": centers.center_history,
    "center_errors": centers.center_errors,
    "center_recent_history": centers.center_recent_history,
    "center_recent_errors": centers.center_recent_errors,
    "orphaned_center_history": centers.orphaned_center_history,
    "center_alerts": centers.center_alerts,
    "center_drilldown": centers.center_drilldown,
    "review_kpis": reports.review_kpis,
    "batch_history": reports.batch_history,
    "performance_series": reports.performance_series,
    "center_dispositions": reports.center_dispositions,
    "ecp_payable_by_duration": reports.ecp_payable_by_duration,
    "payable_audit": reports.payable_audit,
    "center_exports": report_run.center_exports,
    "profile_snapshot_write": directory.profile_snapshot_write,
    "streaming_call_center_totals": totals.streaming_call_center_totals,
    "streaming_error_counts": totals.streaming_error_counts,
    "admin_review_bundle": report_run.admin_review_bundle,
}

TABLES = ("center_profiles", "profile_changes", "lead_rows", "call_rows", "upload_files",
          "processed_files", "run_logs", "center_logs", "error_logs")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, scale, name):
    path = os.path.join(SQL_DIR, name + ".sql")
    if not os.path.exists(path):
        pytest.skip("no reference SQL")
    base = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    with open(path, encoding="utf-8") as fh:
        sql = fh.read()
    expected = duck(base).sql(sql).df()
    actual = JOBS[name](spark, base)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
