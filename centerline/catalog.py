"""Every job of the library by name, for the command line and schedulers.

Each job takes (spark, folder, **parameters) and returns a DataFrame; the
folder holds the stored tables, except for the readers of landed files
(``decode_workbooks``, ``workbook_rows``, ``scan_csv``), which take the
landing folder itself.
"""

from __future__ import annotations

from centerline.plans import (backfill, centers, cycle, dashboard, directory, ingest, insights, landing, logging_jobs,
                              report_run, reports, uploads)
from centerline.sources.csv_files import scan_csv
from centerline.sources.workbooks import decode_workbooks, workbook_rows
from centerline.streaming import totals

JOBS = {
    # Report runs and their parts
    "cgm_report_run": report_run.cgm_report_run,
    "ecp_report_run": report_run.ecp_report_run,
    "medadv_report_run": report_run.medadv_report_run,
    "admin_review_bundle": report_run.admin_review_bundle,
    "lead_workbook_scan": reports.lead_workbook_scan,
    "call_upload_scan": reports.call_upload_scan,
    "header_roles": reports.header_roles_table,
    "export_columns": reports.export_columns_table,
    "profile_lookup": reports.profile_lookup,
    "enriched_leads": reports.enriched_leads,
    "lead_payable_passthrough": reports.lead_payable_passthrough,
    "ecp_payable_by_duration": reports.ecp_payable_by_duration,
    "payable_audit": reports.payable_audit,
    "payable_counts": reports.payable_counts,
    "disposition_summary": reports.disposition_summary,
    "batch_totals": reports.batch_totals,
    "missing_email_centers": reports.missing_email_centers,
    "unknown_identifier_rows": reports.unknown_identifier_rows,
    "duplicate_leads": reports.duplicate_leads,
    "exception_report": reports.exception_report,
    "review_kpis": reports.review_kpis,
    "export_file_names": reports.export_file_names,
    "center_scorecard": reports.center_scorecard,
    "center_exports": report_run.center_exports,
    "extract_sizes": report_run.extract_sizes,
    "center_directory_update_history": directory.center_directory_update_history,
    "leads_sold_twice": reports.leads_sold_twice,
    "reporting_cycle": cycle.reporting_cycle,
    "run_history_backfill": backfill.run_history_backfill,
    "landing_folder_reports": landing.landing_folder_reports,
    "center_dispositions": reports.center_dispositions,
    "batch_history": reports.batch_history,
    "performance_series": reports.performance_series,
    "delivery_manifest": reports.delivery_manifest,
    "delivery_queue": reports.delivery_queue,
    "outbox_messages": reports.outbox_messages,
    "upload_preview": reports.upload_preview,
    "cross_report_center_totals": reports.cross_report_center_totals,
    # Landing folder, ingest and logging
    "decode_workbooks": decode_workbooks,
    "workbook_rows": workbook_rows,
    "scan_csv": scan_csv,
    "upload_manifest": uploads.upload_manifest,
    "changed_uploads": uploads.changed_uploads,
    "incremental_report_ingest": ingest.incremental_report_ingest,
    "report_run_logging": logging_jobs.report_run_logging,
    # Dashboards
    "run_log_typed": dashboard.run_log_typed,
    "center_log_typed": dashboard.center_log_typed,
    "error_log_typed": dashboard.error_log_typed,
    "logs_in_range": dashboard.logs_in_range,
    "daily_activity": dashboard.daily_activity,
    "runs_by_report": dashboard.runs_by_report,
    "emails_by_report": dashboard.emails_by_report,
    "top_centers": dashboard.top_centers,
    "recent_runs": dashboard.recent_runs,
    "recent_errors": dashboard.recent_errors,
    "dashboard_kpis": dashboard.dashboard_kpis,
    "dashboard_refresh": dashboard.dashboard_refresh,
    "duplicate_log_runs": dashboard.duplicate_log_runs,
    # Centers
    "profile_by_name": centers.profile_by_name,
    "center_history": centers.center_history,
    "center_errors": centers.center_errors,
    "center_alerts": centers.center_alerts,
    "center_recent_history": centers.center_recent_history,
    "center_recent_errors": centers.center_recent_errors,
    "center_drilldown": centers.center_drilldown,
    "orphaned_center_history": centers.orphaned_center_history,
    # Directory
    "profiles_clean": directory.profiles_clean,
    "profile_search": directory.profile_search,
    "profile_mapping": directory.profile_mapping,
    "profile_fields": directory.profile_fields,
    "profile_identifiers": directory.profile_identifiers,
    "upsert_profiles": directory.upsert_profiles,
    "update_profiles": directory.update_profiles,
    "delete_profiles": directory.delete_profiles,
    "identifier_conflicts": directory.identifier_conflicts,
    "center_identity_groups": directory.center_identity_groups,
    "profile_snapshot_write": directory.profile_snapshot_write,
    "center_directory_update": directory.center_directory_update,
    # Analytics and streams
    "approx_distinct_callers": insights.approx_distinct_callers,
    "approx_duration_quantiles": insights.approx_duration_quantiles,
    "payable_propensity_model": insights.payable_propensity_model,
    "streaming_call_center_totals": totals.streaming_call_center_totals,
    "streaming_error_counts": totals.streaming_error_counts,
}
