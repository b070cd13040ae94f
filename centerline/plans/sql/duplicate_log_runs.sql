WITH g AS (
  SELECT *, min(sheet_row) OVER (PARTITION BY Timestamp, ReportType, TotalRows, PayableLeads, Centers, EmailsSent, Mode, MissingEmails) AS first_sheet_row
  FROM run_logs)
SELECT sheet_row, first_sheet_row, Timestamp, ReportType FROM g WHERE sheet_row <> first_sheet_row
