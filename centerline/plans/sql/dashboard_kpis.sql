WITH r AS (SELECT sheet_row, try_strptime(regexp_replace(Timestamp, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M']) AS Timestamp, ReportType, CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(TotalRows, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(TotalRows, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END)) AS BIGINT) AS TotalRows,
       CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(PayableLeads, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(PayableLeads, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END)) AS BIGINT) AS PayableLeads, CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Centers, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(Centers, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END)) AS BIGINT) AS Centers, CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(EmailsSent, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(EmailsSent, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END)) AS BIGINT) AS EmailsSent,
       Mode, CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(MissingEmails, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(MissingEmails, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END)) AS BIGINT) AS MissingEmails FROM run_logs), e AS (SELECT sheet_row, try_strptime(regexp_replace(Timestamp, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M']) AS Timestamp, ReportType, ErrorType, Details,
       CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Count, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(Count, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END)) AS BIGINT) AS Count, Mode FROM error_logs)
SELECT 'All time' AS Range, count(*) AS TotalRuns, coalesce(sum(TotalRows), 0) AS TotalLeads,
       coalesce(sum(PayableLeads), 0) AS PayableLeads, (printf('%.1f', CASE WHEN coalesce(sum(TotalRows), 0) = 0 THEN 0.0 ELSE CAST(coalesce(sum(PayableLeads), 0) AS DOUBLE) / coalesce(sum(TotalRows), 0) * 100 END) || '%') AS ConversionRate,
       coalesce(sum(EmailsSent), 0) AS EmailsSent, coalesce(strftime(max(Timestamp), '%Y-%m-%d %H:%M'), 'N/A') AS LastRun,
       coalesce(sum(MissingEmails), 0) AS MissingEmails,
       (SELECT coalesce(sum(Count), 0) FROM e WHERE TRUE) AS LoggedErrors,
       count(*) FILTER (WHERE Mode = 'LIVE') AS LiveRuns
FROM r WHERE TRUE
UNION ALL
SELECT 'Last 7 days' AS Range, count(*) AS TotalRuns, coalesce(sum(TotalRows), 0) AS TotalLeads,
       coalesce(sum(PayableLeads), 0) AS PayableLeads, (printf('%.1f', CASE WHEN coalesce(sum(TotalRows), 0) = 0 THEN 0.0 ELSE CAST(coalesce(sum(PayableLeads), 0) AS DOUBLE) / coalesce(sum(TotalRows), 0) * 100 END) || '%') AS ConversionRate,
       coalesce(sum(EmailsSent), 0) AS EmailsSent, coalesce(strftime(max(Timestamp), '%Y-%m-%d %H:%M'), 'N/A') AS LastRun,
       coalesce(sum(MissingEmails), 0) AS MissingEmails,
       (SELECT coalesce(sum(Count), 0) FROM e WHERE Timestamp >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 7 DAY) AS LoggedErrors,
       count(*) FILTER (WHERE Mode = 'LIVE') AS LiveRuns
FROM r WHERE Timestamp >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 7 DAY
UNION ALL
SELECT 'Last 30 days' AS Range, count(*) AS TotalRuns, coalesce(sum(TotalRows), 0) AS TotalLeads,
       coalesce(sum(PayableLeads), 0) AS PayableLeads, (printf('%.1f', CASE WHEN coalesce(sum(TotalRows), 0) = 0 THEN 0.0 ELSE CAST(coalesce(sum(PayableLeads), 0) AS DOUBLE) / coalesce(sum(TotalRows), 0) * 100 END) || '%') AS ConversionRate,
       coalesce(sum(EmailsSent), 0) AS EmailsSent, coalesce(strftime(max(Timestamp), '%Y-%m-%d %H:%M'), 'N/A') AS LastRun,
       coalesce(sum(MissingEmails), 0) AS MissingEmails,
       (SELECT coalesce(sum(Count), 0) FROM e WHERE Timestamp >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY) AS LoggedErrors,
       count(*) FILTER (WHERE Mode = 'LIVE') AS LiveRuns
FROM r WHERE Timestamp >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY
