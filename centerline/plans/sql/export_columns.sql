-- Per report, the columns a center's extract keeps: upload columns in order,
-- then the added payable columns; helper names dropped (ignoring case), for
-- the lead reports also the private and amount columns and the resolved
-- amount header; for ecp the column then at position 5 is dropped too.
WITH headers AS (
  SELECT CASE table_name WHEN 'lead_rows' THEN 'workbook' ELSE 'csv' END AS kind,
         ordinal_position AS pos, column_name AS header, lower(coalesce(regexp_replace(column_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS norm
  FROM information_schema.columns
  WHERE table_name IN ('lead_rows', 'call_rows')
    AND column_name NOT IN ('upload_file', 'sheet_index', 'sheet_name', 'row_number', 'line_number')),
candidates(report_key, kind, role, role_order, try_no, cand_no, cand) AS (VALUES
    ('cgm', 'workbook', 'identifier', 1, 1, 1, 'leadsource'),
    ('cgm', 'workbook', 'payable', 2, 1, 1, 'payable'),
    ('cgm', 'workbook', 'amount', 3, 1, 1, 'paidamount'),
    ('cgm', 'workbook', 'amount', 3, 1, 2, 'paid amount'),
    ('cgm', 'workbook', 'disposition', 4, 1, 1, 'disposition'),
    ('cgm', 'workbook', 'duration', 5, 1, 1, 'duration'),
    ('cgm', 'workbook', 'duplicate_key', 6, 1, 1, 'callid'),
    ('cgm', 'workbook', 'duplicate_key', 6, 2, 1, 'call id'),
    ('cgm', 'workbook', 'duplicate_key', 6, 3, 1, 'callshaperleadid'),
    ('cgm', 'workbook', 'duplicate_key', 6, 4, 1, 'lead id'),
    ('cgm', 'workbook', 'duplicate_key', 6, 5, 1, 'fromnumber'),
    ('cgm', 'workbook', 'duplicate_key', 6, 6, 1, 'phone'),
    ('cgm', 'workbook', 'duplicate_key', 6, 7, 1, 'phone number'),
    ('ecp', 'csv', 'identifier', 1, 1, 1, 'sub id'),
    ('ecp', 'csv', 'identifier', 1, 1, 2, 'subid'),
    ('ecp', 'csv', 'payable', 2, 1, 1, 'payable'),
    ('ecp', 'csv', 'amount', 3, 1, 1, 'paidamount'),
    ('ecp', 'csv', 'amount', 3, 1, 2, 'paid amount'),
    ('ecp', 'csv', 'disposition', 4, 1, 1, 'disposition'),
    ('ecp', 'csv', 'duration', 5, 1, 1, 'duration'),
    ('ecp', 'csv', 'duplicate_key', 6, 1, 1, 'callid'),
    ('ecp', 'csv', 'duplicate_key', 6, 2, 1, 'call id'),
    ('ecp', 'csv', 'duplicate_key', 6, 3, 1, 'callshaperleadid'),
    ('ecp', 'csv', 'duplicate_key', 6, 4, 1, 'lead id'),
    ('ecp', 'csv', 'duplicate_key', 6, 5, 1, 'fromnumber'),
    ('ecp', 'csv', 'duplicate_key', 6, 6, 1, 'phone'),
    ('ecp', 'csv', 'duplicate_key', 6, 7, 1, 'phone number'),
    ('medadv', 'workbook', 'identifier', 1, 1, 1, 'leadsource'),
    ('medadv', 'workbook', 'payable', 2, 1, 1, 'payable'),
    ('medadv', 'workbook', 'amount', 3, 1, 1, 'paidamount'),
    ('medadv', 'workbook', 'amount', 3, 1, 2, 'paid amount'),
    ('medadv', 'workbook', 'disposition', 4, 1, 1, 'disposition'),
    ('medadv', 'workbook', 'duration', 5, 1, 1, 'duration'),
    ('medadv', 'workbook', 'duplicate_key', 6, 1, 1, 'callid'),
    ('medadv', 'workbook', 'duplicate_key', 6, 2, 1, 'call id'),
    ('medadv', 'workbook', 'duplicate_key', 6, 3, 1, 'callshaperleadid'),
    ('medadv', 'workbook', 'duplicate_key', 6, 4, 1, 'lead id'),
    ('medadv', 'workbook', 'duplicate_key', 6, 5, 1, 'fromnumber'),
    ('medadv', 'workbook', 'duplicate_key', 6, 6, 1, 'phone'),
    ('medadv', 'workbook', 'duplicate_key', 6, 7, 1, 'phone number')),
exact AS (
  SELECT c.report_key, c.role, c.try_no, arg_min(h.header, c.cand_no * 1000000 - h.pos) AS header
  FROM candidates c JOIN headers h ON h.kind = c.kind AND h.norm = c.cand
  GROUP BY c.report_key, c.role, c.try_no),
inside AS (
  SELECT c.report_key, c.role, c.try_no, arg_min(h.header, c.cand_no * 1000000 + h.pos) AS header
  FROM candidates c JOIN headers h ON h.kind = c.kind AND contains(h.norm, c.cand)
  GROUP BY c.report_key, c.role, c.try_no),
tries AS (
  SELECT DISTINCT report_key, role, role_order, try_no FROM candidates),
resolved AS (
  SELECT t.report_key, t.role, t.role_order, t.try_no, coalesce(e.header, i.header) AS header
  FROM tries t
  LEFT JOIN exact e ON e.report_key = t.report_key AND e.role = t.role AND e.try_no = t.try_no
  LEFT JOIN inside i ON i.report_key = t.report_key AND i.role = t.role AND i.try_no = t.try_no),
roles AS (
  SELECT report_key, role, min(role_order) AS role_order,
         arg_min(header, try_no) FILTER (WHERE header IS NOT NULL) AS column_name
  FROM resolved GROUP BY report_key, role),
reports(report_key, kind) AS (VALUES ('cgm', 'workbook'), ('ecp', 'csv'), ('medadv', 'workbook')),
added(report_key, pos, column_name) AS (VALUES
    ('cgm', 1, 'Payable Audit Reason'), ('medadv', 1, 'Payable Audit Reason'),
    ('ecp', 1, 'Payable'), ('ecp', 2, 'Payable Audit Reason'), ('ecp', 3, 'Payable Duration Seconds')),
missing_payable AS (
  SELECT report_key, 0 AS pos, 'Payable' AS column_name FROM roles
  WHERE role = 'payable' AND column_name IS NULL AND report_key IN ('cgm', 'medadv')),
enriched AS (
  SELECT r.report_key, 0 AS part, h.pos, h.header AS column_name
  FROM reports r JOIN headers h ON h.kind = r.kind
  UNION ALL SELECT report_key, 1, pos, column_name FROM missing_payable
  UNION ALL SELECT report_key, 2, pos, column_name FROM added),
kept AS (
  SELECT e.report_key, e.column_name,
         row_number() OVER (PARTITION BY e.report_key ORDER BY e.part, e.pos) AS position
  FROM enriched e
  LEFT JOIN roles a ON a.report_key = e.report_key AND a.role = 'amount'
  WHERE lower(e.column_name) NOT IN ('identifier_normalized', 'identifier', 'centername', 'email', 'finalcentername', 'finalemail', 'profilenotes', 'contactperson')
    AND NOT (e.report_key IN ('cgm', 'medadv')
             AND (lower(e.column_name) IN ('paidamount', 'paid amount', 'diabeticonmedicare', 'diabetic on medicare', 'assignedto', 'assigned to')
                  OR lower(e.column_name) = lower(coalesce(a.column_name, '')))))
SELECT report_key,
       CAST(row_number() OVER (PARTITION BY report_key ORDER BY position) AS BIGINT) AS position,
       column_name
FROM kept
WHERE NOT (report_key = 'ecp' AND position = 5)
