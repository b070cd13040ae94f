SELECT file_path, report_key, (CASE WHEN strpos(file_name, '.') > 0 THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) ELSE '' END) AS extension,
  CASE WHEN (report_key IN ('cgm', 'medadv') AND (CASE WHEN strpos(file_name, '.') > 0 THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) ELSE '' END) = 'xlsx') OR (report_key = 'ecp' AND (CASE WHEN strpos(file_name, '.') > 0 THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) ELSE '' END) = 'csv') THEN 'accepted' ELSE 'rejected' END AS verdict,
  CASE WHEN (report_key IN ('cgm', 'medadv') AND (CASE WHEN strpos(file_name, '.') > 0 THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) ELSE '' END) = 'xlsx') OR (report_key = 'ecp' AND (CASE WHEN strpos(file_name, '.') > 0 THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) ELSE '' END) = 'csv') THEN ''
       WHEN report_key IN ('cgm', 'medadv') AND (CASE WHEN strpos(file_name, '.') > 0 THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) ELSE '' END) = 'xls' THEN 'unsupported legacy workbook'
       ELSE 'wrong file type' END AS reason
FROM upload_files
