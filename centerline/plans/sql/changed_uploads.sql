SELECT u.file_path, u.report_key, u.file_name, u.size_bytes,
  CASE WHEN EXISTS (SELECT 1 FROM processed_files p WHERE p.report_key = u.report_key AND p.file_name = u.file_name) THEN 'changed' ELSE 'new' END AS status
FROM upload_files u
WHERE NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.report_key = u.report_key AND p.file_name = u.file_name AND p.size_bytes = u.size_bytes)
