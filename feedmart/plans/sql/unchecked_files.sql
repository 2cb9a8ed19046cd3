-- Manifest files without check rows, and check rows without manifest files.
SELECT f.file_id, 'no_check' AS kind, f.file_name, f.source, f.request_ts FROM feed_files f
WHERE NOT EXISTS (SELECT 1 FROM file_checks c WHERE c.file_id = f.file_id)
UNION ALL
SELECT DISTINCT c.file_id, 'orphan_check', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ)
FROM file_checks c WHERE NOT EXISTS (SELECT 1 FROM feed_files f WHERE f.file_id = c.file_id)
