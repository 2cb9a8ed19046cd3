-- Manifest files with a check row whose not_empty is exactly false.
SELECT f.file_id, f.file_name, f.source, f.request_ts FROM feed_files f
WHERE EXISTS (SELECT 1 FROM file_checks c WHERE c.file_id = f.file_id AND c.not_empty IS NOT DISTINCT FROM false)
