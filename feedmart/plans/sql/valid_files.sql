-- Manifest files with a check row whose three flags are all true.
SELECT f.file_id, f.file_name, f.source, f.request_ts FROM feed_files f
WHERE EXISTS (SELECT 1 FROM file_checks c WHERE c.file_id = f.file_id
              AND c.file_exists AND c.not_empty AND c.format_ok)
