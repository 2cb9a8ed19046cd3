-- Every file name of the manifest or the store, where it occurs and whether it follows the naming rule.
WITH m AS (SELECT file_name, file_id, source, request_ts FROM feed_files),
s AS (SELECT DISTINCT file_name FROM feed_snapshots)
SELECT coalesce(m.file_name, s.file_name) AS file_name, m.file_id, m.source,
       m.file_name IS NOT NULL AS in_manifest, s.file_name IS NOT NULL AS in_store,
       CASE WHEN m.file_name IS NULL THEN NULL
            ELSE m.file_name = strftime(timezone('UTC', m.request_ts), '%Y-%m-%dT%H:%M:%S') || '-' || m.source || '.xml'
       END AS name_ok
FROM m FULL OUTER JOIN s ON m.file_name = s.file_name
