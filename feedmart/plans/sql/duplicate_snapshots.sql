-- Stored, non-empty files whose bytes equal those of the source's previous such file.
WITH stored AS (
    SELECT f.file_id, f.source, s.body
    FROM feed_snapshots s JOIN feed_files f ON s.file_name = f.file_name
    WHERE octet_length(s.body) > 0
), ordered AS (
    SELECT file_id, source, body,
           lag(file_id) OVER (PARTITION BY source ORDER BY file_id) AS previous_file_id,
           lag(body) OVER (PARTITION BY source ORDER BY file_id) AS previous_body
    FROM stored
)
SELECT file_id, source, previous_file_id, CAST(octet_length(body) AS BIGINT) AS byte_length
FROM ordered
WHERE body = previous_body
