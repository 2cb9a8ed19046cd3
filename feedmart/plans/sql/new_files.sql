-- Valid files of registered sources requested after the source's mark, ranked by file_id.
WITH marks AS (
  SELECT s.source, coalesce(max(n.pub_ts), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS mark
  FROM feed_sources s LEFT JOIN news n ON n.source = s.source
  WHERE s.source <> '' GROUP BY s.source),
valid AS (
  SELECT f.* FROM feed_files f
  WHERE EXISTS (SELECT 1 FROM file_checks c WHERE c.file_id = f.file_id
                AND c.file_exists AND c.not_empty AND c.format_ok))
SELECT v.source, v.file_id, v.file_name, v.request_ts, m.mark,
       CAST(row_number() OVER (PARTITION BY v.source ORDER BY v.file_id) AS INTEGER) AS file_rank
FROM valid v JOIN marks m ON v.source = m.source
WHERE v.request_ts > m.mark
