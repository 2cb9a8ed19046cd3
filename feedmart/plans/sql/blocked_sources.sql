-- Sources whose mark lies after 2025-06-15 00:00:00 UTC, with the files the load skips.
WITH m AS (
  SELECT s.source, max(n.pub_ts) AS mark,
         count(*) FILTER (WHERE n.pub_ts > TIMESTAMPTZ '2025-06-15 00:00:00+00') AS future_rows,
         coalesce(max(n.pub_ts) FILTER (WHERE n.pub_ts <= TIMESTAMPTZ '2025-06-15 00:00:00+00'),
                  TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ok
  FROM feed_sources s JOIN news n ON n.source = s.source
  WHERE s.source <> '' GROUP BY s.source)
SELECT m.source, m.mark, CAST(m.future_rows AS BIGINT) AS future_rows,
       CAST((SELECT count(*) FROM feed_files f WHERE f.source = m.source
             AND f.request_ts > m.ok AND f.request_ts <= m.mark) AS BIGINT) AS blocked_files
FROM m WHERE m.mark > TIMESTAMPTZ '2025-06-15 00:00:00+00'
