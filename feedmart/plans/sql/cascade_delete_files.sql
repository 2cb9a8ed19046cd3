-- News surviving the deletion of manifest files requested before 2025-02-01.
SELECT news_id, source, file_id, raw_category, title, link, description, pub_ts FROM news
WHERE file_id NOT IN (SELECT file_id FROM feed_files WHERE request_ts < TIMESTAMPTZ '2025-02-01 00:00:00+00')
