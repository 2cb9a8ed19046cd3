-- Named sources in registry order, flagging names equal up to case.
SELECT source_id, source, url, source_ord,
       CAST(row_number() OVER (ORDER BY source_ord, source_id) AS INTEGER) AS ord_rank,
       count(*) OVER (PARTITION BY lower(source)) > 1 AS alias_clash
FROM feed_sources WHERE source <> ''
