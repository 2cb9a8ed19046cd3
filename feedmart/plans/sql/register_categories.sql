-- New unmapped map rows for raw names of registered sources' news missing from the map.
WITH seen AS (
  SELECT DISTINCT n.source, n.raw_category FROM news n
  WHERE n.source IN (SELECT source FROM feed_sources WHERE source <> '')),
fresh AS (
  SELECT s.* FROM seen s
  WHERE NOT EXISTS (SELECT 1 FROM category_map m WHERE m.source = s.source AND m.raw_category = s.raw_category))
SELECT CAST((SELECT coalesce(max(map_id), 0) FROM category_map)
            + row_number() OVER (ORDER BY source, raw_category) AS BIGINT) AS map_id,
       source, raw_category, CAST(NULL AS BIGINT) AS category_id
FROM fresh
