-- Links carried by two or more news rows.
SELECT link, CAST(count(*) AS BIGINT) AS news_count, CAST(count(DISTINCT source) AS BIGINT) AS source_count,
       min(pub_ts) AS first_pub_ts, max(pub_ts) AS last_pub_ts
FROM news GROUP BY link HAVING count(*) >= 2
