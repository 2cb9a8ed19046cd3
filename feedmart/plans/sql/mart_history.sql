-- Published mart versions with their rows and the change of totals since the version before.
WITH published AS (
  SELECT *, lag(version_id) OVER (ORDER BY published_ts, version_id) AS previous_version_id
  FROM mart_versions WHERE published_ts IS NOT NULL
), last AS (
  SELECT * FROM mart_rows
  QUALIFY row_number() OVER (PARTITION BY version_id, category_id ORDER BY row_id DESC) = 1
)
SELECT p.version_id, p.as_of, p.published_ts, r.category_id, r.category_name, r.total_count,
       r.last_day_count, r.mean_daily_count, r.peak_date, r.monday_count, r.tuesday_count,
       r.wednesday_count, r.thursday_count, r.friday_count, r.saturday_count, r.sunday_count,
       p.previous_version_id, r.total_count - b.total_count AS total_change
FROM published p
JOIN last r ON r.version_id = p.version_id
LEFT JOIN last b ON b.version_id = p.previous_version_id AND b.category_id = r.category_id
