-- Raw names mapped by two or more sources to two or more categories.
SELECT raw_category, CAST(count(DISTINCT source) AS BIGINT) AS source_count,
       list_sort(list_distinct(list(category_id))) AS category_ids
FROM category_map WHERE category_id IS NOT NULL
GROUP BY raw_category
HAVING count(DISTINCT source) >= 2 AND count(DISTINCT category_id) >= 2
