-- Category-map rows whose category is NULL or still exists.
SELECT map_id, source, raw_category, category_id FROM category_map
WHERE category_id IS NULL OR category_id IN (SELECT category_id FROM news_categories)
