-- Every cleaned search row (no time window) with its UTC day.
SELECT id, user_id, item_id, created_at, text, is_image_area, CAST(timezone('UTC', created_at) AS DATE) AS day
FROM {{search_rows_all}} a
