-- Both search logs as one relation with a common image column and an area flag.
SELECT created_at, user_id, item_id, text, pin_image_url AS search_image_url, false AS is_image_area
FROM search_history WHERE $pin_rows
UNION ALL
SELECT created_at, user_id, item_id, text, original_image_url AS search_image_url, true AS is_image_area
FROM search_area_history WHERE $area_rows
