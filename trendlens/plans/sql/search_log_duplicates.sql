-- Groups of identical rows (NULL equal to NULL) per log.
SELECT source, created_at, user_id, item_id, text, image_url, CAST(count(*) AS BIGINT) AS copies
FROM (
  SELECT 'search_history' AS source, created_at, user_id, item_id, text, pin_image_url AS image_url FROM search_history
  UNION ALL SELECT 'search_area_history', created_at, user_id, item_id, text, original_image_url FROM search_area_history
  UNION ALL SELECT 'click_out', created_at, user_id, item_id, NULL, NULL FROM click_out
  UNION ALL SELECT 'saved', created_at, user_id, item_id, NULL, NULL FROM saved
) r
GROUP BY ALL HAVING count(*) > 1
