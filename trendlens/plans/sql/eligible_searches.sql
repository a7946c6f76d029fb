-- Known, non-excluded users inside the search window (NOT IN keeps SQL's NULL rules).
SELECT created_at, user_id, item_id, text, search_image_url, is_image_area
FROM {{unified_searches}} u
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM excluded_user_ids)
  AND created_at >= TIMESTAMPTZ '$as_of' - INTERVAL ($lookback_hours) HOUR $cut
