-- Daily conversions with no search of the same user and item at or before them.
WITH f AS (
  SELECT user_id, item_id, min(created_at) AS first_search FROM {{unified_searches}} u
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT 'click_out' AS source, created_at, user_id, item_id FROM click_out
  UNION ALL SELECT 'saved', created_at, user_id, item_id FROM saved
)
SELECT c.source, CAST(timezone('UTC', c.created_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS conversions,
       CAST(count(*) FILTER (WHERE f.first_search IS NULL OR f.first_search > c.created_at) AS BIGINT) AS orphans
FROM c LEFT JOIN f ON f.user_id = c.user_id AND f.item_id = c.item_id
GROUP BY 1, 2
