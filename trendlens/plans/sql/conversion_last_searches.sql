-- Each distinct conversion next to the newest search of its user and item that is not later.
WITH c AS (
  SELECT DISTINCT 'click_out' AS source, created_at, user_id, item_id FROM click_out
  UNION ALL SELECT DISTINCT 'saved', created_at, user_id, item_id FROM saved
), pairs AS (
  SELECT c.*, s.created_at AS search_at, s.id AS search_id,
         row_number() OVER (PARTITION BY c.source, c.created_at, c.user_id, c.item_id ORDER BY s.created_at DESC NULLS LAST, s.id) AS pick
  FROM c LEFT JOIN {{clean_searches}} s ON s.user_id = c.user_id AND s.item_id = c.item_id AND s.created_at <= c.created_at
  WHERE c.user_id NOT IN (SELECT user_id FROM excluded_user_ids)
)
SELECT source, created_at, user_id, item_id, search_at, search_id FROM pairs WHERE pick = 1
