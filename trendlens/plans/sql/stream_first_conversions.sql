-- Earliest time and rows per (log, user, item) over all rows of accounts not excluded.
SELECT source, user_id, item_id, min(created_at) AS created_at, CAST(count(*) AS BIGINT) AS events
FROM (
  SELECT 'click_out' AS source, created_at, user_id, item_id FROM click_out
  WHERE user_id NOT IN (SELECT user_id FROM excluded_user_ids)
  UNION ALL
  SELECT 'saved', created_at, user_id, item_id FROM saved WHERE user_id NOT IN (SELECT user_id FROM excluded_user_ids)
) r GROUP BY 1, 2, 3
