-- Earliest in-window click per user and item.
SELECT user_id, item_id, min(created_at) AS created_at
FROM click_out
WHERE user_id NOT IN (SELECT user_id FROM excluded_user_ids)
  AND created_at >= TIMESTAMPTZ '$as_of' - INTERVAL ($attribution_hours) HOUR $cut
GROUP BY user_id, item_id
