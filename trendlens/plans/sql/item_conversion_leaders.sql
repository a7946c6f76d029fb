-- Items by credited clicks + 3 x saves over clean search rows with an item; top 50.
WITH r AS (
  SELECT q.item_id, q.user_id, c.item_id IS NOT NULL AS clicked, s.item_id IS NOT NULL AS saved
  FROM {{clean_searches}} q
  LEFT JOIN {{first_clicks}} c ON q.user_id = c.user_id AND q.item_id = c.item_id AND c.created_at >= q.created_at
  LEFT JOIN {{first_saves}} s ON q.user_id = s.user_id AND q.item_id = s.item_id AND s.created_at >= q.created_at
  WHERE q.item_id IS NOT NULL
)
SELECT item_id, CAST(count(*) AS BIGINT) AS search_rows,
       CAST(count(*) FILTER (WHERE clicked) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE saved) AS BIGINT) AS saves,
       CAST(count(DISTINCT CASE WHEN clicked OR saved THEN user_id END) AS BIGINT) AS users
FROM r GROUP BY item_id
ORDER BY count(*) FILTER (WHERE clicked) + 3 * count(*) FILTER (WHERE saved) DESC, item_id
LIMIT 50
