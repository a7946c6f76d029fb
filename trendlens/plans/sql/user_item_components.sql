-- Connected groups of users and items linked by first clicks and saves.
WITH RECURSIVE e AS (
  SELECT DISTINCT user_id, item_id FROM (SELECT user_id, item_id FROM {{first_clicks}} a
                                          UNION ALL SELECT user_id, item_id FROM {{first_saves}} b) x
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
reach(user_id, comp) AS (
  SELECT user_id, user_id FROM e
  UNION
  SELECT e2.user_id, r.comp FROM reach r JOIN e e1 ON e1.user_id = r.user_id JOIN e e2 ON e2.item_id = e1.item_id
),
c AS (SELECT user_id, min(comp) AS component FROM reach GROUP BY user_id)
SELECT c.user_id, c.component, u.users, i.items
FROM c
JOIN (SELECT component, CAST(count(*) AS BIGINT) AS users FROM c GROUP BY component) u USING (component)
JOIN (SELECT c.component, CAST(count(DISTINCT e.item_id) AS BIGINT) AS items FROM c JOIN e USING (user_id)
      GROUP BY c.component) i USING (component)
