-- Every search key with its first clicks and first saves counted from one list of conversions.
WITH conversions AS (
  SELECT user_id, item_id, created_at, 1 AS click, 0 AS save FROM {{first_clicks}}
  UNION ALL
  SELECT user_id, item_id, created_at, 0, 1 FROM {{first_saves}}
),
rows_of_keys AS (SELECT * FROM {{clean_searches}}),
credited AS (
  SELECT r.id, sum(v.click) AS clicks, sum(v.save) AS saves
  FROM rows_of_keys r JOIN conversions v USING (user_id, item_id)
  WHERE r.created_at <= v.created_at
  GROUP BY ALL
),
keys AS (SELECT id, any_value(user_id) AS user_id, any_value(text) AS text, max(is_image_area::INT) = 1 AS is_image_area FROM rows_of_keys GROUP BY id)
SELECT id, user_id, text, is_image_area,
       coalesce(clicks, 0)::BIGINT AS num_click_out_events,
       coalesce(saves, 0)::BIGINT AS num_save_events
FROM keys LEFT JOIN credited USING (id)
