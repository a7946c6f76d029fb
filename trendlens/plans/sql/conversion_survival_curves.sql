WITH searches AS (
  SELECT DISTINCT id, user_id, item_id, created_at, is_image_area FROM {{search_rows_all}} WHERE created_at < TIMESTAMPTZ '$as_of'
), conversions AS (
  SELECT user_id, item_id, created_at FROM click_out WHERE created_at < TIMESTAMPTZ '$as_of'
  UNION ALL
  SELECT user_id, item_id, created_at FROM saved WHERE created_at < TIMESTAMPTZ '$as_of'
), ends AS (
  SELECT s.id, s.created_at, s.is_image_area, min(c.created_at) AS converted_at
  FROM searches s LEFT JOIN conversions c ON s.user_id = c.user_id AND s.item_id = c.item_id AND c.created_at >= s.created_at
  GROUP BY ALL
), durations AS (
  SELECT is_image_area, converted_at IS NOT NULL AS converted,
    (epoch_us(coalesce(converted_at, TIMESTAMPTZ '$as_of')) - epoch_us(created_at)) // 1000000 AS seconds
  FROM ends
), steps AS (
  SELECT is_image_area, seconds, count(*) FILTER (converted) AS conversions,
    sum(count(*)) OVER (PARTITION BY is_image_area ORDER BY seconds DESC)::BIGINT AS at_risk
  FROM durations GROUP BY is_image_area, seconds
)
SELECT is_image_area, seconds, at_risk, conversions,
  product(1 - conversions / at_risk) OVER (PARTITION BY is_image_area ORDER BY seconds) AS unconverted
FROM steps WHERE conversions > 0
