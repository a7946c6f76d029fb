-- Rows of each log outside [$lo, as_of].
SELECT source, CAST(count(*) FILTER (WHERE created_at < TIMESTAMPTZ '$lo') AS BIGINT) AS below,
       CAST(count(*) FILTER (WHERE created_at > TIMESTAMPTZ '$as_of') AS BIGINT) AS above
FROM (
  SELECT 'search_history' AS source, created_at FROM search_history
  UNION ALL SELECT 'search_area_history', created_at FROM search_area_history
  UNION ALL SELECT 'click_out', created_at FROM click_out
  UNION ALL SELECT 'saved', created_at FROM saved
) r GROUP BY source
