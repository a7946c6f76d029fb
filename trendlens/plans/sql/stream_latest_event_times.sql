SELECT source, max(created_at) AS max_created_at, CAST(count(*) AS BIGINT) AS rows
FROM (
  SELECT 'search_history' AS source, created_at FROM search_history
  UNION ALL SELECT 'search_area_history', created_at FROM search_area_history
  UNION ALL SELECT 'click_out', created_at FROM click_out
  UNION ALL SELECT 'saved', created_at FROM saved
) r GROUP BY source
