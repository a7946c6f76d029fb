-- Age of the newest row of each log at as_of, with warn after 12 h and error after 24 h.
WITH m AS (
  SELECT 'search_history' AS source, (SELECT max(created_at) FROM search_history) AS max_loaded_at
  UNION ALL SELECT 'search_area_history', (SELECT max(created_at) FROM search_area_history)
  UNION ALL SELECT 'click_out', (SELECT max(created_at) FROM click_out)
  UNION ALL SELECT 'saved', (SELECT max(created_at) FROM saved)
), a AS (
  SELECT source, max_loaded_at,
         CAST(floor((epoch_us(TIMESTAMPTZ '$as_of') - epoch_us(max_loaded_at)) / 1000000.0) AS BIGINT) AS age_seconds
  FROM m
)
SELECT source, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 86400 THEN 'error'
            WHEN age_seconds > 43200 THEN 'warn' ELSE 'pass' END AS status
FROM a
