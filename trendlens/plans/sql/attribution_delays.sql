-- Nearest-rank percentiles of the delay per search type.
WITH d AS (
  SELECT is_image_area, delay,
         row_number() OVER (PARTITION BY is_image_area ORDER BY delay) AS rn,
         count(*) OVER (PARTITION BY is_image_area) AS n
  FROM {{credited_clicks}} x
)
SELECT is_image_area, CAST(max(n) AS BIGINT) AS rows,
       CAST(min(delay) FILTER (WHERE rn >= ceil(n * 0.5)) AS BIGINT) AS p50,
       CAST(min(delay) FILTER (WHERE rn >= ceil(n * 0.9)) AS BIGINT) AS p90,
       CAST(min(delay) FILTER (WHERE rn >= ceil(n * 0.99)) AS BIGINT) AS p99
FROM d GROUP BY is_image_area
