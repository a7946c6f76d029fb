SELECT id, CAST(count(*) FILTER (WHERE NOT is_image_area) AS BIGINT) AS text_rows,
       CAST(count(*) FILTER (WHERE is_image_area) AS BIGINT) AS area_rows
FROM {{clean_searches}} c GROUP BY id
HAVING count(*) FILTER (WHERE NOT is_image_area) > 0 AND count(*) FILTER (WHERE is_image_area) > 0
