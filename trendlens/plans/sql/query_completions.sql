WITH texts AS (
  SELECT text, count(DISTINCT user_id) AS users FROM {{search_rows_all}} GROUP BY text HAVING count(DISTINCT user_id) >= 2
), prefixes AS (
  SELECT substring(text, 1, n::INT) AS prefix, text AS completion, users FROM texts, unnest(range(1, length(text))) t(n)
)
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY users DESC, completion))::INT AS rank, completion, users
FROM prefixes QUALIFY rank <= 10
