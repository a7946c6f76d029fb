-- What each user did with each n-gram first, then the n-gram over its users.
WITH per_user AS (
  SELECT ngram, user_id, count(*) AS searches, sum(num_click_out_events) AS clicks, sum(num_save_events) AS saves,
         sum(if(is_image_area, $w_image, 1) * ($w_click * num_click_out_events + $w_save * num_save_events)) AS weight
  FROM {{search_ngrams}}
  GROUP BY ngram, user_id
)
SELECT ngram,
       sum(searches)::BIGINT AS num_search_query_events,
       sum(clicks)::BIGINT AS num_click_out_events,
       sum(saves)::BIGINT AS num_save_events,
       count(user_id) FILTER (clicks + saves > 0) AS num_converting_users,
       (sum(weight) * count(user_id) FILTER (clicks + saves > 0))::BIGINT AS engagement_score
FROM per_user
GROUP BY ngram
