-- Answer time in hours per review score.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_reviews AS (
    SELECT DISTINCT review_id, order_id, TRY_CAST(review_score AS INTEGER) AS review_score,
           review_comment_title AS comment_title, review_comment_message AS comment_message,
           CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created_at,
           CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered_at
    FROM raw_order_reviews
    WHERE regexp_full_match(review_score, '[1-5]'))
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE created_at IS NOT NULL AND answered_at IS NOT NULL) AS BIGINT) AS answered,
       avg(date_diff('second', created_at, answered_at) / 3600.0) AS mean_hours
FROM stg_order_reviews GROUP BY review_score
