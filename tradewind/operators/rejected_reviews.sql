-- Raw reviews whose score is not one digit from 1 to 5.
-- DuckDB SQL over the raw tables registered as views under their own names.
SELECT * FROM raw_order_reviews WHERE NOT coalesce(regexp_full_match(review_score, '[1-5]'), false)
