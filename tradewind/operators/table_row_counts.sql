-- Row counts of raw tables and staging models.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status,
           order_purchase_timestamp AS ordered_at, order_approved_at AS approved_at,
           order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS delivered_at,
           order_estimated_delivery_date AS estimated_delivery_at
    FROM raw_orders),
stg_customers AS (
    SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
           customer_city AS city, customer_state AS state
    FROM raw_customers),
stg_order_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM raw_order_items),
stg_order_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM raw_order_payments),
stg_order_reviews AS (
    SELECT DISTINCT review_id, order_id, TRY_CAST(review_score AS INTEGER) AS review_score,
           review_comment_title AS comment_title, review_comment_message AS comment_message,
           CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created_at,
           CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered_at
    FROM raw_order_reviews
    WHERE regexp_full_match(review_score, '[1-5]')),
stg_products AS (
    SELECT DISTINCT product_id, product_category_name AS category_name,
           product_name_lenght AS name_length, product_description_lenght AS description_length,
           product_photos_qty AS photos_qty, product_weight_g AS weight_g, product_length_cm AS length_cm,
           product_height_cm AS height_cm, product_width_cm AS width_cm
    FROM raw_products),
stg_sellers AS (
    SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip_code, seller_city AS city, seller_state AS state
    FROM raw_sellers),
stg_category_translation AS (
    SELECT DISTINCT product_category_name, product_category_name_english AS category_name_english
    FROM raw_category_translation)
SELECT 'raw_orders' AS relation, CAST(count(*) AS BIGINT) AS rows FROM raw_orders
UNION ALL
SELECT 'raw_customers' AS relation, CAST(count(*) AS BIGINT) AS rows FROM raw_customers
UNION ALL
SELECT 'raw_order_items' AS relation, CAST(count(*) AS BIGINT) AS rows FROM raw_order_items
UNION ALL
SELECT 'raw_order_payments' AS relation, CAST(count(*) AS BIGINT) AS rows FROM raw_order_payments
UNION ALL
SELECT 'raw_order_reviews' AS relation, CAST(count(*) AS BIGINT) AS rows FROM raw_order_reviews
UNION ALL
SELECT 'raw_products' AS relation, CAST(count(*) AS BIGINT) AS rows FROM raw_products
UNION ALL
SELECT 'raw_sellers' AS relation, CAST(count(*) AS BIGINT) AS rows FROM raw_sellers
UNION ALL
SELECT 'raw_category_translation' AS relation, CAST(count(*) AS BIGINT) AS rows FROM raw_category_translation
UNION ALL
SELECT 'raw_geolocation' AS relation, CAST(count(*) AS BIGINT) AS rows FROM raw_geolocation
UNION ALL
SELECT 'stg_orders' AS relation, CAST(count(*) AS BIGINT) AS rows FROM stg_orders
UNION ALL
SELECT 'stg_customers' AS relation, CAST(count(*) AS BIGINT) AS rows FROM stg_customers
UNION ALL
SELECT 'stg_order_items' AS relation, CAST(count(*) AS BIGINT) AS rows FROM stg_order_items
UNION ALL
SELECT 'stg_order_payments' AS relation, CAST(count(*) AS BIGINT) AS rows FROM stg_order_payments
UNION ALL
SELECT 'stg_order_reviews' AS relation, CAST(count(*) AS BIGINT) AS rows FROM stg_order_reviews
UNION ALL
SELECT 'stg_products' AS relation, CAST(count(*) AS BIGINT) AS rows FROM stg_products
UNION ALL
SELECT 'stg_sellers' AS relation, CAST(count(*) AS BIGINT) AS rows FROM stg_sellers
UNION ALL
SELECT 'stg_category_translation' AS relation, CAST(count(*) AS BIGINT) AS rows FROM stg_category_translation
