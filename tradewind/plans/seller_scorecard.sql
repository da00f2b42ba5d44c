-- Per-seller scorecard.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM raw_order_items),
stg_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status,
           order_purchase_timestamp AS ordered_at, order_approved_at AS approved_at,
           order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS delivered_at,
           order_estimated_delivery_date AS estimated_delivery_at
    FROM raw_orders),
stg_customers AS (
    SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
           customer_city AS city, customer_state AS state
    FROM raw_customers),
stg_order_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM raw_order_payments),
payment_rollup AS (
    SELECT order_id,
           CAST(sum(DISTINCT payment_value) AS DECIMAL(28,2)) AS total_payment,
           CAST(count(DISTINCT payment_sequential) AS BIGINT) AS payment_count,
           max(payment_type) AS payment_type
    FROM stg_order_payments GROUP BY order_id),
item_rollup AS (
    SELECT order_id,
           CAST(count(DISTINCT order_item_id) AS BIGINT) AS item_count,
           CAST(sum(DISTINCT price) AS DECIMAL(28,2)) AS total_price,
           CAST(sum(DISTINCT freight_value) AS DECIMAL(28,2)) AS total_freight
    FROM stg_order_items GROUP BY order_id),
mart_orders AS (
    SELECT o.order_id, o.customer_id, c.customer_unique_id, c.city, c.state, o.order_status,
           o.ordered_at, o.approved_at, o.shipped_at, o.delivered_at, o.estimated_delivery_at,
           p.total_payment, p.payment_count, p.payment_type, i.item_count, i.total_price, i.total_freight,
           CASE WHEN o.delivered_at > o.estimated_delivery_at THEN true ELSE false END AS is_delayed
    FROM stg_orders o
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN payment_rollup p ON o.order_id = p.order_id
    LEFT JOIN item_rollup i ON o.order_id = i.order_id),
stg_order_reviews AS (
    SELECT DISTINCT review_id, order_id, TRY_CAST(review_score AS INTEGER) AS review_score,
           review_comment_title AS comment_title, review_comment_message AS comment_message,
           CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created_at,
           CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered_at
    FROM raw_order_reviews
    WHERE regexp_full_match(review_score, '[1-5]'))
, so AS (SELECT DISTINCT seller_id, order_id FROM stg_order_items WHERE seller_id IS NOT NULL AND order_id IS NOT NULL),
base AS (
    SELECT seller_id, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
           CAST(sum(price) AS DECIMAL(28,2)) AS revenue
    FROM stg_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id),
dlv AS (
    SELECT so.seller_id, CAST(count(DISTINCT so.order_id) AS BIGINT) AS n FROM so
    WHERE so.order_id IN (SELECT order_id FROM mart_orders WHERE order_status = 'delivered' AND delivered_at IS NOT NULL)
    GROUP BY so.seller_id),
dly AS (
    SELECT so.seller_id, CAST(count(DISTINCT so.order_id) AS BIGINT) AS n FROM so
    WHERE so.order_id IN (SELECT order_id FROM mart_orders WHERE is_delayed)
    GROUP BY so.seller_id),
rev AS (
    SELECT so.seller_id, avg(r.review_score) AS s FROM so JOIN stg_order_reviews r ON r.order_id = so.order_id
    GROUP BY so.seller_id)
SELECT b.seller_id, b.items, b.orders, b.revenue,
       CAST(coalesce(dlv.n, 0) AS BIGINT) AS delivered_orders, CAST(coalesce(dly.n, 0) AS BIGINT) AS delayed_orders,
       rev.s AS mean_review_score
FROM base b LEFT JOIN dlv ON b.seller_id = dlv.seller_id LEFT JOIN dly ON b.seller_id = dly.seller_id
LEFT JOIN rev ON b.seller_id = rev.seller_id
