-- Orders, revenue and persons per customer state.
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
stg_order_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM raw_order_payments),
payment_rollup AS (
    SELECT order_id,
           CAST(sum(DISTINCT payment_value) AS DECIMAL(28,2)) AS total_payment,
           CAST(count(DISTINCT payment_sequential) AS BIGINT) AS payment_count,
           max(payment_type) AS payment_type
    FROM stg_order_payments GROUP BY order_id),
stg_order_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM raw_order_items),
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
    LEFT JOIN item_rollup i ON o.order_id = i.order_id)
SELECT state, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS delivered_orders,
       CAST(sum(total_payment) FILTER (WHERE order_status = 'delivered') AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS persons
FROM mart_orders GROUP BY state
