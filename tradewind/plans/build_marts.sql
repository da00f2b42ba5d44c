-- Rows written per mart.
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
    LEFT JOIN item_rollup i ON o.order_id = i.order_id),
kept AS (
    SELECT * FROM mart_orders WHERE order_status = 'delivered' AND delivered_at IS NOT NULL),
anchor AS (SELECT max(ordered_at) + INTERVAL 1 DAY AS a FROM kept),
mart_rfm AS (
    SELECT customer_unique_id,
           CAST(date_diff('day', CAST(max(ordered_at) AS DATE), CAST((SELECT a FROM anchor) AS DATE)) AS INTEGER) AS recency,
           CAST(count(order_id) AS BIGINT) AS frequency,
           CAST(sum(total_payment) AS DECIMAL(38,2)) AS monetary
    FROM kept GROUP BY customer_unique_id),
mart_customer_segments AS (
    SELECT customer_unique_id, recency, frequency, monetary,
           CASE WHEN monetary >= 500 AND recency IS NOT NULL THEN 'VIP Customers'
                WHEN recency <= 180 THEN 'Active Customers'
                WHEN recency BETWEEN 181 AND 365 THEN 'At-Risk Customers'
                ELSE 'Lost Customers' END AS segment
    FROM mart_rfm),
stg_sellers AS (
    SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip_code, seller_city AS city, seller_state AS state
    FROM raw_sellers),
mart_delivery_analysis AS (
    SELECT m.order_id, m.customer_unique_id, m.state AS customer_state, s.seller_id, s.state AS seller_state,
           m.ordered_at, m.shipped_at, m.delivered_at, m.estimated_delivery_at, m.is_delayed,
           CAST(date_diff('day', CAST(m.ordered_at AS DATE), CAST(m.delivered_at AS DATE)) AS INTEGER) AS actual_delivery_days,
           CAST(date_diff('day', CAST(m.ordered_at AS DATE), CAST(m.estimated_delivery_at AS DATE)) AS INTEGER) AS estimated_delivery_days,
           CAST(date_diff('day', CAST(m.estimated_delivery_at AS DATE), CAST(m.delivered_at AS DATE)) AS INTEGER) AS delay_days
    FROM mart_orders m
    LEFT JOIN stg_order_items i ON m.order_id = i.order_id
    LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
    WHERE m.order_status = 'delivered' AND m.delivered_at IS NOT NULL AND m.estimated_delivery_at IS NOT NULL)
SELECT 'mart_orders' AS model, CAST(count(*) AS BIGINT) AS rows FROM mart_orders
UNION ALL SELECT 'mart_rfm', CAST(count(*) AS BIGINT) FROM mart_rfm
UNION ALL SELECT 'mart_customer_segments', CAST(count(*) AS BIGINT) FROM mart_customer_segments
UNION ALL SELECT 'mart_delivery_analysis', CAST(count(*) AS BIGINT) FROM mart_delivery_analysis
