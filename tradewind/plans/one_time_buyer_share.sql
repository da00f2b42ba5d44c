-- Share of one-time buyers.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH delivered AS (SELECT * FROM raw_orders WHERE order_status = 'delivered'),
anchor AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS a FROM delivered),
paid AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS order_value
    FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id),
joined AS (
    SELECT d.order_id, d.order_purchase_timestamp, c.customer_unique_id, p.order_value
    FROM delivered d
    LEFT JOIN raw_customers c ON d.customer_id = c.customer_id
    LEFT JOIN paid p ON d.order_id = p.order_id),
rfm_exploratory AS (
    SELECT customer_unique_id,
           CAST(floor(date_diff('second', max(order_purchase_timestamp), (SELECT a FROM anchor)) / 86400) AS BIGINT) AS recency,
           CAST(count(order_id) AS BIGINT) AS frequency,
           CAST(sum(order_value) AS DECIMAL(38,2)) AS monetary
    FROM joined
    WHERE order_value IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id)
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE frequency = 1) AS BIGINT) AS one_time,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE frequency = 1) / count(*) END AS share
FROM rfm_exploratory
