-- Z-scores of exploratory recency and monetary.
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
, s AS (
    SELECT avg(CAST(recency AS DOUBLE)) AS rm, stddev_pop(CAST(recency AS DOUBLE)) AS rs,
           avg(CAST(monetary AS DOUBLE)) AS mm, stddev_pop(CAST(monetary AS DOUBLE)) AS ms FROM rfm_exploratory)
SELECT customer_unique_id,
       CASE WHEN s.rs = 0 THEN CASE WHEN recency IS NOT NULL THEN 0.0 END ELSE (CAST(recency AS DOUBLE) - s.rm) / s.rs END AS recency_z,
       CASE WHEN s.ms = 0 THEN CASE WHEN monetary IS NOT NULL THEN 0.0 END ELSE (CAST(monetary AS DOUBLE) - s.mm) / s.ms END AS monetary_z
FROM rfm_exploratory, s
