-- Summary statistics of the exploratory RFM.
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
, v AS (
    SELECT 'recency' AS measure, CAST(recency AS DOUBLE) AS x FROM rfm_exploratory
    UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm_exploratory
    UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM rfm_exploratory),
m AS (SELECT * FROM (VALUES ('recency'), ('frequency'), ('monetary')) t(measure))
SELECT m.measure, CAST(count(v.x) AS BIGINT) AS n, avg(v.x) AS mean, stddev_samp(v.x) AS std, min(v.x) AS min,
       quantile_cont(v.x, 0.25) AS q25, quantile_cont(v.x, 0.5) AS q50, quantile_cont(v.x, 0.75) AS q75, max(v.x) AS max
FROM m LEFT JOIN v ON m.measure = v.measure GROUP BY m.measure
