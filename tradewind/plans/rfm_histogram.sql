-- Equal-width histograms of the exploratory RFM.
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
    SELECT 'recency' AS measure, CAST(recency AS DOUBLE) AS x, 50 AS n FROM rfm_exploratory WHERE recency IS NOT NULL
    UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE), 30 FROM rfm_exploratory WHERE frequency IS NOT NULL
    UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE), 50 FROM rfm_exploratory WHERE monetary IS NOT NULL),
b AS (SELECT measure, min(x) AS lo, max(x) AS hi, any_value(n) AS n FROM v GROUP BY measure),
binned AS (
    SELECT v.measure, CASE WHEN b.hi = b.lo THEN 1 ELSE least(b.n, CAST(floor((v.x - b.lo) * b.n / (b.hi - b.lo)) AS INTEGER) + 1) END AS bin
    FROM v JOIN b ON v.measure = b.measure),
grid AS (SELECT b.measure, b.lo, b.hi, b.n, CAST(g.bin AS INTEGER) AS bin FROM b, generate_series(1, b.n) AS g(bin))
SELECT grid.measure, grid.bin, grid.lo + (grid.bin - 1) * (grid.hi - grid.lo) / grid.n AS lower,
       grid.lo + grid.bin * (grid.hi - grid.lo) / grid.n AS upper,
       CAST((SELECT count(*) FROM binned WHERE binned.measure = grid.measure AND binned.bin = grid.bin) AS BIGINT) AS customers
FROM grid
