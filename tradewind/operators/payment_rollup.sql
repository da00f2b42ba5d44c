-- Per-order payment rollup with distinct sums.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM raw_order_payments),
payment_rollup AS (
    SELECT order_id,
           CAST(sum(DISTINCT payment_value) AS DECIMAL(28,2)) AS total_payment,
           CAST(count(DISTINCT payment_sequential) AS BIGINT) AS payment_count,
           max(payment_type) AS payment_type
    FROM stg_order_payments GROUP BY order_id)
SELECT * FROM payment_rollup
