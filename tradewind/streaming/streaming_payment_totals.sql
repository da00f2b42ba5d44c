-- Final per-type payment totals over distinct payment rows.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM raw_order_payments)
SELECT payment_type, CAST(count(*) AS BIGINT) AS payments, CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value
FROM stg_order_payments GROUP BY payment_type
