-- stg_order_payments: the distinct staged rows.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM raw_order_payments)
SELECT * FROM stg_order_payments
