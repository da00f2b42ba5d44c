-- Key values held by more than one staged row.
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
    FROM raw_customers)
SELECT 'stg_orders' AS model, 'order_id' AS column_name, order_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_customers', 'customer_id', customer_id, CAST(count(*) AS BIGINT)
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
