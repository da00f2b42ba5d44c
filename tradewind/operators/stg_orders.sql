-- stg_orders: the distinct staged rows.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status,
           order_purchase_timestamp AS ordered_at, order_approved_at AS approved_at,
           order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS delivered_at,
           order_estimated_delivery_date AS estimated_delivery_at
    FROM raw_orders)
SELECT * FROM stg_orders
