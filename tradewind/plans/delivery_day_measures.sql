-- Calendar and elapsed days to delivery per delivered order.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status,
           order_purchase_timestamp AS ordered_at, order_approved_at AS approved_at,
           order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS delivered_at,
           order_estimated_delivery_date AS estimated_delivery_at
    FROM raw_orders)
SELECT order_id, ordered_at, delivered_at,
       CAST(date_diff('day', CAST(ordered_at AS DATE), CAST(delivered_at AS DATE)) AS INTEGER) AS calendar_days,
       CAST(floor(date_diff('second', ordered_at, delivered_at) / 86400) AS BIGINT) AS elapsed_days
FROM stg_orders
WHERE order_status = 'delivered' AND ordered_at IS NOT NULL AND delivered_at IS NOT NULL
