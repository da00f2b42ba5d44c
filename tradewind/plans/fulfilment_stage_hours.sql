-- Mean hours per fulfilment stage and purchase month.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status,
           order_purchase_timestamp AS ordered_at, order_approved_at AS approved_at,
           order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS delivered_at,
           order_estimated_delivery_date AS estimated_delivery_at
    FROM raw_orders)
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       avg(date_diff('second', ordered_at, approved_at) / 3600.0) AS approval_hours,
       avg(date_diff('second', approved_at, shipped_at) / 3600.0) AS handover_hours,
       avg(date_diff('second', shipped_at, delivered_at) / 3600.0) AS transit_hours
FROM stg_orders GROUP BY 1
