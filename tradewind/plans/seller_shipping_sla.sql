-- Late carrier hand-overs per seller.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM raw_order_items),
stg_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status,
           order_purchase_timestamp AS ordered_at, order_approved_at AS approved_at,
           order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS delivered_at,
           order_estimated_delivery_date AS estimated_delivery_at
    FROM raw_orders)
, j AS (
    SELECT i.seller_id, i.shipping_limit_date, o.shipped_at
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    WHERE i.seller_id IS NOT NULL)
SELECT seller_id, CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE shipped_at IS NOT NULL AND shipping_limit_date IS NOT NULL) AS BIGINT) AS handed_over,
       CAST(count(*) FILTER (WHERE shipped_at > shipping_limit_date) AS BIGINT) AS late,
       CASE WHEN count(*) FILTER (WHERE shipped_at IS NOT NULL AND shipping_limit_date IS NOT NULL) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE shipped_at > shipping_limit_date)
                 / count(*) FILTER (WHERE shipped_at IS NOT NULL AND shipping_limit_date IS NOT NULL) END AS late_share,
       avg(CASE WHEN shipped_at > shipping_limit_date THEN date_diff('second', shipping_limit_date, shipped_at) / 3600.0 END) AS mean_hours_late
FROM j GROUP BY seller_id
