-- Per-order item rollup with distinct sums.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM raw_order_items),
item_rollup AS (
    SELECT order_id,
           CAST(count(DISTINCT order_item_id) AS BIGINT) AS item_count,
           CAST(sum(DISTINCT price) AS DECIMAL(28,2)) AS total_price,
           CAST(sum(DISTINCT freight_value) AS DECIMAL(28,2)) AS total_freight
    FROM stg_order_items GROUP BY order_id)
SELECT * FROM item_rollup
