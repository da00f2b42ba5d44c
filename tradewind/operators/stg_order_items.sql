-- stg_order_items: the distinct staged rows.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM raw_order_items)
SELECT * FROM stg_order_items
