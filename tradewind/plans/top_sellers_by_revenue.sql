-- Top ten sellers by item revenue, ties kept.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM raw_order_items)
, r AS (SELECT seller_id, sum(price) AS revenue FROM stg_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING sum(price) IS NOT NULL),
ranked AS (SELECT seller_id, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
SELECT * FROM ranked WHERE rank <= 10
