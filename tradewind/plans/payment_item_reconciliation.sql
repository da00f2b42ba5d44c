-- Orders whose payments differ from prices plus freight.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM raw_order_payments),
stg_order_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM raw_order_items)
, p AS (SELECT order_id, coalesce(sum(payment_value), 0) AS paid FROM stg_order_payments WHERE order_id IS NOT NULL GROUP BY order_id),
i AS (SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS billed FROM stg_order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT p.order_id, CAST(p.paid AS DECIMAL(28,2)) AS paid, CAST(i.billed AS DECIMAL(29,2)) AS billed,
       CAST(p.paid - i.billed AS DECIMAL(30,2)) AS diff
FROM p JOIN i ON p.order_id = i.order_id WHERE p.paid <> i.billed
