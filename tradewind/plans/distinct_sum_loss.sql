-- Orders whose totals change under distinct sums.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM raw_order_payments),
stg_order_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM raw_order_items)
, p AS (SELECT order_id, sum(DISTINCT payment_value) AS dp, sum(payment_value) AS fp FROM stg_order_payments WHERE order_id IS NOT NULL GROUP BY order_id),
i AS (SELECT order_id, sum(DISTINCT price) AS di, sum(price) AS fi FROM stg_order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(p.order_id, i.order_id) AS order_id,
       CAST(p.dp AS DECIMAL(28,2)) AS distinct_payment, CAST(p.fp AS DECIMAL(28,2)) AS full_payment,
       CAST(i.di AS DECIMAL(28,2)) AS distinct_price, CAST(i.fi AS DECIMAL(28,2)) AS full_price
FROM p FULL JOIN i ON p.order_id = i.order_id
WHERE p.dp IS DISTINCT FROM p.fp OR i.di IS DISTINCT FROM i.fi
