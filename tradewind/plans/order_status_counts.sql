-- Raw order status frequencies.
-- DuckDB SQL over the raw tables registered as views under their own names.
SELECT order_status, CAST(count(*) AS BIGINT) AS orders FROM raw_orders WHERE order_status IS NOT NULL GROUP BY order_status
