-- First and last purchase time.
-- DuckDB SQL over the raw tables registered as views under their own names.
SELECT min(order_purchase_timestamp) AS first_order, max(order_purchase_timestamp) AS last_order FROM raw_orders
