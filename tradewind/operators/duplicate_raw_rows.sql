-- Repeated whole rows per raw table.
-- DuckDB SQL over the raw tables registered as views under their own names.
SELECT 'raw_orders' AS table_name, CAST((SELECT count(*) FROM raw_orders) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'raw_customers' AS table_name, CAST((SELECT count(*) FROM raw_customers) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'raw_order_items' AS table_name, CAST((SELECT count(*) FROM raw_order_items) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'raw_order_payments' AS table_name, CAST((SELECT count(*) FROM raw_order_payments) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM raw_order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'raw_order_reviews' AS table_name, CAST((SELECT count(*) FROM raw_order_reviews) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_reviews)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM raw_order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_reviews)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'raw_products' AS table_name, CAST((SELECT count(*) FROM raw_products) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'raw_sellers' AS table_name, CAST((SELECT count(*) FROM raw_sellers) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sellers)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM raw_sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sellers)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'raw_category_translation' AS table_name, CAST((SELECT count(*) FROM raw_category_translation) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_category_translation)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM raw_category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_category_translation)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'raw_geolocation' AS table_name, CAST((SELECT count(*) FROM raw_geolocation) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM raw_geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS BIGINT) AS repeated_rows
