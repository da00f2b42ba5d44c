-- Items, orders, revenue and freight per category.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_order_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM raw_order_items),
stg_products AS (
    SELECT DISTINCT product_id, product_category_name AS category_name,
           product_name_lenght AS name_length, product_description_lenght AS description_length,
           product_photos_qty AS photos_qty, product_weight_g AS weight_g, product_length_cm AS length_cm,
           product_height_cm AS height_cm, product_width_cm AS width_cm
    FROM raw_products),
stg_category_translation AS (
    SELECT DISTINCT product_category_name, product_category_name_english AS category_name_english
    FROM raw_category_translation)
SELECT p.category_name, t.category_name_english AS category_english,
       CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue, CAST(sum(i.freight_value) AS DECIMAL(28,2)) AS freight
FROM stg_order_items i
LEFT JOIN stg_products p ON i.product_id = p.product_id
LEFT JOIN stg_category_translation t ON p.category_name = t.product_category_name
GROUP BY p.category_name, t.category_name_english
