-- Products and mean dimensions per category.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_products AS (
    SELECT DISTINCT product_id, product_category_name AS category_name,
           product_name_lenght AS name_length, product_description_lenght AS description_length,
           product_photos_qty AS photos_qty, product_weight_g AS weight_g, product_length_cm AS length_cm,
           product_height_cm AS height_cm, product_width_cm AS width_cm
    FROM raw_products)
SELECT category_name, CAST(count(DISTINCT product_id) AS BIGINT) AS products, avg(weight_g) AS mean_weight_g,
       avg(CAST(length_cm AS DOUBLE) * height_cm * width_cm) AS mean_volume_cm3, avg(photos_qty) AS mean_photos
FROM stg_products GROUP BY category_name
