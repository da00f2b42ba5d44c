-- stg_sellers: the distinct staged rows.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_sellers AS (
    SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip_code, seller_city AS city, seller_state AS state
    FROM raw_sellers)
SELECT * FROM stg_sellers
