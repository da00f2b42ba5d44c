-- Staged sellers with zip-prefix coordinates.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_sellers AS (
    SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip_code, seller_city AS city, seller_state AS state
    FROM raw_sellers)
, g AS (
    SELECT geolocation_zip_code_prefix AS zip, CAST(count(*) AS BIGINT) AS points,
           avg(geolocation_lat) AS mean_lat, avg(geolocation_lng) AS mean_lng
    FROM (SELECT DISTINCT * FROM raw_geolocation) WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY geolocation_zip_code_prefix)
SELECT s.seller_id, s.zip_code, g.mean_lat, g.mean_lng, g.points
FROM stg_sellers s LEFT JOIN g ON s.zip_code = g.zip
