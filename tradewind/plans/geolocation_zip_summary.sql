-- Distinct points and mean coordinates per zip prefix.
-- DuckDB SQL over the raw tables registered as views under their own names.
SELECT geolocation_zip_code_prefix AS zip_code_prefix, CAST(count(*) AS BIGINT) AS points,
       avg(geolocation_lat) AS mean_lat, avg(geolocation_lng) AS mean_lng,
       CAST(count(DISTINCT geolocation_state) AS BIGINT) AS states
FROM (SELECT DISTINCT * FROM raw_geolocation) WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
