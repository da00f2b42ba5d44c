-- stg_customers: the distinct staged rows.
-- DuckDB SQL over the raw tables registered as views under their own names.
WITH stg_customers AS (
    SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
           customer_city AS city, customer_state AS state
    FROM raw_customers)
SELECT * FROM stg_customers
