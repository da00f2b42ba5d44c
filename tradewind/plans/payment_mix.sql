-- Share of payment rows per type.
-- DuckDB SQL over the raw tables registered as views under their own names.
SELECT payment_type, CAST(count(*) AS BIGINT) AS payments,
       count(*) / (SELECT count(*) FROM raw_order_payments WHERE payment_type IS NOT NULL) AS share
FROM raw_order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
