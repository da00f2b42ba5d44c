WITH as_of AS (
    SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS t FROM raw_orders
), lives AS (
    SELECT order_id, min(order_purchase_timestamp) AS opened, min(order_delivered_customer_date) AS arrived
    FROM raw_orders WHERE order_id IS NOT NULL
    GROUP BY 1
    HAVING NOT coalesce(bool_or(order_status IN ('canceled', 'unavailable')), false)
), places AS (
    SELECT DISTINCT o.order_id, c.customer_state FROM raw_orders o LEFT JOIN raw_customers c USING (customer_id)
), lengths AS (
    SELECT customer_state, coalesce(arrived <= t, false) AS done,
        greatest(0, date_diff('day', opened::DATE, CASE WHEN arrived <= t THEN arrived ELSE t END::DATE)) AS days
    FROM lives JOIN places USING (order_id), as_of
    WHERE opened IS NOT NULL
), grouped AS (
    SELECT customer_state, days::INT AS days, count(*) AS n, count(*) FILTER (done) AS delivered FROM lengths GROUP BY ALL
), risks AS (
    SELECT *, sum(n) OVER (PARTITION BY customer_state ORDER BY days DESC)::BIGINT AS at_risk FROM grouped
), shares AS (
    SELECT *, product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS share_undelivered FROM risks
)
SELECT customer_state, days, at_risk, delivered, share_undelivered FROM shares WHERE delivered > 0
