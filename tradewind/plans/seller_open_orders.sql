WITH lives AS (
    SELECT order_id, min(order_purchase_timestamp) AS opened, min(order_delivered_carrier_date) AS shipped
    FROM raw_orders WHERE order_id IS NOT NULL
    GROUP BY 1
    HAVING NOT coalesce(bool_or(order_status IN ('canceled', 'unavailable')), false)
), spans AS (
    SELECT DISTINCT seller_id, order_id, opened, shipped
    FROM lives JOIN raw_order_items USING (order_id)
    WHERE seller_id IS NOT NULL AND opened IS NOT NULL AND (shipped IS NULL OR shipped > opened)
), counted AS (
    -- The number of open orders can only reach a new high when one comes in.
    SELECT a.seller_id, a.opened AS moment, count(DISTINCT b.order_id) AS n
    FROM spans a JOIN spans b ON b.seller_id = a.seller_id AND b.opened <= a.opened AND (b.shipped IS NULL OR b.shipped > a.opened)
    GROUP BY ALL
), highest AS (
    SELECT seller_id, max(n) AS most_open FROM counted GROUP BY 1
)
SELECT seller_id, most_open, min(moment) AS reached_at,
    (SELECT count(*) FROM spans s WHERE s.seller_id = h.seller_id AND s.shipped IS NULL) AS still_open
FROM highest h JOIN counted c USING (seller_id)
WHERE c.n = h.most_open
GROUP BY seller_id, most_open
