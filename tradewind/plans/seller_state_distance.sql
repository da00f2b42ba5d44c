WITH places AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM (SELECT * FROM raw_geolocation UNION SELECT * FROM geolocation_extra)
    GROUP BY 1
), trips AS (
    SELECT DISTINCT o.order_id, i.order_item_id, i.seller_id, s.seller_zip_code_prefix AS seller_zip_code, s.seller_state,
        c.customer_zip_code_prefix AS customer_zip_code, c.customer_state,
        date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE)::INT AS delivery_days
    FROM raw_orders o
    JOIN raw_order_items i ON i.order_id = o.order_id
    LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
    LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT t.*,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) AS distance_km
FROM trips t
LEFT JOIN places a ON a.zip = t.seller_zip_code
LEFT JOIN places b ON b.zip = t.customer_zip_code
