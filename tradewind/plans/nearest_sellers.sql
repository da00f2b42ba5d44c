-- Every customer zip prefix against every seller, ranked by distance.
with places as (
    select geolocation_zip_code_prefix as zip, avg(geolocation_lat) as lat, avg(geolocation_lng) as lng
    from (select * from raw_geolocation union select * from geolocation_extra)
    group by 1
    having lat is not null and lng is not null
), prefixes as (
    select distinct customer_zip_code_prefix as zip from raw_customers
), sellers as (
    select distinct seller_id, seller_zip_code_prefix as zip from raw_sellers where seller_id is not null
), distances as (
    select p.zip as customer_zip_code, s.seller_id,
        min(2 * 6371 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) as distance_km
    from prefixes p
    join places a on a.zip = p.zip
    cross join sellers s
    join places b on b.zip = s.zip
    group by 1, 2
)
select *, rank() over (partition by customer_zip_code order by distance_km)::int as rank
from distances
qualify rank <= 5
