-- Orders whose latest estimate lies before the latest purchase, neither delivered by then nor called off.
with facts as (
    select order_id,
           max(order_estimated_delivery_date) as estimated_delivery_at,
           min(order_delivered_customer_date) as delivered_at,
           coalesce(bool_or(order_status in ('canceled', 'unavailable')), false) as called_off
    from raw_orders
    where order_id is not null
    group by order_id
)
select order_id, estimated_delivery_at, delivered_at
from facts
where estimated_delivery_at < (select max(order_purchase_timestamp) from raw_orders)
  and not called_off
  and (delivered_at is null or delivered_at > estimated_delivery_at)
