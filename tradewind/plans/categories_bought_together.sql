-- Every subset of every person's categories, counted.
with recursive bought as (
    select distinct c.customer_unique_id as person, p.product_category_name as category
    from raw_customers c
    join raw_orders o on o.customer_id = c.customer_id
    join raw_order_items i on i.order_id = o.order_id
    join raw_products p on p.product_id = i.product_id
    where c.customer_unique_id is not null and p.product_category_name is not null
), everyone as (
    select count(distinct person) as n from bought
), subsets as (
    select person, [category] as categories from bought
    union all
    select s.person, list_append(s.categories, b.category)
    from subsets s
    join bought b on b.person = s.person and b.category > s.categories[-1]
), counted as (
    select categories, count(*) as persons from subsets group by 1
), singles as (
    select categories[1] as category, persons / n as single_share from counted, everyone where len(categories) = 1
)
select c.categories, c.persons, c.persons / n as share, c.persons / n / product(s.single_share) as lift
from counted c
cross join everyone
join singles s on list_contains(c.categories, s.category)
where len(c.categories) > 1 and c.persons * 1000 >= n
group by c.categories, c.persons, n
