with account as materialized {{ billing_accounts }}
select
    customer_key,
    product_key,
    placed.gl_date as order_date,
    placed.ordered::decimal(29, 2) as ordered_amount,
    greatest(placed.ordered - greatest(placed.all_ordered - max(later.all_billed), 0), 0)::decimal(29, 2) billed_amount,
    (ordered_amount - billed_amount)::decimal(29, 2) as open_amount,
    min(later.gl_date) filter (later.all_billed >= placed.all_ordered) as billed_on,
    (coalesce(billed_on, date '2026-01-01') - placed.gl_date)::int as days_open
from account as placed
join account as later using (customer_key, product_key)
where placed.ordered > 0
group by customer_key, product_key, placed.gl_date, placed.ordered, placed.all_ordered
