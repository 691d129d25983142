with recursive days as (
    select
        customer_key, product_key, gl_date,
        coalesce(sum(amount) filter (source_type = 'SalesOrd'), 0) as ordered,
        coalesce(sum(amount) filter (source_type = 'Invoice' and is_posting = 1), 0) as invoiced,
        row_number() over (partition by customer_key, product_key order by gl_date) as step
    from {{ distinct_division_lines }}
    where customer_key is not null and gl_date is not null and amount > 0 and source_type in ('SalesOrd', 'Invoice')
    group by customer_key, product_key, gl_date
),
-- Day by day, the total ordered and the total billed, which never exceeds it.
account as (
    select *, ordered as all_ordered, least(ordered, invoiced) as all_billed from days where step = 1
    union all
    select days.*, all_ordered + days.ordered, least(all_ordered + days.ordered, all_billed + days.invoiced)
    from account
    join days on days.customer_key = account.customer_key and days.product_key = account.product_key
        and days.step = account.step + 1
)
from account
