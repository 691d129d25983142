with totals as (
    select customer_key, count(*) as line_count, sum(amount)::decimal(29, 2) as total_amount
    from {{ division_sales }}
    where customer_key is not null
    group by customer_key
    having total_amount > 0
)
select
    customer_key, customer_name, line_count, total_amount,
    row_number() over largest_first as sales_rank,
    (sum(total_amount) over largest_first)::double / (sum(total_amount) over ())::double as cumulative_share
from totals
left join ledger_customers using (customer_key)
window largest_first as (order by total_amount desc, customer_key)
