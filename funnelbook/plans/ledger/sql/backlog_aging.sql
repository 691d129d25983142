with account as materialized {{ billing_accounts }},
month_ends as (
    select last_day(month) as month_end
    from generate_series(date '2024-01-01', date '2025-12-01', interval 1 month) as months (month)
),
-- Every order at every later month end, with what the account had been billed by then.
orders as (
    select
        month_end, product_key, month_end - gl_date as age,
        least(ordered, all_ordered - max(all_billed) over (partition by month_end, customer_key, product_key)) as amount
    from account
    join month_ends on gl_date <= month_end
)
select
    strftime(month_end, '%Y-%m') as report_month,
    product_key,
    sum(amount)::decimal(29, 2) as open_amount,
    coalesce(sum(amount) filter (age <= 30), 0)::decimal(29, 2) as days_0_to_30,
    coalesce(sum(amount) filter (age between 31 and 60), 0)::decimal(29, 2) as days_31_to_60,
    coalesce(sum(amount) filter (age between 61 and 90), 0)::decimal(29, 2) as days_61_to_90,
    coalesce(sum(amount) filter (age > 90), 0)::decimal(29, 2) as days_91_or_more
from orders
where amount > 0
group by all
